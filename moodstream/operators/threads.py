"""Finding the root of every row in a forest of parent links, by pointer doubling."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodstream.operators.skew import spread_join
from moodstream.session import fresh_dir


def find_roots(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Root and depth of every node that leads to a root: id, root, depth (0 for the root itself).

    ``links`` has one row per node: id and parent, null for a root or the id of
    another node.  Nodes on a circle of parents, or below one, are left out.

    Every round replaces a node's pointer by that of the node it points to,
    so paths halve: a chain of n nodes takes about log2(n) rounds.  Only nodes
    that haven't reached a root take part.  Once a round settles none of them,
    the rest lie on circles.  Rounds are written to the shared folder.
    """
    folder = fresh_dir(spark, "threads")

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    at_root = F.col("parent").isNull()
    pointers = written(
        links.select("id", F.coalesce("parent", "id").alias("up"), F.when(at_root, 0).otherwise(1).cast("long").alias("steps"), at_root.alias("done")),
        "0",
    )
    settled, moving, left, turn = [pointers.where("done")], pointers.where("NOT done"), None, 0
    while (now := moving.count()) and now != left:
        left, turn = now, turn + 1
        known = reduce(DataFrame.unionByName, [*settled, moving])
        targets = known.select(F.col("id").alias("up"), F.col("up").alias("next"), F.col("steps").alias("more"), F.col("done").alias("there"))
        # Many nodes may point to one target, so its row is spread over several tasks.
        moved = spread_join(moving.drop("done"), targets, ["up"], ["id"])
        moved = moved.select("id", F.col("next").alias("up"), (F.col("steps") + F.col("more")).alias("steps"), F.col("there").alias("done"))
        pointers = written(moved, str(turn))
        settled, moving = [*settled, pointers.where("done")], pointers.where("NOT done")
    return reduce(DataFrame.unionByName, settled).select("id", F.col("up").alias("root"), F.col("steps").cast("int").alias("depth"))
