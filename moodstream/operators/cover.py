"""Greedy covering: the order in which sets add the most items not covered before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodstream.session import fresh_dir

#: Sets that one round looks at together.  They overlap in at most 2 ** ROUND_SETS - 1 ways, which bounds what a round fetches.
ROUND_SETS = 14


def _picks(overlaps: list[tuple[list[int], int]], ids: list[int], rest: tuple[int, int] | None) -> list[tuple[int, int]]:
    """(id, items added) of the next greedy picks among ``ids``, as long as no other set can come before them.

    ``overlaps`` holds, for each way in which these sets overlap, the sets and
    the number of items.  ``rest`` is (items, id) of the best other set.
    """
    picked, left = [], dict.fromkeys(ids)
    while left:
        added = {i: sum(n for sets, n in overlaps if i in sets) for i in left}
        best = min(left, key=lambda i: (-added[i], i))
        if not added[best] or (rest and (-added[best], best) > (-rest[0], rest[1])):
            break
        picked.append((best, added[best]))
        overlaps = [(sets, n) for sets, n in overlaps if best not in sets]
        del left[best]
    return picked


def greedy_cover(spark: SparkSession, pairs: DataFrame) -> list[tuple[int, int]]:
    """(set, items added) in greedy order: always the set with the most items that no earlier one holds.

    ``pairs`` has two columns, item and set (a whole number), without repeats.
    On a tie the least set comes first; sets that would add nothing are left out.

    Items held by the same sets are counted together first.  A set's gain can
    only fall, so a round settles all picks that stay ahead of every set it
    doesn't look at.
    """
    item, name = pairs.columns
    folder = f"{fresh_dir(spark, 'greedy_cover')}/alike"
    alike = pairs.groupBy(item).agg(F.sort_array(F.collect_list(name)).alias("sets")).groupBy("sets").agg(F.count(F.lit(1)).alias("n"))
    alike.write.parquet(folder)
    alike, order = spark.read.parquet(folder), []
    while True:
        done = F.array(*(F.lit(i).cast("long") for i, _ in order)).cast("array<long>")
        open_items = alike.where(~F.arrays_overlap(F.col("sets").cast("array<long>"), done)) if order else alike
        gains = open_items.select(F.explode("sets").alias("id"), "n").groupBy("id").agg(F.sum("n").alias("n"))
        top = gains.orderBy(F.desc("n"), "id").limit(ROUND_SETS + 1).collect()
        if not top:
            return order
        ids, rest = [r["id"] for r in top[:ROUND_SETS]], (top[-1]["n"], top[-1]["id"]) if len(top) > ROUND_SETS else None
        looked_at = F.array(*map(F.lit, ids))
        ways = open_items.groupBy(F.array_intersect("sets", looked_at).alias("sets")).agg(F.sum("n").alias("n")).where("size(sets) > 0")
        order += _picks([(r["sets"], r["n"]) for r in ways.collect()], ids, rest)
