"""Graphs over the status archive: who mentions whom, and linked hashtags.

Both are iterative DataFrame jobs.  Every iteration is materialised with
``checkpoint()`` in the shared checkpoint folder, which cuts the lineage, so
a lost executor costs at most one iteration and plans stay small.  Each
iteration is one join and one aggregation keyed by node; the aggregations
have map-side partial steps, so a very popular node adds one partial row per
task, not its edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodstream.functions import statuses as S
from moodstream.plans.archive import current_statuses
from moodstream.operators.components import connected_components
from moodstream.session import ensure_checkpoint_dir

DAMPING = 0.85


def mention_edges(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """(nodes(name), distinct edges(src, dst)) of author -> mentioned name, lower-cased."""
    cur = current_statuses(spark, base_dir, ["user", "entities"]).where(F.col("user").isNotNull())
    author = F.lower(F.col("user").getField("screen_name"))
    pairs = cur.select(
        author.alias("src"), F.explode(S.lower_distinct(S.mention_names(F.col("entities")))).alias("dst")
    )
    edges = pairs.where(F.col("src").isNotNull() & (F.col("src") != F.col("dst"))).distinct()
    authors = cur.select(author.alias("name")).where(F.col("name").isNotNull())
    mentioned = pairs.select(F.col("dst").alias("name"))
    nodes = authors.unionByName(mentioned).distinct()
    return nodes, edges


def pagerank(nodes: DataFrame, edges: DataFrame, tol: float = 1e-6) -> DataFrame:
    """PageRank (damping 0.85, dangling rank spread evenly) until the total
    change of an iteration is below ``tol``.  Returns (name, rank)."""
    spark = nodes.sparkSession
    ensure_checkpoint_dir(spark)
    n = nodes.count()
    if n == 0:
        return nodes.select("name", F.lit(0.0).alias("rank"))
    out_deg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    weighted = edges.join(out_deg, "src").select("src", "dst", (F.lit(1.0) / F.col("deg")).alias("w")).checkpoint()
    state = (
        nodes.join(out_deg.withColumnRenamed("src", "name"), "name", "left")
        .select("name", (F.col("deg").isNull()).alias("dangling"), F.lit(1.0 / n).alias("rank"))
        .checkpoint()
    )
    while True:
        dangling_mass = state.where("dangling").agg(F.sum("rank")).first()[0] or 0.0
        contrib = (
            weighted.join(state.select(F.col("name").alias("src"), "rank"), "src")
            .groupBy("dst")
            .agg(F.sum(F.col("rank") * F.col("w")).alias("c"))
        )
        new = (
            state.join(contrib.withColumnRenamed("dst", "name"), "name", "left")
            .select(
                "name", "dangling", F.col("rank").alias("old"),
                (F.lit((1 - DAMPING) / n)
                 + F.lit(DAMPING) * (F.coalesce(F.col("c"), F.lit(0.0)) + F.lit(dangling_mass / n))).alias("rank"),
            )
            .checkpoint()
        )
        change = new.agg(F.sum(F.abs(F.col("rank") - F.col("old")))).first()[0]
        state = new.drop("old")
        if change < tol:
            return state.select(F.col("name").alias("screen_name"), "rank")


def mention_graph_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """PageRank of every author and mentioned name in the mention graph."""
    nodes, edges = mention_edges(spark, base_dir)
    return pagerank(nodes, edges)


def hashtag_star_edges(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """(nodes(tag), edges(a, b)) linking each status's tags to its least tag.

    A star per status keeps the same components as linking every pair of its
    tags, with k - 1 edges instead of k(k - 1) / 2.
    """
    cur = current_statuses(spark, base_dir, ["entities"])
    tags = cur.select(F.array_sort(S.lower_distinct(S.hashtag_texts(F.col("entities")))).alias("tags")).where(
        F.size("tags") > 0
    )
    nodes = tags.select(F.explode("tags").alias("tag")).distinct()
    star = tags.where(F.size("tags") > 1).select(
        F.col("tags").getItem(0).alias("a"), F.explode(F.slice("tags", 2, 1 << 30)).alias("b")
    )
    undirected = star.unionByName(star.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    return nodes, undirected


def components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(tag, component) of every node, with component the least tag it reaches."""
    found = connected_components(nodes.sparkSession, edges).withColumnRenamed("node", "tag")
    return nodes.join(found, "tag", "left").select("tag", F.coalesce("component", "tag").alias("component"))


def hashtag_cooccurrence_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every hashtag with its component (least tag) and the component's size."""
    nodes, edges = hashtag_star_edges(spark, base_dir)
    comp = components(nodes, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select(F.col("tag").alias("hashtag"), "component", "size")
