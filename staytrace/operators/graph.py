"""Graph jobs: weighted PageRank of destination cities over tourists' moves.

PageRank runs as joins and aggregates over the moves that occur;
lineage is cut with reliable ``checkpoint()`` into the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staytrace.sources.sinks import checkpointed

DAMPING = 0.85


def city_moves(tourists: DataFrame) -> DataFrame:
    """Weighted edges (src, dst, w): consecutive tourist cities of a subscriber that differ.

    A subscriber's rows are ordered by (day_id, d_city_id); the window holds one
    subscriber's tourist rows over the span, a few per day at most.
    """
    t = tourists.where(F.col("d_city_id").isNotNull()).select("mdn", "day_id", "d_city_id")
    w = Window.partitionBy("mdn").orderBy("day_id", "d_city_id")
    moves = t.withColumn("src", F.lag("d_city_id").over(w)).where(F.col("src").isNotNull() & (F.col("src") != F.col("d_city_id")))
    return moves.groupBy("src", F.col("d_city_id").alias("dst")).agg(F.count(F.lit(1)).cast("double").alias("w"))


def weighted_pagerank(edges: DataFrame, damping: float = DAMPING, tolerance: float = 1e-10,
                      steps_per_plan: int = 8) -> DataFrame:
    """PageRank over weighted edges (src, dst, w); dangling mass spreads uniformly. Ranks sum to 1.

    Spreading dangling mass only scales all ranks alike, so the steps pass scores along the
    edges that exist, ``x = (1-d)/N + d * P^T x``, and the result is scaled to sum to 1. A
    plan holds several steps; its result is checkpointed, and the work ends when the scores
    of two plans differ by less than ``tolerance`` in sum.
    """
    spark = edges.sparkSession
    nodes = edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()
    nodes = checkpointed(nodes)
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "node string, rank double")
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    links = checkpointed(edges.join(out_w, "src").select("src", "dst", (damping * F.col("w") / F.col("out_w")).alias("v")))
    base = nodes.select("node", F.lit((1.0 - damping) / n).alias("x"))
    scores, change = base, 1.0
    while change > tolerance:
        new = scores
        for _ in range(steps_per_plan):
            passed = links.join(new, links["src"] == new["node"]).select(F.col("dst").alias("node"), (F.col("v") * F.col("x")).alias("x"))
            new = base.unionByName(passed).groupBy("node").agg(F.sum("x").alias("x"))
        new = checkpointed(new)
        change = new.join(scores.withColumnRenamed("x", "_old"), "node").agg(F.sum(F.abs(F.col("x") - F.col("_old")))).first()[0]
        scores = new
    total = scores.agg(F.sum("x")).first()[0]
    return scores.select("node", (F.col("x") / F.lit(total)).alias("rank"))


def destination_rank(tourists: DataFrame, **kw) -> DataFrame:
    """Weighted PageRank of destination cities over tourists' city-to-city moves."""
    ranks = weighted_pagerank(city_moves(tourists), **kw)
    return ranks.select(F.col("node").alias("d_city_id"), "rank")
