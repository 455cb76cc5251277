"""Connected components of a graph that never leaves Spark.

Alternating large-star and small-star steps shrink every component to a star
around its smallest node. Each step's links are stored, so a lost executor
repeats one step only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from creditcast.llm.storage import stored


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours of each node to the smallest node around it."""
    back = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
    near = links.unionByName(back) if larger else back
    low = near.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("low", "a"))
    joined = near.join(low, "a")
    moved = joined.filter("b > a") if larger else joined
    rows = moved.select(F.col("low").alias("a"), "b")
    if not larger:
        rows = rows.unionByName(low.select(F.col("low").alias("a"), F.col("a").alias("b")))
    return rows.filter("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For ``links`` (a, b), each linked node and the smallest node of its component: node, root."""
    links = stored(
        links.filter("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(),
        "links",
    )
    digest = F.struct(F.count("*"), F.bit_xor(F.xxhash64("a", "b")))
    before = links.agg(digest).first()[0]
    while True:
        links = stored(_star(_star(links, True), False), "links")
        now = links.agg(digest).first()[0]
        if now == before:
            break
        before = now
    roots = links.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct()
    return links.select(F.col("b").alias("node"), F.col("a").alias("root")).unionByName(roots)
