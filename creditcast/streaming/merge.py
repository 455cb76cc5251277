"""Monthly activity counts merged into a stored table that re-runs safely.

The table is a series of committed snapshot versions. A run counts every
(uid, month) of the sources and merges them into the latest version: keys
present in the new counts take the new values, other keys keep theirs. The
result is written as a new version and committed only once complete, so a
re-run yields the same table, and a run stopped part-way leaves an
uncommitted folder that readers ignore; nothing is overwritten or deleted.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditcast.config import CreditConfig, DEFAULT
from creditcast.operators.events import parsed_clicks, parsed_loans, parsed_purchases
from creditcast.sources.commits import latest_part, write_part
from creditcast.sources.tables import Sources

COUNT_COLUMNS = ["loan_count", "purchase_count", "click_count"]


def monthly_activity_counts(src: Sources, cfg: CreditConfig = DEFAULT) -> DataFrame:
    """(uid, month) with at least one event -> loan, purchase and click counts.

    The three sources are counted map-side, stacked, and summed by one
    aggregate: one shuffle instead of two outer joins.
    """

    def counts(df: DataFrame, name: str) -> DataFrame:
        agg = df.groupBy("uid", "month").agg(F.count(F.lit(1)).alias(name))
        return agg.select("uid", "month", *[F.col(c) if c == name else F.lit(0).cast("bigint").alias(c) for c in COUNT_COLUMNS])

    stacked = (
        counts(parsed_loans(src.loans, cfg), "loan_count")
        .unionByName(counts(parsed_purchases(src.purchases, cfg), "purchase_count"))
        .unionByName(counts(parsed_clicks(src.click_log, cfg), "click_count"))
    )
    return stacked.groupBy("uid", "month").agg(*[F.sum(c).cast("bigint").alias(c) for c in COUNT_COLUMNS])


KEYS = ["uid", "month"]


def read_monthly_activity(spark: SparkSession, table: str) -> DataFrame:
    """The latest committed version of the merged table."""
    path = latest_part(spark, table)
    if path is None:
        return spark.createDataFrame([], "uid BIGINT, month DATE, loan_count BIGINT, purchase_count BIGINT, click_count BIGINT")
    return spark.read.parquet(path).select(*KEYS, *COUNT_COLUMNS)


def merge_monthly_activity(spark: SparkSession, src: Sources, table: str, cfg: CreditConfig = DEFAULT) -> DataFrame:
    """Merge the sources' monthly counts into ``table`` as a new version; return it."""
    counts = monthly_activity_counts(src, cfg)
    previous = read_monthly_activity(spark, table)
    merged = previous.join(counts.select(*KEYS), KEYS, "left_anti").unionByName(counts)
    version = f"version={time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"
    path = write_part(merged, table, version, ["month"])
    return spark.read.parquet(path).select(*KEYS, *COUNT_COLUMNS)
