"""Streaming jobs over the event tables.

Each job reads a source as a file stream with a declared schema, keeps its
progress and state in ``checkpoint`` and writes into ``table``. Run with
``available_now=True`` it processes everything present and stops; started
again with the same checkpoint it picks up only new files, so stopping and
restarting neither loses nor repeats rows. No watermark is set: rows that
arrive weeks late still update their month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from creditcast.config import CreditConfig, DEFAULT
from creditcast.functions import decode_amount
from creditcast.operators.events import parsed_clicks, parsed_loans
from creditcast.sources.tables import SCHEMAS
from creditcast.sources.commits import write_part
from creditcast.streaming.keyed_table import upsert_batch

LOAN_KEYS = ["uid", "month"]
LOAN_VALUES = ["loan_amount", "loan_count", "plannum"]
CLICK_KEYS = ["uid", "month", "pid"]
CLICK_VALUES = ["click_count"]

#: A backlog is worked off in micro-batches of this many files.
FILES_PER_BATCH = 256


def read_stream(spark: SparkSession, path: str, name: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """A file stream of source table ``name`` at ``path`` (a folder or a glob)."""
    return spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", files_per_batch).parquet(path)


def _run(query_writer, available_now: bool) -> StreamingQuery:
    if available_now:
        query = query_writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return query_writer.start()


def _with_batch(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn("batch", F.lit(batch_id).cast("bigint"))


def loan_stats_stream(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    table: str,
    cfg: CreditConfig = DEFAULT,
    available_now: bool = True,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Keep (uid, month) -> loan_amount, loan_count, plannum up to date."""
    loans = parsed_loans(read_stream(spark, source, "loans", files_per_batch), cfg)
    agg = loans.groupBy("uid", "month").agg(
        F.sum(F.coalesce("loan_amount", F.lit(0.0))).alias("loan_amount"),
        F.count(F.lit(1)).alias("loan_count"),
        F.coalesce(F.sum("plannum"), F.lit(0)).cast("bigint").alias("plannum"),
    )
    sink = upsert_batch(table)
    writer = (
        agg.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, i: sink(_with_batch(df, i), i))
    )
    return _run(writer, available_now)


def click_counts_stream(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    table: str,
    cfg: CreditConfig = DEFAULT,
    available_now: bool = True,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Keep (uid, month, pid) -> click_count up to date; NULL pid is its own group.

    The aggregation is partial within each micro-batch before the state
    shuffle, so a user holding a large share of the clicks adds a few rows,
    not all of theirs, to the shuffle.
    """
    clicks = parsed_clicks(read_stream(spark, source, "click_log", files_per_batch), cfg)
    agg = clicks.groupBy("uid", "month", "pid").agg(F.count(F.lit(1)).alias("click_count"))
    sink = upsert_batch(table)
    writer = (
        agg.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, i: sink(_with_batch(df, i), i))
    )
    return _run(writer, available_now)


CLEAN_COLUMNS = ["uid", "buy_time", "month", "price", "qty", "cate_id", "discount", "net"]


def purchase_cleaning_stream(
    spark: SparkSession,
    source: str,
    users: DataFrame,
    checkpoint: str,
    clean_table: str,
    quarantine_table: str,
    cfg: CreditConfig = DEFAULT,
    available_now: bool = True,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Split incoming purchases into clean rows and quarantined rows with a reason.

    A row is clean when its time parses, price and qty are present and its
    user is known; the first failing check is its reason. The stream itself
    only parses and decodes (narrow work). The lookup of known users happens
    inside ``foreachBatch``, where each micro-batch is an ordinary batch query:
    adaptive execution sizes the join and splits a user holding a large share
    of the batch, which a join inside the streaming plan would not do.
    """
    from creditcast.functions import event_month, parse_event_time

    raw = read_stream(spark, source, "purchases", files_per_batch)
    ts = parse_event_time("buy_time")
    price = decode_amount("price", cfg.amount_base, cfg.amount_offset)
    discount = F.coalesce(decode_amount("discount", cfg.amount_base, cfg.amount_offset), F.lit(0.0))
    rows = raw.select(
        "uid",
        F.col("buy_time").alias("raw_time"),
        ts.alias("buy_time"),
        event_month(ts).alias("month"),
        price.alias("price"),
        "qty",
        "cate_id",
        discount.alias("discount"),
        F.col("price").alias("raw_price"),
        F.col("discount").alias("raw_discount"),
    )
    known = users.select("uid").distinct().withColumn("known", F.lit(True))
    reason = (
        F.when(F.col("buy_time").isNull(), F.lit("bad_time"))
        .when(F.col("price").isNull(), F.lit("null_price"))
        .when(F.col("qty").isNull(), F.lit("null_qty"))
        .when(F.col("known").isNull(), F.lit("unknown_uid"))
    )

    def split(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.join(known, "uid", "left").withColumn("reason", reason).persist()
        clean = tagged.where(F.col("reason").isNull()).withColumn(
            "net", F.col("price") * F.col("qty") - F.col("discount")
        )
        write_part(clean.select(*CLEAN_COLUMNS), clean_table, f"batch={batch_id:020d}")
        bad = tagged.where(F.col("reason").isNotNull()).select(
            "uid",
            F.col("raw_time").alias("buy_time"),
            F.col("raw_price").alias("price"),
            "qty",
            "cate_id",
            F.col("raw_discount").alias("discount"),
            "reason",
        )
        write_part(bad, quarantine_table, f"batch={batch_id:020d}")
        tagged.unpersist()

    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(split)
    return _run(writer, available_now)
