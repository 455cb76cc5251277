"""Streams count every row exactly once across stops and restarts."""

import os
import tempfile

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from creditcast import jobs
from creditcast.operators.monthly import loan_sums
from creditcast.operators.events import parsed_loans
from creditcast.sources import commits
from creditcast.sources.tables import read_sources, read_table
from creditcast.streaming.jobs import CLICK_KEYS, CLICK_VALUES, LOAN_KEYS, LOAN_VALUES, click_counts_stream, loan_stats_stream, purchase_cleaning_stream
from creditcast.streaming.keyed_table import read_keyed
from creditcast.streaming.merge import merge_monthly_activity


def _split_into_files(df, folder, parts):
    """Write ``df`` as ``parts`` files, in row order, to a fresh folder."""
    rows = df.withColumn("_part", (F.monotonically_increasing_id() % parts).cast("int"))
    for p in range(parts):
        rows.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{folder}/part{p:03d}")


def _as_set(df, cols):
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.select(*cols).collect()), key=repr)


def test_loan_stream_survives_restarts(spark, odd_dir):
    work = tempfile.mkdtemp(prefix="stream-")
    loans = read_table(spark, odd_dir, "loans")
    staged = f"{work}/staged"
    _split_into_files(loans, staged, 6)
    source = f"{work}/incoming"
    os.makedirs(source)
    parts = sorted(os.listdir(staged))
    # The first half arrives, the job runs and stops; the rest arrives later.
    for name in parts[:3]:
        os.rename(f"{staged}/{name}", f"{source}/{name}")
    loan_stats_stream(spark, f"{source}/*", f"{work}/ck", f"{work}/table", files_per_batch=1)
    for name in parts[3:]:
        os.rename(f"{staged}/{name}", f"{source}/{name}")
    loan_stats_stream(spark, f"{source}/*", f"{work}/ck", f"{work}/table", files_per_batch=2)
    # A restart with nothing new changes nothing.
    loan_stats_stream(spark, f"{source}/*", f"{work}/ck", f"{work}/table")
    got = read_keyed(spark, f"{work}/table", LOAN_KEYS, LOAN_VALUES)
    expected = loan_sums(parsed_loans(loans))
    assert _as_set(got, LOAN_KEYS + LOAN_VALUES) == _as_set(expected, LOAN_KEYS + LOAN_VALUES)


def test_loan_job_resumes_after_a_stop_before_the_commit(spark, odd_dir, monkeypatch):
    work = tempfile.mkdtemp(prefix="stream-")

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(commits, "commit_part", stop)
        with pytest.raises(StreamingQueryException):
            jobs.stream_loan_stats_upsert(spark, odd_dir, work)
    assert commits.committed_parts(spark, f"{work}/table") == {}
    expected = _as_set(loan_sums(parsed_loans(read_table(spark, odd_dir, "loans"))), LOAN_KEYS + LOAN_VALUES)
    for _ in range(2):
        got = jobs.stream_loan_stats_upsert(spark, odd_dir, work)
        assert _as_set(got, LOAN_KEYS + LOAN_VALUES) == expected
    assert len(commits.committed_parts(spark, f"{work}/table")) == 1


def test_merge_job_keeps_months_of_earlier_runs(spark, odd_dir, sf0001):
    work = tempfile.mkdtemp(prefix="merge-")
    keys = lambda df: {tuple(r) for r in df.select("uid", "month").collect()}
    first = keys(jobs.monthly_activity_merge(spark, odd_dir, work))
    second = keys(jobs.monthly_activity_merge(spark, sf0001, work))
    assert second == first | keys(jobs.monthly_activity_merge(spark, sf0001))


def test_click_stream_keeps_null_page_group(spark, odd_dir):
    work = tempfile.mkdtemp(prefix="stream-")
    clicks = read_table(spark, odd_dir, "click_log")
    _split_into_files(clicks, f"{work}/in", 4)
    click_counts_stream(spark, f"{work}/in/*", f"{work}/ck", f"{work}/table", files_per_batch=1)
    got = read_keyed(spark, f"{work}/table", CLICK_KEYS, CLICK_VALUES)
    assert got.where(F.col("pid").isNull()).count() > 0
    from creditcast.operators.events import parsed_clicks

    expected = parsed_clicks(clicks).groupBy("uid", "month", "pid").agg(F.count(F.lit(1)).alias("click_count"))
    assert _as_set(got, CLICK_KEYS + CLICK_VALUES) == _as_set(expected, CLICK_KEYS + CLICK_VALUES)


def test_purchase_cleaning_partitions_every_row(spark, odd_dir):
    work = tempfile.mkdtemp(prefix="stream-")
    purchases = read_table(spark, odd_dir, "purchases")
    users = read_table(spark, odd_dir, "users")
    _split_into_files(purchases, f"{work}/in", 3)
    purchase_cleaning_stream(spark, f"{work}/in/*", users, f"{work}/ck", f"{work}/clean", f"{work}/bad", files_per_batch=1)
    purchase_cleaning_stream(spark, f"{work}/in/*", users, f"{work}/ck", f"{work}/clean", f"{work}/bad")
    from creditcast.sources.commits import read_parts

    clean = read_parts(spark, f"{work}/clean")
    bad = read_parts(spark, f"{work}/bad")
    assert clean.count() + bad.count() == purchases.count()
    assert set(r[0] for r in bad.select("reason").distinct().collect()) <= {"bad_time", "null_price", "null_qty", "unknown_uid"}


def test_monthly_merge_rerun_is_idempotent(spark, odd_dir):
    table = f"{tempfile.mkdtemp(prefix='merge-')}/table"
    src = read_sources(spark, odd_dir)
    first = _as_set(merge_monthly_activity(spark, src, table), ["uid", "month", "loan_count", "purchase_count", "click_count"])
    second = _as_set(merge_monthly_activity(spark, src, table), ["uid", "month", "loan_count", "purchase_count", "click_count"])
    assert first == second


def test_committed_part_is_written_once(spark):
    from creditcast.sources.commits import committed_parts, read_parts, write_part

    table = f"{tempfile.mkdtemp(prefix='parts-')}/t"
    df = spark.createDataFrame([(1, 2.0), (2, 3.0)], "k INT, v DOUBLE")
    first = write_part(df, table, "batch=1")
    again = write_part(df.union(df), table, "batch=1")
    write_part(df, table, "batch=2")
    assert first == again
    assert sorted(committed_parts(spark, table)) == ["batch=1", "batch=2"]
    assert read_parts(spark, table).count() == 4


def test_quarantine_holds_bad_time_or_unknown_user_rows(spark, odd_dir):
    from creditcast.operators.events import parsed_loans
    from creditcast.sources.quality import quality_report

    src = read_sources(spark, odd_dir)
    report, quarantine = quality_report(src)
    counts = {(r["source"], r["check"]): r["row_count"] for r in report.collect()}
    q = {(r["source"], r["reason"]): r["count"] for r in quarantine.groupBy("source", "reason").count().collect()}
    for source in ("loans", "purchases", "click_log"):
        assert q.get((source, "bad_time"), 0) == counts[(source, "bad_time")]
    parsed = parsed_loans(src.loans, window=False).where(F.col("loan_time").isNotNull())
    unknown = parsed.join(src.users.select("uid"), "uid", "left_anti").count()
    assert q.get(("loans", "unknown_uid"), 0) == unknown
    assert counts[("users", "rows")] == src.users.count()


def test_reported_totals_of_unknown_users_are_quarantined(spark, sf0001):
    from dataclasses import replace

    from creditcast.sources.quality import quality_report

    src = read_sources(spark, sf0001)
    # A reported total made up for the test; no user has this id.
    stray = spark.createDataFrame([(-5, "2016-11", 3.0)], src.loan_totals.schema)
    _, quarantine = quality_report(replace(src, loan_totals=src.loan_totals.unionByName(stray)))
    rows = quarantine.where("source = 'loan_totals' AND uid = -5").collect()
    assert [r["reason"] for r in rows] == ["unknown_uid"]
