"""Validation of the raw sources: counts of rows failing each check, and a
quarantine table of rows that cannot be used (unparsable time, unknown user).

The checks of a source are conditional counts of a single aggregate; repeated
rows take a second scan, the quarantine a third. The unknown-user test is a left join with the user ids, which
AQE broadcasts when the id list is small and shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditcast.config import CreditConfig, DEFAULT
from creditcast.functions import parse_event_time
from creditcast.sources.tables import Sources

TIME_COLUMNS = {"loans": "loan_time", "purchases": "buy_time", "click_log": "click_time"}
NULL_CHECKS = {
    "users": ["age", "sex", "active_date", "limit"],
    "loans": ["loan_amount", "plannum"],
    "loan_totals": ["loan_sum"],
    "purchases": ["price", "qty", "cate_id", "discount"],
    "click_log": ["pid", "param"],
}


def _flags(df: DataFrame, name: str, known: DataFrame | None, cfg: CreditConfig) -> DataFrame:
    cols = {}
    cols["null_value"] = F.greatest(*[F.col(f"`{c}`").isNull() for c in NULL_CHECKS[name]]) if len(
        NULL_CHECKS[name]
    ) > 1 else F.col(f"`{NULL_CHECKS[name][0]}`").isNull()
    if name in TIME_COLUMNS:
        ts = parse_event_time(TIME_COLUMNS[name])
        cols["bad_time"] = ts.isNull()
        cols["out_of_window"] = ts.isNotNull() & (
            (ts < F.lit(cfg.first_month).cast("timestamp_ntz")) | (ts >= F.lit(cfg.window_end).cast("timestamp_ntz"))
        )
    out = df.withColumns(cols)
    if known is not None:
        out = out.join(known, "uid", "left").withColumn("unknown_uid", F.col("_known").isNull()).drop("_known")
    return out


def quality_report(src: Sources, cfg: CreditConfig = DEFAULT) -> tuple[DataFrame, DataFrame]:
    """(report of (source, check, row_count), quarantined rows with a reason)."""
    spark = src.users.sparkSession
    known = src.users.select("uid").distinct().withColumn("_known", F.lit(True))
    frames = {
        "users": src.users,
        "loans": src.loans,
        "loan_totals": src.loan_totals,
        "purchases": src.purchases,
        "click_log": src.click_log,
    }
    reports, quarantined = [], []
    for name, df in frames.items():
        checks = ["null_value"] + (["bad_time", "out_of_window"] if name in TIME_COLUMNS else [])
        if name != "users":
            checks.append("unknown_uid")
        flagged = _flags(df, name, known if name != "users" else None, cfg)
        row = flagged.agg(
            F.count(F.lit(1)).alias("rows"), *[F.count_if(F.col(c)).alias(c) for c in checks]
        ).first()
        distinct_rows = df.distinct().count()
        counts = {"rows": row["rows"], "repeated": row["rows"] - distinct_rows}
        counts.update({c: row[c] for c in checks})
        reports += [(name, check, int(n)) for check, n in counts.items()]
        if name != "users":
            bad_time = F.col("bad_time") if name in TIME_COLUMNS else F.lit(False)
            reason = F.when(bad_time, F.lit("bad_time")).when(F.col("unknown_uid"), F.lit("unknown_uid"))
            bad = flagged.withColumn("reason", reason).where(F.col("reason").isNotNull())
            quarantined.append(
                bad.select(
                    F.lit(name).alias("source"),
                    "uid",
                    F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns])).alias("row"),
                    "reason",
                )
            )
    report = spark.createDataFrame(reports, "source STRING, check STRING, row_count BIGINT")
    quarantine = quarantined[0]
    for q in quarantined[1:]:
        quarantine = quarantine.unionByName(q)
    return report, quarantine
