"""Declared schemas and readers for the source tables.

Schemas are declared, never inferred: a reader binds columns by name and
casts them to the declared type, so a file with extra or reordered columns
still reads the same way. Event times stay raw text here; parsing is the job
of ``creditcast.operators.events``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TYPES = {
    "BIGINT": LongType(),
    "INT": IntegerType(),
    "DOUBLE": DoubleType(),
    "STRING": StringType(),
    "DATE": DateType(),
    "BOOLEAN": BooleanType(),
    "TIMESTAMP_NTZ": TimestampNTZType(),
}


def schema_of(ddl: str) -> StructType:
    """StructType from 'name TYPE, ...' with the simple types used here."""
    fields = []
    for part in ddl.split(","):
        name, typ = part.split()
        fields.append(StructField(name.strip("`"), _TYPES[typ.upper()], True))
    return StructType(fields)


SCHEMAS: dict[str, StructType] = {
    "users": schema_of(
        "uid BIGINT, age INT, sex INT, active_date DATE, `limit` DOUBLE"
    ),
    "loans": schema_of(
        "uid BIGINT, loan_time STRING, loan_amount DOUBLE, plannum INT"
    ),
    "loan_totals": schema_of("uid BIGINT, month STRING, loan_sum DOUBLE"),
    "purchases": schema_of(
        "uid BIGINT, buy_time STRING, price DOUBLE, qty INT, cate_id INT, discount DOUBLE"
    ),
    "click_log": schema_of(
        "uid BIGINT, click_time STRING, pid INT, param INT"
    ),
    "model_scores": schema_of(
        "model STRING, uid BIGINT, month DATE, fold INT, target DOUBLE"
    ),
    "repayments": schema_of("uid BIGINT, due_month STRING, amount DOUBLE, status STRING"),
}
SCHEMAS["later_loans"] = SCHEMAS["loans"]


def _table_path(root: str, name: str, fmt: str) -> str:
    suffix = {"parquet": ".parquet", "csv": ".csv"}.get(fmt, "")
    return f"{root.rstrip('/')}/{name}{suffix}"


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one source table under ``root`` with its declared schema.

    Parquet is read as stored and cast to the declared types by name; CSV is
    read with a header and the declared schema (no inference).
    """
    schema = SCHEMAS[name]
    path = _table_path(root, name, fmt)
    if fmt == "csv":
        df = spark.read.schema(schema).option("header", True).csv(path)
    else:
        df = spark.read.format(fmt).load(path)
    return df.select([F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])


@dataclass(frozen=True)
class Sources:
    users: DataFrame
    loans: DataFrame
    loan_totals: DataFrame
    purchases: DataFrame
    click_log: DataFrame

    @property
    def clicks(self) -> DataFrame:
        return self.click_log


def read_sources(spark: SparkSession, root: str, fmt: str = "parquet") -> Sources:
    """The five lender tables under ``root``."""
    return Sources(
        users=read_table(spark, root, "users", fmt),
        loans=read_table(spark, root, "loans", fmt),
        loan_totals=read_table(spark, root, "loan_totals", fmt),
        purchases=read_table(spark, root, "purchases", fmt),
        click_log=read_table(spark, root, "click_log", fmt),
    )


def read_all_deliveries(spark: SparkSession, root: str, fmt: str = "parquet") -> Sources:
    """The lender tables with the events of both deliveries: each table and its ``later_`` part.

    A late row may lie in either part, so months are complete only in both together.
    """

    def both(name: str, later: str) -> DataFrame:
        schema = SCHEMAS[name]
        more = spark.read.format(fmt).load(_table_path(root, later, fmt))
        return read_table(spark, root, name, fmt).unionByName(
            more.select([F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])
        )

    return Sources(
        users=read_table(spark, root, "users", fmt),
        loans=both("loans", "later_loans"),
        loan_totals=read_table(spark, root, "loan_totals", fmt),
        purchases=both("purchases", "later_purchases"),
        click_log=both("click_log", "later_clicks"),
    )


def read_predictions(
    spark: SparkSession, paths: dict[str, str], header: bool = True
) -> DataFrame:
    """Read one ``(uid, target)`` CSV folder per model into ``(model, uid, target)``.

    ``header`` must say whether the files start with a header line; it is
    never guessed.
    """
    schema = schema_of("uid BIGINT, target DOUBLE")
    frames = [
        spark.read.schema(schema).option("header", header).csv(path).select(
            F.lit(model).alias("model"), "uid", "target"
        )
        for model, path in sorted(paths.items())
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
