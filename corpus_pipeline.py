"""Turn raw documents into a training mix, one stored stage after the other.

Each stage takes (spark, documents, folder), works on all that the stage before
kept, and returns a DataFrame; all but the last return the columns of the
documents table. ``folder`` holds the labels and benchmark tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from creditcast.llm.decontamination import drop_contaminated
from creditcast.llm.mixing import mixed_documents
from creditcast.llm.near_duplicates import keep_one_of_each_group
from creditcast.llm.quality import keep_good_documents
from creditcast.llm.secret_scan import find_secrets, mask_secrets
from creditcast.llm.storage import stored


def reject_poor_quality(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the learned quality rules reject."""
    return keep_good_documents(documents, spark.read.parquet(f"{folder}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near duplicates, also if it has no doc_id."""
    return keep_one_of_each_group(documents)


def drop_benchmark_passages(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold passages of benchmark items."""
    return drop_contaminated(documents, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mask_found_secrets(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Put a mask in place of each secret; every document stays."""
    found = find_secrets(documents.select("doc_id", "text", F.struct("*").alias("whole_row")))
    masked = mask_secrets(F.col("text"), F.col("secrets"))
    changed = F.col("whole_row").withField("text", masked)
    if "n_chars" in documents.columns:
        changed = changed.withField("n_chars", F.length(masked).cast(documents.schema["n_chars"].dataType))
    return found.select(F.when(F.size("secrets") > 0, changed).otherwise(F.col("whole_row")).alias("row")).select("row.*")


def mix_to_weights(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """The documents as often as the mix takes them, so that each source's words come to its target."""
    return mixed_documents(documents)


STAGES = [
    ("quality rules", reject_poor_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("secrets", mask_found_secrets),
    ("source mix", mix_to_weights),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table, each stored and read again."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        documents = stored(stage(spark, documents, folder), name.replace(" ", "_"))
    return documents
