"""Named jobs: each applies one operator to whole tables in a folder.

Every job is a function ``(spark, folder) -> DataFrame``; the folder holds one
Parquet table each for documents, pages, benchmark, labels and conversations.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from creditcast.llm import (
    decontamination,
    language_id,
    language_model,
    main_text,
    mixing,
    near_duplicates,
    phrases,
    quality,
    repeated_passages,
    secret_scan,
    warc,
)
from creditcast.sources.workspace import new_run_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix with source weights 1, 2, 3 takes."""
    return mixing.mix_sources(_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "first_slot"
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in 10-word windows of benchmark items."""
    hits = decontamination.find_benchmark_hits(
        _table(spark, folder, "documents"), _table(spark, folder, "benchmark")
    )
    return hits.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document, as counts, a digest and a list of spans."""
    found = secret_scan.find_secrets(_table(spark, folder, "documents").select("doc_id", "text"))
    base = F.filter("secrets", lambda s: s["order"] < len(secret_scan.BASE_RULES))

    def count(rule: secret_scan.SecretRule) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == rule.kind)).cast("long")

    return found.select(
        "doc_id",
        count(secret_scan.ASSIGNMENT).alias("n_assign"),
        count(secret_scan.ACCESS_KEY).alias("n_access"),
        count(secret_scan.HEX_STRING).alias("n_hex"),
        F.sha2(secret_scan.spans_text(base), 256).alias("base_sha256"),
        secret_scan.spans_text(F.col("secrets")).alias("spans"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of each document and whether learned quality rules keep it."""
    judged = quality.judge_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept",
    )


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Words left of each document after 20-word passages that occurred earlier are cut."""
    left = repeated_passages.remove_repeated_passages(_table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of each document and whether it stands for the group."""
    groups = near_duplicates.near_duplicate_groups(_table(spark, folder, "documents"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as web archives and list the records read back from them."""
    path = new_run_dir(spark, "archives")
    warc.write_archives(_table(spark, folder, "pages"), path)
    return warc.read_archives(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page and its length in characters."""
    texts = main_text.extract_main_text(_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of each document under a model of six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    documents = _table(spark, folder, "documents").select("doc_id", "text", (~held_out).alias("training"))
    scores = language_model.score_texts(documents)
    return scores.withColumn("held_out", ~F.col("training")).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def document_languages(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """The language of each document, learned from the labels of four fifths of them.

    ``vocabulary`` is a rank file of byte-level pieces, by default the one for
    many languages in the folder that ``TOKENIZER_DIR`` names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    documents = _table(spark, folder, "documents")
    model = language_id.learn_languages(documents.filter(~held_out), path)
    told = language_id.tell_languages(documents.select("doc_id", "text"), model)
    return told.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words occur together most beyond chance."""
    return phrases.collocations(_table(spark, folder, "documents"))
