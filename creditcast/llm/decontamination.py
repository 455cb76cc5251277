"""Find and remove benchmark passages in training documents.

Every run of ``window_words`` consecutive benchmark words becomes a hash; the
documents' own windows are looked up in that hash set and every hit is then
verified on its words. An item with fewer words is one window of its own.

Defined results: a missing or wordless text has no windows and is never
contaminated; repeated items and items that share a window all count; an empty
benchmark leaves every document clean.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from creditcast.llm.wording import alphanumeric_words

#: Most benchmark windows whose hash table is sent to every executor
#: (about 100 bytes each). A larger benchmark is joined by shuffling.
BROADCAST_WINDOWS = 1_000_000


def window_at(words: Column, position: Column, length: Column) -> Column:
    return F.array_join(F.slice(words, position, length), " ")


def window_hashes(words: Column, length: int) -> Column:
    """Hashes of all windows of ``length`` words, in order of their start."""
    starts = F.sequence(F.lit(1), F.size(words) - (length - 1))
    hashed = F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, length)))
    return F.when(F.size(words) >= length, hashed).otherwise(F.array().cast("array<long>"))


def benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Distinct windows of the items: key, length, window and the items that hold it."""
    items = benchmark.select("item_id", alphanumeric_words(F.col("text")).alias("words"))
    length = F.least(F.size("words"), F.lit(window_words))
    return (
        items.filter(F.size("words") > 0)
        .withColumn("length", length)
        .withColumn("at", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("length") + 1)))
        .select("item_id", "length", F.slice("words", F.col("at"), F.col("length")).alias("part"))
        .groupBy(F.xxhash64("part").alias("key"), "length", F.array_join("part", " ").alias("window"))
        .agg(F.collect_set(F.col("item_id").cast("string")).alias("items"))
    )


def _rows_with_hits(documents: DataFrame, benchmark: DataFrame, window_words: int) -> DataFrame:
    """Each of ``documents`` whole, as ``row``, with n_words, hit_words and items.

    Rows that share a doc_id, or lack one, get each other's hits, but only those
    remain that a row's own words confirm.
    """
    windows = benchmark_windows(benchmark, window_words).persist()
    lengths = {r["length"]: r["n"] for r in windows.groupBy("length").agg(F.count("*").alias("n")).collect()}
    small = sum(lengths.values()) <= BROADCAST_WINDOWS

    scanned = documents.select("doc_id", alphanumeric_words(F.col("text")).alias("words"))
    found = None
    for length in sorted(lengths):
        wanted = windows.filter(F.col("length") == length)
        hits = (
            scanned.select("doc_id", window_hashes(F.col("words"), length).alias("keys"))
            # The outer form, as the inner one would add a filter that hashes anew.
            .select("doc_id", F.posexplode_outer("keys").alias("at", "key"))
            .join(F.broadcast(wanted) if small else wanted, "key")
            .select("doc_id", F.struct((F.col("at") + 1).alias("at"), "length", "window", "items").alias("hit"))
        )
        found = hits if found is None else found.unionByName(hits)
    rows = documents.select(F.struct("*").alias("row"))
    if found is None:
        none = "array<struct<at:int,length:int,window:string,items:array<string>>>"
        matched = rows.withColumn("hits", F.lit(None).cast(none))
    else:
        per_document = found.groupBy("doc_id").agg(F.collect_list("hit").alias("hits"))
        matched = rows.join(per_document, F.col("row.doc_id").eqNullSafe(F.col("doc_id")), "left")

    verified = F.filter(
        F.coalesce("hits", F.array()),
        lambda h: window_at(F.col("words"), h["at"], h["length"]) == h["window"],
    )
    covered = F.transform("hits", lambda h: F.sequence(h["at"], h["at"] + h["length"] - 1))
    return (
        matched.withColumn("words", alphanumeric_words(F.col("row.text")))
        .withColumn("hits", verified)
        .select(
            "row",
            F.size("words").cast("long").alias("n_words"),
            F.array_sort(F.array_distinct(F.flatten(covered))).alias("hit_words"),
            F.array_sort(F.array_distinct(F.flatten(F.transform("hits", lambda h: h["items"])))).alias("items"),
        )
    )


def find_benchmark_hits(documents: DataFrame, benchmark: DataFrame, window_words: int = 10) -> DataFrame:
    """Benchmark windows in ``documents`` (doc_id, text), verified word by word.

    Returns a row per document: doc_id, n_words, hit_words (sorted 1-based
    positions of covered words) and items (sorted ids, as text, of the items
    with windows in the document).
    """
    found = _rows_with_hits(documents.select("doc_id", "text"), benchmark, window_words)
    return found.select("row.doc_id", "n_words", "hit_words", "items")


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, window_words: int = 10) -> DataFrame:
    """The documents without any benchmark window, with all their columns; each row is judged by its own text."""
    return _rows_with_hits(documents, benchmark, window_words).filter(F.size("hit_words") == 0).select("row.*")
