"""Counts that describe a text, computed in the JVM within each row.

Defined results: a missing or blank text has zero of everything.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from creditcast.llm.wording import whole, words

#: Window hashes are packed as 32 bits of hash and 32 bits of position.
HALF = 32


def _with_repeat_words(documents: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words inside 3-word windows found twice or more in ``tokens``.

    Packed (hash, position) numbers are sorted, so windows with equal hash halves
    become neighbours. Those few are compared on full hashes and the words that
    they cover are counted in text order. The steps are separate columns, as an
    expression inside a lambda would be evaluated anew for every element.
    """
    hashes = F.transform(
        F.sequence(F.lit(0), F.size("tokens") - 3),
        lambda i: F.xxhash64(F.get("tokens", i), F.get("tokens", i + 1), F.get("tokens", i + 2)),
    )
    no_longs, no_pairs = F.array().cast("array<bigint>"), F.array().cast("array<struct<hash:bigint,at:bigint>>")
    head = lambda x: F.shiftright(x, HALF)
    position = lambda x: x.bitwiseAND(F.lit((1 << HALF) - 1))

    def has_twin(items: str, key) -> Column:
        return F.filter(
            items,
            lambda x, i: (key(x) == key(F.get(items, i - 1))) | (key(x) == key(F.get(items, i + 1))),
        )

    def cover(so_far: Column, at: Column) -> Column:
        return F.struct(
            (at + 3).alias("end"), (so_far["n"] + at + 3 - F.greatest(at, so_far["end"])).alias("n")
        )

    zero = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n"))
    return (
        documents.withColumn("hashes", F.when(F.size("tokens") >= 3, hashes).otherwise(no_longs))
        .withColumn(
            "packed",
            F.sort_array(
                F.transform("hashes", lambda h, i: F.shiftleft(head(h), HALF).bitwiseOR(i.cast("long")))
            ),
        )
        .withColumn("close", has_twin("packed", head))
        .withColumn(
            "pairs",
            F.when(F.size("close") == 0, no_pairs).otherwise(
                F.array_sort(
                    F.transform(
                        "close",
                        lambda x: F.struct(
                            F.get("hashes", position(x).cast("int")).alias("hash"), position(x).alias("at")
                        ),
                    )
                )
            ),
        )
        .withColumn("twins", F.array_sort(F.transform(has_twin("pairs", lambda x: x["hash"]), lambda x: x["at"])))
        .withColumn("n_repeat_words", F.aggregate("twins", zero, cover, lambda done: done["n"]))
        .drop("hashes", "packed", "close", "pairs", "twins")
    )


def text_statistics(documents: DataFrame, *carried: str) -> DataFrame:
    """Counts for each row of ``documents`` (doc_id, text), beside the columns ``carried``.

    Returns doc_id, n_words, word_chars (characters in words), n_symbols (of
    ``#*$%&|<>``), n_marks (ASCII punctuation), n_capitals (``A-Z``), n_lines
    (lines with a word), n_dup_lines (those equal to an earlier one) and
    n_repeat_words.
    """
    text = F.col("text")
    count = lambda pattern: F.regexp_count(text, F.lit(pattern)).cast("long")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = (
        documents.select("doc_id", *carried, whole(text).alias("text"))
        .withColumn("lines", lines)
        .select(
            "doc_id",
            *carried,
            words(text).alias("tokens"),
            (F.length(text) - count(r"[\x20\x09-\x0D]")).alias("word_chars"),
            count(r"[#*$%&|<>]").alias("n_symbols"),
            count(r"[!-/:-@\[-`{-~]").alias("n_marks"),
            count(r"[A-Z]").alias("n_capitals"),
            F.size("lines").cast("long").alias("n_lines"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        )
        .withColumn("n_words", F.size("tokens").cast("long"))
    )
    return _with_repeat_words(counted).drop("tokens")
