"""Rows without an id or with a shared one, and columns named like helpers."""

from pyspark.sql import functions as F

import corpus_pipeline
from creditcast.llm import decontamination, mixing, repeated_passages, secret_scan
from creditcast.llm.wording import first_words

# Texts made up for the test; the credential is invented.
SECRET = "the password = hunter2hunter2 is here"
ITEM = "one two three four five six seven eight nine ten eleven"
SCHEMA = "doc_id long, text string, n_chars long, secrets string, kinds int, row int, hits int, words string"


def rows(*documents):
    return [(i, text, len(text or ""), "mine", 1, 2, 3, "w") for i, text in documents]


def test_secrets_are_masked_in_every_row_and_columns_stay(spark):
    documents = spark.createDataFrame(rows((None, SECRET), (1, SECRET), (1, "clean"), (2, None)), SCHEMA)
    masked = corpus_pipeline.mask_found_secrets(spark, documents, "")
    assert masked.columns == documents.columns
    got = sorted((r["doc_id"] or 0, r["text"] or "", r["secrets"]) for r in masked.collect())
    assert got == [(0, "the [secret] is here", "mine"), (1, "clean", "mine"), (1, "the [secret] is here", "mine"), (2, "", "mine")]
    assert secret_scan.find_secrets(documents).filter("size(secrets) > 0").count() == 2


def test_each_row_is_judged_by_its_own_benchmark_passages(spark):
    benchmark = spark.createDataFrame([(1, ITEM)], "item_id long, text string")
    documents = spark.createDataFrame(rows((None, ITEM), (None, "clean"), (1, ITEM), (1, "clean too"), (2, None)), SCHEMA)
    kept = decontamination.drop_contaminated(documents, benchmark)
    assert kept.columns == documents.columns
    assert sorted(r["text"] or "" for r in kept.collect()) == ["", "clean", "clean too"]


def test_repeated_passages_with_shared_and_missing_ids(spark):
    passage = " ".join(f"w{i}" for i in range(30))
    documents = spark.createDataFrame(
        rows((1, passage), (5, f"a b c {passage}"), (5, "short"), (None, f"x {passage}"), (None, "y")), SCHEMA
    )
    left = repeated_passages.remove_repeated_passages(documents).collect()
    got = sorted((r["doc_id"] or 0, r["n_words"], r["n_removed"]) for r in left)
    assert got == [(0, 1, 0), (0, 31, 30), (1, 30, 0), (5, 1, 0), (5, 33, 30)]


def test_quality_is_judged_by_each_row_s_own_text(spark, tmp_path):
    good = " ".join(f"word{i}" for i in range(60))
    labels = spark.createDataFrame([(1, 1, 0), (1, 1, 0), (7, None, 0)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    documents = spark.createDataFrame(rows((None, good), (None, "short"), (1, good), (1, "same " * 99), (2, None)), SCHEMA)
    kept = corpus_pipeline.reject_poor_quality(spark, documents, str(tmp_path))
    assert kept.columns == documents.columns
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept.collect()) == [(0, good), (1, good)]
    assert corpus_pipeline.reject_poor_quality(spark, documents.limit(0), str(tmp_path)).count() == 0


def test_mixed_texts_hold_the_words_of_the_plan(spark):
    # Invented texts with uneven blanks; names of columns clash with those of the plan.
    text = lambda i: "".join(f"{i}w{k}" + " \n\t"[k % 3] * (1 + k % 2) for k in range(10 + 7 * i))
    made_up = [(i, text(i), "ab"[i % 5 == 0], i, 5, 6, 7, "x") for i in range(40)] + [(None, None, None, 0, 5, 6, 7, "x")]
    schema = "doc_id long, text string, source string, n_chars int, size int, taken int, row_no int, mix string"
    documents = spark.createDataFrame(made_up, schema)
    mixed = mixing.mixed_documents(documents, block_tokens=64).collect()
    words, targets, cut = {}, {}, {}
    for r in mixed:
        n = len(r["text"].split())
        assert r["mix"]["words"] == n and text(r["doc_id"]).startswith(r["text"]) and (r["size"], r["taken"], r["row_no"]) == (5, 6, 7)
        words[r["source"]] = words.get(r["source"], 0) + n
        targets[r["source"]] = r["mix"]["target"]
        if n < r["mix"]["size"]:
            cut[r["source"]] = cut.get(r["source"], 0) + 1
            assert r["n_chars"] == len(r["text"])
    assert set(words) == {"a", "b"} and all(abs(words[s] - targets[s]) <= 1 for s in words)
    assert all(n == 1 for n in cut.values()) and max(r["mix"]["copy"] for r in mixed) > 1
    assert mixing.mixed_documents(documents.limit(0)).count() == 0


def test_a_very_long_text_is_cut_after_a_word(spark):
    text = "word " * 400_000
    (row,) = spark.createDataFrame([(text, 300_000)], "text string, n long").select(first_words(F.col("text"), F.col("n"))).collect()
    assert row[0] == text[: 5 * 300_000 - 1]
