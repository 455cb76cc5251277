"""Remove passages that occurred earlier in the collection.

Every window of ``window_words`` words of one document has a Rabin-Karp hash.
Windows whose hash occurs more than once are found by counting in Spark; all
but the first occurrence (by document id, then position) are repeats, and
neighbouring repeats merge into maximal removal intervals.

Most windows occur once, and moving all of them between machines would cost
several times the input. So short word sequences that represent every window,
its anchors, are counted first: the anchor of a window is the sequence of
``ANCHOR_WORDS`` words with the lowest hash inside it. Equal windows have equal
anchors, so a window whose anchor occurs once in the collection cannot repeat.
Only the other windows are sent on.

Defined results: a missing text has no words; a text shorter than a window is
kept whole; rows with the same doc_id count as one document, and so do rows
without one: a place that repeats in one of them is cut from all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from creditcast.llm.word_arrays import WordStretch, sliding, word_stretches

ANCHOR_WORDS = 6
#: Stands for a missing doc_id while texts are compared, after all others.
NO_ID = (1 << 63) - 1
#: Windows that a task compares among themselves before it sends them on.
LOCAL_WINDOWS = 1 << 20


def window_anchors(words: WordStretch, window_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Window starts, the anchor hash of each, and the words at which anchors begin."""
    starts = words.window_starts(window_words)
    if not len(starts):
        return starts, np.empty(0, np.uint64), starts
    n = len(words.hashes) - ANCHOR_WORDS + 1
    begins = np.arange(n)
    short = words.sequence_hashes(begins, begins + ANCHOR_WORDS)
    width = window_words - ANCHOR_WORDS + 1
    lowest = sliding(short, width, np.minimum)
    # A sequence is an anchor if it is the lowest of some window around it.
    around = np.zeros(len(lowest) + 2 * (width - 1), np.uint64)
    around[starts + width - 1] = lowest[starts]
    return starts, lowest[starts], np.flatnonzero(sliding(around, width, np.maximum) == short)


def _anchors(window_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for words in word_stretches(batch.column(1)):
                _, _, at = window_anchors(words, window_words)
                hashes = words.sequence_hashes(at, at + ANCHOR_WORDS)
                docs = ids[words.rows][words.row_of_word[at]]
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(docs)], ["anchor", "doc_id"])

    return run


def _first_here(hashes: np.ndarray, docs: np.ndarray, at: np.ndarray) -> pa.RecordBatch:
    """Windows that are new to this task with length 0, known repeats as runs with their length."""
    order = np.lexsort((at, docs, hashes))
    h, d, a = hashes[order], docs[order], at[order]
    group = np.maximum.accumulate(np.where(np.r_[True, h[1:] != h[:-1]], np.arange(len(h)), 0))
    again = np.empty(len(h), bool)
    again[order] = (d != d[group]) | (a != a[group])
    new, old = np.flatnonzero(~again), np.flatnonzero(again)
    follows = np.zeros(len(old), bool)
    follows[1:] = (np.diff(old) == 1) & (docs[old[1:]] == docs[old[:-1]]) & (at[old[1:]] == at[old[:-1]] + 1)
    heads = np.flatnonzero(~follows)
    lengths = np.diff(np.r_[heads, len(old)])
    rows = np.r_[new, old[heads]]
    return pa.RecordBatch.from_arrays(
        [
            pa.array(hashes[rows].view(np.int64)),
            pa.array(docs[rows]),
            pa.array(at[rows].astype(np.int32)),
            pa.array(np.r_[np.zeros(len(new), np.int32), lengths.astype(np.int32)]),
        ],
        ["window", "doc_id", "start", "length"],
    )


def _candidate_windows(window_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            marks = batch.column(2)
            for words in word_stretches(batch.column(1)):
                part = marks[words.rows.start : words.rows.stop]
                if part.null_count == len(part):
                    continue
                starts, lowest, _ = window_anchors(words, window_words)
                repeated = np.unique(part.flatten().to_numpy(zero_copy_only=False)).view(np.uint64)
                repeated.sort()
                near = np.minimum(np.searchsorted(repeated, lowest), len(repeated) - 1)
                starts = starts[repeated[near] == lowest]
                rows = words.row_of_word[starts]
                held.append(
                    (words.sequence_hashes(starts, starts + window_words), ids[words.rows][rows], starts - words.first[rows])
                )
                if sum(len(h[0]) for h in held) >= LOCAL_WINDOWS:
                    yield _first_here(*map(np.concatenate, zip(*held, strict=True)))
                    held = []
        if held:
            yield _first_here(*map(np.concatenate, zip(*held, strict=True)))

    return run


def _without_repeats(window_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, n_words, n_removed = [], [], []
            for text, runs in zip(batch.column(1), batch.column(2), strict=True):
                words = (text.as_buffer().to_pybytes() if text.is_valid else b"").split()
                n_words.append(len(words))
                if runs.is_valid:
                    spans = runs.values
                    start = np.minimum(spans.field(0).to_numpy(), len(words))
                    end = np.minimum(start + spans.field(1).to_numpy() + window_words - 1, len(words))
                    depth = np.zeros(len(words) + 1, np.int64)
                    np.add.at(depth, start, 1)
                    np.add.at(depth, end, -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(depth)[:-1] == 0)]
                n_removed.append(n_words[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())],
                ["doc_id", "n_words", "n_removed", "kept_text"],
            )

    return run


def remove_repeated_passages(documents: DataFrame, window_words: int = 20) -> DataFrame:
    """Cut repeats out of ``documents`` (doc_id, text).

    Returns doc_id, n_words, n_removed and kept_text, the words left, joined by
    one space.
    """
    texts = documents.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), "text")
    anchors = texts.mapInArrow(_anchors(window_words), "anchor long, doc_id long")
    repeated = anchors.groupBy("anchor").agg(F.count("*").alias("n")).filter("n > 1").select("anchor")
    marks = anchors.join(repeated, "anchor").groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors"))
    windows = texts.join(marks, "doc_id", "left").mapInArrow(
        _candidate_windows(window_words), "window long, doc_id long, start int, length int"
    )
    # Tasks send each window once, so a group holds at most one row for each task's share.
    first = F.min(F.struct("doc_id", "start")).over(Window.partitionBy("window"))
    repeats = (
        windows.withColumn("first", first)
        .filter((F.col("length") > 0) | (F.struct("doc_id", "start") != F.col("first")))
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", F.greatest("length", F.lit(1)).alias("length"))).alias("runs"))
    )
    # The same join as above, so Spark reuses the exchange of the texts.
    return texts.join(repeats, "doc_id", "left").mapInArrow(
        _without_repeats(window_words), "doc_id long, n_words long, n_removed long, kept_text string"
    ).withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))
