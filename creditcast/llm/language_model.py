"""Score texts with a word-pair language model learned from the collection.

All words and all pairs of neighbours in the training documents count, however
rare. No task holds the whole model. Texts are read in chunks, and a chunk
sends each of its distinct pairs to the range that the pair's context belongs
to. A range adds up what all chunks sent, builds a trie of its pairs and
answers every chunk from it. The chunk then sums up its texts. A frequent
context's successors are spread over several ranges, so ranges stay about
equally large; their number grows with the collection.

A pair's probability interpolates its discounted count with the probability of
the word alone, (count + 1) / (tokens + words + 1). Texts are read with ``A-Z``
in lower case; each ends with an end token, which is also the first word's
context. So every token is a context once, and counts of contexts are counts
of words.

Defined results: a missing or empty text is the end token alone; without
training documents every probability is 1; rows with one doc_id are scored
each by itself.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from creditcast.llm.ngram_trie import NgramTrie, pack_arrays, unpack_arrays
from creditcast.llm.storage import stored
from creditcast.llm.word_arrays import mixed, word_stretches

DISCOUNT = 0.75
#: The end token's number among word hashes.
END = np.uint64(0x656E64)
#: The other 48 bits of a word's hash tell the successors of one context apart.
SPARE_BITS = np.uint64(16)
#: Tokens of a chunk, about; one text is never cut.
CHUNK_TOKENS = 3 << 19
#: Tokens whose pairs one range answers, about.
RANGE_TOKENS = 1 << 21
ROW = "struct<doc_id:long,training:boolean>"


@dataclass
class Chunk:
    """Texts read together; ``first`` has each row's first token, and the end."""

    number: int
    rows: pa.Array
    tokens: np.ndarray
    first: np.ndarray

    @property
    def row_of_token(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.rows), dtype=np.uint32), np.diff(self.first))

    @property
    def trained(self) -> np.ndarray:
        """Whether each row is a training document."""
        return self.rows.field("training").fill_null(False).to_numpy(zero_copy_only=False)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Chunk]:
    """Chunks of (row_no, row, text), each numbered by its first row."""
    numbers, rows, tokens, lengths = [], [], [], []

    def flush() -> Chunk:
        first = np.concatenate([[0], np.cumsum(np.concatenate(lengths))])
        chunk = Chunk(numbers[0], pa.concat_arrays(rows), np.concatenate(tokens), first)
        for held in (numbers, rows, tokens, lengths):
            held.clear()
        return chunk

    for batch in batches:
        for words in word_stretches(batch.column(2), lower=True):
            numbers.append(batch.column(0)[words.rows.start].as_py())
            rows.append(batch.column(1)[words.rows.start : words.rows.stop])
            tokens.append(np.insert(words.hashes, words.first[1:], END))
            lengths.append(np.diff(words.first) + 1)
            if sum(map(len, tokens)) >= CHUNK_TOKENS:
                yield flush()
    if tokens:
        yield flush()


def _packed(**arrays: np.ndarray) -> bytes:
    """Compressed arrays; the numbers' first bytes lie together, then their second ones, and so on."""
    planes = {f"{k} {a.dtype.str}": a.view(np.uint8).reshape(-1, a.itemsize).T.ravel() for k, a in arrays.items()}
    plain = pack_arrays(planes)
    return len(plain).to_bytes(8, "little") + pa.compress(plain, "zstd", asbytes=True)


def _unpacked(column: pa.ChunkedArray) -> dict[str, np.ndarray]:
    """The arrays of all rows, each joined end to end."""
    parts: dict[str, list[np.ndarray]] = {}
    for value in column:
        data = value.as_py()
        plain = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)
        for label, planes in unpack_arrays(plain).items():
            name, kind = label.split()
            size = np.dtype(kind).itemsize
            parts.setdefault(name, []).append(np.ascontiguousarray(planes.reshape(size, -1).T).ravel().view(kind))
    return {name: np.concatenate(held) for name, held in parts.items()}


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in _chunks(batches):
        words, place = np.unique(chunk.tokens, return_inverse=True)
        n, trained = np.bincount(place), np.bincount(place, chunk.trained[chunk.row_of_token]).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n), pa.array(trained)], ["word", "n", "trained"])


def _distinct_pairs(chunk: Chunk) -> tuple[np.ndarray, ...]:
    """A chunk's words, its distinct pairs in order, each with its count and training count, and the rows that have them."""
    words, ids = np.unique(chunk.tokens, return_inverse=True)
    pairs = np.empty_like(ids)
    pairs[1:] = ids[:-1]
    pairs[chunk.first[:-1]] = np.searchsorted(words, END)
    pairs <<= 32
    pairs |= ids
    del ids
    order = np.argsort(pairs, kind="stable")
    pairs, rows = pairs[order], chunk.row_of_token[order]
    del order
    heads = np.flatnonzero(np.r_[True, pairs[1:] != pairs[:-1]])
    times = np.diff(np.r_[heads, len(pairs)])
    return words, pairs[heads], times, np.add.reduceat(chunk.trained[rows], heads, dtype=np.int64), rows


def _ask(spread: dict[int, int], n_ranges: int):
    """Each chunk's distinct pairs by range, and which of its rows have them."""
    often = np.array(sorted(spread), np.uint64)
    often_parts = np.array([spread[w] for w in sorted(spread)], np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches):
            words, pairs, times, trained, rows = _distinct_pairs(chunk)
            contexts, successors = pairs >> 32, pairs & 0xFFFFFFFF
            parts = np.ones(len(words), np.int64)
            _, here, there = np.intersect1d(words, often, assume_unique=True, return_indices=True)
            parts[here] = often_parts[there]
            home = (mixed(words) % np.uint64(n_ranges)).astype(np.int64)
            part = (words[successors] % parts[contexts].astype(np.uint64)).astype(np.int64)
            ranges = (home[contexts] + part) % n_ranges
            # A context goes to all its ranges, as each knows only some of its successors.
            listed = np.repeat(np.arange(len(words)), parts)
            nth = np.arange(len(listed)) - np.repeat(np.cumsum(parts) - parts, parts)
            entries = np.sort((home[listed] + nth) % n_ranges << 32 | listed)

            order = np.argsort(ranges, kind="stable")
            ends = np.cumsum(times[order])
            rows = rows[np.repeat((np.cumsum(times) - times)[order] - ends + times[order], times[order]) + np.arange(len(rows))]
            keys = (ranges << 32 | contexts)[order]
            sizes = np.searchsorted(keys, entries, "right") - np.searchsorted(keys, entries)
            successors, times, trained = successors[order], times[order], trained[order]

            found = np.unique(entries >> 32)
            edges = np.r_[found, n_ranges] << 32
            entry_at, pair_at = np.searchsorted(entries, edges), np.searchsorted(keys, edges)
            row_at = np.r_[0, ends][pair_at]
            asked, kept = [], []
            for k in range(len(found)):
                e, p = slice(*entry_at[k : k + 2]), slice(*pair_at[k : k + 2])
                own = entries[e] & 0xFFFFFFFF
                asked.append(
                    _packed(contexts=words[own], sizes=sizes[e], successors=words[successors[p]] >> SPARE_BITS, n=trained[p])
                )
                kept.append(
                    _packed(
                        contexts=own.astype(np.uint32), sizes=sizes[e], successors=successors[p].astype(np.uint32),
                        times=times[p], rows=rows[slice(*row_at[k : k + 2])],
                    )
                )
            # The rows themselves go with the first range.
            offsets = pa.array(np.r_[0, np.full(len(found), len(chunk.rows))].astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(found), pa.array(np.full(len(found), chunk.number)),
                    pa.ListArray.from_arrays(offsets, chunk.rows), pa.array(asked, pa.binary()), pa.array(kept, pa.binary()),
                ],
                ["range", "chunk", "rows", "asked", "kept"],
            )

    return run


def _answer(asked: pa.Table) -> pa.Table:
    """Look all pairs sent to one range up in the trie of those that training has."""
    got = _unpacked(asked["asked"])
    known, contexts = np.unique(got["contexts"], return_inverse=True)
    _, successors = np.unique(got["successors"], return_inverse=True)
    pairs, back = np.unique(np.repeat(contexts, got["sizes"]) << 32 | successors, return_inverse=True)
    n = np.bincount(back, got["n"], len(pairs))
    before, after = pairs >> 32, pairs & 0xFFFFFFFF
    total, seen = np.bincount(before, n, len(known)), n > 0
    followers = np.bincount(before[seen], minlength=len(known))
    share = np.full(len(pairs), np.nan)
    if seen.any():
        heads = np.flatnonzero(followers)
        trie = NgramTrie.build(
            before[seen], after[seen], np.log10((n[seen] - DISCOUNT) / total[before[seen]]),
            heads, np.log10(DISCOUNT * followers[heads] / total[heads]),
        )
        share = trie.log_probability(before, after)
    answers, context_at, pair_at = [], 0, 0
    for value in asked["asked"]:
        own = _unpacked([value])
        c = contexts[context_at : context_at + len(own["contexts"])]
        p = back[pair_at : pair_at + len(own["successors"])]
        context_at, pair_at = context_at + len(c), pair_at + len(p)
        answers.append(_packed(share=share[p].astype(np.float16), n=total[c].astype(np.int64), followers=followers[c]))
    return pa.table(
        {"chunk": asked["chunk"], "rows": asked["rows"], "kept": asked["kept"], "answers": pa.array(answers, pa.binary())}
    )


def _sum_up(log_total: float, train_tokens: int):
    def run(chunk: pa.Table) -> pa.Table:
        kept, got = _unpacked(chunk["kept"]), _unpacked(chunk["answers"])
        rows = pa.concat_arrays([c.flatten() for c in chunk["rows"].chunks])
        n, followers = (np.bincount(kept["contexts"], got[name]) for name in ("n", "followers"))
        before, after = np.repeat(kept["contexts"], kept["sizes"]), kept["successors"]
        alone = np.log10(n[after] + 1) - log_total
        # Shares are of the context's count in the range that answered.
        share = np.nan_to_num(10.0 ** got["share"].astype(np.float64)) * np.repeat(got["n"], kept["sizes"])
        count = np.maximum(n[before], 1)
        left = np.where(n[before] > 0, DISCOUNT * followers[before] / count, 1.0)
        score = np.log10(share / count + left * 10.0**alone)
        by_row = lambda values: np.bincount(kept["rows"], np.repeat(values, kept["times"]), len(rows))
        return pa.table(
            {
                "doc_id": rows.field("doc_id"),
                "training": rows.field("training"),
                "n_tokens": np.bincount(kept["rows"], minlength=len(rows)),
                "n_known": by_row(n[after] > 0).astype(np.int64),
                "train_tokens": np.full(len(rows), train_tokens),
                "base_score": by_row(alone),
                "score": by_row(score),
            }
        )

    return run


def score_texts(documents: DataFrame) -> DataFrame:
    """Score ``documents`` (doc_id, text, training), learning from those with ``training``.

    Returns doc_id, training, n_tokens, n_known (tokens that training has),
    train_tokens, base_score (log10 probability by word counts alone) and score
    (log10 probability by the model).
    """
    spark = documents.sparkSession
    texts = documents.select(
        F.monotonically_increasing_id().alias("row_no"), F.struct("doc_id", "training").cast(ROW).alias("row"), "text"
    )
    counts = stored(
        texts.mapInArrow(_count_words, "word long, n long, trained long")
        .groupBy("word")
        .agg(F.sum("n").alias("n"), F.sum("trained").alias("trained")),
        "word_counts",
    )
    tokens, total, distinct = counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("trained"), F.lit(0)), F.count_if(F.col("trained") > 0)
    ).first()
    n_ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(tokens / RANGE_TOKENS))
    # Contexts that would fill a good part of a range, at most 4 * n_ranges.
    often = counts.filter(F.col("n") * 4 * n_ranges > tokens).select("word", "n").collect()
    spread = {r["word"] % 2**64: min(n_ranges, math.ceil(4 * n_ranges * r["n"] / tokens)) for r in often}

    asked = texts.mapInArrow(_ask(spread, n_ranges), f"range long, chunk long, rows array<{ROW}>, asked binary, kept binary")
    answered = asked.groupBy("range").applyInArrow(_answer, f"chunk long, rows array<{ROW}>, kept binary, answers binary")
    return answered.groupBy("chunk").applyInArrow(
        _sum_up(math.log10(total + distinct + 1), total),
        "doc_id long, training boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )
