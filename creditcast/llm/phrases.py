"""Find word pairs and longer phrases that occur together more than by chance.

Phrases of up to five words are counted in each language by Toivonen's method.
A sample of the texts proposes phrases that are probably frequent. One pass
over all texts then counts every occurring phrase whose shorter parts are all
proposed, which covers the proposals and their negative border: phrases just
beyond them. If one of the border turns out to be frequent, the sample missed
it, and longer phrases that hold it may be frequent too. The last pass counts
these along with all that is known to be frequent, and lists their words. As
every pair of frequent words was counted before, that pass leaves nothing out:
each frequent phrase has its exact count, whatever the sample was.

Proposals are marks in a bitmap of fixed size that goes to every task. Phrases
that share a mark with a proposal are counted too, which costs work but never
changes a result.

Defined results: a missing text has no words; a missing language is ``und``;
repeated rows count each time; languages without a frequent phrase, and empty
tables, have no rows; no other column is read.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, functions as F

from creditcast.llm.storage import stored
from creditcast.llm.word_arrays import WordStretch, mixed, word_stretches
from creditcast.llm.wording import whole

LONGEST = 5
#: Characters that end a piece of text besides line ends; phrases never cross them.
STOPS = ".,;:!?"
MARK_BITS = 27
SAMPLE_SHARE = 0.2
#: Distinct phrases that a task holds before it hands their counts on.
HELD_PHRASES = 1 << 20
#: Rows that a task hands on at once; Spark holds each batch outside its heap.
SENT_ROWS = 1 << 16
#: Each byte in lower case, stops as line ends.
_PLAIN = np.frombuffer(bytes(range(256)).lower().translate(bytes.maketrans(STOPS.encode(), b"\n" * len(STOPS))), np.uint8)
WORDS = "lang string, key binary, n long, mark long, word string"
PHRASES = "lang string, key binary, n long"


class Marks:
    """A set of marks, each ``MARK_BITS`` bits long, as a bitmap."""

    def __init__(self, blocks: np.ndarray | None = None):
        self.blocks = np.zeros(1 << (MARK_BITS - 6), np.uint64) if blocks is None else blocks

    def __sub__(self, other: Marks) -> Marks:
        return Marks(self.blocks & ~other.blocks)

    def __or__(self, other: Marks) -> Marks:
        return Marks(self.blocks | other.blocks)

    def has(self, marks: np.ndarray) -> np.ndarray:
        return (self.blocks[marks >> 6] >> (marks & 63).astype(np.uint64)) & np.uint64(1) == 1


def _collected(rows: DataFrame) -> Marks:
    """The ``mark`` of all rows; at most one number for each block reaches the driver."""
    bit = F.expr("shiftleft(1L, int(mark & 63))")
    found = rows.groupBy(F.expr("mark >> 6").alias("block")).agg(F.bit_or(bit).alias("bits")).toArrow()
    marks = Marks()
    marks.blocks[found["block"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return marks


def _words_left(part: WordStretch) -> np.ndarray:
    """Words from each word to the end of its piece, itself included."""
    if not len(part.starts):
        return np.empty(0, np.int64)
    stops = np.concatenate([[0], np.cumsum((part.data >= 0x0A) & (part.data <= 0x0D))])
    row = part.row_of_word
    cut = (row[1:] != row[:-1]) | (stops[part.starts[1:]] != stops[part.ends[:-1]])
    last = np.concatenate([np.flatnonzero(cut), [len(row) - 1]])
    return np.repeat(last, np.diff(last, prepend=-1)) - np.arange(len(row)) + 1


@dataclass
class Windows:
    """Phrases of ``length`` words at their places in a stretch, with a hash and mark that differ by language."""

    length: int
    starts: np.ndarray
    hashes: np.ndarray

    @property
    def marks(self) -> np.ndarray:
        return (self.hashes >> np.uint64(64 - MARK_BITS)).astype(np.int64)


def _windows(part: WordStretch, lang: str, lengths: range) -> Iterator[Windows]:
    left, salt = _words_left(part), np.uint64(zlib.crc32(lang.encode()))
    for length in lengths:
        starts = np.flatnonzero(left >= length)
        yield Windows(length, starts, mixed(part.sequence_hashes(starts, starts + length) + salt))


def _by_place(windows: Windows, chosen: np.ndarray, n_words: int) -> np.ndarray:
    """Whether a chosen window starts at each word."""
    out = np.zeros(n_words + LONGEST, bool)
    out[windows.starts] = chosen
    return out


def _countable(windows: list[Windows], n_words: int, marks: Marks) -> list[np.ndarray]:
    """Which windows of two words and more have both their longest parts among ``marks``."""
    out = []
    for shorter, longer in zip(windows, windows[1:]):
        known = _by_place(shorter, marks.has(shorter.marks), n_words)
        out.append(known[longer.starts] & known[longer.starts + 1])
    return out


def _wanted(windows: list[Windows], n_words: int, frequent: Marks, missed: Marks) -> list[np.ndarray]:
    """Which windows of two words and more are ``frequent`` or may be, as they hold a ``missed`` phrase.

    All pairs of words have been counted, so a phrase that holds an infrequent pair is out.
    """
    paired = held = np.zeros(n_words + LONGEST, bool)
    out = []
    for found in windows[1:]:
        known = frequent.has(found.marks)
        if found.length == 2:
            paired, beyond = _by_place(found, known, n_words), np.zeros(len(known), bool)
            whole_pairs = paired
        else:
            whole_pairs = whole_pairs & np.roll(paired, 2 - found.length)
            beyond = (held[found.starts] | held[found.starts + 1]) & whole_pairs[found.starts]
        held = _by_place(found, beyond | missed.has(found.marks), n_words)
        out.append(known | beyond)
    return out


class _Counts:
    """Counts of phrases by hash, with the words' hashes of each."""

    def __init__(self):
        self.langs, self.held, self.size = [], [], 0

    def add(self, lang: str, part: WordStretch, windows: Windows, chosen: np.ndarray, spell: bool = False) -> None:
        hashes, first, n = np.unique(windows.hashes[chosen], return_index=True, return_counts=True)
        starts = windows.starts[chosen][first]
        words = np.zeros((len(starts), LONGEST), np.uint64)
        for i in range(windows.length):
            words[:, i] = part.hashes[starts + i]
        if lang not in self.langs:
            self.langs.append(lang)
        texts = np.full(len(starts), None, object)
        if spell:
            texts[:] = [part.data[a:b].tobytes() for a, b in zip(part.starts[starts], part.ends[starts])]
        same = np.full(len(starts), self.langs.index(lang))
        self.held.append((hashes, n, words, np.full(len(starts), windows.length), same, texts))
        self.size += len(starts)

    def rows(self) -> Iterator[pa.RecordBatch]:
        """All that is held, each phrase once."""
        if not self.size:
            return
        # Each column's pieces are released once they are joined.
        columns, self.held, self.size = [*zip(*self.held)], [], 0
        hashes, n, words, length, lang, texts = (np.concatenate(columns.pop(0)) for _ in range(len(columns)))
        distinct, first, group = np.unique(hashes, return_index=True, return_inverse=True)
        spelled = []
        if texts[0] is not None:
            spelled = [pa.array(Windows(1, first, distinct).marks), pa.array(texts[first], pa.binary()).cast(pa.string())]
        words, length = words[first], length[first]
        ends = np.concatenate([[0], np.cumsum(8 * length)]).astype(np.int32)
        data = words[np.arange(LONGEST) < length[:, None]]
        batch = pa.RecordBatch.from_arrays(
            [
                pa.array(self.langs, pa.string()).take(pa.array(lang[first])),
                pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(ends), pa.py_buffer(data)]),
                pa.array(np.bincount(group, n).astype(np.int64)),
                *spelled,
            ],
            names=["lang", "key", "n", "mark", "word"][: 3 + len(spelled)],
        )
        self.langs = []
        for at in range(0, len(batch), SENT_ROWS):
            yield batch.slice(at, SENT_ROWS)


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, WordStretch]]:
    """Stretches of (lang, text) rows of one language each, in lower case and with line ends for stops."""
    for batch in batches:
        for lang in pc.unique(batch.column(0)).to_pylist():
            texts = batch.column(1).filter(pc.equal(batch.column(0), lang))
            valid, offsets, data = texts.buffers()
            plain = pa.py_buffer(_PLAIN[np.frombuffer(data or b"", np.uint8)])
            for part in word_stretches(pa.Array.from_buffers(texts.type, len(texts), [valid, offsets, plain], offset=texts.offset)):
                yield lang, part


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = _Counts()
    for lang, part in _stretches(batches):
        (words,) = _windows(part, lang, range(1, 2))
        counts.add(lang, part, words, np.ones(len(words.starts), bool), spell=True)
        if counts.size > HELD_PHRASES:
            yield from counts.rows()
    yield from counts.rows()


def _proposed(texts: DataFrame, words: Marks, share: float, least: int) -> Marks:
    """Marks that phrases of frequent words reach often enough in a sample of the texts."""
    expected = least * share
    often = max(2, int(expected - 3 * expected**0.5))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, part in _stretches(batches):
            single, *longer = _windows(part, lang, range(1, LONGEST))
            known = np.zeros(len(part.starts) + LONGEST, bool)
            known[single.starts] = words.has(single.marks)
            marks = []
            for windows in longer:
                all_known = np.logical_and.reduce([known[windows.starts + i] for i in range(windows.length)])
                marks.append(windows.marks[all_known])
            mark, n = np.unique(np.concatenate(marks), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(mark.astype(np.int32)), pa.array(n.astype(np.int32))], names=["mark", "n"])

    counted = texts.sample(share, seed=1).mapInArrow(count, "mark int, n int").groupBy("mark").agg(F.sum("n").alias("n"))
    return words | _collected(counted.filter(F.col("n") >= often).select(F.col("mark").cast("long").alias("mark")))


def _count_candidates(texts: DataFrame, marks: Marks) -> DataFrame:
    """How often each countable phrase occurs, by its hash and mark."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def summed() -> Iterator[pa.RecordBatch]:
            # Sorted in place: these are the task's largest arrays, and copies would double its memory.
            hashes = np.concatenate(held)
            held.clear()
            hashes.sort()
            first = np.flatnonzero(np.concatenate([hashes[:1] == hashes[:1], hashes[1:] != hashes[:-1]]))
            n = np.diff(first, append=len(hashes)).astype(np.int32)
            for at in range(0, len(first), SENT_ROWS):
                part = slice(at, at + SENT_ROWS)
                columns = [pa.array(hashes[first[part]].view(np.int64)), pa.array(n[part])]
                yield pa.RecordBatch.from_arrays(columns, names=["hash", "n"])

        for lang, part in _stretches(batches):
            windows = list(_windows(part, lang, range(1, LONGEST + 1)))
            for found, chosen in zip(windows[1:], _countable(windows, len(part.starts), marks)):
                held.append(found.hashes[chosen])
                size += len(held[-1])
            if size > 4 * HELD_PHRASES:
                yield from summed()
                size = 0
        if held:
            yield from summed()

    return texts.mapInArrow(count, "hash long, n int").groupBy("hash").agg(F.sum("n").alias("n"))


def _count_phrases(texts: DataFrame, frequent: Marks, missed: Marks) -> DataFrame:
    """Counts of all phrases that are ``frequent`` or lie beyond a ``missed`` one, with their words."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = _Counts()
        for lang, part in _stretches(batches):
            windows = list(_windows(part, lang, range(1, LONGEST + 1)))
            for found, chosen in zip(windows[1:], _wanted(windows, len(part.starts), frequent, missed)):
                counts.add(lang, part, found, chosen)
            if counts.size > HELD_PHRASES:
                yield from counts.rows()
        yield from counts.rows()

    return texts.mapInArrow(count, PHRASES)


def frequent_phrases(documents: DataFrame, least: int = 100, sample_share: float = SAMPLE_SHARE) -> tuple[DataFrame, DataFrame]:
    """All phrases of ``documents`` (text, lang) that occur ``least`` times, and the words of each language.

    The first has lang, key (the words' 64-bit hashes one after another) and n;
    single words are included, with their spelling as ``word``. The second has
    lang and n, the number of all its words.
    """
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), whole(F.col("text")).alias("text"))
    often = F.col("n") >= least
    counted = texts.mapInArrow(_count_words, WORDS).groupBy("lang", "key", "mark", "word").agg(F.sum("n").alias("n"))
    words = stored(counted, "words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))

    proposed = _proposed(texts, _collected(words.filter(often)), sample_share, least)
    mark = F.shiftrightunsigned("hash", 64 - MARK_BITS).alias("mark")
    frequent = _collected(_count_candidates(texts, proposed).filter(often).select(mark))
    phrases = _count_phrases(texts, frequent, frequent - proposed).groupBy("lang", "key").agg(F.sum("n").alias("n"))
    found = words.filter(often).drop("mark").unionByName(phrases.filter(often), allowMissingColumns=True)
    return stored(found, "phrases"), totals


def _parts(key: Column, cuts: list[tuple[int, int]]) -> Column:
    """The (start, length) parts, in words, that lie inside ``key`` and are shorter than it."""
    size = F.octet_length(key) / 8
    parts = [
        F.when((size >= start + length) & (size > length), F.substring(key, 8 * start + 1, 8 * length))
        for start, length in cuts
    ]
    return F.array_compact(F.array(*parts))


def collocations(
    documents: DataFrame, least: int = 100, top: int = 2000, absorbed_percent: int = 100, sample_share: float = SAMPLE_SHARE
) -> DataFrame:
    """The ``top`` phrases of each language by how much more often they occur than their parts suggest.

    A phrase with count a is cut into two parts with counts l and r where
    floor(1000 * a * n / (l * r)) is lowest, n being all words of the language;
    that is its ``score``. A phrase is left out if a longer frequent one holds it
    and has at least ``absorbed_percent`` of its count. Returns lang, rank,
    phrase, a, l, r, n and score.
    """
    found, totals = frequent_phrases(documents, least, sample_share)
    counts = found.select("lang", "key", "n")
    phrases = counts.filter(F.octet_length("key") > 8).withColumnRenamed("n", "a")

    inside = [(start, length) for length in range(2, LONGEST) for start in range(LONGEST - length + 1)]
    covered = (
        phrases.select("lang", F.explode(_parts(F.col("key"), inside)).alias("key"), "a")
        .groupBy("lang", "key").agg(F.max("a").alias("longer"))
    )
    kept = phrases.join(covered, ["lang", "key"], "left").filter(
        F.coalesce(F.expr(f"100 * longer < {absorbed_percent} * a"), F.lit(True))
    ).drop("longer")

    cut = F.explode(F.sequence(F.lit(1), (F.octet_length("key") / 8 - 1).cast("int"))).alias("cut")
    halves = kept.select("*", cut).withColumns(
        {"left": F.expr("substring(key, 1, 8 * cut)"), "right": F.expr("substring(key, 8 * cut + 1)")}
    )
    for side, count in (("left", "l"), ("right", "r")):
        part = counts.select("lang", F.col("key").alias(side), F.col("n").alias(count))
        halves = halves.join(part, ["lang", side])
    exact = {name: f"CAST({name} AS DECIMAL(20, 0))" for name in ("a", "n", "l", "r")}
    score = F.expr("(1000 * {a} * {n}) div ({l} * {r})".format(**exact))
    scored = (
        halves.join(totals, "lang").withColumn("score", score)
        .groupBy("lang", "key", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("lowest"))
        .select("lang", "key", "a", "n", "lowest.score", "lowest.l", "lowest.r")
    )

    order = [F.desc("score"), F.desc("a")]
    best = scored.withColumn("place", F.rank().over(Window.partitionBy("lang").orderBy(*order))).filter(F.col("place") <= top)
    spelled = (
        best.withColumn("at", F.explode(F.sequence(F.lit(0), (F.octet_length("key") / 8 - 1).cast("int"))))
        .withColumn("one", F.expr("substring(key, 8 * at + 1, 8)"))
        .join(found.filter("word IS NOT NULL").select("lang", F.col("key").alias("one"), "word"), ["lang", "one"])
        .groupBy("lang", "key", "a", "l", "r", "n", "score")
        .agg(F.sort_array(F.collect_list(F.struct("at", "word")))["word"].alias("words"))
        .withColumn("phrase", F.array_join("words", " "))
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order, "phrase"))
    return spelled.withColumn("rank", rank.cast("long")).filter(F.col("rank") <= top).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )
