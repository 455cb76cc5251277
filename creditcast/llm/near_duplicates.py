"""Group near-duplicate documents by b-bit MinHash.

A document is the set of its distinct word shingles. The minima of ``HASHES``
hash functions give band keys, by which similar documents meet, and a packed
signature of each minimum's low bits, which estimates the similarity of two
documents by counting equal bits, corrected for chance agreement. Pairs that
may be similar enough are confirmed on their full sets.

Groups can be huge, so pairs within a group are never listed. Equal sets
become one class first. In each band the classes are compared with one hub;
the links found already join most of a group. Only classes that are still
apart from the largest component around their hub are then compared with all
others there, in blocks of bounded size that send on only links joining
components.

Defined results: a text without words has an empty set and is linked with
nothing; a text with fewer words than a shingle has its whole word sequence as
the one shingle; rows with the same doc_id count as one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from creditcast.llm.components import smallest_reachable
from creditcast.llm.storage import stored
from creditcast.llm.word_arrays import mixed, word_stretches

HASHES, BAND_ROWS, BITS = 128, 4, 2
#: Signatures may differ from the true similarity by this much (five standard deviations).
MARGIN = 0.25
#: Texts that meet at one hub are compared in blocks of about this many shingles.
BLOCK_SHINGLES = 1 << 18

_FACTORS = np.random.default_rng(7).integers(1, 2**63, HASHES, dtype=np.uint64) | np.uint64(1)
_LANES = np.arange(0, 64, BITS, dtype=np.uint64)
_CODES = np.random.default_rng(8).integers(1, 2**63, BAND_ROWS, dtype=np.uint64) | np.uint64(1)


def shingle_sets(column: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Each text's sorted distinct shingle hashes, ``A-Z`` read as lower case."""
    for words in word_stretches(column, lower=True):
        lengths = np.diff(words.first)
        starts = np.arange(len(words.hashes))
        ends = np.minimum(starts + shingle_words, np.repeat(words.first[1:], lengths))
        hashes = words.sequence_hashes(starts, ends)
        for first, n in zip(words.first, lengths, strict=False):
            yield np.unique(hashes[first : first + max(n - shingle_words + 1, min(n, 1))])


def minima(shingles: np.ndarray) -> np.ndarray:
    """The lowest value of each hash function over a set; long sets are read in parts."""
    lowest = np.full(HASHES, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), 512):
        np.minimum(lowest, (shingles[i : i + 512, None] * _FACTORS).min(axis=0), out=lowest)
    return mixed(lowest)


def packed_bits(lowest: np.ndarray) -> np.ndarray:
    """The low ``BITS`` bits of each minimum, packed into 64-bit numbers."""
    low = (lowest & np.uint64(2**BITS - 1)).reshape(-1, len(_LANES))
    return np.bitwise_or.reduce(low << _LANES, axis=1)


def band_keys(lowest: np.ndarray) -> np.ndarray:
    """One key for each band of ``BAND_ROWS`` minima."""
    bands = lowest.reshape(-1, BAND_ROWS)
    return mixed((bands * _CODES).sum(axis=1, dtype=np.uint64) + np.arange(len(bands), dtype=np.uint64))


def _signatures(shingle_words: int):
    longs = pa.list_(pa.int64())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sets, bands, bits = [], [], [], []
            for shingles in shingle_sets(batch.column(1), shingle_words):
                lowest = minima(shingles)
                sizes.append(len(shingles))
                sets.append(int(mixed(shingles).sum(dtype=np.uint64).view(np.int64)))
                bands.append(band_keys(lowest).view(np.int64))
                bits.append(packed_bits(lowest).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(sets, pa.int64()), pa.array(bands, longs), pa.array(bits, longs)],
                ["doc_id", "n_shingles", "set_hash", "bands", "bits"],
            )

    return run


def estimated_similarity(a: Column, b: Column) -> Column:
    """Share of equal minima, from two packed signatures."""
    lane_heads = F.lit(sum(1 << int(i) for i in _LANES))
    unequal = F.lit(0)
    for i in range(HASHES // len(_LANES)):
        differ = F.get(a, F.lit(i)).bitwiseXOR(F.get(b, F.lit(i)))
        unequal = unequal + F.bit_count(differ.bitwiseOR(F.shiftrightunsigned(differ, 1)).bitwiseAND(lane_heads))
    chance = 2.0**-BITS
    return (1 - unequal / HASHES - chance) / (1 - chance)


def _confirm(shingle_words: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for a, b in zip(*(shingle_sets(batch.column(i), shingle_words) for i in (2, 3)), strict=True):
                both = len(np.intersect1d(a, b, assume_unique=True))
                linked.append(100 * both >= percent * (len(a) + len(b) - both))
            yield batch.select([0, 1]).filter(pa.array(linked, pa.bool_()))

    return run


def confirmed_links(pairs: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose full shingle sets are similar enough."""
    left = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    joined = pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b")
    return joined.mapInArrow(_confirm(shingle_words, percent), "a long, b long")


def _join_parts(shingle_words: int, percent: int):
    def run(block: pa.Table) -> pa.Table:
        ids, parts = (block[name].to_numpy() for name in ("doc_id", "root"))
        sets = [s for chunk in block["text"].chunks for s in shingle_sets(chunk, shingle_words)]
        apart = block["apart"].to_numpy()
        few, all_here = np.flatnonzero(apart), np.flatnonzero(~apart)
        links_a, links_b = [], []
        if len(few) and len(all_here):
            sizes = np.array([len(sets[i]) for i in few])
            hashes, owner = np.concatenate([sets[i] for i in few]), np.repeat(np.arange(len(few)), sizes)
            order = np.argsort(hashes)
            hashes, owner = hashes[order], owner[order]
            _, part = np.unique(parts, return_inverse=True)
            for i in all_here:
                low, high = (np.searchsorted(hashes, sets[i], side) for side in ("left", "right"))
                n = high - low
                found = np.repeat(high - np.cumsum(n), n) + np.arange(n.sum())
                both = np.bincount(owner[found], minlength=len(few))
                near = few[100 * both >= percent * (sizes + len(sets[i]) - both)]
                # One link joins two parts; further ones between them would say nothing new.
                joined, example = np.unique(part[near], return_index=True)
                new = joined != part[i]
                links_a.append(ids[near[example[new]]])
                links_b.append(np.full(new.sum(), ids[i]))
                if new.any():
                    part[np.isin(part, joined)] = part[i]
        none = [np.empty(0, np.int64)]
        return pa.table({"a": np.concatenate(links_a or none), "b": np.concatenate(links_b or none)})

    return run


def links_between_parts(
    shared: DataFrame, roots: DataFrame, texts: DataFrame, shingle_words: int, percent: int
) -> DataFrame:
    """Links (a, b) that join components (node, root) whose documents meet at the same hub.

    All texts outside a hub's largest component are compared with all texts
    there, on full sets, block by block. A block sends on at most one link for
    each component in it.
    """
    met = shared.select("hub", "doc_id", "n_shingles").distinct()
    placed = met.join(roots, met["doc_id"] == roots["node"], "left").select(
        "hub", "doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("root")
    )
    split = (
        placed.groupBy("hub", "root")
        .agg(F.sum("n_shingles").alias("size"))
        .groupBy("hub")
        .agg(F.max(F.struct("size", "root")).alias("main"), F.sum("size").alias("size"), F.count("*").alias("parts"))
        .filter("parts > 1")
        .select(
            "hub",
            F.col("main.root").alias("main"),
            F.ceil((F.col("size") - F.col("main.size")) / BLOCK_SHINGLES).alias("few_blocks"),
            F.ceil(F.col("size") / BLOCK_SHINGLES).alias("all_blocks"),
        )
    )
    own = lambda blocks: F.pmod(F.xxhash64("doc_id"), F.col(blocks))
    each = lambda blocks: F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1)
    cell = lambda few, every, apart: F.struct(few.alias("few"), every.alias("every"), F.lit(apart).alias("apart"))
    cells = F.concat(
        F.transform(each("few_blocks"), lambda i: cell(i, own("all_blocks"), False)),
        F.transform(
            F.filter(each("all_blocks"), lambda i: F.col("root") != F.col("main")),
            lambda i: cell(own("few_blocks"), i, True),
        ),
    )
    return (
        placed.join(split, "hub")
        .join(texts, "doc_id")
        .select("hub", "doc_id", "root", "text", F.inline(cells))
        .groupBy("hub", "few", "every")
        .applyInArrow(_join_parts(shingle_words, percent), "a long, b long")
    )


def near_duplicate_groups(documents: DataFrame, shingle_words: int = 5, percent: int = 75) -> DataFrame:
    """Group ``documents`` (doc_id, text) linked by a similarity of ``percent`` or more.

    Returns doc_id, n_shingles and component_id, the smallest doc_id that links
    lead to.
    """
    texts = documents.select("doc_id", "text")
    signatures = stored(
        texts.mapInArrow(
            _signatures(shingle_words),
            "doc_id long, n_shingles long, set_hash long, bands array<long>, bits array<long>",
        ),
        "signatures",
    )
    classes = stored(
        signatures.filter("n_shingles > 0").groupBy("set_hash", "n_shingles").agg(F.min("doc_id").alias("class_id")),
        "classes",
    )
    members = signatures.join(classes, F.col("doc_id") == F.col("class_id"), "left_semi").select(
        "doc_id", "n_shingles", F.explode("bands").alias("band")
    )
    hubs = members.groupBy("band").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")).filter("hub < last")
    shared = stored(members.join(hubs.select("band", "hub"), "band").select("hub", "doc_id", "n_shingles"), "shared_bands")
    likely = percent / 100 - MARGIN

    # A document has many bands, so its bits join the distinct pairs and not each band.
    spokes = shared.filter("doc_id <> hub").select(F.col("hub").alias("a"), F.col("doc_id").alias("b")).distinct()
    bits, hub_bits = (signatures.select(F.col("doc_id").alias(c), F.col("bits").alias(f"{c}_bits")).distinct() for c in "ba")
    pairs = spokes.join(bits, "b").join(hub_bits, "a").filter(
        estimated_similarity(F.col("b_bits"), F.col("a_bits")) >= likely
    )
    wanted = stored(texts.join(shared.select("doc_id").distinct(), "doc_id", "left_semi"), "shared_texts")
    links = stored(confirmed_links(pairs.select("a", "b"), wanted, shingle_words, percent), "links")

    more = links_between_parts(shared, smallest_reachable(links), wanted, shingle_words, percent)
    roots = smallest_reachable(links.unionByName(more))
    return (
        signatures.join(classes, ["set_hash", "n_shingles"], "left")
        .join(roots, F.col("class_id") == F.col("node"), "left")
        .select("doc_id", "n_shingles", F.coalesce("root", "class_id", "doc_id").alias("component_id"))
    )


def keep_one_of_each_group(documents: DataFrame) -> DataFrame:
    """One row of each near-duplicate group, with all its columns: the one with the smallest doc_id.

    Each row counts as a document of its own, also if it has no doc_id or shares
    it with others; a row without one stays only if no row of its group has one.
    """
    numbered = stored(documents.withColumn("row_no", F.monotonically_increasing_id()), "numbered_documents")
    groups = near_duplicate_groups(numbered.select(F.col("row_no").alias("doc_id"), "text"))
    first = (
        groups.select(F.col("doc_id").alias("row_no"), "component_id")
        .join(numbered.select("row_no", "doc_id"), "row_no")
        .groupBy("component_id")
        .agg(F.min(F.struct(F.col("doc_id").isNull().alias("without"), "doc_id", "row_no")).alias("first"))
        .select("first.row_no")
    )
    return numbered.join(first, "row_no", "left_semi").select(documents.columns)
