"""Count conversations that begin with the same turns.

Every distinct sequence of first turns is a node of a trie; the empty sequence
is the root. Conversations that pass through a node share the tokens up to it,
so the trie shows what a prefix cache or packed training would save.

Conversations are sorted by their turns into shards of about equal size, so
that a subtree is a run of neighbours and popular openings spread over many
shards. A shard numbers its distinct prefixes by a minimal perfect hash, counts
into flat arrays and adds up subtrees from the deepest level to the top. Only
nodes on a shard's first or last path can go on in other shards. These open
nodes, at most two paths a shard, are merged and added up the same way.

Defined results: missing roles and texts are empty; a conversation without
turns belongs to the root alone; a missing id reads as -1; conversations that
share an id each count; without any conversation there is no root either.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from creditcast.llm.storage import stored
from creditcast.llm.word_arrays import mixed

#: Turns of one shard, about; they are held in memory together.
SHARD_TURNS = 1 << 19
NO_ENDS = hashlib.sha256(b"").hexdigest()
#: Multipliers of a turn's place in the two digests of a prefix.
PLACES = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93))
NODE = (
    "id1 long, id2 long, up1 long, up2 long, open boolean, conv_id long, depth long, parent_conv_id long,"
    " tokens long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends string"
)
SUMS = ("n_children", "n_leaves", "saved_tokens")
RESULT = ("conv_id", "depth", "parent_conv_id", "n_convs", *SUMS)


def ordered_turns(turns: DataFrame, *keys: str) -> DataFrame:
    """One row per ``keys`` with its ``turns`` (role, text), by number, role and text, missing ones first."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = turns.groupBy(*keys).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return grouped.withColumn("turns", F.transform("turns", lambda t: F.struct(t["role"], t["text"])))


class PerfectHash:
    """Slots 0 to n - 1 for n distinct keys, found without storing the keys.

    Keys that are alone at their place of a level stay there; the others go on to the next level.
    """

    def __init__(self, keys: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        self.size = 0
        while len(keys):
            at = self._places(keys, len(self.levels), 2 * len(keys))
            alone = np.bincount(at, minlength=2 * len(keys)) == 1
            self.levels.append((alone, self.size + np.cumsum(alone) - 1))
            self.size += int(alone.sum())
            keys = keys[~alone[at]]

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        salt = np.uint64(level * int(PLACES[0]) % (1 << 64))
        return (mixed(keys + salt) % np.uint64(size)).astype(np.int64)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        found, left = np.zeros(len(keys), np.int64), np.arange(len(keys))
        for level, (alone, slot) in enumerate(self.levels):
            at = self._places(keys[left], level, len(alone))
            found[left[alone[at]]] = slot[at[alone[at]]]
            left = left[~alone[at]]
        return found


def verified_slots(id1: np.ndarray, id2: np.ndarray) -> tuple[int, np.ndarray]:
    """Number of distinct (id1, id2) and the slot of each; keys that merge two of them are drawn anew."""
    for salt in count():
        keys = mixed(id1 + np.uint64(salt) * id2)
        table = PerfectHash(np.unique(keys))
        slots = table.slots(keys)
        held = np.zeros((2, table.size), np.uint64)
        held[:, slots] = id1, id2
        if (held[0][slots] == id1).all() and (held[1][slots] == id2).all():
            return table.size, slots
    raise AssertionError("unreachable")


def add_up(totals: np.ndarray, parent: np.ndarray, depth: np.ndarray, passing: np.ndarray) -> None:
    """Add each ``passing`` node's totals to its parent's, deepest level first."""
    order = np.argsort(depth, kind="stable")
    edges = np.searchsorted(depth[order], np.arange(1, depth.max(initial=0) + 2))
    for start, end in zip(edges[-2::-1], edges[:0:-1]):
        nodes = order[start:end]
        nodes = nodes[passing[nodes]]
        for row in totals:
            np.add.at(row, parent[nodes], row[nodes])


def _prefix_ids(path: pa.StructArray, depth: np.ndarray, first: np.ndarray) -> list[np.ndarray]:
    """Two digests of the turns up to each turn."""
    ids = []
    for field, place in enumerate(PLACES):
        turn = path.field(field).to_numpy(zero_copy_only=False).view(np.uint64)
        power = np.full(int(depth.max(initial=0)) + 1, place)
        power[0] = 1
        sums = np.zeros(len(turn) + 1, np.uint64)
        np.cumsum(mixed(turn) * np.multiply.accumulate(power)[depth], out=sums[1:])
        ids.append(mixed(sums[1:] - sums[first] + depth.astype(np.uint64)))
    return ids


def _shard_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of one shard's conversations (conv_id, path), which are sorted by path and id.

    Totals of an open node cover what is closed below it. Its ``ends`` are the ids
    themselves, as other shards may add to them; other nodes have their digest.
    """
    shard = pa.Table.from_batches(batches, pa.schema(SHARD)).combine_chunks()
    if not shard.num_rows:
        return
    conv = shard["conv_id"].to_numpy()
    paths = shard["path"].chunk(0)
    turns = np.diff(paths.offsets.to_numpy())
    path = paths.flatten()
    bounds = np.concatenate([[0], np.cumsum(turns)])
    row = np.repeat(np.arange(len(conv)), turns)
    depth_of_turn = np.arange(len(row)) - bounds[row] + 1
    id1, id2 = _prefix_ids(path, depth_of_turn, bounds[row])

    root, slot = verified_slots(id1, id2)
    before = np.where(depth_of_turn == 1, root, np.concatenate([[root], slot[:-1]])[: len(slot)])
    end = np.full(len(conv), root)
    end[turns > 0] = slot[bounds[1:][turns > 0] - 1]

    def flat(values: np.ndarray, at_root: int) -> np.ndarray:
        out = np.full(root + 1, at_root, values.dtype)
        out[slot] = values
        return out

    parent, depth = flat(before, root), flat(depth_of_turn, 0)
    tokens = flat(path.field(2).to_numpy(zero_copy_only=False).astype(np.int64), 0)
    ids = [flat(id1, 0), flat(id2, 0)]
    n_convs = np.bincount(slot, minlength=root + 1)
    n_convs[root] = len(conv)
    smallest = np.full(root + 1, np.iinfo(np.int64).max)
    np.minimum.at(smallest, slot, conv[row])
    smallest[root] = conv.min()

    open_ = np.zeros(root + 1, bool)
    open_[root] = True
    open_[slot[: bounds[1]]] = open_[slot[bounds[-2] :]] = True
    closed = ~open_
    totals = np.zeros((3, root + 1), np.int64)
    childless = np.bincount(parent[:root], minlength=root + 1) == 0
    totals[1] = childless & closed
    totals[2] = np.where(closed, (n_convs - 1) * tokens, 0)
    add_up(totals[1:], parent, depth, closed)
    totals[0] = np.bincount(parent[closed], minlength=root + 1)

    ends = np.full(root + 1, NO_ENDS, object)
    ends[open_] = ""
    starts = np.concatenate([[0], np.flatnonzero(np.diff(end)) + 1, [len(end)]])
    for start, stop in zip(starts[:-1], starts[1:]):
        text = ",".join(map(str, conv[start:stop].tolist()))
        ends[end[start]] = text if open_[end[start]] else hashlib.sha256(text.encode()).hexdigest()
    yield pa.RecordBatch.from_arrays(
        [
            *(pa.array(a.view(np.int64)) for a in (*ids, ids[0][parent], ids[1][parent])),
            pa.array(open_), pa.array(smallest), pa.array(depth), pa.array(smallest[parent], mask=open_[parent]),
            *map(pa.array, (tokens, n_convs, *totals)), pa.array(ends, pa.string()),
        ],
        names=[c.split()[0] for c in NODE.split(",")],
    )


SHARD = [
    ("conv_id", pa.int64()),
    ("path", pa.list_(pa.struct([("first", pa.int64()), ("second", pa.int64()), ("tokens", pa.int32())]))),
]


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per node (id1, id2) over the ids that its shards list, read as a stream in order."""
    node, digest, any_id = None, None, False
    for batch in batches:
        for id1, id2, ends in zip(*(batch.column(i).to_pylist() for i in (0, 1, 2))):
            if (id1, id2) != node:
                if node:
                    yield pa.RecordBatch.from_pylist([dict(id1=node[0], id2=node[1], ends_sha256=digest.hexdigest())])
                node, digest, any_id = (id1, id2), hashlib.sha256(), False
            digest.update(("," * any_id + ends).encode())
            any_id = True
    if node:
        yield pa.RecordBatch.from_pylist([dict(id1=node[0], id2=node[1], ends_sha256=digest.hexdigest())])


def _merge_open(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole counts of the open nodes from what each shard counted below them."""
    held = [batch for batch in batches if batch.num_rows]
    if not held:
        return
    parts = pa.Table.from_batches(held)
    column = {name: parts[name].to_numpy() for name in parts.column_names}
    size, slot = verified_slots(column["id1"].view(np.uint64), column["id2"].view(np.uint64))
    kept = {name: np.zeros(size, np.int64) for name in ("id1", "id2", "up1", "up2", "depth", "tokens")}
    for name, values in kept.items():
        values[slot] = column[name]
    n_convs, totals = np.zeros(size, np.int64), np.zeros((3, size), np.int64)
    np.add.at(n_convs, slot, column["n_convs"])
    for total, name in zip(totals, SUMS):
        np.add.at(total, slot, column[name])
    smallest = np.full(size, np.iinfo(np.int64).max)
    np.minimum.at(smallest, slot, column["conv_id"])

    where = {pair: i for i, pair in enumerate(zip(kept["id1"].tolist(), kept["id2"].tolist()))}
    parent = np.array([where[pair] for pair in zip(kept["up1"].tolist(), kept["up2"].tolist())])
    below = kept["depth"] > 0
    np.add.at(totals[0], parent[below], 1)
    totals[1] += totals[0] == 0
    totals[2] += (n_convs - 1) * kept["tokens"]
    add_up(totals[1:], parent, kept["depth"], below)
    yield pa.RecordBatch.from_arrays(
        [
            *map(pa.array, (kept["id1"], kept["id2"], smallest, kept["depth"])),
            pa.array(smallest[parent], mask=~below), *map(pa.array, (n_convs, *totals)),
        ],
        names=["id1", "id2", "conv_id", "depth", "parent_conv_id", "n_convs", *SUMS],
    )


def prefix_trie(conversations: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """Nodes of the trie of ``conversations`` (conv_id, turns as an array of role and text).

    Returns per node: ``conv_id``, the smallest id of a conversation that starts
    with it; ``depth``, its number of turns; ``parent_conv_id``; ``n_convs``;
    ``n_children``; ``n_leaves``, the nodes without children from it downwards;
    ``saved_tokens``, the characters that need no second reading from it
    downwards if each node is read once; ``ends_sha256``, a digest of the sorted
    ids of conversations that end there.
    """
    spark = conversations.sparkSession

    def turn_key(turn):
        role, text = (F.coalesce(turn[name], F.lit("")) for name in ("role", "text"))
        return F.struct(
            F.xxhash64(role, text).alias("first"), F.xxhash64(F.lit(1), role, text).alias("second"),
            F.length(text).alias("tokens"),
        )

    paths = stored(
        conversations.select(
            F.coalesce(F.col("conv_id").cast("long"), F.lit(-1)).alias("conv_id"),
            F.transform(F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType)), turn_key).alias("path"),
        ),
        "conversation_paths",
    )
    turns = paths.agg(F.sum(F.size("path") + 1)).first()[0] or 0
    shards = max(spark.sparkContext.defaultParallelism, turns // shard_turns + 1)
    nodes = stored(
        paths.repartitionByRange(shards, "path", "conv_id")
        .sortWithinPartitions("path", "conv_id")
        .mapInArrow(_shard_nodes, NODE),
        "conversation_nodes",
    )
    open_nodes = nodes.filter("open")
    ends = (
        open_nodes.filter("ends <> ''").select("id1", "id2", "ends", F.split("ends", ",", 2)[0].cast("long").alias("first"))
        .repartition("id1", "id2").sortWithinPartitions("id1", "id2", "first")
        .mapInArrow(_hash_ends, "id1 long, id2 long, ends_sha256 string")
    )
    merged = (
        open_nodes.drop("open", "parent_conv_id", "ends").repartition(1)
        .mapInArrow(_merge_open, "id1 long, id2 long, conv_id long, depth long, parent_conv_id long, n_convs long,"
                    " n_children long, n_leaves long, saved_tokens long")
    )
    top = stored(
        merged.join(ends, ["id1", "id2"], "left").withColumn("ends", F.coalesce("ends_sha256", F.lit(NO_ENDS))),
        "conversation_top",
    )
    # At most two paths a shard are open, so their ids may go to every task.
    parents = F.broadcast(top.select(F.col("id1").alias("up1"), F.col("id2").alias("up2"), F.col("conv_id").alias("above")))
    below = nodes.filter("not open").join(parents, ["up1", "up2"], "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "above")
    )
    result = [*RESULT, F.col("ends").alias("ends_sha256")]
    return below.select(result).unionByName(top.select(result))
