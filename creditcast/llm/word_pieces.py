"""All ways to cut words into pieces of a fixed vocabulary, as graphs in flat arrays.

A word is its UTF-8 bytes after one space. Its nodes are the places between
bytes, and each piece found in it is an edge from the place where the piece
begins to the place where it ends. Every path from the first to the last node
is one segmentation. Sums over all paths take one pass over the edges, one step
for each place, for all words together.
"""

from __future__ import annotations

import base64
from dataclasses import dataclass

import numpy as np

_CODES = np.random.default_rng(5).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
#: Steps after which sums over paths are scaled, so that none gets too small for a float.
SCALE_STEPS = 16


def read_pieces(path: str) -> list[bytes]:
    """Pieces of a rank file: one line each, the piece in base64 and its rank."""
    with open(path, "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines]


class Vocabulary:
    """Pieces found by a hash of their bytes; single bytes that it lacks are added."""

    def __init__(self, pieces: list[bytes]):
        self.pieces = list(dict.fromkeys([*filter(None, pieces), *(bytes([b]) for b in range(256))]))
        self.longest = max(map(len, self.pieces))
        self.powers = np.array([pow(_BASE, k, 1 << 64) for k in range(self.longest)], np.uint64)
        hashes = np.array(
            [np.sum(_CODES[np.frombuffer(p, np.uint8)[::-1]] * self.powers[: len(p)]) for p in self.pieces], np.uint64
        )
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]
        self.marks = np.zeros(1 << 20, bool)
        self.marks[hashes >> np.uint64(44)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which hashes are pieces, and the pieces' numbers."""
        at = np.flatnonzero(self.marks[hashes >> np.uint64(44)])
        slot = np.minimum(np.searchsorted(self.hashes, hashes[at]), len(self.hashes) - 1)
        same = self.hashes[slot] == hashes[at]
        return at[same], self.order[slot[same]]


@dataclass
class Segmentations:
    """Edges (tail, head, piece) of many words, by the head's distance from its word's start."""

    starts: np.ndarray
    lengths: np.ndarray
    tails: np.ndarray
    heads: np.ndarray
    pieces: np.ndarray
    steps: np.ndarray
    longest: int

    @property
    def word_of_edge(self) -> np.ndarray:
        return np.searchsorted(self.starts, self.heads, "right") - 1

    def forward(self, chances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sums over the paths to each node of the product of their edges' ``chances`` (edge, column).

        Returns the sums, scaled along long words, and the logarithm of each word's whole sum.
        """
        columns = chances.shape[1]
        sums = np.zeros((int((self.lengths + 1).sum()), columns))
        sums[self.starts] = 1.0
        logs = np.zeros((len(self.starts), columns))
        for step in range(1, len(self.steps)):
            edges = slice(self.steps[step - 1], self.steps[step])
            heads = self.heads[edges]
            first = np.flatnonzero(np.diff(heads, prepend=-1))
            sums[heads[first]] = np.add.reduceat(sums[self.tails[edges]] * chances[edges], first)
            if step % SCALE_STEPS == 0:
                words = np.flatnonzero(self.lengths > step)
                recent = (self.starts[words] + step)[:, None] - np.arange(min(step, self.longest))
                top = sums[recent].max(1)
                sums[recent] /= top[:, None]
                logs[words] += np.log(top)
        return sums, logs + np.log(sums[self.starts + self.lengths])

    def piece_counts(self, chances: np.ndarray) -> np.ndarray:
        """Expected number of times that each edge lies on a path drawn by ``chances`` (edge).

        For words of at most ``SCALE_STEPS`` bytes with their space, as their sums are not scaled.
        """
        before = self.forward(chances[:, None])[0][:, 0]
        after = np.zeros_like(before)
        after[self.starts + self.lengths] = 1.0
        for step in range(len(self.steps) - 1, 0, -1):
            edges = slice(self.steps[step - 1], self.steps[step])
            np.add.at(after, self.tails[edges], chances[edges] * after[self.heads[edges]])
        return before[self.tails] * chances * after[self.heads] / after[self.starts][self.word_of_edge]


def segmentations(vocabulary: Vocabulary, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Segmentations:
    """Edges of the words that lie at ``starts`` to ``ends`` in the bytes ``data``."""
    lengths = ends - starts + 1
    first = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    text = data[np.maximum(np.repeat(starts - 1, lengths) + place, 0)]
    text[first] = 0x20
    codes = _CODES[text]
    node = np.arange(len(text)) + np.repeat(np.arange(len(starts)), lengths) + 1

    at, hashes = np.arange(len(text)), codes
    tails, heads, pieces, steps = [], [], [], []
    for length in range(1, vocabulary.longest + 1):
        if length > 1:
            inside = place[at] >= length - 1
            at = at[inside]
            hashes = hashes[inside] + codes[at - length + 1] * vocabulary.powers[length - 1]
        found, numbers = vocabulary.find(hashes)
        heads.append(node[at[found]])
        tails.append(heads[-1] - length)
        pieces.append(numbers)
        steps.append(place[at[found]] + 1)
    step, head = np.concatenate(steps), np.concatenate(heads)
    order = np.argsort(step * (len(text) + len(starts) + 1) + head)
    edges = np.searchsorted(step[order], np.arange(1, lengths.max(initial=0) + 2))
    return Segmentations(
        first + np.arange(len(starts)), lengths, np.concatenate(tails)[order], head[order],
        np.concatenate(pieces)[order], edges, vocabulary.longest,
    )
