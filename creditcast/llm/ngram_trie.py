"""A two-level n-gram trie in compact arrays.

The first level has a pointer for each context word to its successors. The
pointers never decrease, so they are Elias-Fano coded: low bits packed, high
bits as gaps in a bit vector. The second level has the successors' ids, sorted
within each context, and their log probabilities as one byte each. A lookup
searches the successors of its context only.

All arrays of a trie lie in one flat buffer and are read in place, so a saved
trie can be memory-mapped.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np


def pack_arrays(arrays: dict[str, np.ndarray]) -> bytes:
    head = json.dumps([(name, a.dtype.str, len(a)) for name, a in arrays.items()]).encode()
    head += b" " * (-len(head) % 8)
    body = b"".join(a.tobytes() + b"\0" * (-a.nbytes % 8) for a in arrays.values())
    return len(head).to_bytes(8, "little") + head + body


def unpack_arrays(buffer) -> dict[str, np.ndarray]:
    """Views on the arrays in ``buffer``, which may be bytes or a memory map."""
    at = 8 + int.from_bytes(bytes(buffer[:8]), "little")
    found = {}
    for name, kind, n in json.loads(bytes(buffer[8:at])):
        found[name] = np.frombuffer(buffer, kind, n, at)
        at += found[name].nbytes + -found[name].nbytes % 8
    return found


def _to_words(bits: np.ndarray) -> np.ndarray:
    packed = np.packbits(bits, bitorder="little")
    return np.concatenate([packed, np.zeros(-len(packed) % 8 + 8, np.uint8)]).view(np.uint64)


def pack_numbers(values: np.ndarray, width: int) -> np.ndarray:
    """Each number in ``width`` bits, one after the other."""
    bits = np.empty((len(values), width), np.uint8)
    for i in range(width):
        bits[:, i] = values >> i & 1
    return _to_words(bits.ravel())


def packed_at(data: np.ndarray, width: int, index: np.ndarray) -> np.ndarray:
    if not width:
        return np.zeros(len(index), np.int64)
    bit = index * width
    word, shift = bit >> 6, (bit & 63).astype(np.uint64)
    above = np.where(shift > 0, data[word + 1] << (np.uint64(64) - np.maximum(shift, np.uint64(1))), np.uint64(0))
    return ((data[word] >> shift | above) & np.uint64((1 << width) - 1)).astype(np.int64)


def _nth_one(words: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Place of the n-th set bit (from 0) of each 64-bit number."""
    place = np.zeros(len(words), np.int64)
    for width in (32, 16, 8, 4, 2, 1):
        ones = np.bitwise_count(words & np.uint64((1 << width) - 1)).astype(np.int64)
        beyond = n >= ones
        n = n - np.where(beyond, ones, 0)
        words = np.where(beyond, words >> np.uint64(width), words)
        place += np.where(beyond, width, 0)
    return place


def encode_monotone(values: np.ndarray, name: str) -> dict[str, np.ndarray]:
    """Elias-Fano code of numbers that never decrease."""
    width = max(0, int(values[-1] // len(values)).bit_length() - 1)
    bits = np.zeros(int(values[-1] >> width) + len(values) + 1, np.uint8)
    bits[(values >> width) + np.arange(len(values))] = 1
    high = _to_words(bits)
    ones = np.cumsum(np.bitwise_count(high), dtype=np.int64)
    return {
        f"{name}_width": np.array([width]),
        f"{name}_low": pack_numbers(values & ((1 << width) - 1), width) if width else np.zeros(1, np.uint64),
        f"{name}_high": high,
        f"{name}_before": np.concatenate([[0], ones[:-1]]),
    }


def monotone_at(arrays: dict[str, np.ndarray], name: str, index: np.ndarray) -> np.ndarray:
    high, before = arrays[f"{name}_high"], arrays[f"{name}_before"]
    width = int(arrays[f"{name}_width"][0])
    word = np.searchsorted(before, index, "right") - 1
    place = word * 64 + _nth_one(high[word], index - before[word])
    return (place - index) << width | packed_at(arrays[f"{name}_low"], width, index)


def quantise(values: np.ndarray, name: str) -> dict[str, np.ndarray]:
    """One byte for each number; the 256 levels hold equally many numbers."""
    edges = np.unique(np.quantile(values, np.linspace(0, 1, 257)[1:-1]))
    codes = np.searchsorted(edges, values)
    n = np.bincount(codes, minlength=len(edges) + 1)
    return {
        f"{name}_codes": codes.astype(np.uint8),
        f"{name}_levels": np.bincount(codes, values, len(edges) + 1) / np.maximum(n, 1),
    }


@dataclass
class NgramTrie:
    """Successors of the contexts ``first`` to ``first + n - 1``."""

    arrays: dict[str, np.ndarray]

    @classmethod
    def build(
        cls, contexts: np.ndarray, successors: np.ndarray, log_probability: np.ndarray,
        backoff_contexts: np.ndarray, log_backoff: np.ndarray,
    ) -> NgramTrie:
        """From rows sorted by context and successor, and each context's backoff weight."""
        first, last = int(contexts[0]), int(contexts[-1])
        pointers = np.searchsorted(contexts, np.arange(first, last + 2))
        backoff = np.zeros(last - first + 1)
        backoff[backoff_contexts - first] = log_backoff
        width = max(1, int(successors.max()).bit_length())
        return cls(
            {
                "first": np.array([first]),
                "width": np.array([width]),
                "successors": pack_numbers(successors, width),
                **encode_monotone(pointers, "pointers"),
                **quantise(log_probability, "probability"),
                **quantise(backoff, "backoff"),
            }
        )

    @classmethod
    def read(cls, buffer) -> NgramTrie:
        return cls(unpack_arrays(buffer))

    def to_bytes(self) -> bytes:
        return pack_arrays(self.arrays)

    @property
    def first(self) -> int:
        return int(self.arrays["first"][0])

    def log_backoff(self, contexts: np.ndarray) -> np.ndarray:
        """The weight of each context for successors that it lacks; 0 for unknown contexts."""
        place, codes = contexts - self.first, self.arrays["backoff_codes"]
        known = (place >= 0) & (place < len(codes))
        return np.where(known, self.arrays["backoff_levels"][codes[np.where(known, place, 0)]], 0.0)

    def log_probability(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """log10 of each word's probability after its context, NaN where the pair is not held."""
        place = contexts - self.first
        found = np.full(len(words), np.nan)
        active = np.flatnonzero((place >= 0) & (place < len(self.arrays["backoff_codes"])))
        low = monotone_at(self.arrays, "pointers", place[active])
        high = monotone_at(self.arrays, "pointers", place[active] + 1)
        data, width = self.arrays["successors"], int(self.arrays["width"][0])
        while len(active):
            left = low < high
            active, low, high = active[left], low[left], high[left]
            middle = (low + high) >> 1
            value = packed_at(data, width, middle)
            wanted = words[active]
            hit = value == wanted
            found[active[hit]] = self.arrays["probability_levels"][self.arrays["probability_codes"][middle[hit]]]
            low = np.where(value < wanted, middle + 1, low)
            high = np.where(hit, low, np.where(value > wanted, middle, high))
        return found
