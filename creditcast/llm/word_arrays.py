"""Words of many texts at once, as numpy arrays over their UTF-8 bytes.

Blanks and letters ``A-Z`` are single bytes in UTF-8, so words can be cut and
lower-cased without decoding. A word's hash is a polynomial over its bytes,
taken from prefix sums; hashes of word sequences (Rabin-Karp fingerprints) are
polynomials over word hashes. All arithmetic is modulo 2^64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are worked on in stretches of about this many bytes; one text is never cut.
STRETCH_BYTES = 1 << 20

_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20
_BYTE_CODES = np.random.default_rng(20170).integers(1, 2**63, 256, dtype=np.uint64)
#: Odd bases, each with its inverse modulo 2^64.
_BYTE_BASE, _WORD_BASE = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base^0 .. base^(n-1), kept for the next call."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, STRETCH_BYTES * 2), base, np.uint64)
        known[0] = 1
        _powers[base] = np.multiply.accumulate(known)
    return _powers[base][:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit number."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _range_hashes(codes: np.ndarray, base: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _power(base, len(codes)), out=sums[1:])
    shift = _power(pow(base, -1, 1 << 64), len(codes) + 1)
    return mixed((sums[ends] - sums[starts]) * shift[starts] + (ends - starts).astype(np.uint64))


@dataclass
class WordStretch:
    """Words of consecutive rows; ``first`` has each row's first word, and the end."""

    rows: slice
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    @property
    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def window_starts(self, length: int) -> np.ndarray:
        """Every word at which a window of ``length`` words of one text begins."""
        rows = self.row_of_word
        n = len(rows) - length + 1
        return np.flatnonzero(rows[:n] == rows[length - 1 :]) if n > 0 else np.empty(0, np.int64)

    def sequence_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _range_hashes(self.hashes, _WORD_BASE, starts, ends)


def _text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    column = column.fill_null("")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8), bounds.astype(np.int64)


def word_stretches(column: pa.Array, lower: bool = False) -> Iterator[WordStretch]:
    """Cut a column of texts into words, a missing text having none."""
    if not len(column):
        return
    data, bounds = _text_bytes(column)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + STRETCH_BYTES, "right")) - 1)
        end = min(end, len(column))
        part, edges = data[bounds[row] : bounds[end]], bounds[row : end + 1] - bounds[row]
        inside = np.zeros(len(part) + 2, bool)
        inside[1:-1] = ~_BLANK[part]
        begins, stops = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
        filled = np.flatnonzero(np.diff(edges))
        begins[edges[filled]] |= inside[1 + edges[filled]]
        stops[edges[filled + 1] - 1] |= inside[edges[filled + 1]]
        starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        codes = _BYTE_CODES[_LOWER[part] if lower else part]
        yield WordStretch(
            slice(row, end), part, starts, ends, np.searchsorted(starts, edges),
            _range_hashes(codes, _BYTE_BASE, starts, ends),
        )
        row = end


def sliding(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """``best`` (minimum or maximum) of every ``width`` neighbours, by doubling."""
    done, out = 1, values
    while done < width:
        step = min(done, width - done)
        out = best(out[:-step], out[step:])
        done += step
    return out
