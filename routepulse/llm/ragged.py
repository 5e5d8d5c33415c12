"""Words and word sequences of many texts at once, as flat numpy arrays.

A batch of texts is one byte buffer with offsets. Words are maximal runs of bytes other than space and
the control characters 9 to 13; they, and sequences of them, are named by 64-bit hashes computed for the
whole batch with running sums, so no Python object exists per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[ord("A") : ord("Z") + 1] = _BYTE_VALUES[ord("a") : ord("z") + 1]
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_powers = {b: np.ones(1, dtype=np.uint64) for b in (_BASE, _INVERSE)}


def _power(base: int, n: int) -> np.ndarray:
    """base**0 to base**(n-1), modulo 2**64."""
    if len(_powers[base]) < n:
        steps = np.full(1 << (n - 1).bit_length(), base, dtype=np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole value, in place."""
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class SpanHasher:
    """Hashes of spans values[start:end] that do not depend on where a span lies."""

    def __init__(self, values: np.ndarray) -> None:
        self.sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * _power(_BASE, len(values)), out=self.sums[1:])
        self.shift = _power(_INVERSE, len(values) + 1)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.shift[starts])


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return SpanHasher(values)(starts, ends)


def find(values: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each value stands in a sorted table, and whether it is there."""
    if not len(table):
        return np.zeros(len(values), dtype=np.int64), np.zeros(len(values), dtype=bool)
    at = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return at, table[at] == values


class Memory:
    """What has been worked out for hashes so far; it starts anew when it holds more than `most`."""

    def __init__(self, kind: type, most: int = 1_000_000) -> None:
        self.kind, self.most = kind, most
        self.hashes, self.values = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=kind)

    def look_up(self, hashes: np.ndarray, work_out: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """The value of each hash; work_out gives those of the rows that are new. Hashes must differ."""
        at, seen = find(hashes, self.hashes)
        out = np.zeros(len(hashes), dtype=self.kind)
        out[seen] = self.values[at[seen]]
        new = np.flatnonzero(~seen)
        if len(new):
            out[new] = work_out(new)
            if len(self.hashes) > self.most:
                self.hashes, self.values = self.hashes[:0], self.values[:0]
            both = np.concatenate([self.hashes, hashes[new]])
            order = np.argsort(both, kind="stable")
            self.hashes, self.values = both[order], np.concatenate([self.values, out[new]])[order]
        return out


@dataclass
class Words:
    """The words of a batch: text k has the words first[k] to first[k + 1]."""

    data: np.ndarray  # the bytes of all texts
    starts: np.ndarray  # where each word starts in data
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts (as word numbers) and hashes of all sequences of `size` words within one text."""
        n = np.maximum(self.counts - size + 1, 0)
        at = ranges(self.first[:-1], n)
        if not len(at):
            return at, np.zeros(0, dtype=np.uint64)
        return at, span_hashes(self.hashes, at, at + size)

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of each text's word sequences of `size` words, and how many each text has.

        A text with fewer words gives its whole sequence as one; a text without words gives none.
        """
        n = np.where(self.counts >= size, self.counts - size + 1, np.minimum(self.counts, 1))
        at = ranges(self.first[:-1], n)
        if not len(at):
            return np.zeros(0, dtype=np.uint64), n
        ends = np.minimum(at + size, np.repeat(self.first[1:], n))
        return span_hashes(self.hashes, at, ends), n


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of each range, one range after the other."""
    before = np.cumsum(counts) - counts
    return np.arange(counts.sum()) + np.repeat(starts - before, counts)


def words_of(texts: pa.Array, fold_case: bool = False) -> Words:
    """Find and hash the words of texts (null: no text); fold_case hashes A-Z as a-z."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    if not len(data):
        none = np.zeros(0, dtype=np.int64)
        return Words(data, none, none, np.zeros(len(texts) + 1, dtype=np.int64), none.astype(np.uint64))
    space = _SPACE[data]
    after_space, before_space = np.ones(len(data), dtype=bool), np.ones(len(data), dtype=bool)
    after_space[1:], before_space[:-1] = space[:-1], space[1:]
    after_space[offsets[:-1][offsets[:-1] < len(data)]] = True
    before_space[offsets[1:][offsets[1:] > 0] - 1] = True
    starts = np.flatnonzero(after_space & ~space)
    ends = np.flatnonzero(before_space & ~space) + 1
    hashes = span_hashes((_LOWER_VALUES if fold_case else _BYTE_VALUES)[data], starts, ends)
    return Words(data, starts, ends, np.searchsorted(starts, offsets), hashes)


def slices(batch: pa.RecordBatch, column: str, most_bytes: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about most_bytes of text; one longer text is a run of its own."""
    if not len(batch):
        return
    sizes = np.asarray(pc.binary_length(batch.column(column)).fill_null(0), dtype=np.int64)
    part = np.cumsum(sizes) // most_bytes
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), len(batch)]
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        yield batch.slice(a, b - a)
