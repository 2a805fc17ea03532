"""Words and word windows of whole Arrow batches, as numpy arrays.

A word is a longest run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return. All functions work on the UTF-8
bytes of many texts at once, so no Python loop runs over words. Hashes have 64
bits; equal words and windows always have equal hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: The same pattern for Spark's regular expressions.
WORD = r"[^\x20\x09-\x0D]+"

#: Texts are handled in slices of about so many bytes, which bounds the memory of a task.
SLICE_BYTES = 2_000_000

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_RANDOM = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_RANDOM[_SPACE] = 0
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> np.ndarray:
    """The first n powers of the hash base, modulo 2**64."""
    return np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(max(n - 1, 0), _BASE)]))


@dataclass
class Texts:
    """The words of some texts: bytes, each text's byte range, each word's byte range, each text's first word."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """Number of words of each text."""
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word: a polynomial over its bytes, modulo 2**64."""
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        origin = int(self.starts[0])
        starts = self.starts - origin
        data = self.data[origin:]
        place = np.arange(len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))
        longest = int((self.ends - self.starts).max())
        values = _RANDOM[data] * _powers(longest + 1)[np.minimum(place, longest)]
        return mix(np.add.reduceat(values, starts))

    def text_of(self, word: int) -> str:
        return self.data[self.starts[word] : self.ends[word]].tobytes().decode()


def find_words(column: pa.Array) -> Texts:
    """Words of a string column; a null counts as an empty text."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    if not len(column):
        offsets, data = np.zeros(1, np.int64), None
    else:
        offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    inside = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate([[False], inside[:-1]]) if len(data) else inside
    after = np.concatenate([inside[1:], [False]]) if len(data) else inside
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return Texts(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each word on; wrong where a window leaves its text, see ``whole_windows``.

    Windows are put together by doubling, from the hashes of their halves.
    """
    done, total, block, length = 0, np.zeros(len(words), np.uint64), words, 1
    while size:
        if size & 1:
            total = total + _power(done) * _ahead(block, done)
            done += length
        block = block + _power(length) * _ahead(block, length)
        length, size = length * 2, size >> 1
    return mix(total)


def _power(n: int) -> np.uint64:
    """The nth power of the base of window hashes."""
    return np.uint64(pow(int(_BASE) + 4, n, 2**64))


def _ahead(values: np.ndarray, by: int) -> np.ndarray:
    """values[i + by], and 0 beyond the end."""
    return np.concatenate([values[by:], np.zeros(min(by, len(values)), values.dtype)])


def whole_windows(first: np.ndarray, size: int) -> np.ndarray:
    """For each word: do ``size`` words of the same text start here?"""
    last = np.repeat(first[1:], np.diff(first))
    return np.arange(first[-1]) + size <= last


def sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """Least of the ``size`` values from each place on; places beyond the end don't count."""
    least, length = values, 1
    while length < size:
        step = min(length, size - length)
        ahead = np.concatenate([least[step:], least[len(least) - min(step, len(least)):]])
        least, length = np.minimum(least, ahead), length + step
    return least


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``SLICE_BYTES`` of text, or one text."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            done = sizes[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(sizes, done + SLICE_BYTES, "right")))
            yield batch.slice(at, end - at)
            at = end
