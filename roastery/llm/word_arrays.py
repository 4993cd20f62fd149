"""Words of whole Arrow text columns as numpy arrays.

Texts stay in their Arrow buffers: a word is a pair of byte positions and a 64-bit
hash, so splitting and hashing cost a few vector operations per batch and no Python
object per word.  Words are runs of bytes other than the six ASCII white-space
characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_M1 = np.uint64(0x9E3779B97F4A7C15)
_M2 = np.uint64(0xC2B2AE3D27D4EB4F)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    values = values ^ (values >> np.uint64(32))
    values *= _M1
    values ^= values >> np.uint64(29)
    values *= _M2
    values ^= values >> np.uint64(32)
    return values


@dataclass
class Words:
    """Words of a batch; ``first[i]:first[i + 1]`` are the words of text ``i``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """One 64-bit hash per word, read eight bytes at a time."""
        rows = np.lib.stride_tricks.sliding_window_view(self.data, 8)
        left = self.ends - self.starts
        out = left.astype(np.uint64) * _M2
        at, where = self.starts, None
        while len(at):
            chunk = rows[at].view("<u8").ravel()
            short = np.minimum(left, 8).astype(np.uint64)
            chunk &= np.uint64(0xFFFFFFFFFFFFFFFF) >> (np.uint64(64) - np.uint64(8) * short)
            if where is None:
                out = mix(out ^ chunk)
                where = np.flatnonzero(left > 8)
                at, left = at[where] + 8, left[where] - 8
            else:
                out[where] = mix(out[where] ^ chunk)
                more = left > 8
                where, at, left = where[more], at[more] + 8, left[more] - 8
        return out


def text_slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in consecutive slices of about ``size`` bytes of text; a longer text is a slice of its own."""
    if not batch.num_rows:
        return
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths.astype(np.int64))
    start = 0
    while start < batch.num_rows:
        base = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, base + size, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def split_words(texts: pa.Array, lower: bool = False, gaps: np.ndarray = _SPACE) -> Words:
    """Word positions of every text; null and empty texts have none.

    ``lower`` folds A-Z; ``gaps`` marks the bytes between words, white space by default.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    low, high = int(offsets[0]), int(offsets[-1])
    data = np.zeros(high - low + 8, dtype=np.uint8)
    if high > low:
        data[:-8] = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[low:high]
    offsets = offsets - low
    if lower:
        data = _LOWER[data]
    inside = ~gaps[data]
    inside[-8:] = False
    size = len(data) - 8
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < size)]
    begins[edges] = inside[edges]
    stops[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` consecutive word hashes (by doubling); shorter input gives none."""
    if len(hashes) < length:
        return np.empty(0, dtype=np.uint64)
    power, span, out, covered = hashes, 1, None, 0
    while True:
        if length & span:
            if out is None:
                out, covered = power, span
            else:
                n = len(hashes) - covered - span + 1
                out = mix(out[:n] * _M1 + power[covered : covered + n])
                covered += span
        if covered == length:
            return out
        n = len(power) - span
        power = mix(power[:n] * _M1 + power[span:])
        span *= 2


def char_grams(words: Words, chosen: np.ndarray, length: int, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed character grams of the chosen words and how many each has: one from every byte, cut at the word's end."""
    sizes = (words.ends - words.starts)[chosen]
    ends = np.repeat(words.ends[chosen], sizes)
    at = np.arange(sizes.sum()) + np.repeat(words.starts[chosen] - np.cumsum(sizes) + sizes, sizes)
    codes = np.zeros(len(at), dtype=np.uint64)
    for k in range(length):
        inside = at + k < ends
        codes = codes << np.uint64(8) | np.where(inside, words.data[np.where(inside, at + k, 0)], 0).astype(np.uint64)
    return (mix(codes) % np.uint64(buckets)).astype(np.int64), sizes


def signed(values: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's long."""
    return values.view(np.int64)
