"""Words of whole texts and their 64-bit hashes, computed on Arrow buffers with numpy.

A word is a maximal run of characters outside ``\\x20`` and ``\\x09-\\x0D``. Hashes take
A-Z as a-z unless asked otherwise. Work is done on all texts of a batch at once, so no
Python runs per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

U64 = np.uint64
STEP = U64(0x9E3779B97F4A7C15)
_BASE = U64(0xD6E8FEB86659FD93)
_BASE_INVERSE = U64(pow(0xD6E8FEB86659FD93, -1, 1 << 64))
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


with np.errstate(over="ignore"):
    _BYTES = mix(np.arange(1, 257, dtype=U64) * STEP)
_LOWER = _BYTES.copy()
_LOWER[0x41:0x5B] = _BYTES[0x61:0x7B]


@dataclass
class Words:
    """Words of a batch of texts: byte spans into ``data`` and, per text, its word range."""

    data: np.ndarray  # bytes of all texts
    text_at: np.ndarray  # byte offsets of the texts, one more than texts
    start: np.ndarray  # first byte of each word
    end: np.ndarray  # byte after each word
    first: np.ndarray  # word offsets of the texts, one more than texts

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        """The text's number of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def as_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and each text's offsets; a null is an empty text."""
    texts = as_array(texts).cast(pa.large_string()).fill_null("")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if len(at) == 0:
        at = np.zeros(1, np.int64)
    flat = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return flat[at[0] : at[-1]], at - at[0]


def find_words(texts: pa.Array | pa.ChunkedArray, between: np.ndarray = SPACE) -> Words:
    """Runs of bytes outside ``between`` (a flag for each byte value), in every text."""
    data, at = text_bytes(texts)
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(between[data], out=inside[1:-1])
    begins = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    filled = np.flatnonzero(np.diff(at))  # texts may touch without a space between
    begins[at[filled]] = inside[1:-1][at[filled]]
    ends[at[filled + 1] - 1] = inside[1:-1][at[filled + 1] - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(data, at, start, end, np.searchsorted(start, at))


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray,
                lower: bool = True, block: int = 1 << 21) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; spans are in order and don't overlap."""
    out = np.empty(len(start), U64)
    table = _LOWER if lower else _BYTES
    i = 0
    with np.errstate(over="ignore"):
        powers = inverse = np.ones(1, U64)
        while i < len(start):
            j = max(i + 1, int(np.searchsorted(end, start[i] + block, side="right")))
            a, b = int(start[i]), int(end[j - 1])
            if len(powers) < b - a + 1:
                powers = np.full(b - a + 1, _BASE, U64)
                powers[0] = 1
                inverse = np.full(b - a + 1, _BASE_INVERSE, U64)
                inverse[0] = 1
                powers, inverse = np.cumprod(powers), np.cumprod(inverse)
            sums = np.zeros(b - a + 1, U64)
            np.cumsum(table[data[a:b]] * powers[: b - a], out=sums[1:])
            s, e = start[i:j] - a, end[i:j] - a
            out[i:j] = mix((sums[e] - sums[s]) * inverse[s] + (e - s).astype(U64))
            i = j
    return out


def word_hashes(words: Words, lower: bool = True) -> np.ndarray:
    return span_hashes(words.data, words.start, words.end, lower)


def run_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of every ``n`` neighbouring values, in order; the text limits are the caller's."""
    if len(hashes) < n:
        return np.zeros(0, U64)
    with np.errstate(over="ignore"):
        out = hashes[: len(hashes) - n + 1].copy()
        for k in range(1, n):
            out = out * STEP + hashes[k : len(hashes) - n + 1 + k]
        return mix(out)


def shingles(words: Words, hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``n``-word shingle hashes of each text, ascending, and the texts' offsets.

    A text of fewer words, but not none, has its whole word sequence as its one shingle.
    """
    count = words.counts
    size = np.where(count >= n, count - n + 1, np.minimum(count, 1))
    at = np.concatenate([[0], np.cumsum(size)])
    value = np.empty(at[-1], U64)
    long = np.repeat(count >= n, size)
    runs, text = run_hashes(hashes, n), words.text_of()
    value[long] = runs[text[: len(runs)] == text[n - 1 :]] if len(runs) else runs
    for t in np.flatnonzero((count > 0) & (count < n)):
        value[at[t]] = _sequence(hashes[words.first[t] : words.first[t + 1]])
    for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
        value[a:b].sort()
    new = np.ones(len(value), bool)
    new[1:] = value[1:] != value[:-1]
    new[at[:-1][size > 0]] = True
    return value[new], np.concatenate([[0], np.cumsum(new)])[at]


def _sequence(hashes: np.ndarray) -> U64:
    """One hash of a whole word sequence, apart from those of full shingles."""
    return mix(run_hashes(hashes, len(hashes)) + U64(len(hashes)))[0]


def text_parts(texts: pa.Array | pa.ChunkedArray, limit: int = 8 << 20) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring texts of about ``limit`` bytes, which bounds working memory."""
    _, at = text_bytes(texts)
    first = 0
    while first < len(at) - 1:
        last = max(first + 1, int(np.searchsorted(at, at[first] + limit, "right")) - 1)
        yield first, last
        first = last


def in_parts(batches: Iterable[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Batches cut to parts of bounded text size."""
    for batch in batches:
        for first, last in text_parts(batch[column]):
            yield batch.slice(first, last - first)


def part_by_part(function: Callable[[pa.Array], pa.Array], texts: pa.Array) -> pa.Array:
    """The results of a function of texts, computed in parts of bounded size."""
    parts = [function(texts.slice(a, b - a)) for a, b in text_parts(texts)]
    return pa.concat_arrays(parts) if parts else function(texts)
