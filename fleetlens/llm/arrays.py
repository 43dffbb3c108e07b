"""Words of many texts at once, as numpy arrays, for functions that run in tasks.

Texts are taken in chunks of whole texts, so memory stays near CHUNK_BYTES times
a small factor, or that of the longest text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
#: Bytes whose words are hashed at a time.
HASH_BYTES = 1 << 17
#: Odd multipliers for hashes modulo 2**64.
BASE, MIX_1, MIX_2 = 0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB

_bytes = np.arange(256)
_upper = (_bytes >= 65) & (_bytes <= 90)
#: Bytes with A-Z in lower case.
LOWER = np.where(_upper, _bytes + 32, _bytes).astype(np.uint8)
#: Bytes of words that white space separates.
SPACED = ~((_bytes == 32) | ((_bytes >= 9) & (_bytes <= 13)))
#: Bytes of words made of letters and digits, where every byte of a non-ASCII character counts as a letter.
ALPHANUMERIC = (_bytes >= 128) | _upper | ((_bytes >= 97) & (_bytes <= 122)) | ((_bytes >= 48) & (_bytes <= 57))


@dataclass
class Chunk:
    """Rows first to last of a batch, their texts' bytes one after another, and where each begins."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


def slices(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """``batches`` in parts of at most ``rows`` rows, so that what is derived from them at a time stays small."""
    for batch in batches:
        for first in range(0, batch.num_rows, rows):
            yield batch.slice(first, rows)


def chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Cut a string array into chunks of about ``limit`` bytes; null counts as empty text."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        last = min(last, len(texts))
        yield Chunk(first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def word_spans(chunk: Chunk, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end bytes of all words (runs of ``letters`` within a text), and each text's first word with the total at the end."""
    inside = letters[chunk.data]
    edges = chunk.offsets[(chunk.offsets > 0) & (chunk.offsets < len(inside))]
    begins, finishes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    finishes[:-1] &= ~inside[1:]
    begins[edges] = inside[edges]
    finishes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    return starts, ends, np.searchsorted(starts, chunk.offsets)


def _powers(base: int, size: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64."""
    factors = np.full(size, base, np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(MIX_1)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(MIX_2)
    return x ^ (x >> np.uint64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each data[start:end], equal for equal bytes wherever they stand."""
    powers, inverses = _powers(BASE, len(data)), _powers(pow(BASE, -1, 1 << 64), len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers, out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """``span_hashes`` of words that follow each other, taken HASH_BYTES at a time, as the arrays behind them are 40 times as large."""
    cuts = np.unique(np.append(np.searchsorted(starts, np.arange(0, len(data), HASH_BYTES)), len(starts)))
    parts = [span_hashes(data[starts[i] : ends[j - 1]], starts[i:j] - starts[i], ends[i:j] - starts[i]) for i, j in zip(cuts[:-1], cuts[1:])]
    return np.concatenate([np.empty(0, np.uint64), *parts])


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` consecutive word hashes, by its first word."""
    count = max(0, len(words) - length + 1)
    runs = np.zeros(count, np.uint64)
    for k in range(length):
        runs = runs * np.uint64(MIX_1) + words[k : k + count]
    return mixed(runs)
