"""Whole texts of an Arrow batch as byte arrays, so that words are found and hashed without a loop per word.

A word is a run of bytes other than space and the control characters 0x09 to 0x0D. In UTF-8 those bytes never
occur inside a longer character, so byte positions give the same words as characters do.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are handled together up to about this many bytes; a longer text is handled alone.
BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_MASK = (1 << 64) - 1

IS_BREAK = np.zeros(256, dtype=bool)
IS_BREAK[[9, 10, 11, 12, 13, 32]] = True

_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, length: int) -> np.ndarray:
    """base ** 0, base ** 1, ... modulo 2 ** 64; kept by the worker and extended when a longer text arrives."""
    table = _powers.get(base)
    if table is None or len(table) < length:
        factors = np.full(max(length, BLOCK_BYTES + 2), base, dtype=np.uint64)
        factors[0] = 1
        table = _powers[base] = np.multiply.accumulate(factors)
    return table


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit (a one-to-one map)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class TextBlock:
    """Some texts, each followed by one space, with the byte bounds of texts and words.

    Words of text ``i`` are ``first_word[i]`` up to ``first_word[i + 1]``; rows ``low`` to ``high`` of the batch
    are held.
    """

    low: int
    high: int
    data: np.ndarray
    text_start: np.ndarray
    text_end: np.ndarray
    word_start: np.ndarray
    word_end: np.ndarray
    first_word: np.ndarray
    _sums: np.ndarray | None = None

    @property
    def word_text(self) -> np.ndarray:
        """For each word, the index of its text in this block."""
        return np.repeat(np.arange(self.high - self.low), np.diff(self.first_word))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit Rabin-Karp hashes of byte spans; equal bytes give equal hashes wherever they stand."""
        if self._sums is None:
            n = len(self.data)
            self._sums = np.zeros(n + 1, dtype=np.uint64)
            np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * _power_table(_BASE, n)[:n], out=self._sums[1:])
        raw = (self._sums[ends] - self._sums[starts]) * _power_table(_INVERSE, len(self.data))[starts]
        return mix(raw + (ends - starts).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))

    def word_hashes(self) -> np.ndarray:
        return self.hashes(self.word_start, self.word_end)

    def totals(self, per_byte: np.ndarray) -> np.ndarray:
        """Sum of a per-byte value over each text."""
        sums = np.zeros(len(per_byte) + 1, dtype=np.int64)
        np.cumsum(per_byte, out=sums[1:])
        return sums[self.text_end] - sums[self.text_start]


def window_hashes(word_hash: np.ndarray, size: int) -> np.ndarray:
    """Rabin-Karp hash of every run of ``size`` words, by index of its first word."""
    n = len(word_hash) - size + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    total = word_hash[:n].copy()
    for k in range(1, size):
        total *= np.uint64(_BASE)
        total += word_hash[k : k + n]
    return mix(total)


def window_starts(first_word: np.ndarray, size: int) -> np.ndarray:
    """Indexes of the words at which a run of ``size`` words of one text begins."""
    counts = np.maximum(np.diff(first_word) - size + 1, 0)
    before = np.cumsum(counts) - counts
    return np.arange(counts.sum()) - np.repeat(before, counts) + np.repeat(first_word[:-1], counts)


def as_bytes(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Each text in UTF-8; a null text is empty."""
    return [x or b"" for x in column.cast(pa.binary() if column.type != pa.large_string() else pa.large_binary()).to_pylist()]


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut a batch's texts into blocks of at most ``limit`` bytes or one text."""
    texts = as_bytes(column)
    low = 0
    while low < len(texts):
        high, size = low + 1, len(texts[low])
        while high < len(texts) and size + len(texts[high]) <= limit:
            size += len(texts[high])
            high += 1
        yield _block(texts[low:high], low)
        low = high


def _block(texts: list[bytes], low: int) -> TextBlock:
    data = np.frombuffer(b" ".join(texts) + b" ", dtype=np.uint8)
    sizes = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    text_end = np.cumsum(sizes + 1) - 1
    text_start = text_end - sizes
    breaks = IS_BREAK[data]
    edges = np.flatnonzero(np.diff(np.concatenate(([True], breaks))))
    word_start, word_end = edges[0::2], edges[1::2]
    first_word = np.append(np.searchsorted(word_start, text_start), len(word_start))
    return TextBlock(low, low + len(texts), data, text_start, text_end, word_start, word_end, first_word)


def gram_frequencies(block: TextBlock, bounds: np.ndarray, first_word: np.ndarray, buckets: int) -> np.ndarray:
    """Hashed n-gram frequencies of consecutive parts of a block, as square roots, one row per part.

    The first ``buckets`` columns hold single words and pairs of neighbours, the next as many runs of three bytes, and
    each half's squares add up to one. ``bounds`` and ``first_word`` give where each part begins, in bytes and in
    words, with one closing entry.
    """
    parts = len(bounds) - 1
    part_of_word = np.repeat(np.arange(parts), np.diff(first_word))
    words = block.word_hashes()
    pairs = mix(words[:-1] * np.uint64(3) + words[1:])[part_of_word[:-1] == part_of_word[1:]]
    in_part = np.concatenate((part_of_word, part_of_word[:-1][part_of_word[:-1] == part_of_word[1:]]))
    word_cells = in_part * buckets + (np.concatenate((words, pairs)) % np.uint64(buckets)).astype(np.int64)

    data = block.data.astype(np.uint32)
    runs = (data[:-2] + (data[1:-1] << np.uint32(8)) + (data[2:] << np.uint32(16))) * np.uint32(0x9E3779B1)
    part_of_byte = np.repeat(np.arange(parts), np.diff(bounds))
    whole = part_of_byte[:-2] == part_of_byte[2:]  # a run that reaches into the next part belongs to neither
    byte_cells = part_of_byte[:-2][whole] * buckets + ((runs[whole] >> np.uint32(15)) % np.uint32(buckets)).astype(np.int64)

    out = np.empty((parts, 2 * buckets), dtype=np.float32)
    for side, cells in enumerate((word_cells, byte_cells)):
        counts = np.bincount(cells, minlength=parts * buckets).reshape(parts, buckets)
        total = np.maximum(counts.sum(axis=1, keepdims=True), 1)
        out[:, side * buckets : (side + 1) * buckets] = np.sqrt(counts / total)
    return out
