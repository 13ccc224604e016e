"""Vectorized tokenization and n-gram hashing for text batches, without per-word Python objects."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from pricewright.llm.arrays import (
    sliding_uint64,
    to_utf8_bytes,
    mix64,
    lengths_to_offsets,
    positions_in_row,
    lengths_to_row_indices,
    find_true_runs,
)

_SPACE = ord(" ")
# Byte translation tables for tokenization. Each maps its separators to a space.
WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
WHITESPACE_TO_SPACE_LOWER = WHITESPACE_TO_SPACE.lower()
PUNCTUATION_TO_SPACE_LOWER = bytes(
    code if code > 127 or chr(code).isalnum() else _SPACE for code in range(256)
).lower()

# Must be odd to be invertible modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15
_PREFIX_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


class Words:
    """A tokenized batch of texts, with words indexed consecutively across the batch.

    Word ``i`` is ``data[starts[i]:ends[i]]`` and belongs to text ``text_of[i]``. Text ``t`` has
    ``counts[t]`` words, starting at word index ``first[t]`` and byte offset ``text_starts[t]``.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes) -> None:
        encoded = to_utf8_bytes(texts)
        self.data = b" ".join(encoded).translate(translation_table)
        self.text_starts = lengths_to_offsets([len(text) + 1 for text in encoded])
        self.starts, self.ends = find_true_runs(
            np.frombuffer(self.data, np.uint8) != _SPACE
        )
        self.first = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.first)
        self.text_of = lengths_to_row_indices(self.counts)
        self.hashes = self._hash_words()
        self._sums = np.zeros(len(self.hashes) + 1, np.uint64)
        np.cumsum(self.hashes * self._powers(_HASH_BASE), out=self._sums[1:])
        self._inverse_powers = self._powers(pow(_HASH_BASE, -1, 2**64))

    def windows(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` words that lies within one text."""
        n_windows = max(0, len(self.text_of) - width + 1)
        return np.flatnonzero(self.text_of[:n_windows] == self.text_of[width - 1 :])

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and width of each shingle.

        A non-empty text with fewer than ``width`` words produces a single shorter shingle.
        """
        widths = np.minimum(self.counts, width)
        n_shingles = np.where(self.counts > 0, self.counts - widths + 1, 0)
        start_indices = np.repeat(self.first[:-1], n_shingles) + positions_in_row(
            n_shingles
        )
        return start_indices, np.repeat(widths, n_shingles)

    def run_hashes(
        self, start_indices: np.ndarray, widths: np.ndarray | int
    ) -> np.ndarray:
        """Return a signed 64-bit hash of each n-gram that depends only on its words."""
        sums = self._sums[start_indices + widths] - self._sums[start_indices]
        return mix64(sums * self._inverse_powers[start_indices]).view(np.int64)

    def run(self, start_index: int, width: int) -> bytes:
        """Return the n-gram at ``start_index``, with its words joined by single spaces."""
        return b" ".join(
            self.data[
                self.starts[start_index] : self.ends[start_index + width - 1]
            ].split()
        )

    def _powers(self, base: int) -> np.ndarray:
        return np.cumprod(np.full(len(self.hashes), base, np.uint64))

    def _hash_words(self) -> np.ndarray:
        """Hash each word by summing its 8-byte chunk hashes, salted by distance from the end."""
        byte_windows = sliding_uint64(self.data)

        def hash_chunks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            remaining_bytes = ends - starts
            chunks = (
                byte_windows[starts] & _PREFIX_MASKS[np.minimum(remaining_bytes, 8)]
            )
            return mix64(
                chunks + remaining_bytes.view(np.uint64) * np.uint64(_HASH_BASE)
            )

        hashes = hash_chunks(self.starts, self.ends)
        long_word_ids = np.flatnonzero(self.ends - self.starts > 8)
        n_extra_chunks = (
            self.ends[long_word_ids] - self.starts[long_word_ids] - 1
        ) // 8
        word_ids = np.repeat(long_word_ids, n_extra_chunks)
        extra_hashes = hash_chunks(
            self.starts[word_ids] + 8 * (positions_in_row(n_extra_chunks) + 1),
            self.ends[word_ids],
        )
        hashes[long_word_ids] += np.add.reduceat(
            extra_hashes, lengths_to_offsets(n_extra_chunks)[:-1]
        )
        return hashes
