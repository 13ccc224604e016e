"""The gap-weighted subsequence kernel (Lodhi et al., 2002), between words and landmarks.

Each word is padded with boundary markers and represented by its three-character subsequences.
A subsequence's weight decays with every skipped character, so the representation is robust to an
inserted or deleted letter. Subsequences that skip more than two characters have little weight and
are pruned, which makes the cost linear in word length.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa

from pricewright.llm.arrays import (
    iter_batch_slices,
    positions_in_row,
    lengths_to_row_indices,
)

DECAY = 0.7
MAX_SKIPPED = 2
# Exponent applied to the cosine similarity, so that unrelated words contribute almost nothing.
DEGREE = 3

_CODE_POINT_BITS = 21
_CHARS_PER_BATCH = 2**12
_MIN_EIGENVALUE = 1e-6


class Landmarks:
    """Landmark words for kernel evaluation, with an inverted index on their subsequences."""

    def __init__(self, words: Sequence[str]) -> None:
        self.words = list(words)
        word_indices, subsequences, subsequence_ids, weights = _subsequences(self.words)
        order = np.argsort(subsequences[subsequence_ids], kind="stable")
        self._subsequences = subsequences[subsequence_ids][order]
        self._owners = word_indices[order]
        self._weights = weights[order]

    def kernel(self, words: Sequence[str]) -> Iterator[np.ndarray]:
        """Yield the word-by-landmark kernel matrix in row batches, with values from 0 to 1."""
        for row_slice in iter_batch_slices(
            [len(word) + 2 for word in words], _CHARS_PER_BATCH
        ):
            word_indices, subsequences, subsequence_ids, weights = _subsequences(
                words[row_slice]
            )
            match_starts = np.searchsorted(self._subsequences, subsequences, "left")[
                subsequence_ids
            ]
            n_matches = (
                np.searchsorted(self._subsequences, subsequences, "right")[
                    subsequence_ids
                ]
                - match_starts
            )
            match_indices = np.repeat(match_starts, n_matches) + positions_in_row(
                n_matches
            )
            shape = (row_slice.stop - row_slice.start, len(self.words))
            cosines = np.bincount(
                np.repeat(word_indices * shape[1], n_matches)
                + self._owners[match_indices],
                np.repeat(weights, n_matches) * self._weights[match_indices],
                minlength=shape[0] * shape[1],
            )
            cosines = cosines.astype(np.float32).reshape(shape)
            yield cosines * cosines ** (DEGREE - 1)

    def nystrom_map(self) -> np.ndarray:
        """Return the Nystrom projection matrix, which maps kernel values to features.

        Dot products of those features approximate the kernel.
        """
        gram = np.vstack([np.zeros((0, len(self.words))), *self.kernel(self.words)])
        eigvals, eigvecs = np.linalg.eigh(gram)
        return eigvecs[:, eigvals > _MIN_EIGENVALUE] / np.sqrt(
            eigvals[eigvals > _MIN_EIGENVALUE]
        )


def _subsequences(words: Sequence[str]) -> tuple[np.ndarray, ...]:
    """Encode words as L2-normalised sparse vectors in coordinate (COO) format.

    Returns word indices, the subsequence vocabulary, ids into that vocabulary, and weights.
    """
    text = "".join(f" {word} " for word in words)
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
    char_to_word = lengths_to_row_indices(
        np.array([len(word) + 2 for word in words], int)
    )
    subsequence_keys, word_skip_keys = [], []
    for middle, last in combinations(range(1, 3 + MAX_SKIPPED), 2):
        starts = np.flatnonzero(char_to_word[:-last] == char_to_word[last:])
        pairs = code_points[starts] << _CODE_POINT_BITS | code_points[starts + middle]
        subsequence_keys.append(pairs << _CODE_POINT_BITS | code_points[starts + last])
        word_skip_keys.append(char_to_word[starts] << 40 | last - 2)
    encoded = pa.array(np.concatenate(subsequence_keys)).dictionary_encode()
    # Sort by (word, subsequence, skip count) to group repeated subsequences within each word.
    entries = np.sort(
        np.concatenate(word_skip_keys)
        | encoded.indices.to_numpy().astype(np.int64) << 8
    )
    group_starts = np.flatnonzero(np.diff(entries >> 8, prepend=-1))
    weights = np.add.reduceat(
        (DECAY ** np.arange(MAX_SKIPPED + 1))[entries & 0xFF], group_starts
    )
    word_indices = entries[group_starts] >> 40
    subsequence_ids = entries[group_starts] >> 8 & 0xFFFFFFFF
    weights /= np.sqrt(np.bincount(word_indices, weights**2))[word_indices]
    return word_indices, encoded.dictionary.to_numpy(), subsequence_ids, weights
