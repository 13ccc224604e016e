"""Similarity digests from statistically improbable features (Roussev, 2010).

Every sliding window over a text's UTF-8 bytes is ranked by how rare its entropy is in the corpus.
A window is selected as a feature if it is the rarest in enough of the neighbourhoods that contain
it. Features are inserted in text order into a sequence of small Bloom filters, and two digests are
compared by how far the bit overlap of their filters exceeds the overlap expected by chance.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from pricewright.llm.arrays import (
    sliding_uint64,
    to_utf8_bytes,
    mix64,
    lengths_to_offsets,
    positions_in_row,
    sliding_minimum,
)
from pricewright.llm.tasks import make_batch_udf, map_text_batches

# Half the usual window size for files, since many documents are only a few hundred bytes long.
WINDOW_BYTES = 32
# Each window belongs to WINDOW_BYTES neighbourhoods and must be the rarest in at least this many.
MIN_POPULARITY_SCORE = 8
FILTER_BYTES = 256
FEATURES_PER_FILTER = 160
BITS_PER_FEATURE = 5
# Entropy is scaled to the range [0, MAX_ENTROPY].
MAX_ENTROPY = 1000
# Horizontal rules, padding and other single-byte runs are rare but uninformative.
MIN_ENTROPY = 100

_FILTER_BITS = 8 * FILTER_BYTES
_INVALID_WINDOW_RANK = MAX_ENTROPY + 1
_BYTES_AT_ONCE = 2**16
_POSITION_BITS = 17
_FILTER_PAIRS_PER_BATCH = 2**15
# n * log2(n) in fixed point. Integer arithmetic keeps a window's entropy independent of its offset.
_N_LOG_N = np.array(
    [round(1024 * n * np.log2(max(n, 1))) for n in range(WINDOW_BYTES + 1)]
)


@dataclass(frozen=True)
class Fingerprinter:
    """Computes digests, which are comparable only if built with the same ``window_counts``."""

    window_counts: tuple[int, ...]

    @classmethod
    def fit(cls, docs: DataFrame) -> Fingerprinter:
        """Fit a histogram of window entropies over all texts."""

        def count_windows(batch: pa.RecordBatch) -> list:
            counts = np.bincount(_ByteWindows(batch["text"]).entropies)[
                :_INVALID_WINDOW_RANK
            ]
            return [np.flatnonzero(counts), counts[counts > 0]]

        batch_counts = map_text_batches(
            docs.select("text"), count_windows, "entropy bigint, n bigint"
        )
        totals = dict(batch_counts.groupBy("entropy").sum("n").collect())
        return cls(tuple(totals.get(entropy, 0) for entropy in range(MAX_ENTROPY + 1)))

    def ranks(self) -> np.ndarray:
        """Return each entropy value's rank: 0 for the rarest, with higher entropy first on ties."""
        entropies = np.arange(MAX_ENTROPY + 1)
        return np.argsort(
            np.lexsort((-entropies, self.window_counts, entropies < MIN_ENTROPY))
        )

    def digest(self, text: Column | str) -> Column:
        """Return a binary column with each text's concatenated Bloom filters.

        Identical texts have identical digests. A text shorter than one window yields a single
        feature, and a null or empty text yields an empty digest.
        """
        ranks = np.append(self.ranks(), _INVALID_WINDOW_RANK).astype(np.int32)
        return make_batch_udf(
            lambda texts: _ByteWindows(texts).digests(ranks), "binary"
        )(text)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Add a ``fingerprint`` column, using entropy frequencies fitted on ``docs``."""
    return docs.withColumn("fingerprint", Fingerprinter.fit(docs).digest("text"))


def fingerprint_similarity(digest: Column | str, other: Column | str) -> Column:
    """Return a symmetric similarity score from 0 to 1 for two digests.

    Each filter is scored against its best match in the other digest, and the scores are averaged,
    weighted by each filter's number of set bits. Identical digests score 1, even if empty or null.
    An empty digest scores 0 against a non-empty one.
    """

    def compare_batch(left_digests: pa.Array, right_digests: pa.Array) -> list[float]:
        return list(
            map(
                _compare_digests,
                to_utf8_bytes(left_digests),
                to_utf8_bytes(right_digests),
            )
        )

    return make_batch_udf(compare_batch, "double")(digest, other)


class _ByteWindows:
    """Sliding byte windows over a batch of concatenated texts."""

    def __init__(self, texts: pa.Array) -> None:
        # The padding byte 0xFF never occurs in valid UTF-8.
        padded = [
            text and text.ljust(WINDOW_BYTES, b"\xff") for text in to_utf8_bytes(texts)
        ]
        self._data = b"".join(padded)
        self._offsets = lengths_to_offsets([len(text) for text in padded])
        data = np.frombuffer(self._data, np.uint8)
        self.entropies = np.empty(len(data), np.int16)
        for start in range(0, len(data) - WINDOW_BYTES + 1, _BYTES_AT_ONCE):
            chunk_entropies = _compute_window_entropies(
                data[start : start + _BYTES_AT_ONCE + WINDOW_BYTES - 1]
            )
            self.entropies[start : start + len(chunk_entropies)] = chunk_entropies
        ends = self._offsets[self._offsets > 0]
        self.entropies[ends[:, None] - np.arange(1, WINDOW_BYTES)] = (
            _INVALID_WINDOW_RANK
        )

    def digests(self, ranks: np.ndarray) -> list[bytes]:
        starts = self._features(ranks)
        uint64_view = sliding_uint64(self._data)
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(0, WINDOW_BYTES, 8):
            hashes = mix64(~hashes ^ uint64_view[starts + offset])
        text_ids = np.searchsorted(self._offsets, starts, "right") - 1
        first_indices = np.sort(
            np.unique(hashes + text_ids.view(np.uint64), return_index=True)[1]
        )
        hashes = hashes[first_indices]
        text_ids = text_ids[first_indices]

        n_features = np.bincount(text_ids, minlength=len(self._offsets) - 1)
        filter_offsets = lengths_to_offsets(-(-n_features // FEATURES_PER_FILTER))
        filter_ids = (
            filter_offsets[text_ids]
            + positions_in_row(n_features) // FEATURES_PER_FILTER
        )
        bits = np.zeros((filter_offsets[-1], _FILTER_BITS), bool)
        for _ in range(BITS_PER_FEATURE):
            hashes, bit_indices = np.divmod(hashes, np.uint64(_FILTER_BITS))
            bits[filter_ids, bit_indices] = True
        return [
            filters.tobytes()
            for filters in np.split(np.packbits(bits, axis=1), filter_offsets[1:-1])
        ]

    def _features(self, ranks: np.ndarray) -> np.ndarray:
        """Return the start offsets of the feature windows. Rank ties go to the leftmost window.

        A neighbourhood never contains windows from two texts, because no valid window starts in
        the last ``WINDOW_BYTES - 1`` bytes of a text.
        """
        padding = WINDOW_BYTES - 1
        entropies = np.pad(
            self.entropies, padding, constant_values=_INVALID_WINDOW_RANK
        )
        features = [np.zeros(0, np.int64)]
        for start in range(0, len(self.entropies), _BYTES_AT_ONCE):
            chunk = entropies[start : start + _BYTES_AT_ONCE + 2 * padding]
            keys = ranks.take(chunk) << _POSITION_BITS | np.arange(
                len(chunk), dtype=np.int32
            )
            min_positions = sliding_minimum(keys, WINDOW_BYTES) & (
                2**_POSITION_BITS - 1
            )
            popularity = np.bincount(min_positions, minlength=len(chunk))
            is_feature = (popularity >= MIN_POPULARITY_SCORE) & (
                chunk != _INVALID_WINDOW_RANK
            )
            features.append(start + np.flatnonzero(is_feature[padding:-padding]))
        return np.concatenate(features)


def _compute_window_entropies(data: np.ndarray) -> np.ndarray:
    """Compute the scaled Shannon entropy of every window.

    The sum of n * log2(n) is updated incrementally: a byte entering or leaving a window changes it
    by an amount that depends only on that byte's count in the window.
    """
    n_preceding = np.zeros(len(data), np.uint8)
    n_following = np.zeros(len(data), np.uint8)
    for distance in range(1, WINDOW_BYTES):
        is_repeat = (data[distance:] == data[:-distance]).view(np.uint8)
        n_preceding[distance:] += is_repeat
        n_following[:-distance] += is_repeat
    increments = np.diff(_N_LOG_N).astype(np.int32)
    max_sum = int(_N_LOG_N[-1])
    deltas = increments.take(n_preceding)
    deltas[WINDOW_BYTES:] -= increments.take(n_following[:-WINDOW_BYTES])
    return (
        (max_sum - np.cumsum(deltas, dtype=np.int32)[WINDOW_BYTES - 1 :])
        * MAX_ENTROPY
        // max_sum
    )


def _compare_digests(digest: bytes, other: bytes) -> float:
    if digest == other or not digest or not other:
        return float(digest == other)
    left, right = (
        np.frombuffer(buffer, np.uint64).reshape(-1, FILTER_BYTES // 8)
        for buffer in (digest, other)
    )
    left_bits, right_bits = (
        np.bitwise_count(filters).sum(1, float) for filters in (left, right)
    )
    left_best = np.zeros(len(left))
    right_best = np.zeros(len(right))
    batch_size = max(1, _FILTER_PAIRS_PER_BATCH // len(right))
    for batch in (
        slice(start, start + batch_size) for start in range(0, len(left), batch_size)
    ):
        overlap = np.bitwise_count(left[batch, None] & right).sum(2)
        products = np.outer(left_bits[batch], right_bits)
        expected_overlap = products / _FILTER_BITS
        scores = (overlap - expected_overlap) / (np.sqrt(products) - expected_overlap)
        left_best[batch] = scores.max(1, initial=0)
        right_best = np.maximum(right_best, scores.max(0))
    weighted_sum = left_best @ left_bits + right_best @ right_bits
    return float(weighted_sum / (left_bits.sum() + right_bits.sum()))
