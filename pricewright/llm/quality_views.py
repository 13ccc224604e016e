"""Two disjoint feature views of a document for co-training: content and page metadata."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa

from pricewright.llm.arrays import to_utf8_bytes, lengths_to_row_indices
from pricewright.llm.words import Words

_WORD_BUCKETS = 64
_REPEAT_NGRAM_SIZES = (1, 2, 3, 5)
# Unlisted ASCII characters share one extra class, and non-ASCII bytes count as lowercase.
_BYTE_CLASSES = (
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" ",
)
_PUNCTUATION = b""".,;:!?"'()-|#$%&*/<>=@_{}"""
_N_BYTE_CLASSES = len(_BYTE_CLASSES) + len(_PUNCTUATION) + 1
CONTENT_WIDTH = _N_BYTE_CLASSES + 1 + _WORD_BUCKETS + 1 + len(_REPEAT_NGRAM_SIZES)

_FIELD_BUCKETS = 128
_N_KNOTS = 12
# log2 ranges of byte count, line count, bytes per line, bytes per word and compression ratio.
_LAYOUT_RANGES = np.array([(2, 18), (0, 11), (2, 13), (1.5, 4.25), (-1, 4.5)])
METADATA_WIDTH = _FIELD_BUCKETS + _N_KNOTS * len(_LAYOUT_RANGES)


def extract_content_features(words: Words) -> np.ndarray:
    """Compute relative frequencies of byte classes, hashed words and repeated n-grams."""
    n_texts = len(words.counts)
    n_words = np.maximum(words.counts, 1)[:, None]
    n_bytes = np.diff(words.text_starts)
    class_ids = np.frombuffer(
        (words.data + b" ").translate(_build_byte_class_table()), np.uint8
    )
    # A symbol that directly follows another symbol gets its own class.
    is_symbol = class_ids >= len(_BYTE_CLASSES)
    class_ids = np.where(is_symbol & np.roll(is_symbol, 1), _N_BYTE_CLASSES, class_ids)[
        : n_bytes.sum()
    ]
    class_counts = _compute_row_histograms(
        lengths_to_row_indices(n_bytes), class_ids, n_texts, _N_BYTE_CLASSES + 1
    )
    buckets = words.hashes.view(np.int64) % _WORD_BUCKETS
    bucket_counts = _compute_row_histograms(
        words.text_of, buckets, n_texts, _WORD_BUCKETS
    )

    bigram_starts = words.windows(2)
    adjacent_repeats = words.text_of[
        bigram_starts[words.hashes[bigram_starts] == words.hashes[bigram_starts + 1]]
    ]
    repeats = [
        adjacent_repeats,
        *(_find_repeated_ngrams(words, width) for width in _REPEAT_NGRAM_SIZES),
    ]
    repeat_counts = np.column_stack(
        [np.bincount(text_indices, minlength=n_texts) for text_indices in repeats]
    )
    features = [
        np.sqrt(class_counts / n_bytes[:, None]),
        bucket_counts / n_words,
        repeat_counts / n_words,
    ]
    return np.hstack(features).astype(np.float16)


def extract_metadata_features(
    texts: pa.Array, n_words: np.ndarray, fields: pa.ListArray
) -> np.ndarray:
    """Hash the metadata fields, and encode page size and layout in a linear spline basis."""
    hashed_fields = np.zeros((len(texts), _FIELD_BUCKETS))
    for row, values in enumerate(fields.to_pylist()):
        for field_idx, value in enumerate(values):
            hashed_fields[
                row, zlib.crc32(f"{field_idx}:{value!r}".encode()) % _FIELD_BUCKETS
            ] = 1
    page_stats = [
        (len(page) + 1, page.count(b"\n") + 1, len(zlib.compress(page, 1)))
        for page in to_utf8_bytes(texts)
    ]
    size, n_lines, compressed_size = np.reshape(page_stats, (-1, 3)).T
    layout = [
        size,
        n_lines,
        size / n_lines,
        size / np.maximum(n_words, 1),
        size / compressed_size,
    ]
    low, high = _LAYOUT_RANGES.T
    scaled_layout = ((np.log2(layout).T - low) / (high - low)).clip(0, 1) * (
        _N_KNOTS - 1
    )
    knot_weights = np.maximum(
        0, 1 - np.abs(scaled_layout[:, :, None] - np.arange(_N_KNOTS))
    )
    return np.hstack([hashed_fields, *knot_weights.transpose(1, 0, 2)]).astype(
        np.float16
    )


def _build_byte_class_table() -> bytes:
    table = bytearray([_N_BYTE_CLASSES - 1] * 128 + [0] * 128)
    for class_id, members in enumerate(
        [*_BYTE_CLASSES, *([symbol] for symbol in _PUNCTUATION)]
    ):
        for byte in members:
            table[byte] = class_id
    return bytes(table)


def _compute_row_histograms(
    rows: np.ndarray, values: np.ndarray, n_rows: int, n_values: int
) -> np.ndarray:
    counts = np.bincount(rows * n_values + values, minlength=n_rows * n_values)
    return counts.reshape(n_rows, n_values)


def _find_repeated_ngrams(words: Words, width: int) -> np.ndarray:
    """Return the text index of each ``width``-word n-gram seen earlier in the same text."""
    starts = words.windows(width)
    ngram_keys = np.sort(
        words.text_of[starts] << 40 | words.run_hashes(starts, width) & (2**40 - 1)
    )
    return ngram_keys[1:][ngram_keys[1:] == ngram_keys[:-1]] >> 40
