"""Split a batch of texts into tokenized sentences, normalizing simple obfuscation."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pricewright.llm.arrays import (
    to_utf8_bytes,
    lengths_to_offsets,
    positions_in_row,
    find_true_runs,
)

# Longer sentences are split into chunks of at most this many words.
MAX_SENTENCE_WORDS = 24

_SEPARATORS = b'\t\v\f\r,;:/\\|()[]{}<>"'
_SEPARATORS_TO_SPACES = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))
_DROPPED_PUNCTUATION = b".!?'`-_*~^+=#%&$"


class Sentences:
    """The lowercased, tokenized sentences of a batch of texts.

    Punctuation inside a word is removed and consecutive single letters are merged, so ``f.o.o.l``
    and ``f o o l`` both become ``fool``. ``words`` holds each word's index in ``vocabulary``.
    Sentence ``s`` is ``words[offsets[s]:offsets[s + 1]]`` and belongs to text ``text_of[s]``.
    """

    def __init__(self, texts: pa.Array) -> None:
        normalized = [
            _one_sentence_per_line(text) for text in to_utf8_bytes(pc.utf8_lower(texts))
        ]
        data = np.frombuffer(b"".join(normalized), np.uint8)
        is_word_byte = data > ord(" ")
        starts, ends = find_true_runs(is_word_byte)
        line_indices = np.searchsorted(np.flatnonzero(data == ord("\n")), starts)
        is_single_char = ends - starts == 1
        is_continuation = (
            is_single_char
            & np.roll(is_single_char, 1)
            & (np.diff(line_indices, prepend=-1) == 0)
        )
        word_offsets = lengths_to_offsets(ends - starts)[
            np.append(~is_continuation, True)
        ]
        starts = starts[~is_continuation]
        line_indices = line_indices[~is_continuation]
        buffers = pa.py_buffer(word_offsets), pa.py_buffer(data[is_word_byte])
        encoded = pa.LargeStringArray.from_buffers(
            len(starts), *buffers
        ).dictionary_encode()

        sentence_starts = np.flatnonzero(
            positions_in_row(np.bincount(line_indices)) % MAX_SENTENCE_WORDS == 0
        )
        text_ends = lengths_to_offsets([len(text) for text in normalized])[1:]
        self.n_texts = len(normalized)
        self.vocabulary: list[str] = encoded.dictionary.to_numpy(
            zero_copy_only=False
        ).tolist()
        self.words = encoded.indices.to_numpy()
        self.offsets = np.append(sentence_starts, len(starts))
        self.text_of = np.searchsorted(text_ends, starts[sentence_starts], "right")

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values``, which is indexed by vocabulary id, over each sentence's words."""
        return np.add.reduceat(word_values[self.words], self.offsets[:-1])

    def spell(self, sentence_indices: np.ndarray) -> list[list[str]]:
        """Decode the selected sentences into lists of words."""
        word_slices = map(
            slice, self.offsets[sentence_indices], self.offsets[sentence_indices + 1]
        )
        return [
            [self.vocabulary[word_id] for word_id in self.words[word_slice]]
            for word_slice in word_slices
        ]


def _one_sentence_per_line(text: bytes) -> bytes:
    for terminator in (b". ", b"! ", b"? "):
        text = text.replace(terminator, b"\n")
    return text.translate(_SEPARATORS_TO_SPACES, _DROPPED_PUNCTUATION) + b"\n"
