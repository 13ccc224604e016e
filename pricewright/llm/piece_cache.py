"""Cache token ids per text piece, so that the tokenizer encodes each common piece only once."""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa

from pricewright.llm.arrays import list_array

# With this limit, a cache entry takes roughly 200 bytes.
_MAX_CACHED_PIECE_LENGTH = 32


class PieceCache:
    """Caches the token ids of the first ``max_pieces`` short pieces seen.

    Entries are never evicted, since frequent pieces are expected to appear early.
    """

    def __init__(
        self, encode_pieces: Callable[[list[str]], Iterable[list[int]]], max_pieces: int
    ) -> None:
        self._encode_pieces = encode_pieces
        self._max_pieces = max_pieces
        self._known: dict[str, bytes] = {}

    def encode(self, texts: pa.ListArray) -> pa.ListArray:
        """Return the token ids of each text, where a text is given as a list of pieces."""
        dict_encoded = texts.flatten().dictionary_encode()
        pieces = dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids_by_piece = self._look_up(pieces).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(
            ids_by_piece.offsets.take(texts.offsets), ids_by_piece.values
        )

    def _look_up(self, pieces: list[str]) -> pa.ListArray:
        packed_ids = list(map(self._known.get, pieces))
        cache_misses = [i for i, ids in enumerate(packed_ids) if ids is None]
        for i, ids in zip(
            cache_misses, self._encode_pieces([pieces[i] for i in cache_misses])
        ):
            packed_ids[i] = array("i", ids).tobytes()
            if (
                len(self._known) < self._max_pieces
                and len(pieces[i]) <= _MAX_CACHED_PIECE_LENGTH
            ):
                self._known[pieces[i]] = packed_ids[i]
        ids = np.frombuffer(b"".join(packed_ids), np.int32)
        return list_array(np.fromiter(map(len, packed_ids), int) // ids.itemsize, ids)
