"""Byte-level BPE tokenizer loaded from a merge ranks file and backed by SentencePiece.

SentencePiece merges characters by descending score, while byte-level BPE merges bytes by ascending
rank. Each byte is therefore mapped to a unique character, each token is scored by its negative
rank, and a model with those pieces and no normalisation is serialised directly, without training.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from pricewright.llm.arrays import list_array, struct_array
from pricewright.llm.documents import with_struct_fields
from pricewright.llm.piece_cache import PieceCache
from pricewright.llm.tasks import make_batch_udf, broadcast_with_code

# The GPT-2 pre-tokenization pattern: contractions, words, numbers, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_REMEMBERED_PIECES = 2**17
# U+0100 to U+01FF are all letters, so SentencePiece treats none as whitespace or control characters.
_BYTE_TO_CHAR = {byte: 0x100 + byte for byte in range(256)}

# Field numbers and enum values of SentencePiece's ModelProto.
_MODEL_PIECES = 1
_MODEL_TRAINER = 2
_MODEL_NORMALIZER = 3
_PIECE_TEXT = 1
_PIECE_SCORE = 2
_PIECE_TYPE = 3
_TYPE_UNKNOWN = 2
_TRAINER_MODEL_TYPE, _TYPE_BPE = 3, 2
_NORMALIZER_NAME = 1
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_SPACES = 4
_ESCAPE_SPACES = 5


class ByteBpe:
    """A tokenizer whose token ``i`` has id and merge rank ``i``. It has no special tokens."""

    def __init__(self, tokens: Sequence[bytes], pattern: str = SPLIT_PATTERN) -> None:
        unique_tokens = set(tokens)
        if len(unique_tokens) < len(tokens) or b"" in unique_tokens:
            raise ValueError("tokens must be distinct and not empty")
        if not unique_tokens.issuperset(bytes([byte]) for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.tokens, self.pattern = list(tokens), pattern

    @classmethod
    def from_ranks(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> ByteBpe:
        """Load a ``.tiktoken`` file, which has one base64 token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        tokens_by_rank = {
            int(rank): base64.b64decode(token) for token, rank in filter(None, lines)
        }
        if tokens_by_rank.keys() != set(range(len(tokens_by_rank))):
            raise ValueError(f"the ranks in {path} must run from 0 without gaps")
        return cls(
            [tokens_by_rank[rank] for rank in range(len(tokens_by_rank))], pattern
        )

    def sentencepiece_model(self) -> bytes:
        """Serialise a SentencePiece model for byte-mapped text, with the ranks as piece ids."""
        pieces = [
            _encode_protobuf_field(_PIECE_TEXT, _bytes_to_chars(token).encode())
            + _encode_protobuf_field(_PIECE_SCORE, float(-rank))
            for rank, token in enumerate(self.tokens)
        ]
        # The format requires an unknown piece, even though every byte is in the vocabulary.
        pieces.append(
            _encode_protobuf_field(_PIECE_TEXT, b"<unk>")
            + _encode_protobuf_field(_PIECE_TYPE, _TYPE_UNKNOWN)
        )
        disabled_flags = (_ADD_DUMMY_PREFIX, _REMOVE_EXTRA_SPACES, _ESCAPE_SPACES)
        normalizer = [
            _encode_protobuf_field(_NORMALIZER_NAME, b"identity"),
            *(_encode_protobuf_field(flag, 0) for flag in disabled_flags),
        ]
        return (
            b"".join(_encode_protobuf_field(_MODEL_PIECES, piece) for piece in pieces)
            + _encode_protobuf_field(
                _MODEL_TRAINER, _encode_protobuf_field(_TRAINER_MODEL_TYPE, _TYPE_BPE)
            )
            + _encode_protobuf_field(_MODEL_NORMALIZER, b"".join(normalizer))
        )

    def encode(self, docs: DataFrame) -> DataFrame:
        """Add ``ids``, the token ids of each ``text``. Null or empty text gives an empty array."""
        encoder = self._share_encoder(docs.sparkSession)
        encode_udf = make_batch_udf(
            lambda texts: encoder.value.encode(texts), "array<int>"
        )
        return docs.withColumn("ids", encode_udf("text"))

    def decode(self, rows: DataFrame) -> DataFrame:
        """Add ``decoded``, the bytes decoded from ``ids``.

        The result is binary because a slice of ids may end mid-character. A null array decodes to
        empty bytes, an array containing a null to null, and an out-of-vocabulary id fails the job.
        """
        tokens = self._share_tokens(rows.sparkSession)
        decode_udf = make_batch_udf(lambda ids: _look_up(ids, tokens.value), "binary")
        return rows.withColumn("decoded", decode_udf("ids"))

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Compute ``decode(encode(docs))`` with one Python worker per task instead of two."""
        encoder = self._share_encoder(docs.sparkSession)
        tokens = self._share_tokens(docs.sparkSession)

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = encoder.value.encode(texts)
            return struct_array(ids=ids, decoded=_look_up(ids, tokens.value))

        round_trip_udf = make_batch_udf(
            encode_and_decode, "ids array<int>, decoded binary"
        )
        return with_struct_fields(docs, round_trip_udf("text"))

    def _share_encoder(self, spark: SparkSession) -> Broadcast:
        return broadcast_with_code(
            spark, _Encoder(self.sentencepiece_model(), self.tokens, self.pattern)
        )

    def _share_tokens(self, spark: SparkSession) -> Broadcast:
        return broadcast_with_code(spark, pa.array(self.tokens, pa.binary()))


class _Encoder:
    def __init__(self, model: bytes, tokens: list[bytes], pattern: str) -> None:
        self._merger = SentencePieceProcessor(model_proto=model)
        self._ranks = {token: rank for rank, token in enumerate(tokens)}
        self._pattern = regex.compile(pattern)
        self._cache = PieceCache(self._encode_pieces, _REMEMBERED_PIECES)
        if self._pattern.groups:
            raise ValueError("the split pattern must not have capturing groups")

    def encode(self, texts: pa.Array) -> pa.ListArray:
        pieces = [self._pattern.findall(text or "") for text in texts.to_pylist()]
        return self._cache.encode(pa.array(pieces, pa.list_(pa.string())))

    def _encode_pieces(self, pieces: list[str]) -> list[list[int]]:
        piece_bytes = [piece.encode() for piece in pieces]
        merged_ids = self._merger.encode(
            [_bytes_to_chars(piece) for piece in piece_bytes], num_threads=1
        )
        # A pre-token in the vocabulary maps to one id, even if no merge sequence would produce it.
        ranks = map(self._ranks.get, piece_bytes)
        return [ids if rank is None else [rank] for rank, ids in zip(ranks, merged_ids)]


def _look_up(ids: pa.ListArray, tokens: pa.Array) -> pa.Array:
    lengths = ids.value_lengths().fill_null(0).to_numpy()
    return pc.binary_join(list_array(lengths, tokens.take(ids.flatten())), b"")


def _bytes_to_chars(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_CHAR)


def _encode_protobuf_field(field_number: int, value: bytes | float | int) -> bytes:
    """Encode one field of a protocol buffer message."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
