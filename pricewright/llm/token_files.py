"""Tokenise a corpus into Simple-8b files for training, and read them back.

The output folder contains ``.s8b`` files and a Parquet ``manifest`` that lists each file with the
global offset of its first token. Tasks write to unique file names, and the manifest is written
last, from successful tasks only. A failed or duplicate task attempt therefore leaves only orphan
files, which readers ignore.

Files are little-endian, and each section is aligned for memory mapping:

    "SIMPLE8B"; document, token, word and escape counts; bytes per escape    6 x 8 bytes
    packed words                                             uint64
    document ids, then document token offsets                int64
    block word offsets, then block escape offsets            uint32
    escapes                                                  uint16 or uint32
    null mask for document ids                               uint8
"""

from __future__ import annotations

import math
import struct
import uuid
from collections.abc import Iterable, Iterator
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pricewright.functions.columns import typed_literal
from pricewright.llm.arrays import iter_batch_slices, list_array, lengths_to_offsets
from pricewright.llm.piece_cache import PieceCache
from pricewright.llm.simple8b import IDS_PER_BLOCK, PackedIds, pack, unpack
from pricewright.llm.tasks import broadcast_with_code
from pricewright.operators.skew import get_shuffle_partitions
from pricewright.sources.folders import Folder
from pricewright.workspace import ScratchSpace, write_table

_MAGIC = b"SIMPLE8B"
_HEADER_FORMAT = "<8s5Q"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_MANIFEST_NAME = "manifest"
_WRITE_RESULT_SCHEMA = (
    "part bigint, start bigint, file string, n_ids bigint, n_bytes bigint"
)
_TEXT_BYTES_AT_ONCE = 2**19
_WORDS_PER_BATCH = 128
_MAX_CACHED_WORDS = 2**19
_IDS_PER_BATCH = 2**17


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str | Path,
    eos_token_id: int,
    word_by_word: bool = False,
    ids_per_file: int = 2**23,
) -> DataFrame:
    """Tokenise each text, append ``eos_token_id``, and write the ids in ascending ``doc_id`` order.

    ``tokenizer_file`` is a Hugging Face ``tokenizers`` file; no special tokens are added. For
    tokenizers that discard whitespace, ``word_by_word`` produces the same ids much faster.
    ``folder`` must be accessible from executors through PyArrow and must not contain a manifest.
    Files roll over shortly after reaching ``ids_per_file``, always at a document boundary.

    Null or empty text is written as just the EOS token. Null ``doc_id`` values sort first, and rows
    with the same ``doc_id`` are all written, ordered by a hash of their text. Returns the manifest.
    """
    spark = docs.sparkSession
    target = Folder(spark, folder)
    if (target / _MANIFEST_NAME).exists():
        raise FileExistsError(f"{folder} already holds token files")
    encoder = broadcast_with_code(
        spark, _Encoder(Tokenizer.from_file(str(tokenizer_file)), word_by_word)
    )
    target.create()
    uri = target.uri

    def tokenise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
            for row_slice in iter_batch_slices(lengths, _TEXT_BYTES_AT_ONCE):
                ids = encoder.value.encode(batch["text"][row_slice], eos_token_id)
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][row_slice], "ids": ids}
                )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        partition_id = TaskContext.get().partitionId()
        start = 0
        for file_index, token_file in enumerate(
            _fill_files(tokenise(batches), ids_per_file)
        ):
            file_name = (
                f"tokens-{partition_id:06d}-{file_index:04d}-{uuid.uuid4().hex}.s8b"
            )
            with fs.open_output_stream(f"{root}/{file_name}") as file:
                n_bytes = file.write(token_file.to_bytes())
            n_ids = token_file.packed.n_ids
            entry = {
                "part": partition_id,
                "start": start,
                "file": file_name,
                "n_ids": n_ids,
                "n_bytes": n_bytes,
            }
            yield pa.RecordBatch.from_pylist([entry])
            start += n_ids

    sort_keys = ("doc_id", F.xxhash64("text"))
    input_df = docs.select(F.col("doc_id").cast("bigint"), "text")
    sorted_df = input_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    with ScratchSpace(spark, "token-files") as scratch:
        written_files = scratch.table(
            sorted_df.mapInArrow(write_partition, _WRITE_RESULT_SCHEMA)
        )
        return write_table(
            _add_global_offsets(written_files), (target / _MANIFEST_NAME).path
        )


def read_token_files(
    spark: SparkSession, folder: str, as_bytes: bool = False
) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` is an integer array, or concatenated little-endian uint32 values if ``as_bytes`` is set.
    """
    source = Folder(spark, folder)
    uri = source.uri

    def read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with fs.open_input_file(f"{root}/{entry['file']}") as file:
                token_file = TokenFile.from_bytes(file.read())
            lengths = np.diff(token_file.offsets)
            for row_slice in iter_batch_slices(lengths, _IDS_PER_BATCH):
                ids = token_file.ids(row_slice.start, row_slice.stop)
                yield pa.record_batch(
                    {
                        "doc_id": token_file.doc_ids[row_slice],
                        "start": entry["start"] + token_file.offsets[row_slice],
                        "n_tokens": lengths[row_slice],
                        "ids": _build_ids_array(lengths[row_slice], ids, as_bytes),
                    }
                )

    manifest = spark.read.parquet((source / _MANIFEST_NAME).path)
    id_type = "binary" if as_bytes else "array<int>"
    return manifest.repartition(get_shuffle_partitions(manifest)).mapInArrow(
        read_files, f"doc_id bigint, start bigint, n_tokens bigint, ids {id_type}"
    )


class TokenFile:
    """Contents of a token file. Document ``d`` spans tokens ``offsets[d]:offsets[d + 1]``."""

    def __init__(
        self, doc_ids: pa.Array, offsets: np.ndarray, packed: PackedIds
    ) -> None:
        self.doc_ids = doc_ids
        self.offsets = offsets
        self.packed = packed

    def ids(self, first_document: int, end_document: int) -> np.ndarray:
        """Return the concatenated token ids of documents ``[first_document, end_document)``."""
        start, stop = self.offsets[[first_document, end_document]].tolist()
        return unpack(self.packed, start, stop)

    def to_bytes(self) -> bytes:
        packed = self.packed
        sizes = (
            len(self.doc_ids),
            packed.n_ids,
            len(packed.words),
            len(packed.escapes),
        )
        sections = (
            packed.words,
            self.doc_ids.fill_null(0).to_numpy(),
            self.offsets,
            packed.word_offsets,
            packed.escape_offsets,
            packed.escapes,
            self.doc_ids.is_null().to_numpy(zero_copy_only=False),
        )
        body = np.array(sections, _build_file_dtype(*sizes, packed.escapes.itemsize))
        return (
            struct.pack(_HEADER_FORMAT, _MAGIC, *sizes, packed.escapes.itemsize)
            + body.tobytes()
        )

    @classmethod
    def from_bytes(cls, content: bytes) -> TokenFile:
        """Parse a token file from bytes or a memory map, without decoding the token ids."""
        if len(content) < _HEADER_BYTES or content[: len(_MAGIC)] != _MAGIC:
            raise ValueError("this is not a Simple-8b token file")
        _, n_documents, n_ids, *sizes = struct.unpack_from(_HEADER_FORMAT, content)
        layout = _build_file_dtype(n_documents, n_ids, *sizes)
        if len(content) != _HEADER_BYTES + layout.itemsize:
            raise ValueError("the token file is not as long as its header says")
        body = np.frombuffer(content, layout, offset=_HEADER_BYTES)[0]
        packed = PackedIds(n_ids, *(body[name] for name in PackedIds._fields[1:]))
        return cls(
            pa.array(body["doc_ids"], mask=body["id_is_null"]), body["offsets"], packed
        )


def _build_file_dtype(
    n_docs: int, n_ids: int, n_words: int, n_escapes: int, escape_bytes: int
) -> np.dtype:
    n_blocks = math.ceil(n_ids / IDS_PER_BLOCK)
    return np.dtype(
        [
            ("words", "<u8", (n_words,)),
            ("doc_ids", "<i8", (n_docs,)),
            ("offsets", "<i8", (n_docs + 1,)),
            ("word_offsets", "<u4", (n_blocks + 1,)),
            ("escape_offsets", "<u4", (n_blocks + 1,)),
            ("escapes", f"<u{escape_bytes}", (n_escapes,)),
            ("id_is_null", "?", (n_docs,)),
        ]
    )


class _Encoder:
    def __init__(self, tokenizer: Tokenizer, word_by_word: bool) -> None:
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._word_by_word = word_by_word
        encode_pieces = self._encode_words if word_by_word else self._encode_texts
        self._cache = PieceCache(encode_pieces, _MAX_CACHED_WORDS)
        spaced_ids, first_word_ids, second_word_ids = self._encode_texts(
            [" one \n two\t", "one", "two"]
        )
        if word_by_word and spaced_ids != first_word_ids + second_word_ids:
            raise ValueError(
                "this tokenizer encodes white space, so it needs whole texts"
            )

    def encode(self, texts: pa.Array, eos_token_id: int) -> pa.ListArray:
        texts = texts.fill_null("")
        unsplit_texts = list_array([1] * len(texts), texts)
        ids = self._cache.encode(
            pc.ascii_split_whitespace(texts) if self._word_by_word else unsplit_texts
        )
        offsets = ids.offsets.to_numpy()
        ids_with_eos = np.insert(ids.values.to_numpy(), offsets[1:], eos_token_id)
        return list_array(np.diff(offsets) + 1, ids_with_eos)

    def _encode_texts(self, texts: list[str]) -> list[list[int]]:
        # Avoid encode_batch, which would start one thread per core on the machine.
        return [
            self._tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]

    def _encode_words(self, words: list[str]) -> Iterator[list[int]]:
        """Encode words in batches to amortise call overhead, then split the ids by word offset."""
        for start in range(0, len(words), _WORDS_PER_BATCH):
            batch = words[start : start + _WORDS_PER_BATCH]
            encoding = self._tokenizer.encode(" ".join(batch), add_special_tokens=False)
            token_starts = [token_start for token_start, _ in encoding.offsets]
            boundaries = np.searchsorted(
                token_starts, lengths_to_offsets([len(word) + 1 for word in batch])
            )
            ids = encoding.ids
            yield from (ids[first:end] for first, end in pairwise(boundaries.tolist()))


def _fill_files(
    batches: Iterator[pa.RecordBatch], ids_per_file: int
) -> Iterator[TokenFile]:
    for first_batch in batches:
        buffered = [first_batch]
        n_ids = len(first_batch["ids"].values)
        while n_ids < ids_per_file and (batch := next(batches, None)) is not None:
            buffered.append(batch)
            n_ids += len(batch["ids"].values)
        doc_ids, ids = pa.concat_batches(buffered).columns
        yield TokenFile(doc_ids, ids.offsets.to_numpy(), pack(ids.values.to_numpy()))


def _add_global_offsets(written_files: DataFrame) -> DataFrame:
    """Convert partition-local offsets to global offsets using a prefix sum of partition totals."""
    partition_totals = dict(written_files.groupBy("part").sum("n_ids").collect())
    sizes = (
        partition_totals.get(partition_id, 0)
        for partition_id in range(max(partition_totals, default=0))
    )
    partition_offset = typed_literal(
        list(accumulate(sizes, initial=0)), "array<bigint>"
    )[F.col("part")]
    return written_files.withColumn("start", partition_offset + F.col("start")).drop(
        "part"
    )


def _build_ids_array(lengths: np.ndarray, ids: np.ndarray, as_bytes: bool) -> pa.Array:
    if not as_bytes:
        return list_array(lengths, ids.astype(np.int32))
    offsets = (lengths_to_offsets(lengths) * ids.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)
