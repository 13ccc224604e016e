"""Reassemble multiline CSV records from lines, so that one file can be read in parallel.

A newline inside quotes does not end a record, and a task that starts mid-file cannot tell whether
it is inside quotes. The first pass therefore computes each split's final quote state for both
possible initial states. Chaining these transitions gives the second pass each split's actual
initial state.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from itertools import accumulate, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewright.workspace import ScratchSpace

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_QUOTED_CONTENT = r'(?:[^"]|"")*'
_UNQUOTED_TO_COMMA = r'(?:[^",][^,]*)?,'
_UP_TO_OPENING_QUOTE = rf'(?:(?:"{_QUOTED_CONTENT}")?{_UNQUOTED_TO_COMMA})*"'
# Match a line that ends inside quotes when it starts outside or inside quotes, respectively.
_ENDS_IN_QUOTES_PATTERNS = (
    rf"^{_UP_TO_OPENING_QUOTE}{_QUOTED_CONTENT}$",
    rf'^(?:{_QUOTED_CONTENT}"{_UNQUOTED_TO_COMMA}{_UP_TO_OPENING_QUOTE})?{_QUOTED_CONTENT}$',
)
_FRAGMENT_SCHEMA = {
    "file": "bigint",
    "split": "bigint",
    "place": "bigint",
    "is_whole": "boolean",
    "text": "binary",
}

# (file ID, start offset of the split)
FileSplit = tuple[int, int]


def read_records(spark: SparkSession, path: str, scratch: ScratchSpace) -> DataFrame:
    """Read each non-empty ``record`` under ``path``, with its ``file`` and ``position`` in that file.

    LF and CRLF line endings can be mixed within a file. An unclosed quote raises an error.
    """
    lines_df = spark.read.text(path, lineSep="\n").select(
        F.xxhash64("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("value").cast("binary").alias("line"),
    )
    end_states_df = lines_df.mapInArrow(
        _compute_split_end_states,
        "file bigint, split bigint, ends_quoted array<boolean>",
    )
    splits_starting_in_quotes = _find_splits_starting_in_quotes(
        end_states_df.collect(), path
    )

    def extract_fragments(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for split, chunks in _group_by_split(batches):
            yield from _extract_record_fragments(
                split, chunks, split in splits_starting_in_quotes
            )

    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _FRAGMENT_SCHEMA.items()
    )
    fragments_df = scratch.table(lines_df.mapInArrow(extract_fragments, schema))
    records_df = fragments_df.filter("is_whole").select(
        "file", F.struct("split", "place"), "text"
    )
    if splits_starting_in_quotes:
        records_df = records_df.union(
            _merge_record_fragments(fragments_df.filter("NOT is_whole"))
        )
    text = F.col("text").cast("string")
    record = F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(
        text
    )
    non_empty_df = records_df.toDF("file", "position", "text").filter(
        ~text.isin("", "\r")
    )
    return non_empty_df.select("file", "position", record.alias("record"))


def _group_by_split(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[FileSplit, Iterator[pa.Array]]]:
    """Yield each file split that a task reads, with its lines in chunks."""

    def iter_chunks() -> Iterator[tuple[FileSplit, pa.Array]]:
        for batch in batches:
            file_ids = batch["file"].to_numpy()
            offsets = batch["split"].to_numpy()
            boundaries = np.flatnonzero(np.diff(file_ids) | np.diff(offsets)) + 1
            for start, stop in pairwise([0, *boundaries, len(batch)]):
                yield (int(file_ids[start]), int(offsets[start])), batch["line"][
                    start:stop
                ]

    for split, group in groupby(iter_chunks(), lambda chunk: chunk[0]):
        yield split, (lines for _, lines in group)


def _compute_quote_transitions(lines: pa.Array) -> list[tuple[bool, bool]]:
    """Return whether each line ends inside quotes, for both initial states (outside, inside)."""
    masks = (
        pc.match_substring_regex(lines, pattern) for pattern in _ENDS_IN_QUOTES_PATTERNS
    )
    return list(zip(*(mask.to_numpy(zero_copy_only=False).tolist() for mask in masks)))


def _trace_quote_states(
    transitions: Iterable[tuple[bool, bool]], in_quotes: bool
) -> list[bool]:
    """Return the initial quote state followed by the state after each transition."""
    return list(
        accumulate(
            transitions, lambda state, transition: transition[state], initial=in_quotes
        )
    )


def _compute_split_end_states(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for (file_id, offset), chunks in _group_by_split(batches):
        states = [False, True]
        for transitions in map(_compute_quote_transitions, chunks):
            states = [_trace_quote_states(transitions, state)[-1] for state in states]
        yield pa.RecordBatch.from_pylist(
            [{"file": file_id, "split": offset, "ends_quoted": states}]
        )


def _find_splits_starting_in_quotes(
    end_states: list[tuple], path: str
) -> set[FileSplit]:
    """Return the splits that start inside a quoted field."""
    splits_starting_in_quotes = set()
    for file_id, rows in groupby(sorted(end_states), lambda row: row[0]):
        _, offsets, transitions = zip(*rows)
        states = _trace_quote_states(transitions, False)
        if states[-1]:
            raise ValueError(f"a file in {path} ends inside a quoted field")
        splits_starting_in_quotes |= {
            (file_id, offset) for offset, in_quotes in zip(offsets, states) if in_quotes
        }
    return splits_starting_in_quotes


def _extract_record_fragments(
    split: FileSplit, chunks: Iterable[pa.Array], in_quotes: bool
) -> Iterator[pa.RecordBatch]:
    """Yield a split's complete and partial records, indexed by ``place``.

    A fragment that continues a record from an earlier split has index -1.
    """

    def build_batch(texts: pa.Array, is_terminated: bool) -> pa.RecordBatch:
        indices = next_index + np.arange(len(texts))
        columns = [
            *(np.full(len(texts), value) for value in split),
            indices,
            is_terminated & (indices >= 0),
        ]
        return pa.record_batch([*columns, texts], list(_FRAGMENT_SCHEMA))

    next_index, pending_lines = -1 if in_quotes else 0, []
    for chunk in chunks:
        states = _trace_quote_states(_compute_quote_transitions(chunk), in_quotes)[1:]
        lines = pa.concat_arrays([*pending_lines, chunk])
        in_quotes = states[-1]
        record_offsets = np.append(
            0, len(lines) - len(chunk) + 1 + np.flatnonzero(np.logical_not(states))
        )
        yield build_batch(
            pc.binary_join(pa.ListArray.from_arrays(record_offsets, lines), b"\n"), True
        )
        next_index, pending_lines = next_index + len(record_offsets) - 1, [
            lines[record_offsets[-1] :]
        ]
    if in_quotes:
        yield build_batch(pa.array([b"\n".join(pending_lines[0].to_pylist())]), False)


def _merge_record_fragments(fragments_df: DataFrame) -> DataFrame:
    """Reassemble records that span split boundaries. Each split has at most two such fragments."""
    record_start = F.when(F.col("place") >= 0, F.struct("split", "place"))
    position = F.max(record_start).over(
        Window.partitionBy("file").orderBy("split", "place")
    )
    sorted_texts = F.sort_array(F.collect_list(F.struct("split", "text")))["text"]
    grouped = fragments_df.withColumn("position", position).groupBy("file", "position")
    return grouped.agg(
        F.array_join(sorted_texts.cast("array<string>"), "\n").cast("binary")
    )
