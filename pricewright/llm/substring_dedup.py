"""Exact substring deduplication across documents, using suffix automata.

Text is streamed through the suffix automata of reference shards. The matching statistics identify
the maximal spans that meet the length threshold, and those spans are removed.

The corpus is matched against itself, and scanning all text against every shard would be quadratic.
Each window of words is therefore routed by its *anchor*, the minimum hash of the n-grams inside it.
An anchor is owned by the earliest document that contains it, and the passages around a document's
shared anchors form a shard. Identical windows have the same anchor and reach the same automaton.

A window that does not match its automaton may still be duplicated among later documents. In that
case none of its copies match, so another pass runs on the unmatched passages only, using the hash
of the whole window as the anchor. Hashes are used only for routing: every removal is based on an
exact word match.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.llm.arrays import to_utf8_bytes, sliding_minimum, find_true_runs
from pricewright.llm.documents import (
    join_findings,
    document_key,
    unique_column_name,
    with_struct_fields,
)
from pricewright.llm.suffix_automaton import SuffixAutomaton
from pricewright.llm.tasks import (
    make_batch_udf,
    map_partition_rows,
    map_text_batches,
    broadcast_with_code,
)
from pricewright.llm.words import WHITESPACE_TO_SPACE, Words
from pricewright.sources.tables import create_small_table, union_all
from pricewright.workspace import ScratchSpace, materialize

# A fragment is a contiguous slice of a document's text, starting at word index ``offset``.
_LOCATION_SCHEMA = "key struct<doc_id bigint, text_hash bigint>, offset int"
_SHARD_KEY = ["owner", "shard"]
_PASSAGE_COLUMNS = [*_SHARD_KEY, "key", "offset", "text"]
_MAX_BROADCAST_SHARDS = 2048


@dataclass(frozen=True)
class ShardOptions:
    """Partitioning options. These affect performance only, not the result.

    Texts are split into fragments of ``fragment_windows`` windows, which bounds automaton size.
    Automata of the hottest shards are broadcast, up to ``broadcast_bytes`` of text in total.
    Every other shard is replicated to one task per ``task_bytes`` of text routed to it.
    """

    anchor_words: int = 24
    fragment_windows: int = 4096
    broadcast_bytes: int = 2**19
    task_bytes: int = 2**18


def remove_duplicate_substrings(
    docs: DataFrame, min_words: int = 50, options: ShardOptions | None = None
) -> DataFrame:
    """Remove every span of at least ``min_words`` words that also occurs in a lower ``doc_id``.

    Words are split on ASCII whitespace and compared exactly. Duplicates are detected against the
    original input, and repeats within a single document are kept. ``text`` is replaced with the
    remaining text, preserving its whitespace; null text stays null. Adds the columns ``n_words``
    (input word count), ``n_removed`` and ``removed`` (maximal spans as end-exclusive word indices).

    Rows with the same id are not deduplicated against each other. Rows with a null id have no
    ordering, so they are left unchanged and never cause removals from other rows.
    """
    options = options or ShardOptions()
    if (
        min(
            min_words,
            options.anchor_words,
            options.fragment_windows,
            options.task_bytes,
        )
        < 1
    ):
        raise ValueError("lengths and sizes must be positive")
    spans_col = unique_column_name(docs, "_repeats")
    docs_with_spans = join_findings(docs, _repeats(docs, min_words, options), spans_col)
    remove_spans_udf = make_batch_udf(
        lambda texts, spans: list(
            map(_remove_spans, texts.to_pylist(), spans.to_pylist())
        ),
        "text string, n_words bigint, n_removed bigint, removed array<struct<start int, end int>>",
    )
    return with_struct_fields(
        docs_with_spans, remove_spans_udf("text", spans_col)
    ).drop(spans_col)


def _repeats(docs: DataFrame, width: int, options: ShardOptions) -> DataFrame:
    """Return the key and duplicate word spans of each document that contains duplicates."""
    keyed_docs = docs.filter(F.isnotnull("doc_id")).select(
        document_key().alias("key"), "text"
    )
    split_docs = partial(
        _split_into_fragments, width=width, n_windows=options.fragment_windows
    )
    fragments = map_text_batches(
        keyed_docs, split_docs, f"{_LOCATION_SCHEMA}, text binary"
    )
    anchor_words = min(options.anchor_words, width)
    match_dfs = []
    with ScratchSpace(docs.sparkSession, "repeats", release_shuffles=True) as scratch:
        while not match_dfs or not fragments.isEmpty():
            with ScratchSpace(
                docs.sparkSession, "shards", release_shuffles=True
            ) as pass_scratch:
                passages = pass_scratch.table(
                    _route_to_shards(fragments, width, anchor_words, pass_scratch)
                )
                results = scratch.table(
                    _match_passages(passages, width, options, pass_scratch)
                )
            match_dfs.append(results.filter(F.isnull("text")))
            fragments, anchor_words = (
                results.filter(F.isnotnull("text")).drop("end"),
                width,
            )
        spans = (
            union_all(match_dfs)
            .groupBy("key")
            .agg(F.collect_set(F.array("offset", "end")))
        )
        return materialize(spans.toDF("key", "spans"), "repeats")


def _split_into_fragments(docs: pa.RecordBatch, width: int, n_windows: int) -> list:
    """Split long texts into overlapping fragments so each window is in exactly one fragment."""
    fragments = []
    for row_index, text in enumerate(to_utf8_bytes(docs["text"])):
        if len(text) <= 2 * n_windows:
            fragments.append((row_index, 0, text))
            continue
        starts, ends = _find_word_bounds(text)
        for first in range(0, len(starts) - width + 1, n_windows):
            last = min(first + n_windows + width - 1, len(starts)) - 1
            fragments.append((row_index, first, text[starts[first] : ends[last]]))
    row_indices, offsets, texts = (
        [fragment[field] for fragment in fragments] for field in range(3)
    )
    return [docs["key"].take(np.array(row_indices, int)), offsets, texts]


def _route_to_shards(
    fragments: DataFrame, width: int, anchor_words: int, scratch: ScratchSpace
) -> DataFrame:
    """Return the passages whose anchors occur in multiple documents, with their shard keys."""
    fragments_with_ids = fragments.withColumns(
        {"doc_id": F.col("key.doc_id"), "fragment": _fragment_id()}
    )
    anchors = scratch.table(
        map_text_batches(
            fragments_with_ids.select("doc_id", "fragment", "text"),
            partial(_find_anchor_runs, width=width, anchor_words=anchor_words),
            "doc_id bigint, fragment bigint, anchor bigint, first int, n_windows int",
        )
    )
    anchor_owners = anchors.groupBy("anchor").agg(
        F.min("doc_id").alias("owner"),
        F.min_by("fragment", "doc_id").alias("shard"),
        F.max("doc_id").alias("latest"),
    )
    shared_anchors = scratch.table(
        anchor_owners.filter("latest > owner").drop("latest")
    )
    runs = F.sort_array(F.collect_set(F.array("first", "n_windows", *_SHARD_KEY)))
    routes = (
        anchors.join(shared_anchors, "anchor")
        .groupBy("doc_id", "fragment")
        .agg(runs.alias("runs"))
    )
    routed = fragments_with_ids.join(scratch.table(routes), ["doc_id", "fragment"])
    return map_partition_rows(
        routed.select("fragment", "key", "offset", "text", "runs"),
        partial(_extract_passages, width=width),
        f"is_reference boolean, owner bigint, shard bigint, {_LOCATION_SCHEMA}, text binary",
    )


def _find_anchor_runs(fragments: pa.RecordBatch, width: int, anchor_words: int) -> list:
    """Find runs of consecutive windows that have the same anchor."""
    words = Words(fragments["text"], WHITESPACE_TO_SPACE)
    windows = words.windows(width)
    ngram_hashes = words.run_hashes(
        np.arange(len(words.hashes) - anchor_words + 1), anchor_words
    )
    anchors = sliding_minimum(ngram_hashes, width - anchor_words + 1)[windows]
    row_indices = words.text_of[windows]
    run_starts = np.flatnonzero(
        np.diff(row_indices, prepend=-1) | np.diff(anchors, prepend=0)
    )
    return [
        *fragments.select(["doc_id", "fragment"]).take(row_indices[run_starts]).columns,
        anchors[run_starts],
        windows[run_starts] - words.first[row_indices[run_starts]],
        np.diff(run_starts, append=len(windows)),
    ]


def _extract_passages(routed: Iterable[tuple], width: int) -> Iterator[tuple]:
    """Extract the routed windows as passages, merging adjacent runs with the same shard key."""
    for fragment_id, key, offset, text, runs in routed:
        merged: list[list] = []
        for first, n_windows, *shard_key in runs:
            if merged and merged[-1][1:] == [first, shard_key]:
                merged[-1][1] += n_windows
            else:
                merged.append([first, first + n_windows, shard_key])
        starts, ends = _find_word_bounds(text)
        for first, stop, shard_key in merged:
            passage = text[starts[first] : ends[stop + width - 2]]
            yield shard_key == [
                key["doc_id"],
                fragment_id,
            ], *shard_key, key, offset + first, passage


def _match_passages(
    passages: DataFrame, width: int, options: ShardOptions, scratch: ScratchSpace
) -> DataFrame:
    """Match passages against their shards.

    Output rows with a null ``text`` are spans to remove; the rest are unmatched passages.
    """
    is_reference = F.col("is_reference")
    n_bytes = F.length("text")
    shard_stats = scratch.table(
        passages.groupBy(*_SHARD_KEY).agg(
            F.sum(F.when(is_reference, n_bytes)).alias("size"),
            F.sum(F.when(~is_reference, n_bytes)).alias("demand"),
        )
    )
    broadcast_shards = F.broadcast(
        _select_broadcast_shards(shard_stats, options.broadcast_bytes)
    )
    broadcast_results = _match_by_broadcast(
        passages.join(broadcast_shards, _SHARD_KEY, "left_semi"), width
    )
    task_counts = shard_stats.select(
        *_SHARD_KEY, F.ceil(F.col("demand") / options.task_bytes).alias("n_tasks")
    )
    shuffle_passages = passages.join(broadcast_shards, _SHARD_KEY, "left_anti")
    skewed_shards = scratch.table(task_counts.filter("n_tasks > 1"))
    return broadcast_results.unionByName(
        _match_by_shuffle(shuffle_passages, skewed_shards, width)
    )


def _select_broadcast_shards(shard_stats: DataFrame, max_bytes: int) -> DataFrame:
    """Greedily select the shards that save the most shuffle per byte, up to ``max_bytes`` total."""
    ranked_shards = shard_stats.orderBy(
        (F.col("demand") / F.col("size")).desc(), *_SHARD_KEY
    )
    selected = []
    for owner, shard, size, _ in ranked_shards.take(_MAX_BROADCAST_SHARDS):
        if size <= max_bytes:
            selected.append((owner, shard))
            max_bytes -= size
    return create_small_table(
        shard_stats.sparkSession, selected, "owner bigint, shard bigint"
    )


def _match_by_broadcast(passages: DataFrame, width: int) -> DataFrame:
    def build_automata(references: Iterable[tuple]) -> Iterator[tuple]:
        for *shard_key, texts in references:
            yield *shard_key, pickle.dumps(
                tuple(SuffixAutomaton.of(map(bytes.split, texts)))
            )

    references = (
        passages.filter("is_reference").groupBy(*_SHARD_KEY).agg(F.collect_set("text"))
    )
    automata_df = map_partition_rows(
        references.toDF(*_SHARD_KEY, "texts"),
        build_automata,
        "owner bigint, shard bigint, automaton binary",
    )
    automata = broadcast_with_code(
        passages.sparkSession, {row[:2]: row.automaton for row in automata_df.collect()}
    )

    def match_partition(rows: Iterable[tuple]) -> Iterator[tuple]:
        load_automaton = cache(
            lambda *shard_key: SuffixAutomaton(*pickle.loads(automata.value[shard_key]))
        )
        for owner, shard, *passage in rows:
            yield from _scan_passage(
                load_automaton(owner, shard), owner, *passage, width
            )

    candidates = passages.filter("NOT is_reference").select(*_PASSAGE_COLUMNS)
    return map_partition_rows(
        candidates, match_partition, f"{_LOCATION_SCHEMA}, end int, text binary"
    )


def _match_by_shuffle(
    passages: DataFrame, skewed_shards: DataFrame, width: int
) -> DataFrame:
    def match_partition(rows: Iterable[tuple]) -> Iterator[tuple]:
        for (is_reference, _, owner, _), group in groupby(rows, lambda row: row[:4]):
            if is_reference:
                automaton = SuffixAutomaton.of(
                    map(bytes.split, {row[-1] for row in group})
                )
            else:
                for row in group:
                    yield from _scan_passage(automaton, owner, *row[4:], width)

    n_tasks = F.coalesce("n_tasks", F.lit(1))
    salts = F.when(F.col("is_reference"), F.sequence(F.lit(0), n_tasks - 1)).otherwise(
        F.array(F.pmod(_fragment_id(), n_tasks))
    )
    salted_passages = (
        passages.join(skewed_shards, _SHARD_KEY, "left")
        .select("is_reference", F.explode(salts).alias("task"), *_PASSAGE_COLUMNS)
        .repartition(*_SHARD_KEY, "task")
        .sortWithinPartitions("shard", "owner", "task", F.desc("is_reference"))
    )
    return map_partition_rows(
        salted_passages, match_partition, f"{_LOCATION_SCHEMA}, end int, text binary"
    )


def _scan_passage(
    automaton: SuffixAutomaton,
    owner: int,
    key: dict,
    offset: int,
    text: bytes,
    width: int,
) -> Iterator[tuple]:
    """Yield a passage's maximal matched spans with null text, and unmatched spans with text."""
    words = text.split()
    match_flags = (
        length >= width for length in automaton.matching_statistics(words)[width - 1 :]
    )
    first = 0
    for is_match, windows in groupby(match_flags):
        stop = first + len(list(windows))
        end = stop + width - 1
        if not is_match:
            yield key, offset + first, offset + end, b" ".join(words[first:end])
        elif owner < key["doc_id"]:
            yield key, offset + first, offset + end, None
        first = stop


def _remove_spans(text: str | None, spans: list[list[int]] | None) -> tuple:
    encoded = (text or "").encode()
    word_starts, _ = _find_word_bounds(encoded)
    if not spans:
        return text, len(word_starts), 0, []
    is_removed = np.zeros(len(word_starts), bool)
    for start, end in spans:
        is_removed[start:end] = True
    span_starts, span_ends = find_true_runs(is_removed)
    byte_offsets = np.append(word_starts, len(encoded))
    retained_slices = map(
        slice, [0, *byte_offsets[span_ends]], [*byte_offsets[span_starts], len(encoded)]
    )
    remaining = b"".join(encoded[byte_slice] for byte_slice in retained_slices)
    return (
        remaining.decode(),
        len(word_starts),
        is_removed.sum(),
        list(zip(span_starts, span_ends)),
    )


def _find_word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    return find_true_runs(
        np.frombuffer(text.translate(WHITESPACE_TO_SPACE), np.uint8) != ord(" ")
    )


def _fragment_id() -> Column:
    return F.xxhash64("key", "offset")
