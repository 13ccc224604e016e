"""Detect and remove benchmark contamination in training documents.

The benchmark's word n-grams are broadcast as a hash set. Every word window of every document is
looked up in it, and each hit is verified against the n-gram text to rule out hash collisions.
Documents are never shuffled.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.llm.arrays import find_true_runs
from pricewright.llm.documents import unique_column_name
from pricewright.llm.spans import covered_length, replace_spans
from pricewright.llm.tasks import make_batch_udf, map_text_batches, broadcast_with_code
from pricewright.llm.words import PUNCTUATION_TO_SPACE_LOWER, Words
from pricewright.workspace import RollingCheckpoint, ScratchSpace

_SCAN_SCHEMA = (
    "n_words bigint, item_ids array<string>,"
    " leaks array<struct<start int, end int, first_word int, end_word int>>"
)
# With this many slots per n-gram, the prefilter rejects over 90% of misses in a single lookup.
_SLOTS_PER_NGRAM = 16
# Per-n-gram overhead: hash, width, offsets and prefilter slots.
_FIXED_BYTES_PER_NGRAM = 20 + 2 * _SLOTS_PER_NGRAM


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 10,
    max_broadcast_bytes: int = 2**26,
) -> DataFrame:
    """Annotate documents with the spans that match ``width`` consecutive words of a benchmark item.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Words are runs of ASCII letters,
    digits and non-ASCII characters, with A-Z lowercased. An item shorter than ``width`` words must
    match in full, and an item with no words never matches. The added columns are:

    - ``n_words`` and ``n_hit``: the total word count and the number of words inside a match;
    - ``item_ids``: the sorted, distinct ids of the matching items, as strings. An item with a null
      id counts towards ``n_hit`` but is not listed;
    - ``leaks``: the matched spans, as both code point and word offsets.

    The size of the n-gram set is estimated first. If it exceeds ``max_broadcast_bytes``, it is
    split into shards of about that size and the documents are scanned once per shard. Sharding
    does not affect the result.
    """
    if width < 1:
        raise ValueError(f"an n-gram has at least one word, not {width}")
    scans_col = unique_column_name(docs, "_scans")
    scans = F.col(scans_col)
    checkpoint = RollingCheckpoint("contamination")
    scanned = docs.withColumn(
        scans_col, F.array().cast(f"array<struct<{_SCAN_SCHEMA}>>")
    )
    for shard_id, shard in enumerate(
        _iter_ngram_shards(benchmark, width, max_broadcast_bytes)
    ):
        scanned = checkpoint.cut(scanned) if shard_id else scanned
        scanned = scanned.withColumn(
            scans_col, F.concat(scans, F.array(_scan_for_ngrams(docs, shard)))
        )
    leaks = F.flatten(scans.leaks)
    return scanned.withColumns(
        {
            "n_words": scans[0].n_words,
            "n_hit": covered_length(leaks.first_word, leaks.end_word),
            "item_ids": F.sort_array(F.array_distinct(F.flatten(scans.item_ids))),
            "leaks": F.sort_array(leaks),
        }
    ).drop(scans_col)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, width: int = 10
) -> DataFrame:
    """Return the documents with no ``find_contamination`` matches, preserving their columns."""
    scanned = find_contamination(
        docs.select("text", F.struct("*").alias("row")), benchmark, width
    )
    return scanned.filter("n_hit = 0").select("row.*")


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, width: int = 10
) -> DataFrame:
    """Return all documents with the matched spans removed from ``text``. Null text stays null."""
    scanned = find_contamination(
        docs.select("text", F.struct("*").alias("row")), benchmark, width
    )
    clean_text = replace_spans(
        F.col("text"), F.col("leaks.start"), F.col("leaks.end"), ""
    )
    return scanned.select(
        F.col("row").withField("text", clean_text).alias("row")
    ).select("row.*")


class NgramSet:
    """A set of word n-grams, looked up by hash and verified by exact text comparison."""

    def __init__(self, ngrams: pa.Table) -> None:
        ngrams = ngrams.sort_by("hash")
        self._hashes = ngrams["hash"].to_numpy()
        self._texts = ngrams["ngram"].combine_chunks()
        self._item_ids = ngrams["item_ids"].combine_chunks()
        self._widths = ngrams["width"].unique().to_pylist()
        self._occupied = np.zeros(
            1 << (_SLOTS_PER_NGRAM * len(ngrams)).bit_length(), bool
        )
        self._occupied[self._hashes & (len(self._occupied) - 1)] = True

    def scan(self, texts: pa.Array) -> list[tuple]:
        """Return the word count, matching item ids and matched spans for each text."""
        words = Words(texts, PUNCTUATION_TO_SPACE_LOWER)
        is_hit = np.zeros(len(words.hashes), bool)
        entries_by_text = defaultdict(set)
        for start, width, entry in self._matches(words):
            is_hit[start : start + width] = True
            entries_by_text[words.text_of[start]].add(entry)
        results = [(n_words, [], []) for n_words in words.counts.tolist()]
        for text_idx, entries in entries_by_text.items():
            item_ids = self._item_ids.take(list(entries)).flatten().unique().to_pylist()
            results[text_idx] = (
                words.counts[text_idx],
                item_ids,
                _find_matched_spans(words, text_idx, is_hit),
            )
        return results

    def _matches(self, words: Words) -> Iterator[tuple[int, int, int]]:
        for width in self._widths:
            starts = words.windows(width)
            hashes = words.run_hashes(starts, width)
            candidates = np.flatnonzero(
                self._occupied[hashes & (len(self._occupied) - 1)]
            )
            lows = np.searchsorted(self._hashes, hashes[candidates], "left")
            highs = np.searchsorted(self._hashes, hashes[candidates], "right")
            hits = np.column_stack([starts[candidates], lows, highs])[lows < highs]
            for start, low, high in hits.tolist():
                for entry in range(low, high):
                    if self._texts[entry].as_py() == words.run(start, width):
                        yield start, width, entry


def _find_matched_spans(words: Words, text_idx: int, is_hit: np.ndarray) -> list[tuple]:
    """Return a text's runs of matched words, as both code point and word offsets."""
    word_range = slice(words.first[text_idx], words.first[text_idx + 1])
    run_starts, run_ends = find_true_runs(is_hit[word_range])
    text_start, text_end = words.text_starts[text_idx : text_idx + 2]
    is_continuation = (
        np.frombuffer(words.data, np.uint8)[text_start:text_end] & 0xC0 == 0x80
    )
    byte_offsets = (
        np.stack(
            [words.starts[word_range][run_starts], words.ends[word_range][run_ends - 1]]
        )
        - text_start
    )
    char_offsets = byte_offsets - np.searchsorted(
        np.flatnonzero(is_continuation), byte_offsets
    )
    return list(zip(*char_offsets, run_starts, run_ends))


def _scan_for_ngrams(docs: DataFrame, ngrams: NgramSet) -> Column:
    broadcast_ngrams = broadcast_with_code(docs.sparkSession, ngrams)
    return make_batch_udf(
        lambda texts: broadcast_ngrams.value.scan(texts), _SCAN_SCHEMA
    )("text")


def _iter_ngram_shards(
    benchmark: DataFrame, width: int, max_bytes: int
) -> Iterator[NgramSet]:
    def extract_ngrams(batch: pa.RecordBatch) -> list:
        words = Words(batch["text"], PUNCTUATION_TO_SPACE_LOWER)
        starts, widths = words.shingles(width)
        item_ids = batch["item_id"].take(words.text_of[starts])
        texts = list(map(words.run, starts, widths))
        return [words.run_hashes(starts, widths), widths, texts, item_ids]

    items = benchmark.select(F.col("item_id").cast("string"), "text")
    item_ngrams = map_text_batches(
        items, extract_ngrams, "hash bigint, width int, ngram binary, item_id string"
    )
    grouped = item_ngrams.groupBy("hash", "width", "ngram")
    with ScratchSpace(benchmark.sparkSession, "benchmark") as scratch:
        ngrams = scratch.table(grouped.agg(F.collect_set("item_id").alias("item_ids")))
        id_bytes = F.octet_length(F.array_join("item_ids", "")) + 4 * F.size("item_ids")
        total_bytes = ngrams.agg(
            F.sum(F.length("ngram") + id_bytes + _FIXED_BYTES_PER_NGRAM)
        )
        n_shards = math.ceil((total_bytes.first()[0] or 1) / max_bytes)
        for shard_id in range(n_shards):
            yield NgramSet(
                ngrams.filter(F.pmod("hash", F.lit(n_shards)) == shard_id).toArrow()
            )
