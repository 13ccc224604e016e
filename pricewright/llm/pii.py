"""Detect PII by bootstrapping context patterns (based on Agichtein and Gravano, 2000).

Well-formed emails, IP addresses, card numbers and phone numbers are the seeds. The words around
each mention form lexical patterns, and patterns and instances form a corpus-wide bipartite graph.
Each round scores patterns by the instances they match, and unknown instances by the trusted
patterns they occur in. For example, ``call +33 1 23 45 67 89`` helps detect ``call 555-0142``.

Context never overrides digit validation: a number with an invalid checksum is never classified as
a card. This stops a spuriously trusted pattern from propagating errors to later rounds.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.llm.documents import join_findings, document_key, unique_column_name
from pricewright.llm.pii_mentions import (
    BASE_KINDS,
    PREFILTER_PATTERN,
    hash_instance,
    mentions,
)
from pricewright.llm.spans import replace_spans
from pricewright.llm.tasks import make_batch_udf
from pricewright.sources.tables import create_small_table
from pricewright.workspace import ScratchSpace, materialize

_MENTION_SCHEMA = (
    "struct<start int, end int, kind string, instance binary,"
    " patterns array<string>, ruled_out array<string>>"
)
_SPANS_SCHEMA = (
    "array<struct<kind string, start int, end int, confidence double, base boolean>>"
)


@dataclass(frozen=True)
class BootstrapOptions:
    """Options that limit how far bootstrapping expands from the seeds.

    A pattern's confidence for a kind is the summed confidence of its instances of that kind,
    divided by ``n_known + unknown_weight * n_unknown + doubt``, where the counts are its distinct
    known and unknown instances and ``doubt`` is a smoothing term. A pattern is trusted once it
    reaches ``min_confidence``. ``seeds`` maps additional known identifiers to user-defined kinds.
    """

    max_rounds: int = 4
    min_confidence: float = 0.7
    unknown_weight: float = 0.1
    doubt: float = 1.0
    seeds: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.max_rounds < 1 or not 0.5 < self.min_confidence <= 1:
            raise ValueError(
                "it takes a round or more, and a confidence above 0.5 and up to 1"
            )


@dataclass(frozen=True)
class PiiResult:
    """PII detection results for a corpus.

    ``patterns`` lists each trusted ``pattern`` with its ``kind`` and ``confidence``. ``findings``
    holds the key and spans of each document that contains PII.
    """

    docs: DataFrame
    patterns: DataFrame
    findings: DataFrame

    def annotated(self) -> DataFrame:
        """Return the documents with a ``pii`` array of spans, empty for clean or null text.

        A span has a ``kind``, a ``start`` and exclusive ``end`` in code points, a ``confidence``,
        and a ``base`` match flag. Spans are ordered by kind (email, ip, card, phone, then others
        by name) and then by start. Base matches of different kinds may overlap.
        """
        joined = join_findings(self.docs, self.findings, "pii")
        return joined.withColumn(
            "pii", F.coalesce("pii", F.array().cast(_SPANS_SCHEMA))
        )

    def redacted(self, marker: str = "<PII>") -> DataFrame:
        """Return the documents with every span replaced by ``marker``. Null text stays null."""
        spans_col = unique_column_name(self.docs, "_pii")
        redacted_text = replace_spans(
            F.col("text"), F.col(spans_col).start, F.col(spans_col).end, marker
        )
        return (
            join_findings(self.docs, self.findings, spans_col)
            .withColumn("text", redacted_text)
            .drop(spans_col)
        )


def find_pii(docs: DataFrame, options: BootstrapOptions | None = None) -> PiiResult:
    """Find all base matches, plus the identifiers discovered through their context patterns.

    An identifier discovered in any document is reported wherever it occurs. Iteration stops early
    when a round discovers no new instances.
    """
    options = options or BootstrapOptions()
    spark = docs.sparkSession
    with ScratchSpace(spark, "pii-graph") as scratch:
        all_mentions = scratch.table(_extract_mentions(docs))
        edges = scratch.table(
            all_mentions.select(
                F.explode("patterns").alias("pattern"), "instance", "ruled_out"
            ).distinct()
        )
        base_matches = all_mentions.filter(F.isnotnull("kind"))
        known_instances = seeds = scratch.table(
            _build_seeds(base_matches, options.seeds)
        )
        unknown_edges = scratch.table(edges.join(seeds, "instance", "left_anti"))
        n_discovered = 0
        for _ in range(options.max_rounds):
            patterns = scratch.table(
                _select_trusted_patterns(edges, known_instances, options)
            )
            discovered = scratch.table(_score_instances(unknown_edges, patterns))
            known_instances = seeds.unionByName(discovered)
            n_previous, n_discovered = n_discovered, discovered.count()
            if n_discovered == n_previous:
                break

        inferred_matches = (
            all_mentions.filter(F.isnull("kind"))
            .drop("kind")
            .join(known_instances, "instance")
        )
        spans = base_matches.withColumns(
            {"confidence": F.lit(1.0), "base": F.lit(True)}
        ).unionByName(inferred_matches.withColumn("base", F.lit(False)))
        findings = spans.groupBy("key").agg(_collect_sorted_spans().alias("spans"))
        return PiiResult(
            docs, materialize(patterns, "patterns"), materialize(findings, "pii")
        )


def _extract_mentions(docs: DataFrame) -> DataFrame:
    def scan_batch(texts: pa.Array) -> list[list[tuple]]:
        prefilter_mask = pc.match_substring_regex(texts, PREFILTER_PATTERN).to_pylist()
        return [
            mentions(text.as_py()) if matched else []
            for text, matched in zip(texts, prefilter_mask)
        ]

    mentions_col = make_batch_udf(scan_batch, f"array<{_MENTION_SCHEMA}>")("text")
    doc_mentions = docs.select(
        document_key().alias("key"), mentions_col.alias("mentions")
    )
    return doc_mentions.select("key", F.inline("mentions"))


def _build_seeds(base_matches: DataFrame, custom_seeds: Mapping[str, str]) -> DataFrame:
    custom_rows = [(hash_instance(value), kind) for value, kind in custom_seeds.items()]
    custom_df = create_small_table(
        base_matches.sparkSession, custom_rows, "instance binary, kind string"
    )
    seeds = (
        base_matches.select("instance", "kind")
        .unionByName(custom_df)
        .groupBy("instance")
    )
    return seeds.agg(F.min("kind").alias("kind"), F.lit(1.0).alias("confidence"))


def _select_trusted_patterns(
    edges: DataFrame, known_instances: DataFrame, options: BootstrapOptions
) -> DataFrame:
    weight = F.when(F.isnull("kind"), options.unknown_weight).otherwise(1.0)
    by_kind = (
        edges.join(known_instances, "instance", "left")
        .groupBy("pattern", "kind")
        .agg(F.sum("confidence").alias("support"), F.sum(weight).alias("weight"))
    )
    # Round so that floating-point summation order cannot flip a pattern at the threshold.
    confidence = F.round(
        F.try_divide(F.max("support"), F.sum("weight") + options.doubt), 9
    )
    scored = by_kind.groupBy("pattern").agg(
        F.max_by("kind", "support").alias("kind"), confidence.alias("confidence")
    )
    return scored.filter(F.col("confidence") >= options.min_confidence)


def _score_instances(edges: DataFrame, patterns: DataFrame) -> DataFrame:
    """Assign each instance the kind and confidence of its best pattern, skipping excluded kinds.

    The patterns of one mention share words, so they are not summed as independent evidence.
    """
    best = F.max(F.struct("confidence", "kind")).alias("best")
    eligible = edges.join(patterns, "pattern").filter(
        "NOT array_contains(ruled_out, kind)"
    )
    return eligible.groupBy("instance").agg(best).select("instance", "best.*")


def _collect_sorted_spans() -> Column:
    kind_rank = F.array_position(
        F.array_append(F.lit(list(BASE_KINDS)), F.col("kind")), F.col("kind")
    )
    span = F.struct(
        kind_rank.alias("place"), "kind", "start", "end", "confidence", "base"
    )
    return F.transform(
        F.sort_array(F.collect_set(span)), lambda span: span.dropFields("place")
    )
