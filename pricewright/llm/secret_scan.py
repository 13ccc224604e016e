"""Detect credentials in text by linking their parts, using only built-in Spark functions.

A credential has up to three parts: an access identifier, a secret and an endpoint. Strong matches
are reported on their own. Weak ones, such as ``user=ada`` or ``pwd: tulip``, are reported only if
an interval join finds a complementary part nearby in the same paragraph or ``[section]``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewright.llm.documents import join_findings, document_key, unique_column_name
from pricewright.llm.spans import replace_spans
from pricewright.workspace import ScratchSpace, materialize

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
SCOPE_BREAK = "break"


@dataclass(frozen=True)
class Rule:
    """A regex rule whose only capture group holds the part's value and ends the match.

    If ``kind`` is set, a match whose value has at least ``min_length`` characters is strong and
    is reported on its own. All other matches are weak.
    """

    role: str
    pattern: str
    kind: str | None = None
    min_length: int = 0


def _build_assignment_pattern(key_pattern: str, value_pattern: str) -> str:
    return rf"""(?i:{key_pattern})["']? *[:=] *["']?({value_pattern})"""


_VALUE_PATTERN = r"[A-Za-z0-9+/_.=-]+"
_HOST_PATTERN = r"[A-Za-z0-9](?:[A-Za-z0-9.-]*[A-Za-z0-9])?(?::[0-9]{1,5})?"
_BASE64_PATTERN = r"[A-Za-z0-9+/]"
# Config key names that indicate a weak match for each role.
_SECRET_NAMES = (
    r"(?<![a-z])(?:pwd|pass|passphrase|pin|auth)|(?:access|account|private|secret)_?key"
)
_IDENTIFIER_NAMES = (
    r"(?:user|account)(?:_?name)?|login|(?:account|app|client|key|user)_?s?id"
)
_ENDPOINT_NAMES = r"host(?:name)?|server|endpoint"

RULES = (
    Rule(
        SECRET,
        _build_assignment_pattern(
            "password|passwd|secret|token|api_?key", _VALUE_PATTERN
        ),
        "assign",
        6,
    ),
    Rule(IDENTIFIER, r"(AKIA[A-Z0-9]{16,})", "access"),
    Rule(SECRET, r"([0-9a-f]{24,})", "hex"),
    Rule(SECRET, _build_assignment_pattern(_SECRET_NAMES, r"""[^\s"';,&]{3,}""")),
    Rule(SECRET, r"://[^\s:/@]{1,128}:([^\s/@]{1,256})(?=@)"),
    Rule(
        SECRET,
        rf"(?<!{_BASE64_PATTERN})(?={_BASE64_PATTERN}*[A-Z])(?={_BASE64_PATTERN}*[a-z])({_BASE64_PATTERN}{{32,}}=*)",
    ),
    Rule(
        IDENTIFIER, _build_assignment_pattern(_IDENTIFIER_NAMES, r"[A-Za-z0-9@_.-]{2,}")
    ),
    Rule(IDENTIFIER, r"://([^\s:/@]{1,128})(?=:[^\s/@]{1,256}@)"),
    Rule(IDENTIFIER, r"(ASIA[A-Z0-9]{16,})"),
    Rule(ENDPOINT, rf"://(?:[^\s/@]{{1,385}}@)?({_HOST_PATTERN})"),
    Rule(
        ENDPOINT,
        _build_assignment_pattern(_ENDPOINT_NAMES, rf"(?![a-z]+://){_HOST_PATTERN}"),
    ),
    Rule(SCOPE_BREAK, r"(\n)(?=[ \t\r]*\n|\[[^\]\n]{1,80}\])"),
)
# Cheap prefilter: every secret and every strong match contains a match for this pattern.
_PREFILTER_PATTERN = r"[:=]|[A-Za-z0-9+/]{20}"
_SPANS_SCHEMA = (
    "array<struct<start int, end int, kind string, value_start int, linked boolean>>"
)


def find_secrets(docs: DataFrame, max_distance: int = 256) -> DataFrame:
    """Add a ``secrets`` column with each document's findings, ordered by start and then by rule.

    A finding has a ``kind``, and a ``start``, ``value_start`` and exclusive ``end`` in code
    points. The strong kinds are ``assign``, ``access`` and ``hex``; each is matched independently
    (leftmost, non-overlapping) and spans its whole match. Weak findings are flagged ``linked`` and
    span only their value. A ``linked_secret`` requires an identifier or endpoint in the same scope
    within ``max_distance`` code points; a ``linked_identifier`` or ``linked_endpoint`` likewise
    requires a secret. Null text and text without findings get an empty array.
    """
    joined = join_findings(docs, _build_findings(docs, max_distance), "secrets")
    return joined.withColumn(
        "secrets", F.coalesce("secrets", F.array().cast(_SPANS_SCHEMA))
    )


def redact_secrets(
    docs: DataFrame, marker: str = "<SECRET>", max_distance: int = 256
) -> DataFrame:
    """Return all documents with each value detected by ``find_secrets`` replaced by ``marker``.

    Only ``text`` changes, and null text stays null.
    """
    spans_col = unique_column_name(docs, "_secrets")
    redacted_text = replace_spans(
        F.col("text"), F.col(spans_col).value_start, F.col(spans_col).end, marker
    )
    return (
        join_findings(docs, _build_findings(docs, max_distance), spans_col)
        .withColumn("text", redacted_text)
        .drop(spans_col)
    )


def _build_findings(docs: DataFrame, max_distance: int) -> DataFrame:
    """Return the key and spans of each document with at least one finding."""
    if max_distance < 1:
        raise ValueError(f"reach must be positive, not {max_distance}")
    with ScratchSpace(docs.sparkSession, "credential-parts") as scratch:
        matches = scratch.table(_extract_rule_matches(docs))
        linked = _filter_paired_candidates(
            matches.filter("weak"), matches, max_distance
        ).withColumns(
            {"kind": F.concat(F.lit("linked_"), "role"), "start": F.col("value_start")}
        )
        finding = F.struct("start", "rule", "end", "kind", "value_start", "weak")
        sorted_findings = F.sort_array(F.collect_list(finding))
        spans = F.array_distinct(
            F.transform(sorted_findings, lambda span: span.dropFields("rule"))
        )
        reported = matches.filter("NOT weak").unionByName(linked)
        findings = reported.groupBy("key").agg(spans.cast(_SPANS_SCHEMA).alias("spans"))
        return materialize(findings, "secrets")


def _extract_rule_matches(docs: DataFrame) -> DataFrame:
    """Return one row per rule match, with its offsets and scope index.

    Spark's regex functions do not return offsets, so each end offset is computed as the running
    sum of the lengths of the rule's matches and the gaps between them.
    """
    required_pattern = "|".join(
        rule.pattern for rule in RULES if rule.kind or rule.role == SECRET
    )
    candidate_docs = docs.filter(
        F.col("text").rlike(_PREFILTER_PATTERN) & F.col("text").rlike(required_pattern)
    )
    matches = F.concat(
        *(_matches(rule_idx, rule) for rule_idx, rule in enumerate(RULES))
    )
    doc_matches = candidate_docs.select(
        document_key().alias("key"), matches.alias("matches")
    )
    match_rows = doc_matches.select("key", F.inline_outer("matches")).distinct()

    running_frame = (Window.unboundedPreceding, Window.currentRow)
    rule_window = (
        Window.partitionBy("key", "rule").orderBy("place").rowsBetween(*running_frame)
    )
    end_offset = F.sum(F.col("gap") + F.col("length")).over(rule_window).cast("int")
    with_offsets = match_rows.withColumn("end", end_offset).selectExpr(
        *("key", "rule", "role", "kind", "weak"),
        *("end - length AS start", "end - value_length AS value_start", "end"),
    )
    is_break = F.col("role") == SCOPE_BREAK
    scope = F.count_if(is_break).over(Window.partitionBy("key").orderBy("start"))
    return with_offsets.withColumn("scope", scope).filter(~is_break)


def _matches(rule_idx: int, rule: Rule) -> Column:
    def build_match_struct(match: Column, match_idx: Column) -> Column:
        value_length = F.length(match.value)
        is_weak = value_length < rule.min_length if rule.kind else F.lit(True)
        return F.struct(
            F.lit(rule_idx).alias("rule"),
            F.lit(rule.role).alias("role"),
            F.lit(rule.kind).cast("string").alias("kind"),
            is_weak.alias("weak"),
            match_idx.alias("place"),
            F.length(match.gap).alias("gap"),
            F.length(match.text).alias("length"),
            value_length.alias("value_length"),
        )

    segments = F.arrays_zip(
        F.split("text", rule.pattern).alias("gap"),
        F.regexp_extract_all("text", F.lit(rule.pattern), 0).alias("text"),
        F.regexp_extract_all("text", F.lit(rule.pattern), 1).alias("value"),
    )
    return F.transform(
        F.filter(segments, lambda segment: segment.text.isNotNull()), build_match_struct
    )


def _filter_paired_candidates(
    candidates: DataFrame, matches: DataFrame, max_distance: int
) -> DataFrame:
    """Keep the candidates near a complementary match, pairing a secret with a non-secret.

    The interval join uses bins of ``max_distance`` code points. Each bin holds a bounded number
    of matches, which avoids a quadratic self-join on long lists of credentials.
    """

    def explode_bins(start: Column, end: Column) -> Column:
        return F.explode(
            F.sequence(F.floor(start / max_distance), F.floor(end / max_distance))
        )

    start, end = F.col("value_start"), F.col("end")
    weak = candidates.withColumn(
        "bin", explode_bins(start - max_distance, end + max_distance)
    ).alias("weak")
    others = matches.withColumn("bin", explode_bins(start, end)).alias("other")
    join_condition = F.expr(
        f"""weak.key = other.key AND weak.scope = other.scope AND weak.bin = other.bin
        AND (weak.role = '{SECRET}') != (other.role = '{SECRET}')
        AND greatest(other.value_start - weak.end, weak.value_start - other.end)
            BETWEEN 0 AND {max_distance}"""
    )
    return weak.join(others, join_condition, "left_semi").drop("bin").distinct()
