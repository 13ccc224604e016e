"""Tests for PII detection and redaction. All personal data here is synthetic."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pricewright.llm.pii import BootstrapOptions, find_pii
from pricewright.llm.pii_mentions import find_base_matches, mentions
from tests.llm import brute_force
from tests.llm.corpus import documents
from tests.support import assert_same_rows

PII_FRAGMENTS = [
    *"a@._+- ()é1",
    "255.",
    "256",
    "0.",
    "4111 1111 1111 1111",
    "a@b.c",
    "+1 555 01",
    "٣",
]
SEED_TEXTS = [f"Ring me on +1 202 555 01{number:02d}" for number in range(12)]


def collect_discovered_pii(result):
    return {
        row.text[span.start : span.end]: span.kind
        for row in result.annotated().collect()
        for span in row.pii
        if not span.base
    }


@settings(max_examples=500)
@given(st.lists(st.sampled_from(PII_FRAGMENTS), max_size=25).map("".join))
def test_base_matches_equal_brute_force_search(text):
    assert [
        (kind, *span) for kind, span in find_base_matches(text)
    ] == brute_force.find_pii_spans(text)


def test_long_character_runs_are_scanned_in_linear_time():
    runs = [
        "a" * 300_000,
        "9" * 300_000 + ".1.1.1",
        "a-" * 100_000,
        "0" * 5000 + ".1.1.1 x@y.z",
    ]
    assert [kind for _, _, kind, *_ in mentions(" , ".join(runs)) if kind] == [
        "email",
        "ip",
    ]


def test_bootstrapping_learns_new_patterns_from_discovered_identifiers(
    spark, no_broadcast
):
    local_numbers = [f"555-02{number:02d}" for number in range(8)]
    texts = [*SEED_TEXTS, *(f"ring me on {number}" for number in local_numbers)]
    texts += [
        *(f"Fax: {number}" for number in local_numbers),
        "fax 555-0399",
        "It costs 1234567 pounds",
    ]
    docs_df = documents(spark, texts)
    first_round_pii = dict.fromkeys(local_numbers, "phone")
    assert (
        collect_discovered_pii(find_pii(docs_df, BootstrapOptions(max_rounds=1)))
        == first_round_pii
    )
    result = find_pii(docs_df)
    assert collect_discovered_pii(result) == first_round_pii | {"555-0399": "phone"}
    assert {"me on <number>", "fax <number>"} <= {
        row.pattern for row in result.patterns.collect()
    }


def test_ambiguous_contexts_and_duplicate_seeds_yield_no_new_pii(spark):
    mixed_kind_texts = [
        f"at {value}"
        for n in range(6)
        for value in (f"10.0.0.{n}", f"+1 202 555 010{n}")
    ]
    low_precision_texts = [f"of +1 202 555 011{n}" for n in range(6)] + [
        f"of {n}00000" for n in range(60)
    ]
    texts = [
        *mixed_kind_texts,
        "at 555-0200",
        *low_precision_texts,
        *[SEED_TEXTS[0]] * 50,
        "Ring me on 555-0201",
    ]
    assert collect_discovered_pii(find_pii(documents(spark, texts))) == {}


def test_context_matches_must_pass_digit_validation(spark):
    cards = [
        "4111111111111111",
        "4012888888881881",
        "5555555555554444",
        "5105105105105100",
    ]
    short_card = "3782 822463 10005"
    bad_checksum = "4111111111111112"
    hosts = [
        *(f"10.0.0.{number}" for number in range(6)),
        "10-20-30-40",
        "10.20.30.400",
    ]
    texts = [f"paid with {number}" for number in [*cards, short_card, bad_checksum]]
    texts += [f"logged in from {number}" for number in [*hosts, bad_checksum]]
    result = find_pii(documents(spark, texts))
    assert collect_discovered_pii(result) == {short_card: "card", "10-20-30-40": "ip"}


def test_custom_seeds_discover_pii_and_all_spans_are_redacted(spark):
    badges = {f"EMP-100{number}": "staff" for number in range(5)}
    texts = [f"badge {badge}" for badge in [*badges, "X9-77-ZZ"]]
    edge_cases = [
        (None, "é +4111 1111 1111 1111@example.org!"),
        (7, None),
        (7, ""),
        (0, texts[0]),
    ]
    docs_df = documents(spark, texts + edge_cases).withColumn("_pii", F.lit("own"))
    result = find_pii(docs_df, BootstrapOptions(seeds=badges))
    assert collect_discovered_pii(result) == badges | {"X9-77-ZZ": "staff"}
    expected = [
        *((n, "badge #") for n in [0, *range(6)]),
        (None, "é +#!"),
        (7, None),
        (7, ""),
    ]
    assert_same_rows(result.redacted("#"), [(*row, "own") for row in expected])
