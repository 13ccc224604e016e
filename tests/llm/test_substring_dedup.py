import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pricewright.llm.substring_dedup import ShardOptions, remove_duplicate_substrings
from pricewright.llm.suffix_automaton import SuffixAutomaton
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, apply_random_edits, prose
from tests.support import assert_same_rows


@given(st.lists(st.text("abc", max_size=20), max_size=3), st.text("abcd", max_size=30))
def test_matching_statistics_return_longest_matching_suffix_lengths(passages, text):
    expected = [
        max(
            n
            for n in range(end + 1)
            if not n or any(text[end - n : end] in p for p in passages)
        )
        for end in range(1, len(text) + 1)
    ]
    assert SuffixAutomaton.of(passages).matching_statistics(text) == expected


def test_sharded_deduplication_matches_brute_force(spark, no_broadcast):
    rng = random.Random(1)
    base_text = prose(rng, 60)
    # A three-word vocabulary causes many anchor collisions, mostly between texts sharing no window.
    small_vocab_texts = [
        " ".join(rng.choices("abc", k=rng.randrange(80))) for _ in range(60)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *small_vocab_texts,
        *(apply_random_edits(rng, base_text, n % 4) for n in range(40)),
    ]
    docs = [(rng.randrange(-5, 60), text) for text in texts]
    docs += [(None, base_text), (-9, base_text), (-9, base_text)]
    options = ShardOptions(
        anchor_words=3, fragment_windows=16, broadcast_bytes=400, task_bytes=300
    )
    rows = remove_duplicate_substrings(documents(spark, docs), 7, options).collect()
    actual = Counter(
        (row.doc_id, row.n_removed, *brute_force.split_words(row.text)) for row in rows
    )
    assert actual == Counter(
        (
            doc_id,
            len(brute_force.split_words(text)) - len(retained_words),
            *retained_words,
        )
        for (doc_id, text), retained_words in zip(
            docs, brute_force.remove_duplicate_spans(docs, 7)
        )
    )


def test_removes_maximal_spans_and_preserves_remaining_whitespace(spark):
    texts = ["a b c d a b c d", "c d e", "é\ta b\nc  d e f\n", "A b c", None]
    docs_df = documents(spark, texts).withColumns(
        {"_repeats": F.lit("own"), "n_words": F.lit("old")}
    )
    assert_same_rows(
        remove_duplicate_substrings(docs_df, min_words=3),
        [
            (0, texts[0], "own", 8, 0, []),
            (1, texts[1], "own", 3, 0, []),
            (2, "é\tf\n", "own", 7, 5, [{"start": 1, "end": 6}]),
            (3, texts[3], "own", 3, 0, []),
            (4, None, "own", 0, 0, []),
        ],
    )


def test_min_words_must_be_positive(spark):
    with pytest.raises(ValueError, match="positive"):
        remove_duplicate_substrings(documents(spark, []), min_words=0)
