import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from pricewright.llm.components import connected_components
from pricewright.llm.divide_skip import InvertedIndex
from pricewright.llm.jaccard_join import JaccardJoin
from pricewright.sources.tables import create_small_table
from pricewright.workspace import ScratchSpace
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, apply_random_edits, prose
from tests.support import assert_same_rows


@given(st.integers(0, 10_000), st.integers(1, 300))
def test_divide_skip_matches_brute_force_overlap_search(seed, threshold):
    rng = np.random.default_rng(seed)
    query, *records = (rng.permutation(400)[: rng.integers(1, 400)] for _ in range(40))
    min_overlaps = threshold + rng.integers(0, 5, len(records))
    candidate_mask = rng.random(39) < 0.8
    overlaps = np.array([len(np.intersect1d(query, record)) for record in records])
    actual = list(InvertedIndex(records).search(query, min_overlaps, candidate_mask))
    assert (
        actual == np.flatnonzero(candidate_mask & (overlaps >= min_overlaps)).tolist()
    )


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(4)
    base_text = prose(rng, 40)
    edit_chain = [prose(rng, 40)]
    for _ in range(8):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    # Use a small vocabulary so that many pairs are near the threshold and no shingle is rare.
    small_vocab_texts = [
        " ".join(rng.choices("abcd", k=rng.randint(1, 14))) for _ in range(120)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *edit_chain,
        *small_vocab_texts,
        *(apply_random_edits(rng, base_text, n % 6) for n in range(70)),
    ]
    return list(zip(rng.sample(range(1000), len(texts)), texts))


def test_components_match_brute_force_with_small_tiles(spark, docs, no_broadcast):
    components_df = JaccardJoin(width=2, percent=75, tile_records=3).components(
        documents(spark, docs)
    )
    assert_same_rows(
        components_df, list(brute_force.jaccard_components(docs, width=2, percent=75))
    )


def test_links_between_distinct_shingle_sets_are_listed_once(spark, docs):
    shingles_by_id = dict(
        zip((doc_id for doc_id, _ in docs), brute_force.build_shingle_sets(docs, 2))
    )
    canonical_ids = {
        shingles: doc_id
        for doc_id, shingles in sorted(shingles_by_id.items(), reverse=True)
        if shingles
    }
    pairs = combinations(sorted(canonical_ids.values()), 2)
    links_df, membership_df = JaccardJoin(2, 75, tile_records=5).links(
        documents(spark, docs)
    )
    expected = [
        (a, b)
        for a, b in pairs
        if brute_force.meets_jaccard_threshold(shingles_by_id[a], shingles_by_id[b], 75)
    ]
    assert_same_rows(links_df, expected)
    assert_same_rows(
        membership_df,
        [
            (doc_id, canonical_ids.get(shingles, doc_id))
            for doc_id, shingles in shingles_by_id.items()
        ],
    )


def test_link_counts_include_duplicates_and_null_ids(spark, docs):
    rows = [*docs, *docs[-3:], (None, docs[-1][1]), (None, None)]
    shingle_sets = list(brute_force.build_shingle_sets(rows, 2))
    expected = [
        (
            doc_id,
            (
                sum(
                    brute_force.meets_jaccard_threshold(shingles, other, 75)
                    for other in shingle_sets
                )
                - 1
                if shingles
                else 0
            ),
        )
        for (doc_id, _), shingles in zip(rows, shingle_sets)
    ]
    counts_df = JaccardJoin(2, 75, tile_records=5).link_counts(documents(spark, rows))
    assert_same_rows(counts_df, expected)


def test_deduplicate_uses_inclusive_threshold_and_keeps_one_row_on_ties(spark):
    docs = [
        (1, "a b c d e"),
        (2, "A B C D"),
        (3, "a b c"),
        (4, "x y"),
        (4, "y x"),
        (4, "y x"),
    ]
    docs += [(5, ""), (6, None), (None, "z"), (None, "c b a")]
    deduplicated_df = JaccardJoin(width=1, percent=80).deduplicate(
        documents(spark, docs)
    )
    assert_same_rows(
        deduplicated_df.select("doc_id"), [(1,), (3,), (4,), (5,), (6,), (None,)]
    )


def test_connected_components_map_chains_and_stars_to_min_node(spark):
    chain = random.Random(2).sample(range(20), 20)
    edges = [*zip(chain, chain[1:]), *((150, n) for n in range(100, 200)), (500, 500)]
    with ScratchSpace(spark, "test") as scratch:
        roots_df = connected_components(
            create_small_table(spark, edges, "a int, b int"), scratch
        )
        assert_same_rows(
            roots_df, [(n, n // 100 * 100) for n in [*range(1, 20), *range(101, 200)]]
        )
