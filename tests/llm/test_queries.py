"""Test every built-in corpus query against an edge-case corpus and empty tables."""

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from pricewright.llm import queries, tasks, token_files
from pricewright.llm.sql import get_query_sql
from tests.llm import brute_force
from tests.llm.corpus import digest, make_edge_case_corpus, write_corpus
from tests.support import assert_same_rows, run_sql, running

DOCS, LABELS, ITEMS = make_edge_case_corpus()
QUERIES = [
    queries.substring_dedup,
    queries.jaccard_components,
    queries.benchmark_contamination,
    queries.token_files,
    queries.quality_scores,
    queries.personal_data,
    queries.secret_scan,
    queries.byte_bpe_round_trip,
    queries.toxicity_scores,
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("corpus"), DOCS, LABELS, ITEMS)


@pytest.fixture(scope="module")
def result(spark, folder):
    """Return a query result lookup, using small slices so that batches split as large ones do."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tasks, "_SLICE_SIZE", 5000)
        patch.setattr(token_files, "_TEXT_BYTES_AT_ONCE", 5000)
        with running(spark.newSession(), QUERIES, folder) as get_result:
            return {query: get_result(query) for query in QUERIES}.get


def make_span_report(doc_id, kinds, spans):
    serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
    counts = (sum(span[0] == kind for span in spans) for kind in kinds)
    return doc_id, *counts, digest(serialized_spans), serialized_spans


@pytest.mark.parametrize(
    "query",
    [
        queries.substring_dedup,
        queries.jaccard_components,
        queries.benchmark_contamination,
    ],
)
def test_query_matches_reference_sql(result, folder, query):
    expected = run_sql(get_query_sql(query.__name__), folder)
    assert result(query).column_names == expected.column_names
    assert result(query).schema.types == expected.schema.types
    assert_same_rows(result(query), expected)


def test_jaccard_components_match_brute_force(result):
    expected = list(brute_force.jaccard_components(DOCS, width=3, percent=90))
    assert_same_rows(result(queries.jaccard_components), expected)


def test_token_files_store_token_ids_in_order(result):
    tokenizer = Tokenizer.from_file(
        str(queries.get_vocabulary_path(queries.WORD_TOKENIZER_FILE))
    )
    expected = []
    for doc_id, text in DOCS:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.append((doc_id, len(ids), zlib.crc32(np.array(ids, "<u4"))))
    assert_same_rows(result(queries.token_files).drop_columns("start"), expected)
    sorted_df = result(queries.token_files).sort_by("start").to_pandas()
    assert sorted_df.doc_id.fillna(-1).is_monotonic_increasing
    assert (
        sorted_df.start.tolist()
        == (sorted_df.n_tokens.cumsum() - sorted_df.n_tokens).tolist()
    )


def test_quality_scores_classify_unlabelled_documents(result):
    scores_df = result(queries.quality_scores).to_pandas()
    unlabelled_df = scores_df.query("200 <= doc_id < 300")
    assert len(scores_df) == len(DOCS) and scores_df.score.between(0, 1).all()
    assert unlabelled_df.keep.equals(unlabelled_df.doc_id % 5 != 0)
    assert scores_df.query("300 <= doc_id <= 302").score.tolist() == [0, 0, 0]


def test_pii_is_reported(result):
    kinds = ("email", "ip", "card", "phone")
    expected = [
        make_span_report(doc_id, kinds, brute_force.find_pii_spans(text))
        for doc_id, text in DOCS
    ]
    assert_same_rows(result(queries.personal_data), expected)


def test_secrets_are_reported(result):
    kinds = ("assign", "access", "hex")
    expected = [
        make_span_report(doc_id, kinds, brute_force.secrets(text))
        for doc_id, text in DOCS
    ]
    assert_same_rows(result(queries.secret_scan), expected)


def test_byte_bpe_matches_tiktoken_and_round_trips(result):
    encode = brute_force.byte_bpe(queries.get_vocabulary_path(queries.BYTE_RANKS_FILE))
    expected = []
    for doc_id, text in DOCS:
        ids = encode(text)
        expected.append(
            (doc_id, len(ids), digest(",".join(map(str, ids))), digest(text or ""))
        )
    assert_same_rows(result(queries.byte_bpe_round_trip), expected)


def test_toxicity_scores_generalize_without_label_leakage(spark, result, tmp_path):
    scores_df = result(queries.toxicity_scores).to_pandas()
    unseen_df = scores_df.query("(held_out or doc_id >= 200) and doc_id < 300")
    assert len(scores_df) == len(DOCS) and scores_df.score.between(0, 1).all()
    assert (unseen_df.predicted == (unseen_df.doc_id % 3 == 0)).all()
    assert not scores_df.query("doc_id >= 300").predicted.any()

    held_out_ids = {
        doc_id
        for doc_id, _ in DOCS
        if doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    assert set(scores_df.doc_id[scores_df.held_out]) == held_out_ids
    flipped_labels = [
        (doc_id, quality, int(not toxic) if doc_id in held_out_ids else toxic)
        for doc_id, quality, toxic in LABELS
    ]
    rescored_df = queries.toxicity_scores(
        spark, write_corpus(tmp_path, DOCS[::-1], flipped_labels, ITEMS)
    )
    assert_same_rows(rescored_df, result(queries.toxicity_scores))


def test_empty_input_returns_empty_results_with_same_schema(spark, result, tmp_path):
    with running(
        spark.newSession(), QUERIES, write_corpus(tmp_path, [], [], [])
    ) as get_empty_result:
        for query in QUERIES:
            assert get_empty_result(query).num_rows == 0
            assert get_empty_result(query).schema.types == result(query).schema.types
