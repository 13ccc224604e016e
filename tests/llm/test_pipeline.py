import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pricewright.llm import queries
from pricewright.workspace import materialize
from tests.llm import brute_force
from tests.llm.corpus import make_edge_case_corpus, write_corpus
from tests.support import assert_same_rows

# Column names that the stages also use internally.
CONFLICTING_COLUMNS = [
    "score",
    "label",
    "key",
    "_key",
    "_copy",
    "row",
    "n_hit",
    "_scans",
    "_secrets",
    "ids",
]
COPY, NEAR_COPY, LEAK, SECRET, VERY_LONG = range(308, 313)


@pytest.fixture(scope="module")
def after(spark, tmp_path_factory):
    """Return each stage's output keyed by stage name, with the pipeline input under ``input``."""
    folder = write_corpus(tmp_path_factory.mktemp("corpus"), *make_edge_case_corpus())
    docs_df = queries.read_documents(spark, folder).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("own"))
    )
    results = {"input": docs_df.toPandas()}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, folder))
        results[name] = docs_df.toPandas()
    return results


def ids(df):
    return sorted(df.doc_id.fillna(-1))


def test_all_stages_except_last_preserve_input_columns(after):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert list(after[name]) == list(after["input"])
        assert (after[name][CONFLICTING_COLUMNS] == "own").all(axis=None)


def test_quality_filter_drops_low_quality_and_empty_texts(after):
    retained_ids = set(after["quality"].doc_id)
    assert retained_ids & set(range(303)) == {
        doc_id for doc_id in range(300) if doc_id % 5
    }
    assert retained_ids >= {COPY, NEAR_COPY, LEAK, SECRET, VERY_LONG}


def test_deduplication_keeps_one_row_per_duplicate_group(after):
    dropped_ids = [-1, 2, 4, COPY, NEAR_COPY]
    assert sorted(
        ids(after["near_duplicates"].query("doc_id != 305")) + dropped_ids
    ) == ids(after["quality"].query("doc_id != 305"))


def test_decontamination_drops_only_documents_with_benchmark_text(after):
    expected_df = after["near_duplicates"].query("doc_id not in (304, 305, @LEAK)")
    assert ids(after["decontamination"]) == ids(expected_df)


def test_redaction_masks_secrets_and_preserves_other_text(after):
    input_df, redacted_df = (
        after[name].set_index("doc_id") for name in ("decontamination", "secrets")
    )
    expected = input_df.text.str.replace("hunter2hunter2", "<SECRET>")
    assert redacted_df.text.to_dict() == expected.to_dict() != input_df.text.to_dict()
    assert redacted_df.n_chars.equals(redacted_df.text.str.len())


def test_remaining_documents_are_bpe_encoded(after):
    encode = brute_force.byte_bpe(queries.get_vocabulary_path(queries.BYTE_RANKS_FILE))
    input_df, encoded_df = (
        after[name].set_index("doc_id") for name in ("secrets", "byte_bpe")
    )
    assert encoded_df.ids.map(list).to_dict() == input_df.text.map(encode).to_dict()
    assert encoded_df.round_trip.all()


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert_same_rows(corpus_pipeline.run(spark, write_corpus(tmp_path, [], [], [])), [])
