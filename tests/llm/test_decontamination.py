import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pricewright.llm.decontamination import (
    NgramSet,
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from pricewright.llm.words import PUNCTUATION_TO_SPACE_LOWER, Words
from pricewright.sources.tables import create_small_table
from tests.llm.corpus import documents
from tests.support import assert_same_rows, get_final_plan

BENCHMARK_ITEMS = [
    (9, "One two three four"),
    (10, "three, FOUR, five"),
    (None, "été"),
    (3, "?!"),
    (4, None),
]
LEAK = "\N{GRINNING FACE} ONE-two\nthree four five, six"
TEXTS = [LEAK, "one two", "three four", "Été été", None]


@pytest.fixture
def docs(spark):
    return documents(spark, TEXTS).withColumns({"row": F.lit("own"), "n_hit": F.lit(7)})


def benchmark(spark, items=BENCHMARK_ITEMS):
    return create_small_table(spark, items, "item_id int, text string")


@pytest.mark.parametrize("max_bytes", [2**20, 100], ids=["one broadcast", "in shards"])
def test_overlapping_matches_count_each_word_once(spark, docs, max_bytes):
    actual = find_contamination(docs, benchmark(spark), 3, max_bytes)
    assert "Exchange" not in get_final_plan(actual)
    assert_same_rows(
        actual.select("doc_id", "n_words", "n_hit", "item_ids"),
        [
            (0, 7, 5, ["10", "9"]),
            (1, 2, 0, []),
            (2, 2, 0, []),
            (3, 2, 1, []),
            (4, 0, 0, []),
        ],
    )


def test_removes_contaminated_spans_or_documents_and_preserves_other_columns(
    spark, docs
):
    cleaned_texts = ["\N{GRINNING FACE} , six", "one two", "three four", "Été ", None]
    rows = [(doc_id, text, "own", 7) for doc_id, text in enumerate(cleaned_texts)]
    assert_same_rows(remove_contaminated_spans(docs, benchmark(spark), 3), rows)
    assert_same_rows(
        drop_contaminated(docs, benchmark(spark), 3), [rows[1], rows[2], rows[4]]
    )


def test_empty_benchmark_removes_nothing(spark, docs):
    assert_same_rows(drop_contaminated(docs, benchmark(spark, [])), docs)


def test_hash_collision_is_not_a_match():
    texts = pa.array(["one two"])
    words = Words(texts, PUNCTUATION_TO_SPACE_LOWER)
    (colliding_hash,) = words.run_hashes(words.windows(2), 2)
    ngrams = {"ngram": [b"other words", b"one two"], "item_ids": [["wrong"], ["right"]]}
    table = pa.table({"hash": [colliding_hash] * 2, "width": [2, 2], **ngrams})
    assert NgramSet(table).scan(texts) == [(2, ["right"], [(0, 7, 0, 2)])]
