import math
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from pricewright.features import tabular
from pricewright.features.featurizer import Featurizer
from pricewright.features.tabular import TabularState
from pricewright.models.training_set import training_set
from pricewright.sources.tables import create_small_table
from pricewright.spec import FeatureSpec, MissingColumnError
from pricewright.workspace import materialize
from tests.support import assert_same_rows, get_final_plan

SCHEMA = "id int, flag int, form string, maker string"
SPEC = FeatureSpec(
    "id", "price", numeric=["flag"], categories=["form"], texts=["maker"]
)


@pytest.fixture(scope="module")
def training(spark):
    flags = [0, 0, 1, 1, 1]
    forms = ["pill", "pill", "3 layers", 'it\'s "odd"\\', None]
    return create_small_table(
        spark, zip(range(5), flags, forms, ["aa", "aa", "bb", "bb", "bb"]), SCHEMA
    )


@pytest.fixture(scope="module")
def featurizer(training):
    return Featurizer.fit(training, SPEC)


@pytest.mark.parametrize("max_inline_bytes", [2**16, 0], ids=["inline", "joined"])
def test_imputes_missing_values_before_masking_unseen_categories(
    spark, training, monkeypatch, no_broadcast, max_inline_bytes
):
    monkeypatch.setattr(tabular, "MAX_INLINE_BYTES", max_inline_bytes)
    state = TabularState.fit(training, ["flag"], ["form"])
    assert bool(state.inline_codes) == bool(max_inline_bytes)
    values = [
        (None, None),
        (math.nan, "Pill"),
        (0.0, "<unknown>"),
        (1.0, 'it\'s "odd"\\'),
    ]
    df = create_small_table(spark, values, "flag double, form string")
    assert_same_rows(
        state.fill_and_count(df),
        [
            (0.6, "pill", 2, 0),
            (0.6, "<unknown>", 1, 1),
            (*values[2], 0, 0),
            (*values[3], 0, 0),
        ],
    )
    assert_same_rows(
        state.label_encode(state.impute(df)), [(0.6, 3), (0.6, 1), (0.0, 1), (1.0, 2)]
    )


def test_feature_order_is_numeric_then_categorical_then_text(spark, featurizer):
    df = create_small_table(spark, [(9, None, "3 layers", "AA")], SCHEMA)
    expanded = featurizer.expand(featurizer.transform(df, ["id"]))
    assert expanded.columns == ["id", "flag", "form", "feat_maker_0"]
    assert [abs(value) for value in expanded.first()] == pytest.approx(
        [9, 0.6, 0, math.sqrt(1.2)]
    )


def test_transform_plan_has_no_shuffle_and_one_python_eval(training):
    df = training.withColumn("other", F.col("form"))
    multi_text_featurizer = Featurizer.fit(df, replace(SPEC, texts=["maker", "other"]))
    plan = get_final_plan(multi_text_featurizer.transform(df, ["id"]))
    assert "Exchange" not in plan
    assert plan.count("EvalPython") == 1


def test_reloaded_featurizer_produces_same_vectors(
    spark, training, featurizer, tmp_path
):
    featurizer.save(str(tmp_path))
    loaded = Featurizer.load(spark, str(tmp_path))
    assert loaded.spec == SPEC
    assert (
        loaded.transform(training, ["id"]).collect()
        == featurizer.transform(training, ["id"]).collect()
    )


@pytest.mark.parametrize("role", ["numeric", "categories", "texts"])
def test_supports_spec_with_single_feature_role(training, role):
    featurizer = Featurizer.fit(
        training, FeatureSpec("id", "price", **{role: getattr(SPEC, role)})
    )
    assert len(featurizer.transform(training, ["id"]).first().features) == 1


def test_training_set_spreads_duplicates_across_partitions(spark, featurizer):
    duplicates = spark.range(0, 3000, numPartitions=16).selectExpr(
        "1 AS id", "1 AS flag", "'pill' AS form", "'aa' AS maker", "1D AS logprice"
    )
    with training_set(duplicates, featurizer) as vectors:
        sizes = [
            size
            for _, size in vectors.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(sizes) == 3000 and len(sizes) > 1


def test_training_set_partitions_are_recomputed_deterministically(spark, featurizer):
    df = spark.range(0, 600, numPartitions=4).selectExpr(
        "least(id, 400) AS id",
        "id AS flag",
        "'pill' AS form",
        "'aa' AS maker",
        "1D AS logprice",
    )
    with training_set(materialize(df), featurizer) as vectors:
        cached = vectors.withColumn("partition", F.spark_partition_id()).collect()
    assert vectors.withColumn("partition", F.spark_partition_id()).collect() == cached


def test_input_columns_do_not_collide_with_fitted_table_columns(training, featurizer):
    renamed = training.toDF("code", "count", "category", "term")
    spec = FeatureSpec(
        "code", "price", numeric=["count"], categories=["category"], texts=["term"]
    )
    vectors = Featurizer.fit(renamed, spec).transform(renamed, ["code"])
    assert vectors.collect() == featurizer.transform(training, ["id"]).collect()


def test_invalid_column_roles_are_rejected(training):
    with pytest.raises(ValueError, match="same component names"):
        replace(SPEC, texts=["maker_name", "maker_town"])
    with pytest.raises(ValueError, match="only one role"):
        replace(SPEC, numeric=["price"])
    with pytest.raises(MissingColumnError, match="maker"):
        Featurizer.fit(training.drop("maker"), SPEC)
