"""Test that large inputs are prepared only once and intermediate files are cleaned up."""

import time
from contextlib import contextmanager
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from pricewright import session, workspace
from pricewright.drugs import PACKAGING_FEATURES
from pricewright.functions import DateOptions, normalize_text
from pricewright.models import training_set
from pricewright.operators import dedup, joins, skew
from pricewright.plans import prepare, score, train
from pricewright.plans.prepare import get_joinable_packs, scoring_rows
from pricewright.queries import inputs, quality, scoring
from pricewright.queries.sql import load_query_sql
from pricewright.sources import keyed_table
from pricewright.sources.csv_files import csv_scan
from pricewright.sources.tables import create_small_table
from pricewright.spec import FeatureSpec
from pricewright.workspace import materialize
from tests.support import assert_same_rows, get_final_plan, run_sql


@pytest.fixture
def data(spark, catalogue_dir):
    return inputs.DataFolder(spark, catalogue_dir)


@pytest.fixture
def shuffled(spark):
    return (
        spark.range(100).selectExpr("id", "id AS size", "1D AS logprice").repartition(3)
    )


@pytest.fixture
def written_slices(spark, monkeypatch):
    """Force slicing of small drug tables and record the row count of each written slice."""
    row_counts = []
    original_write_table = workspace.write_table

    def spy_write_table(rows, path, compression=None):
        written_df = original_write_table(rows, path, compression)
        if compression:
            row_counts.append(written_df.count())
        return written_df

    monkeypatch.setattr(prepare, "_SLICE_BYTES", 1)
    monkeypatch.setattr(workspace, "write_table", spy_write_table)
    return row_counts


@contextmanager
def leaving_no_shuffle_files(spark):
    disk_block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = [
        Path(local_dir.getPath()) for local_dir in disk_block_manager.localDirs()
    ]

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in local_dir.rglob("shuffle_*.data")
        }

    initial_files = list_shuffle_files()
    yield
    deadline = time.monotonic() + 10
    while list_shuffle_files() - initial_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - initial_files


def test_materialize_can_release_shuffle_files(spark, shuffled):
    with leaving_no_shuffle_files(spark):
        materialized_df = materialize(shuffled, release_shuffles=True)
    assert materialized_df.count() == 100


def test_config_is_restored_when_last_context_exits(spark):
    new_session = spark.newSession()
    key = "spark.sql.codegen.hugeMethodLimit"
    new_session.conf.set(key, "9000")
    first = session.limit_codegen_method_size(new_session)
    second = session.limit_codegen_method_size(new_session)
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert new_session.conf.get(key) == "8000"
    assert new_session.conf.get(key) == "9000"


def test_large_packaging_table_is_prepared_once_for_concurrent_jobs(
    spark, data, no_broadcast
):
    first, second = session.run_together(spark, [lambda: data.lookups] * 2)
    assert first is second and "Exchange" not in get_final_plan(first.packs)
    assert_same_rows(first.packs, get_joinable_packs(data["packaging"]))


def test_preparation_shuffle_files_are_removed_before_fitting(
    spark, shuffled, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    monkeypatch.setattr(train, "run_together", interrupt)
    with leaving_no_shuffle_files(spark), pytest.raises(InterruptedError):
        train.experiment(
            shuffled, FeatureSpec("id", "price", ["size"], [], [])
        ).__enter__()


def test_large_export_is_compressed_losslessly(spark, data, monkeypatch):
    plain_path = data.export_csv("drugs_train")
    monkeypatch.setattr(inputs, "MAX_PLAIN_EXPORT_BYTES", 0)
    compressed_path = data.export_csv("drugs_train")
    assert {file.suffix for file in Path(compressed_path).glob("part-*")} == {".gz"}
    assert_same_rows(
        csv_scan(spark, compressed_path).rows, csv_scan(spark, plain_path).rows
    )


def test_unseen_drugs_are_materialized_before_scoring_joins(spark, data, monkeypatch):
    @contextmanager
    def fake_experiment(*_):
        yield SimpleNamespace(
            outside_holdout=data["drugs_train"].filter("hash(drug_id) > 0")
        )

    monkeypatch.setattr(scoring, "experiment", fake_experiment)
    monkeypatch.setattr(scoring, "_fit_and_save", lambda *_: None)
    monkeypatch.setattr(scoring, "model_load", lambda *_: None)
    monkeypatch.setattr(scoring, "evaluate_model", lambda drugs, *_: drugs)
    unseen = scoring.evaluate_saved_model(spark, data.path)
    assert "Join" not in get_final_plan(unseen)
    assert_same_rows(unseen, data["drugs_train"].filter("hash(drug_id) <= 0"))


def test_normalize_text_collapses_all_unicode_whitespace(spark):
    whitespace = ["", *filter(str.isspace, map(chr, range(0x3001)))]
    texts = [f"{a}x{a}{b}y {a}z{b}" for a in whitespace for b in whitespace]
    df = create_small_table(spark, [(text,) for text in texts], "text string")
    normalized = dict(df.select("text", normalize_text("text")).collect())
    assert normalized == {text: " ".join(text.split()) for text in texts}


def test_large_batch_uses_bucketed_lookup_joins(spark, data, no_broadcast, monkeypatch):
    monkeypatch.setattr(keyed_table, "MAX_BROADCAST_KEY_BYTES", 0)
    drugs = data["drugs_test"]
    initial_tables = spark.catalog.listTables()
    with data.lookups.materialized().for_batch(drugs) as lookups:
        df = scoring_rows(drugs, lookups)
        scans = [
            line for line in get_final_plan(df).splitlines() if "Bucketed: true" in line
        ]
        for column in ("lower_description", "active_ingredient"):
            assert any(column in scan for scan in scans)
        assert_same_rows(df, scoring_rows(drugs, data.lookups))
    assert spark.catalog.listTables() == initial_tables


@pytest.mark.parametrize(("left_hot", "right_hot"), [(1, 2), (None, None)])
def test_bucketed_join_with_hot_keys_matches_plain_join(
    spark, no_broadcast, left_hot, right_hot
):
    def make_skewed_df(n_rows, hot_key, value_column):
        key = F.when(F.col("id") % 3 == 0, F.lit(hot_key)).otherwise(F.col("id"))
        return spark.range(n_rows).select(
            F.col("id").alias(value_column), key.alias("key")
        )

    left = make_skewed_df(300, left_hot, "a")
    right = make_skewed_df(120, right_hot, "b")
    bucketed_df = joins.write_bucketed_table(right, "key")
    joined = joins.skew_aware_join(
        left, bucketed_df, ["key"], "left", many_partners=True
    )
    assert_same_rows(joined, left.join(right, "key", "left"))


def test_rare_keys_are_counted_but_not_shuffled(spark, monkeypatch):
    monkeypatch.setattr(skew, "_RUN_ROWS", 10_000)
    keys = spark.range(0, 30_000, numPartitions=1).selectExpr("if(id % 3 = 0, -1, id)")
    counts = dict(skew._count_frequent_hashes(keys, 10).collect())
    assert (counts.pop(None), counts[-1]) == (30_000, 10_000) and len(counts) <= 30


def test_slicing_handles_join_keys_of_different_types(spark, written_slices):
    def join_ingredients(drugs, lookups):
        return drugs.join(lookups.ingredients, "drug_id")

    drugs = spark.range(50).toDF("drug_id")
    lookups = prepare.LookupTables(None, drugs.selectExpr("string(drug_id)"))
    assert (
        sum(
            df.count()
            for df in prepare.prepare_in_slices(join_ingredients, drugs, lookups)
        )
        == 50
    )


def test_large_drug_table_is_scored_in_slices(spark, data, written_slices, monkeypatch):
    price = (F.pmod(F.hash("active_ingredient", "count_ml"), F.lit(50)) + 1.0).alias(
        "price"
    )
    model = SimpleNamespace(
        dates=DateOptions(), price=lambda df, keep: df.select(*keep, price)
    )
    monkeypatch.setattr(scoring, "save_quick_model", lambda *_: None)
    monkeypatch.setattr(scoring, "model_load", lambda *_: model)
    prices = scoring.price_per_drug(spark, data.path)
    assert len(written_slices) == 4 and "Join" not in get_final_plan(prices)
    unsliced_prices = score.price_drugs(data["drugs_test"], data.lookups, model)
    assert_same_rows(prices, score.aggregate_price_per_drug(unsliced_prices))


@pytest.mark.parametrize("n_hot", [0, 3000])
def test_dedup_packaging_bounds_partition_size(spark, no_broadcast, monkeypatch, n_hot):
    monkeypatch.setattr(dedup, "_TASK_ROWS", 500)
    description_expr = (
        f"if(id < {n_hot}, 'Box', concat(if(id % 2 = 0, 'BOX  ', 'box '), id div 2))"
    )
    feature_exprs = [
        f"if(id % 7 = 0, null, 1D) AS {name}" for name in PACKAGING_FEATURES
    ]
    packaging = spark.range(12_000).selectExpr(
        f"{description_expr} AS description", *feature_exprs
    )
    deduplicated = prepare.dedup_packaging(packaging)
    assert (
        max(
            n for _, n in deduplicated.groupBy(F.spark_partition_id()).count().collect()
        )
        < 500
    )
    normalized = packaging.withColumn("description", normalize_text("description"))
    assert_same_rows(deduplicated, normalized.groupBy(normalized.columns).count())


def test_unseen_terms_are_found_across_slices(spark, data, written_slices):
    unseen = quality.unseen_terms(spark, data.path)
    assert len(written_slices) == 8
    assert_same_rows(unseen, run_sql(load_query_sql("unseen_terms"), data.path))
