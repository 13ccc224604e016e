import pytest
from pyspark.sql import functions as F

from pricewright.operators import joins
from pricewright.operators.joins import (
    skew_aware_join,
    inner_join_on_key,
    join_text_inner,
    join_text_left,
)
from pricewright.operators.skew import compute_salt_factor
from pricewright.sources.tables import create_small_table
from pricewright.workspace import materialize
from tests.support import assert_same_rows, get_final_plan


def make_skewed_df(spark, n_rows, hot_key, value_column):
    """Return a DataFrame with ``hot_key`` in a third of the rows and the row ID as key in the rest."""
    key = F.when(F.col("id") % 3 == 0, F.lit(hot_key)).otherwise(F.col("id"))
    return spark.range(0, n_rows, numPartitions=16).select(
        key.alias("key"), F.col("id").alias(value_column)
    )


def largest_partition_share(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def fixed_partitions(spark, no_broadcast):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", "true")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(("left_hot", "right_hot"), [(1, 1), (1, 2), (None, None)])
def test_salted_join_matches_plain_join(spark, no_broadcast, how, left_hot, right_hot):
    left = make_skewed_df(spark, 300, left_hot, "a")
    right = make_skewed_df(spark, 120, right_hot, "b")
    salted = skew_aware_join(
        left, right, ["key"], how, many_partners=how in ("inner", "left")
    )
    assert_same_rows(salted, left.join(right, "key", how))


@pytest.mark.parametrize(
    ("how", "hot_key"), [("inner", 1), ("left", 1), ("left", None)]
)
def test_hot_left_key_is_spread_across_partitions(
    spark, fixed_partitions, how, hot_key
):
    left = make_skewed_df(spark, 30_000, hot_key, "a")
    right = spark.range(30_000).toDF("key")
    assert largest_partition_share(left.join(right, "key", how)) > 0.33
    assert largest_partition_share(skew_aware_join(left, right, ["key"], how)) < 0.22


def test_hot_right_key_is_spread_across_partitions(spark, fixed_partitions):
    left = spark.range(30_000).toDF("key")
    right = make_skewed_df(spark, 30_000, 1, "b")
    assert largest_partition_share(inner_join_on_key(left, right, "key")) < 0.22


def test_duplicates_in_one_file_are_spread_across_partitions(spark, fixed_partitions):
    left = materialize(make_skewed_df(spark, 30_000, 1, "a").select("key").coalesce(1))
    assert (
        largest_partition_share(
            skew_aware_join(left, spark.range(30_000).toDF("key"), ["key"])
        )
        < 0.22
    )


def test_uniform_keys_are_not_salted(spark):
    assert compute_salt_factor(spark.range(5000), ["id"], 8) is None
    assert compute_salt_factor(spark.range(0), ["id"], 8) is None


def test_all_hot_keys_are_salted(spark):
    df = spark.range(40_000).selectExpr("if(id < 30000, id % 150, id) AS key")
    salt_factors = df.select(
        F.col("key") < 150, compute_salt_factor(df, ["key"], 1000)
    ).distinct()
    assert_same_rows(salt_factors, [(True, 20), (False, 1)])


@pytest.mark.parametrize("join", [join_text_inner, join_text_left])
def test_high_fanout_text_key_is_spread_across_partitions(
    spark, fixed_partitions, join
):
    left = spark.range(30_000).selectExpr("string(id) AS text")
    right = make_skewed_df(spark, 30_000, 1, "b").withColumn(
        "key", F.col("key").cast("string")
    )
    assert largest_partition_share(join(left, right, "text", "key")) < 0.22


def test_overlapping_columns_get_suffixes(spark):
    left = create_small_table(spark, [("A", 1, 2)], "text string, n int, own int")
    right = create_small_table(spark, [("a", "b", 3)], "key string, text string, N int")
    for join in (join_text_inner, join_text_left):
        row = join(left, right, "text", "key").first().asDict()
        assert row == {
            "key": "a",
            "text_x": "A",
            "n_x": 1,
            "own": 2,
            "text_y": "b",
            "N_y": 3,
        }
    assert inner_join_on_key(left, right, "text").columns == [
        "text",
        "n_x",
        "own",
        "key",
        "N_y",
    ]


def test_broadcasts_only_within_size_threshold(spark):
    left = spark.range(100)
    assert "BroadcastHashJoin" in get_final_plan(
        skew_aware_join(left, spark.range(10), ["id"], "left")
    )
    large_df = spark.range(2_000_000)
    assert "Broadcast" not in get_final_plan(
        skew_aware_join(left, large_df, ["id"], "left")
    )


def test_text_joins_normalize_case_and_whitespace_but_not_accents(spark):
    left = create_small_table(
        spark, [(" BOÎTE  x",), ("boite x",), (None,), (" ",)], "text string"
    )
    right = create_small_table(
        spark, [("boîte x", 1), ("", 2), (None, 3)], "key string, n int"
    )
    matches = [("boîte x", " BOÎTE  x", 1), ("", " ", 2)]
    assert_same_rows(join_text_inner(left, right, "text", "key"), matches)
    unmatched = [("boite x", "boite x", None), (None, None, None)]
    assert_same_rows(join_text_left(left, right, "text", "key"), matches + unmatched)


def test_large_table_is_not_broadcast_after_column_pruning(spark, tmp_path):
    session = spark.newSession()
    numeric_exprs = [f"0D AS number_{i}" for i in range(30)]
    wide_df = session.range(2000).selectExpr(
        "sha2(string(id), 512) AS key", *numeric_exprs
    )
    wide_df.coalesce(1).write.parquet(str(tmp_path / "wide"))
    parquet_df = session.read.parquet(str(tmp_path / "wide"))
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
    keys = inner_join_on_key(parquet_df, parquet_df, "key").select("key")
    assert "Broadcast" not in get_final_plan(keys) and keys.count() == 2000


@pytest.mark.parametrize("n_rows", [6_000, 24_000])
def test_partition_size_stays_bounded_as_input_grows(
    spark, no_broadcast, monkeypatch, n_rows
):
    monkeypatch.setattr(joins, "_TASK_ROWS", 1000)
    left = materialize(make_skewed_df(spark, n_rows, 1, "a"))
    right = spark.range(n_rows).toDF("key")
    joined = inner_join_on_key(left, right, "key")
    assert largest_partition_share(joined) * n_rows < 1200
    assert_same_rows(joined, left)
