import time
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from pricewright import workspace
from pricewright.sources.tables import create_small_table
from tests.support import assert_same_rows


def rows(spark, *values):
    return create_small_table(spark, values, "amount int, key string")


def list_input_files(df):
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def test_materialize_writes_to_checkpoint_dir(spark):
    df = workspace.materialize(spark.range(3))
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert df.count() == 3
    assert all(file.is_relative_to(checkpoint_dir) for file in list_input_files(df))


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_root(SimpleNamespace(conf={}, sparkContext=context))


def test_rolling_checkpoint_retains_only_latest_table(spark):
    checkpoint = workspace.RollingCheckpoint("test")
    first_df = checkpoint.cut(spark.range(3))
    second_df = checkpoint.cut(first_df.select((F.col("id") + 1).alias("id")))
    assert_same_rows(second_df, [(1,), (2,), (3,)])
    assert not any(file.exists() for file in list_input_files(first_df))
    checkpoint.close()
    assert not any(file.exists() for file in list_input_files(second_df))


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with workspace.ScratchSpace(spark, "test") as scratch:
        df = scratch.table(spark.range(3).distinct())
        assert df.count() == 3
    assert not any(file.exists() for file in list_input_files(df))


def test_rolling_checkpoint_can_release_shuffle_files(spark):
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )

    def list_shuffle_files():
        return {
            file
            for root in disk_manager.localDirsString()
            for file in Path(root).glob("*/shuffle_*")
        }

    initial_files = list_shuffle_files()
    df = spark.range(1000).repartition(3)
    checkpointed_df = workspace.RollingCheckpoint("steps", release_shuffles=True).cut(
        df
    )
    deadline = time.monotonic() + 10
    while list_shuffle_files() - initial_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - initial_files and checkpointed_df.count() == 1000
