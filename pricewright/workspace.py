"""Intermediate tables, materialized on shared storage so that they survive executor loss."""

from __future__ import annotations

import itertools
import tempfile
from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from pricewright.session import held_setting, limit_codegen_method_size
from pricewright.sources.folders import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Spark reads thousands of rows per batch, but a batch never spans row groups. Small row groups
# therefore keep reads of long vectors within a task's memory.
_ROW_GROUP_BYTES = 16 * 2**20
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the shared directory set by ``spark.checkpoint.dir``, also used for MLlib checkpoints.

    Only a local session may omit the setting, in which case a temporary directory is used.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        root = TemporaryFolder(spark, tempfile.gettempdir(), "pricewright").path
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a unique directory on shared storage that is kept until the application ends."""
    return _create_temp_folder(spark, label).path


def write_table(
    rows: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    """Write ``rows`` as a new Parquet table and return a DataFrame that reads it."""
    with limit_codegen_method_size(rows.sparkSession):
        writer = rows.write.option("parquet.block.size", _ROW_GROUP_BYTES)
        writer.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes each query's shuffle files as soon as it finishes."""
    return held_setting(spark, _SHUFFLE_CLEANUP, "true")


def _write_with_shuffle_cleanup(rows: DataFrame, path: str) -> DataFrame:
    """Like ``write_table``, but delete the shuffle files as soon as the write finishes."""
    with eager_shuffle_cleanup(rows.sparkSession):
        return write_table(rows, path)


def _write_slices(slices: Sequence[DataFrame], path: str) -> DataFrame:
    spark = slices[0].sparkSession
    paths = [f"{path}/{i}" for i in range(len(slices))]
    with eager_shuffle_cleanup(spark):
        for slice_df, slice_path in zip(slices, paths):
            write_table(slice_df, slice_path, "zstd")
    return spark.read.schema(slices[0].schema).parquet(*paths)


def materialize(
    rows: DataFrame, label: str = "rows", release_shuffles: bool = False
) -> DataFrame:
    """Materialize ``rows`` as Parquet so that multiple consumers can reuse the result.

    Unlike caching, this truncates the lineage, allows column pruning for each consumer, and
    gives the planner accurate size statistics. See ``ScratchSpace`` for ``release_shuffles``.
    """
    write = _write_with_shuffle_cleanup if release_shuffles else write_table
    return write(rows, f"{create_scratch_dir(rows.sparkSession, label)}/table")


def materialize_slices(slices: Sequence[DataFrame], label: str) -> DataFrame:
    """Like ``ScratchSpace.compact_table``, but keep the table until the application ends."""
    return _write_slices(
        slices, f"{create_scratch_dir(slices[0].sparkSession, label)}/table"
    )


class ScratchSpace:
    """Holds a multi-step job's intermediate tables and deletes them when the ``with`` block exits.

    Once a table is written, its upstream shuffle files are no longer needed. With
    ``release_shuffles``, they are deleted immediately instead of at a later garbage collection.
    """

    def __init__(
        self, spark: SparkSession, label: str, release_shuffles: bool = False
    ) -> None:
        self._folder = _create_temp_folder(spark, label)
        self._numbers = itertools.count()
        self._release_shuffles = release_shuffles

    def table(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` to a scratch table and return a DataFrame that reads it."""
        write = _write_with_shuffle_cleanup if self._release_shuffles else write_table
        return write(rows, f"{self._folder.path}/{next(self._numbers)}")

    def compact_table(self, *slices: DataFrame) -> DataFrame:
        """Write ``slices`` as one zstd-compressed table, deleting shuffle files after each."""
        return _write_slices(slices, f"{self._folder.path}/{next(self._numbers)}")

    def close(self) -> None:
        """Delete the tables without waiting for the ``with`` block to exit."""
        self._folder.remove()

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *_: object) -> None:
        self.close()


class RollingCheckpoint:
    """Truncates the lineage of an iterative job, retaining only the latest checkpoint.

    With ``release_shuffles``, a step's shuffle files are deleted once its checkpoint is written.
    """

    def __init__(self, label: str, release_shuffles: bool = False) -> None:
        self._label = label
        self._write = _write_with_shuffle_cleanup if release_shuffles else write_table
        self._newest: TemporaryFolder | None = None

    def cut(self, rows: DataFrame) -> DataFrame:
        """Checkpoint ``rows``, delete the previous checkpoint and return the new DataFrame."""
        folder = _create_temp_folder(rows.sparkSession, self._label)
        checkpointed = self._write(rows, f"{folder.path}/table")
        self.close()
        self._newest = folder
        return checkpointed

    def close(self) -> None:
        if self._newest is not None:
            self._newest.remove()
            self._newest = None


def _create_temp_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    return TemporaryFolder(spark, get_checkpoint_root(spark), f"pricewright-{label}")
