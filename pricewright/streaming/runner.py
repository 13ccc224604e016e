"""Helpers to run a micro-batch handler on a stream or backfill it from an existing table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from pricewright.sources.folders import Folder
from pricewright.workspace import create_scratch_dir

BatchHandler = Callable[[DataFrame, int], None]


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files under ``path`` as a stream, including those in subdirectories."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def start(
    stream: DataFrame,
    handler: BatchHandler,
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start or resume a query from ``checkpoint_dir``, which must stay with the handler's tables.

    ``interval`` sets a processing-time trigger, such as ``"5 minutes"``. If omitted, the query
    processes all available data and then stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(handler).option(
        "checkpointLocation", checkpoint_dir
    )
    return writer.trigger(**trigger).start()


def backfill(df: DataFrame, handler: BatchHandler, n_batches: int = 3) -> None:
    """Stream all of ``df`` through ``handler``, restarting the query between batches."""
    spark = df.sparkSession
    work_dir = Folder(spark, create_scratch_dir(spark, "backfill"))
    staging_dir = work_dir / "waiting"
    input_dir = work_dir / "inbox"
    batch_index = F.pmod(F.monotonically_increasing_id(), F.lit(n_batches))
    df.withColumn("arrival", batch_index).write.partitionBy("arrival").parquet(
        staging_dir.path
    )
    batch_dirs = [
        staging_dir / name
        for name in staging_dir.names()
        if name.startswith("arrival=")
    ]
    if not batch_dirs:
        # Run one batch even for empty input so that the handler creates its tables.
        batch_dirs = [work_dir / "empty"]
        df.write.parquet(batch_dirs[0].path)
    input_dir.create()
    for i, batch_dir in enumerate(batch_dirs):
        batch_dir.move_to(input_dir / str(i))
        stream = read_parquet_stream(spark, input_dir.path, df.schema)
        start(stream, handler, (work_dir / "progress").path).awaitTermination()
