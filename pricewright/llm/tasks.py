"""Helpers for running NumPy and Arrow code in Spark tasks, in small batches to bound memory use."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from pricewright.llm.arrays import iter_batch_slices

# Slice size in bytes of text or array elements. A larger row gets a slice of its own.
_SLICE_SIZE = 2**19
_ROWS_PER_BATCH = 512


def make_batch_udf(
    func: Callable[..., pa.Array | list], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF from ``func``, which maps Arrow arrays to one value per row.

    The UDF's first argument must be a string, binary or array column. Its value lengths determine
    how batches are sliced.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in iter_batch_slices(
                _get_value_lengths(columns[0]), _SLICE_SIZE
            ):
                values = func(*(column[row_slice] for column in columns))
                is_array = isinstance(values, pa.Array)
                yield (
                    values.cast(arrow_type)
                    if is_array
                    else pa.array(values, arrow_type)
                )
        _release_memory()

    # Mark as nondeterministic so Spark does not evaluate the UDF twice when a filter uses it.
    return F.arrow_udf(apply, spark_type).asNondeterministic()


def map_text_batches(
    rows: DataFrame, func: Callable[[pa.RecordBatch], list], schema: str
) -> DataFrame:
    """Apply ``func`` to batches sliced by ``text`` length. ``func`` returns the output columns."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_batch_slices(
                _get_value_lengths(batch["text"]), _SLICE_SIZE
            ):
                yield pa.record_batch(func(batch[row_slice]), schema=arrow_schema)
        _release_memory()

    return rows.mapInArrow(apply, schema)


def map_partition_rows(
    rows: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's rows in order. ``func`` yields output rows as tuples.

    Integer arrays are passed as NumPy arrays, and all other types as Python values.
    """
    struct_type = pa.struct(to_arrow_schema(DataType.fromDDL(schema)))

    def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_BATCH):
                yield from zip(
                    *map(_to_python_values, batch.slice(start, _ROWS_PER_BATCH).columns)
                )

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = iter(func(iter_rows(batches)))
        while chunk := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, struct_type))
        _release_memory()

    return rows.mapInArrow(apply, schema)


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object and its class using cloudpickle. Workers cache it across tasks."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


class _CloudpickleWrapper:
    def __init__(self, value: object) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def _release_memory() -> None:
    """Release unused memory to the OS, so idle workers do not hold it during later JVM stages."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _get_value_lengths(column: pa.Array) -> np.ndarray:
    length_func = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    return length_func(column).fill_null(0).to_numpy()


def _to_python_values(column: pa.Array) -> Iterable:
    if pa.types.is_list(column.type) and pa.types.is_integer(column.type.value_type):
        return column.to_numpy(zero_copy_only=False)
    return column.to_pylist()
