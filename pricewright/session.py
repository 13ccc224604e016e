"""Spark session setup, temporary config overrides and concurrent job execution."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

_METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit"
_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The JVM does not JIT-compile larger methods, and codegen for wide tables can exceed this size.
    _METHOD_LIMIT: "8000",
    # Tree fitting shuffles large arrays of split statistics, which Kryo serializes much faster.
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    # Recording a Python call site for every expression dominates planning for wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Maps (session, config key) to (reference count, original value).
_active_overrides: dict[tuple[SparkSession, str], tuple[int, str | None]] = {}
_active_overrides_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings. The library works with any session."""
    builder = SparkSession.builder.appName("pricewright")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def held_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a Spark setting until the last context using it, in any thread, exits."""
    with _active_overrides_lock:
        ref_count, original_value = _active_overrides.get((spark, name)) or (
            0,
            spark.conf.get(name, None),
        )
        spark.conf.set(name, value)
        _active_overrides[spark, name] = ref_count + 1, original_value
    try:
        yield
    finally:
        with _active_overrides_lock:
            ref_count, original_value = _active_overrides.pop((spark, name))
            if ref_count > 1:
                _active_overrides[spark, name] = ref_count - 1, original_value
            elif original_value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, original_value)


def limit_codegen_method_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap the size of generated methods at the JVM's JIT compilation limit."""
    return held_setting(spark, _METHOD_LIMIT, _SETTINGS[_METHOD_LIMIT])


def run_together(
    spark: SparkSession, jobs: Iterable[Callable[[], T]], max_workers: int = 4
) -> list[T]:
    """Run independent Spark jobs concurrently and return their results in order.

    Model fitting runs many short sequential stages, so a single fit leaves executors idle
    between them.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
