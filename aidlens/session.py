"""Spark session creation, temporary config overrides and concurrent actions."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # MLlib shuffles and broadcasts many small objects.
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    # Every micro-batch reruns the same plans, whose generated classes exceed the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Loading the ICU case mappings takes seconds per executor, and upper-casing codes does not need them.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Capturing the Python call site of every column expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
CONCURRENT_ACTIONS = 8

# Maps (session, config key) to the active override values, newest first, followed by the original value.
_ACTIVE_CONF_OVERRIDES: dict[tuple[SparkSession, str], list[str]] = {}
_CONF_OVERRIDES_LOCK = Lock()


def build_session(
    app_name: str = "aidlens", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, with `settings` overriding the defaults. Job results do not depend on the defaults."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a SQL config for the duration of the block. Blocks in different threads may overlap."""
    with _CONF_OVERRIDES_LOCK:
        previous = spark.conf.get(name)
        spark.conf.set(name, value)
        values = _ACTIVE_CONF_OVERRIDES.setdefault((spark, name), [previous])
        values.insert(0, value)
    try:
        yield
    finally:
        with _CONF_OVERRIDES_LOCK:
            values.remove(value)
            if len(values) == 1:
                del _ACTIVE_CONF_OVERRIDES[spark, name]
            spark.conf.set(name, values[0])


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in order.

    This lets the short final stages of one action overlap with the wide stages of another. The actions inherit
    the caller's job group, so they are cancelled with it.
    """
    with ThreadPoolExecutor(CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
