"""SparkSession configuration tuned for these jobs. The jobs also run with any other session."""

from __future__ import annotations

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A report pack generates more classes than the default cache size of 100, forcing recompilation on every run.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Above the default of 128 groups, sketches and quantiles would fall back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
}

# Transparent huge pages are Linux-only; the first option lets other platforms ignore that flag.
_THROUGHPUT_JVM_OPTIONS = (
    "-XX:+IgnoreUnrecognizedVMOptions",
    "-XX:+UseParallelGC",
    "-XX:+UseTransparentHugePages",
    "-XX:ReservedCodeCacheSize=512m",
)

_settings_lock = threading.RLock()


def _single_machine_settings(cores: int, memory: str) -> dict[str, str]:
    """Return local-mode settings: one wave of tasks per stage, and small memory pages for fast task startup."""
    return {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": " ".join(_THROUGHPUT_JVM_OPTIONS),
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": "512k",
        "spark.buffer.pageSize": "2m",
        "spark.ui.showConsoleProgress": "false",
    }


def build_session(
    app_name: str = "claimtally",
    *,
    local_cores: int | None = None,
    local_memory: str = "8g",
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session, in local mode if ``local_cores`` is set, otherwise on the ``spark-submit`` master."""
    config = dict(_SETTINGS)
    if local_cores is not None:
        config.update(_single_machine_settings(local_cores, local_memory))
    config.update(settings or {})
    return SparkSession.builder.appName(app_name).config(map=config).getOrCreate()


@contextmanager
def temporary_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` the user has not set. Holds a lock, so keep the block short."""
    with _settings_lock:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
