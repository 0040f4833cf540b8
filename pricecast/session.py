"""Spark session configuration and concurrent execution of Spark actions."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# These settings do not affect results and can be applied to a running session.
_PERFORMANCE_CONF = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Quotes compress to a few bytes each, so tasks sized by Spark's default minimums would leave cores idle.
    "spark.sql.files.openCostInBytes": "128k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Concurrent writers avoid sorting rows by partition when only a few partitions are written.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
}
# A default 128 MB split holds about 16 million quotes, whose hourly aggregation needs gigabytes in one task.
SMALL_SPLITS_CONF = {"spark.sql.files.maxPartitionBytes": "16m"}
_LOCAL_SESSION_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A model run reuses a few hundred plans, more than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Let glibc retain 64 MiB of freed memory, so model tasks avoid page faults on every temporary array.
    "spark.executorEnv.MALLOC_TOP_PAD_": str(64 * 2**20),
}


def get_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create the application's session. Master, memory and shuffle partitions are left to ``spark-submit``."""
    return tune_session(
        SparkSession.builder.appName("pricecast")
        .config(map=_LOCAL_SESSION_CONF | dict(settings or {}))
        .getOrCreate()
    )


def tune_session(
    spark: SparkSession, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Apply the library's performance settings without overriding values already set on the session."""
    for key, value in (_PERFORMANCE_CONF | dict(extra_conf or {})).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def create_local_session(
    cores: int | str = "*", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a session sized for a single machine and small files."""
    local_conf = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": "8g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    return get_session(local_conf | dict(settings or {}))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
