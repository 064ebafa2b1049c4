"""Spark session setup and concurrent execution of independent Spark actions."""

import socket
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# Recommended defaults for these jobs. They do not affect results.
RECOMMENDED_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Over TCP each Python task waits about 40 ms for a delayed ACK, which doubles the runtime of a
# boosting pass. Clusters must opt in, as their temporary paths may be too long for a Unix socket.
UNIX_SOCKET_CONFIG = {"spark.python.unix.domain.socket.enabled": "true"}
MAX_CONCURRENT_ACTIONS = 8


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("staygauge")
    if master:
        builder = builder.master(master)
        if master.startswith("local") and hasattr(socket, "AF_UNIX"):
            builder = builder.config(map=UNIX_SOCKET_CONFIG)
    return builder.config(map={**RECOMMENDED_CONFIG, **(config or {})}).getOrCreate()


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], Result]],
    max_workers: int = MAX_CONCURRENT_ACTIONS,
) -> list[Result]:
    """Run the actions concurrently, in the caller's job group, and return results in order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
