"""Size limits that control how work is partitioned. Each can be set in the Spark configuration."""

import logging
import math

from pyspark.sql import SparkSession

_log = logging.getLogger(__name__)

_PREFIX = "spark.staygauge."
_GROUPS_PER_TASK = 8
_BANDS_PER_SHUFFLE_PARTITION = 8
_FEWEST_ROWS_PER_TASK = 2_000


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum row count of a window partition or group before it is split."""
    return int(spark.conf.get(_PREFIX + "groupRows", "250000"))


def max_broadcast_rows(spark: SparkSession) -> int:
    """Return the maximum row count for broadcasting a narrow lookup table."""
    return int(spark.conf.get(_PREFIX + "broadcastRows", "500000"))


def cell_rows(spark: SparkSession) -> int:
    """Return the target maximum number of points per cell in the neighbour search."""
    return int(spark.conf.get(_PREFIX + "cellRows", "50000"))


def max_tasks(spark: SparkSession) -> int:
    """Return the maximum splits per step. At this cap, groups may exceed ``max_group_rows``."""
    return int(spark.conf.get(_PREFIX + "mostTasks", "50000"))


def group_count(spark: SparkSession, n_rows: int) -> int:
    """Return the group count needed to stay within ``max_group_rows``, capped at ``max_tasks``."""
    n_groups = max(math.ceil(n_rows / max_group_rows(spark)), 1)
    limit = max_tasks(spark)
    if n_groups > limit:
        _log.warning(
            "%d rows call for %d pieces; raise %smostTasks", n_rows, n_groups, _PREFIX
        )
    return min(n_groups, limit)


def band_count(spark: SparkSession, n_rows: int = 0) -> int:
    """Return the number of sort ranges (bands) needed to keep each small and balance a shuffle."""
    shuffle_bands = _BANDS_PER_SHUFFLE_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    return max(min(shuffle_bands, max_tasks(spark)), group_count(spark, n_rows))


def task_count(
    spark: SparkSession, n_rows: int, min_rows: int = _FEWEST_ROWS_PER_TASK
) -> int:
    """Return the partition count: one per core if each gets ``min_rows``, more for large inputs."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(n_rows / min_rows)
    )
    return max(parallelism, group_count(spark, n_rows // _GROUPS_PER_TASK))
