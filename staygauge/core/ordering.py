"""Running totals and row numbers over groups too large for one task.

Rows are range-bucketed on the sort key. Each bucket is summed independently and offset by the
totals of the preceding buckets, so no window partition holds more than one bucket.
"""

import math
from collections import Counter
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from staygauge import settings
from staygauge.core.frames import to_ddl, create_local_df
from staygauge.core.storage import materialize
from staygauge.functions.hashing import digest_to_uint32, key_digest


def _cumulative_window(partition_cols: Sequence[str], *order: str) -> WindowSpec:
    window = Window.partitionBy(*partition_cols).orderBy(*order)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def running_totals_single_window(
    rows: DataFrame, group: Sequence[str], order: str, counts: Sequence[str]
) -> DataFrame:
    """Compute ``running_totals`` without bucketing, for groups that are known to be small."""
    running_window = _cumulative_window(group, order)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return rows.withColumns(
        {f"{name}_upto": F.sum(name).over(running_window) for name in counts}
        | {f"{name}_all": F.sum(name).over(full_window) for name in counts}
    )


def _with_range_buckets(rows: DataFrame, order: str, n_buckets: int) -> DataFrame:
    """Add ``_band``, the range bucket index of the numeric column ``order``. Nulls sort first."""
    keyed_df = rows.withColumn(
        "_place", F.coalesce(F.col(order).cast("double"), F.lit(-math.inf))
    )
    probabilities = [bucket / n_buckets for bucket in range(1, n_buckets)]
    quantiles = keyed_df.approxQuantile("_place", probabilities, 0.25 / n_buckets)
    # Include zero because Bucketizer requires at least three splits.
    splits = sorted({-math.inf, 0.0, math.inf, *quantiles})
    bucketed = Bucketizer(
        splits=splits, inputCol="_place", outputCol="_band"
    ).transform(keyed_df)
    return bucketed.withColumn("_band", F.col("_band").cast("int")).drop("_place")


def running_totals(
    rows: DataFrame, group: Sequence[str], order: str, counts: Sequence[str]
) -> DataFrame:
    """Add the inclusive running total ``<count>_upto`` and the group total ``<count>_all``.

    Sums are partitioned by ``group``, whose columns must not be null, and ordered by the numeric
    column ``order``, which must be unique within a group. Aggregate ties first, which also removes
    skew. The input is counted, and bucketing is skipped if it fits in a single bucket.
    """
    rows = materialize(rows)
    spark, n_rows = rows.sparkSession, rows.count()
    if n_rows <= settings.max_group_rows(spark):
        return running_totals_single_window(rows, group, order, counts)

    bucket_keys = [*group, "_band"]
    bucketed = _with_range_buckets(rows, order, settings.band_count(spark, n_rows))
    bucket_sums = bucketed.groupBy(*bucket_keys).agg(
        *[F.sum(name).alias(name) for name in counts]
    )
    offset_cols = {name: f"_{name}_before" for name in counts}
    offsets = running_totals_single_window(
        bucket_sums, group, "_band", counts
    ).selectExpr(
        *bucket_keys,
        *[f"{name}_upto - {name} as {offset_cols[name]}" for name in counts],
        *[f"{name}_all" for name in counts],
    )
    window = _cumulative_window(bucket_keys, order)
    sums = {
        f"{name}_upto": F.col(offset_cols[name]) + F.sum(name).over(window)
        for name in counts
    }
    return (
        bucketed.join(offsets, bucket_keys)
        .withColumns(sums)
        .drop("_band", *offset_cols.values())
    )


def with_shuffle_index(
    rows: DataFrame, keys: Sequence[str], seed: int, within: Sequence[str] = ()
) -> DataFrame:
    """Add ``shuffle_no``, a 1-based row number ordered by key digest, and the row count ``n_rows``.

    Digests are uniform, so their leading bits give balanced buckets without sampling the data.
    ``within`` restarts the numbering for each of a small, fixed set of groups, such as folds.
    """
    spark = rows.sparkSession
    n_buckets = settings.band_count(spark)
    bucket_keys = [*within, "_band"]
    bucketed = rows.withColumn("_digest", key_digest(keys, seed)).withColumn(
        "_band", F.shiftright(digest_to_uint32(F.col("_digest")) * n_buckets, 32)
    )

    # Safe to collect: there is one count per bucket and group, regardless of table size.
    group_sizes, bucket_starts = Counter(), []
    for *group, bucket, count in sorted(
        bucketed.groupBy(*bucket_keys).count().collect()
    ):
        bucket_starts.append((tuple(group), bucket, group_sizes[tuple(group)]))
        group_sizes[tuple(group)] += count
    offsets = create_local_df(
        spark,
        [
            (*group, bucket, offset, group_sizes[group])
            for group, bucket, offset in bucket_starts
        ],
        f"{to_ddl(dict(bucketed.select(*bucket_keys).dtypes))}, _before bigint, n_rows bigint",
    )
    rank = F.col("_before") + F.row_number().over(
        _cumulative_window(bucket_keys, "_digest", *keys)
    )
    ranked_df = bucketed.join(F.broadcast(offsets), bucket_keys).withColumn(
        "shuffle_no", rank
    )
    return ranked_df.select(*rows.columns, "shuffle_no", "n_rows")
