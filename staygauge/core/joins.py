"""Joins and top-k selection that handle skewed keys."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staygauge import settings
from staygauge.core.storage import materialize

_NUM_SALT_BUCKETS = 4096
_NUMBERS_PER_NARROW_ROW = 8


def hash_salt(*row_keys: str) -> Column:
    """Hash the row keys into a salt bucket, for use as ``piece`` in ``join_lookup``."""
    return F.pmod(F.xxhash64(*row_keys), F.lit(_NUM_SALT_BUCKETS))


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    piece: Column,
    how: str = "inner",
    width: int = 0,
) -> DataFrame:
    """Inner or left join with a lookup table of unknown size.

    The lookup is counted and broadcast if it fits. Otherwise the join key is salted with ``piece``
    and the lookup is replicated for each salt value present, so no task receives an entire hot key.
    Lookup rows must be narrow, except for an array of ``width`` numbers, which increases the
    estimated size.
    """
    lookup_df = materialize(lookup_df)
    n_narrow_rows = lookup_df.count() * (1 + width // _NUMBERS_PER_NARROW_ROW)
    if n_narrow_rows <= settings.max_broadcast_rows(df.sparkSession):
        return df.join(F.broadcast(lookup_df), list(on), how)
    salted_df = df.withColumn("_piece", piece)
    salted_lookup_df = (
        salted_df.select(*on, "_piece").distinct().join(lookup_df, list(on))
    )
    return salted_df.join(salted_lookup_df.hint("merge"), [*on, "_piece"], how).drop(
        "_piece"
    )


def salted_cogroup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    most_per_key: int,
    n_tasks: int,
) -> DataFrame:
    """Cogroup ``df`` with ``lookup_df``, which has few rows per key, and apply ``func`` per group.

    If ``most_per_key`` exceeds the group size limit, hot keys are salted by hashing ``id``, and
    their lookup rows are replicated to each salt bucket.
    """
    keys = [key]
    max_group_rows = settings.max_group_rows(df.sparkSession)
    if most_per_key > max_group_rows:
        df = materialize(df)
        salt_counts_df = df.groupBy(key).agg(
            F.ceil(F.count("*") / max_group_rows).alias("_lanes")
        )
        hot_keys_df = materialize(salt_counts_df.filter("_lanes > 1"))

        def add_salt(
            side_df: DataFrame, join_salt: Column, salt_expr: str
        ) -> DataFrame:
            joined = join_lookup(side_df, hot_keys_df, [key], join_salt, "left").fillna(
                1, "_lanes"
            )
            return joined.withColumn("_lane", F.expr(salt_expr)).drop("_lanes")

        df = add_salt(df, hash_salt("id"), "pmod(xxhash64(id), _lanes)")
        lookup_df = add_salt(lookup_df, F.lit(0), "explode(sequence(0, _lanes - 1))")
        keys.append("_lane")

    def apply(group: pa.Table, lookup_group: pa.Table) -> pa.Table:
        return func(group, lookup_group) if len(group) else pa.table({})

    # Both sides may share lineage; new attribute ids avoid ambiguous column references.
    left, right = (
        side_df.toDF(*side_df.columns).repartition(n_tasks, *keys).groupBy(*keys)
        for side_df in (df, lookup_df)
    )
    return left.cogroup(right).applyInArrow(apply, schema)


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based row number in ``rank_col``.

    Spark applies the limit before the shuffle, so a hot key shuffles ``k`` rows per partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key: the first when sorted by ``order_by`` descending."""
    return top_k_per_group(
        df, keys, [F.desc(name) for name in order_by], 1, "_rank"
    ).drop("_rank")
