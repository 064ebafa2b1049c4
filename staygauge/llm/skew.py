"""A salted join that keeps partitions balanced when join keys are skewed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staygauge.llm.rows import unique_column_name

_ROWS_PER_SALT_BUCKET = 128
_SALT_BUCKETS_PER_PARTITION = 4


def get_salt_bucket_count(spark: SparkSession) -> int:
    """Return a salt bucket count large enough to fill all shuffle partitions evenly."""
    return _SALT_BUCKETS_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )


def salted_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, count_col: str, salt: Column
) -> DataFrame:
    """Inner join with ``lookup_df``, whose ``count_col`` holds each key's row count in ``df``.

    Rows with hot keys are hashed into buckets by ``salt``, and their lookup rows are replicated to
    each bucket. Only the list of hot keys is broadcast. It has at most ``get_salt_bucket_count``
    entries, so a key excluded by that limit fills less than a quarter of an average partition.
    """
    max_buckets = get_salt_bucket_count(df.sparkSession)
    n_buckets_col = unique_column_name(df, "_lanes")
    bucket_col = unique_column_name(df, "_lane")
    buckets_per_key = F.least(
        F.ceil(F.col(count_col) / _ROWS_PER_SALT_BUCKET), F.lit(max_buckets)
    )
    ranked_keys = lookup_df.filter(F.col(count_col) > _ROWS_PER_SALT_BUCKET).orderBy(
        F.desc(count_col), join_key
    )
    hot_keys = F.broadcast(
        ranked_keys.limit(max_buckets).select(
            join_key, buckets_per_key.alias(n_buckets_col)
        )
    )
    n_buckets = F.coalesce(F.col(n_buckets_col), F.lit(1))

    def with_salt_bucket(side_df: DataFrame, bucket_id: Column) -> DataFrame:
        return (
            side_df.join(hot_keys, join_key, "left")
            .withColumn(bucket_col, bucket_id)
            .drop(n_buckets_col)
        )

    salted_df = with_salt_bucket(df, F.pmod(F.xxhash64(salt), n_buckets))
    replicated_df = with_salt_bucket(
        lookup_df, F.explode(F.sequence(F.lit(0), n_buckets - 1))
    )
    return salted_df.join(replicated_df, [join_key, bucket_col]).drop(bucket_col)
