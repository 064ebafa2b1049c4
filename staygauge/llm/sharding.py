"""Partition a corpus into shards of near-equal byte size with a k-d tree, using only Spark SQL.

Each tree node represents a range of shards. It is split along its widest metadata dimension at the
byte-weighted median (or the matching quantile for an odd shard count) until each leaf is one shard.
All nodes of a level are split by the same few aggregations over a table without the text column,
and only one row per node is collected to the driver.
"""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, TimestampType

from staygauge.core.frames import create_local_df
from staygauge.core.storage import materialize_and_clean_shuffle
from staygauge.llm.rows import sortable_id, text_digest, text_or_empty, with_keys
from staygauge.llm.skew import salted_join, get_salt_bucket_count

# A point's sort key along a dimension has the coordinate in its high bits. Ties are broken by a
# hash of the text, then by a hash of the id.
_COORDINATE_BITS = 22
_TEXT_BITS = 24
_ID_BITS = 16
_TIE_BITS = _TEXT_BITS + _ID_BITS
_BITS_PER_PASS = 12


@dataclass(frozen=True)
class _Split:
    """Search state for a node's split key, which lies ``wanted`` bytes into [low, high]."""

    node: int
    n_shards: int
    axis: int
    origin: float
    scale: float
    wanted: float
    low: int = 0
    high: int = (1 << _COORDINATE_BITS + _TIE_BITS) - 1
    shift: int = _COORDINATE_BITS + _TIE_BITS - _BITS_PER_PASS
    cut: int | None = None


_SPLIT_SCHEMA = (
    "node int, n_shards int, axis int, origin double, scale double, wanted double, low bigint, "
    "high bigint, shift int, cut bigint"
)


def _document_size() -> Column:
    return F.octet_length(text_or_empty()).cast("bigint") + 1


def _identity_keys() -> dict[str, Column]:
    return {"doc": sortable_id(), "digest": text_digest()}


def _coordinate(name: str, data_type: DataType) -> Column:
    """Cast numbers and timestamps to double (0 if null, NaN or extreme); hash other types."""
    if not isinstance(data_type, NumericType | TimestampType):
        return F.hash(name).cast("double")
    value = F.col(name).cast("double")
    return F.when(F.abs(value) < 1e300, value).otherwise(0.0)


def _build_weighted_points(docs: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Build one weighted point per document. Duplicate texts share their minimum coordinates."""
    axes = [f"axis_{index}" for index in range(len(dimensions))]
    projected = docs.select(
        *(value.alias(name) for name, value in _identity_keys().items()),
        _document_size().alias("size"),
        *(
            _coordinate(name, docs.schema[name].dataType).alias(axis)
            for name, axis in zip(dimensions, axes)
        ),
    )
    min_aggs = [F.min(axis).alias(axis) for axis in axes]
    size_aggs = F.count("*").alias("n_rows"), F.sum("size").alias("weight")
    unique_docs = materialize_and_clean_shuffle(
        projected.groupBy("doc", "digest").agg(*size_aggs, *min_aggs)
    )
    coordinates = F.array(*map(F.min, axes)).alias("place")
    unique_texts = unique_docs.groupBy("digest").agg(
        F.count("*").alias("copies"), coordinates
    )
    text_hash = F.pmod(F.xxhash64("digest"), F.lit(1 << _TEXT_BITS))
    tiebreaker = F.shiftleft(text_hash, _ID_BITS) + F.pmod(
        F.xxhash64("doc"), F.lit(1 << _ID_BITS)
    )
    points = salted_join(
        unique_docs.drop(*axes), unique_texts, "digest", "copies", F.col("doc")
    )
    return points.drop("copies").withColumns({"tie": tiebreaker, "node": F.lit(0)})


def _collect_node_bounds(points: DataFrame, n_axes: int) -> list[Row]:
    coordinates = [F.col("place")[axis] for axis in range(n_axes)]
    node_bounds = points.groupBy("node").agg(
        F.sum("weight").alias("weight"),
        F.array(*map(F.min, coordinates)).alias("lows"),
        F.array(*(F.max(coord) - F.min(coord) for coord in coordinates)).alias(
            "widths"
        ),
    )
    return node_bounds.collect()


def _init_split_on_widest_axis(node: Row, n_shards: int, root: Row) -> _Split:
    """Initialize a split on the widest axis. Widths are normalized by the root's to cancel units."""
    relative_widths = [
        width / (root_width or 1) for width, root_width in zip(node.widths, root.widths)
    ]
    axis = relative_widths.index(max(relative_widths))
    scale = ((1 << _COORDINATE_BITS) - 1) / (node.widths[axis] or math.inf)
    target_weight = node.weight * (n_shards // 2) / n_shards
    return _Split(node.node, n_shards, axis, node.lows[axis], scale, target_weight)


def _with_split(points: DataFrame, splits: Sequence[_Split], how: str) -> DataFrame:
    splits_df = create_local_df(points.sparkSession, map(asdict, splits), _SPLIT_SCHEMA)
    coordinate = F.floor(
        (F.col("place")[F.col("axis")] - F.col("origin")) * F.col("scale")
    )
    sort_key = F.shiftleft(coordinate, _TIE_BITS) + F.col("tie")
    return points.join(F.broadcast(splits_df), "node", how).withColumn("key", sort_key)


def _find_median_buckets(points: DataFrame, splits: Sequence[_Split]) -> dict[int, Row]:
    """Return, for each node, the histogram bucket where cumulative weight reaches the target."""
    in_range = _with_split(points, splits, "inner").filter("key BETWEEN low AND high")
    buckets = in_range.groupBy(
        "node", "wanted", F.expr("shiftright(key, shift) AS bucket")
    ).agg(
        F.sum("weight").alias("weight"),
        F.min("key").alias("low"),
        F.max("key").alias("high"),
    )
    cumulative_weight = F.sum("weight").over(
        Window.partitionBy("node").orderBy("bucket")
    )
    cumulative_buckets = buckets.withColumn(
        "before", cumulative_weight - F.col("weight")
    )
    median_buckets = cumulative_buckets.filter(
        "before < wanted AND wanted <= before + weight"
    )
    return {bucket.node: bucket for bucket in median_buckets.collect()}


def _refine_split(split: _Split, bucket: Row, tolerance_bytes: float) -> _Split:
    """Narrow the search to the bucket, or split at its nearer edge if indivisible or close enough."""
    remaining_weight = split.wanted - bucket.before
    is_single_text = bucket.low >> _ID_BITS == bucket.high >> _ID_BITS
    error = min(remaining_weight, bucket.weight - remaining_weight)
    if bucket.low == bucket.high or error <= (
        tolerance_bytes if is_single_text else tolerance_bytes / 100
    ):
        return replace(
            split, cut=bucket.low if error == remaining_weight else bucket.high + 1
        )
    shift = (bucket.high - bucket.low).bit_length() - _BITS_PER_PASS
    shift = max(shift, 0 if is_single_text else _ID_BITS)
    return replace(
        split, wanted=remaining_weight, low=bucket.low, high=bucket.high, shift=shift
    )


def _split_level(
    points: DataFrame, splits: Sequence[_Split], tolerance_bytes: float
) -> DataFrame:
    while pending_splits := [split for split in splits if split.cut is None]:
        buckets = _find_median_buckets(points, pending_splits)
        splits = [
            (
                _refine_split(split, buckets[split.node], tolerance_bytes)
                if split.cut is None
                else split
            )
            for split in splits
        ]
    child_node = F.expr("int(node + if(key >= cut, n_shards DIV 2, 0))")
    reassigned = _with_split(points, splits, "left").withColumn("node", child_node)
    return materialize_and_clean_shuffle(reassigned.select(points.columns))


def _with_first_slots(points: DataFrame, n_shards: int) -> DataFrame:
    """Assign each document's first slot in hash order, bucketed so no task sorts a whole shard."""
    n_buckets = math.ceil(4 * get_salt_bucket_count(points.sparkSession) / n_shards)
    bucketed = points.withColumn(
        "band", F.pmod(F.xxhash64("doc", "digest"), F.lit(n_buckets))
    )
    bucket_counts = bucketed.groupBy("node", "band").agg(
        F.sum("n_rows").alias("n_rows")
    )
    bucket_offset = F.sum("n_rows").over(
        Window.partitionBy("node").orderBy("band")
    ) - F.col("n_rows")
    offsets = bucket_counts.select("node", "band", bucket_offset.alias("offset"))
    bucket_window = Window.partitionBy("node", "band").orderBy("digest", "doc")
    slot = F.col("offset") + F.sum("n_rows").over(bucket_window) - F.col("n_rows")
    with_offsets = bucketed.join(F.broadcast(offsets), ["node", "band"])
    return with_offsets.select(
        "doc", "digest", F.col("node").alias("shard"), slot.alias("slot")
    )


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    target_bytes: int = 1 << 30,
    n_shards: int | None = None,
    tolerance: float = 0.02,
) -> DataFrame:
    """Add ``size`` (UTF-8 bytes of the text plus 1) and zero-based ``shard`` and ``slot`` columns.

    The shard count is derived from ``target_bytes`` unless ``n_shards`` is given, in which case
    each shard targets an equal share of the corpus. Documents that are close in the ``dimensions``
    columns are co-located; among equally wide dimensions the first is split. Duplicate texts stay
    in one shard unless that would move a boundary by more than ``tolerance`` times the shard size.
    Slots are contiguous within a shard.

    Null text has size 1, and null metadata is treated as a regular value. Rows with the same id and
    text get consecutive slots in one shard. With few or very large documents, some shards are empty.
    """
    if not dimensions or target_bytes < 1 or (n_shards is not None and n_shards < 1):
        raise ValueError(
            "Give at least one dimension, and a positive target or shard count"
        )
    points = materialize_and_clean_shuffle(_build_weighted_points(docs, dimensions))
    nodes = _collect_node_bounds(points, len(dimensions))
    root = nodes[0] if nodes else Row(weight=1)
    n_shards = n_shards or math.ceil(root.weight / target_bytes)
    shard_counts = {0: n_shards}
    while splits := [
        _init_split_on_widest_axis(node, shard_counts[node.node], root)
        for node in nodes
        if shard_counts[node.node] > 1
    ]:
        points = _split_level(points, splits, tolerance * root.weight / n_shards)
        for split in splits:
            n_left = split.n_shards // 2
            shard_counts |= {
                split.node: n_left,
                split.node + n_left: split.n_shards - n_left,
            }
        nodes = (
            _collect_node_bounds(points, len(dimensions))
            if max(shard_counts.values()) > 1
            else []
        )

    keyed_docs, key_names = with_keys(
        docs.drop("shard", "slot").withColumn("size", _document_size()),
        _identity_keys(),
    )
    assignments = _with_first_slots(points, n_shards).withColumnsRenamed(key_names)
    sharded_docs = keyed_docs.join(assignments, list(key_names.values()))
    duplicate_index = (
        F.row_number().over(Window.partitionBy(*key_names.values()).orderBy(F.lit(0)))
        - 1
    )
    return sharded_docs.withColumn("slot", F.col("slot") + duplicate_index).drop(
        *key_names.values()
    )


def write_shards(sharded_docs: DataFrame, output_dir: str) -> None:
    """Write a new Parquet dataset partitioned by ``shard`` and sorted by ``slot``."""
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(output_dir)
