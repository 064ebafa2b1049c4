"""Class balancing with SMOTE (Chawla et al., 2002), followed by Tomek link removal (Tomek, 1976).

Examples have a ``rownumber``, ``inputs`` and a 0/1 label. An optional low-cardinality ``set_no``
column splits them into sets, which are balanced independently within the same Spark jobs.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staygauge import settings
from staygauge.core.joins import hash_salt, join_lookup
from staygauge.core.ordering import with_shuffle_index
from staygauge.core.storage import materialize
from staygauge.functions.hashing import uniform
from staygauge.operators.neighbours import nearest_neighbours
from staygauge.schema import LABEL

# SMOTE parameters: the number of nearest neighbours to sample from, and the random seed.
N_NEIGHBOURS = 5
SEED = 42

# For real rows, squared distances equal to this many decimals count as ties. Rounding is skipped
# when synthetic rows are included, as they can be dense enough to produce a huge number of ties.
_LINK_DECIMALS = 9
# The salted join replicates a base row once per this many samples drawn from it.
_DRAWS_PER_CHUNK = 64
# Maximum feature count for which interpolation is unrolled into one expression per feature.
_MOST_SPELLED_OUT = 16


class _Imbalance(NamedTuple):
    """The minority label and class counts of one set. Churners are the minority on a tie."""

    set_no: int
    label: int
    n_minority: int
    n_majority: int

    @property
    def n_synthetic(self) -> int:
        """The number of rows to generate; zero without two minority rows to interpolate between."""
        return self.n_majority - self.n_minority if self.n_minority > 1 else 0


def _to_points(examples: DataFrame) -> DataFrame:
    set_no_expr = "set_no" if "set_no" in examples.columns else "0 as set_no"
    return examples.selectExpr(set_no_expr, "rownumber as id", "inputs", LABEL)


def _select_minority(points: DataFrame) -> tuple[DataFrame, list[_Imbalance]]:
    counts = (
        points.groupBy("set_no").agg(F.sum(LABEL), F.sum(1 - F.col(LABEL))).collect()
    )
    imbalances = [
        _Imbalance(
            set_no, int(n_positive <= n_negative), *sorted((n_positive, n_negative))
        )
        for set_no, n_positive, n_negative in counts or [(0, 0, 0)]
    ]
    is_minority = " or ".join(
        f"set_no = {imb.set_no} and {LABEL} = {imb.label}" for imb in imbalances
    )
    return points.filter(is_minority), imbalances


def minority_neighbours(
    examples: DataFrame, width: int, miss_share: float = 0.0
) -> DataFrame:
    """Find the nearest neighbours of each minority example within the minority class."""
    minority_df, _ = _select_minority(_to_points(examples))
    neighbours_df = nearest_neighbours(
        minority_df, width, N_NEIGHBOURS, miss_share=miss_share
    )
    return neighbours_df.withColumnRenamed("id", "rownumber")


def _draw_synthetic_samples(
    points: DataFrame, imbalance: _Imbalance, seed: int
) -> DataFrame:
    """Choose a base row, neighbour index and interpolation factor for each synthetic row."""
    spark = points.sparkSession
    n_rows = imbalance.n_synthetic
    n_neighbours = min(N_NEIGHBOURS, imbalance.n_minority - 1)
    return spark.range(
        1, n_rows + 1, numPartitions=settings.group_count(spark, n_rows)
    ).select(
        F.lit(imbalance.set_no).alias("set_no"),
        F.col("id").alias("synthetic_no"),
        F.expr(f"(id - 1) % {max(imbalance.n_minority, 1)} + 1 as shuffle_no"),
        F.expr(f"id div {max(imbalance.n_minority, 1) * _DRAWS_PER_CHUNK} as lane"),
        (uniform(["id"], "neighbour", seed) * n_neighbours).cast("int").alias("choice"),
        uniform(["id"], "gap", seed).alias("gap"),
    )


def _interpolation_sql(width: int) -> str:
    """Build SQL interpolating ``inputs`` to ``far_inputs`` by ``gap``. Lambdas get no codegen."""
    if width > _MOST_SPELLED_OUT:
        return "zip_with(inputs, far_inputs, (near, far) -> near + gap * (far - near))"
    exprs = (
        f"inputs[{i}] + gap * (far_inputs[{i}] - inputs[{i}])" for i in range(width)
    )
    return f"array({', '.join(exprs)})"


def oversample(examples: DataFrame, width: int, seed: int = SEED) -> DataFrame:
    """Generate the synthetic SMOTE rows needed to equalise the class counts.

    Each is interpolated between a minority ``base_row`` and a randomly chosen near ``neighbour``.
    Base rows are selected round-robin in shuffled order, so they are used as evenly as possible.
    """
    minority_df, imbalances = _select_minority(_to_points(examples))
    minority_df = materialize(minority_df)
    samples_df = reduce(
        DataFrame.union,
        [_draw_synthetic_samples(minority_df, imb, seed) for imb in imbalances],
    )
    base_df = with_shuffle_index(minority_df, ["id"], seed, within=["set_no"])
    neighbours_df = (
        nearest_neighbours(minority_df, width, N_NEIGHBOURS)
        .groupBy("id", "set_no")
        .agg(F.sort_array(F.collect_list("neighbour")).alias("neighbours"))
    )
    neighbour_lookup = minority_df.selectExpr(
        "set_no", "id as neighbour", "inputs as far_inputs"
    )
    base_lookup = base_df.join(neighbours_df, ["id", "set_no"])
    with_base_df = join_lookup(
        samples_df, base_lookup, ["set_no", "shuffle_no"], F.col("lane"), width=width
    )
    pairs_df = with_base_df.withColumn("neighbour", F.get("neighbours", "choice"))
    # Salt the join: heavily duplicated points skew the samples towards a few neighbours.
    salt = hash_salt("synthetic_no")
    return join_lookup(
        pairs_df, neighbour_lookup, ["set_no", "neighbour"], salt, width=width
    ).selectExpr(
        "set_no",
        "synthetic_no",
        "id as base_row",
        "neighbour",
        "gap",
        f"{_interpolation_sql(width)} as inputs",
        LABEL,
    )


def _links(points: DataFrame, width: int, decimals: int | None = None) -> DataFrame:
    """Pair each point with its nearest neighbour and keep mutual pairs with opposite labels."""
    neighbours_df = nearest_neighbours(points, width, k=1, decimals=decimals)
    return (
        neighbours_df.join(points.select("set_no", "id", LABEL), ["id", "set_no"])
        .groupBy(
            "set_no",
            F.expr(f"if({LABEL} = 0, id, neighbour) as stayer"),
            F.expr(f"if({LABEL} = 1, id, neighbour) as churner"),
        )
        .agg(F.max("distance").alias("distance"), F.count("*").alias("n_ends"))
        .filter("n_ends = 2")
        .drop("n_ends")
    )


def tomek_links(examples: DataFrame, width: int) -> DataFrame:
    """Find the (``stayer``, ``churner``) pairs that are mutual nearest neighbours."""
    return _links(_to_points(examples), width, _LINK_DECIMALS)


def explode_link_endpoints(links: DataFrame, name: str) -> DataFrame:
    """Return one row per link endpoint, with its id in the column ``name``."""
    return links.select("set_no", F.explode(F.array("stayer", "churner")).alias(name))


def balance(examples: DataFrame, width: int, seed: int = SEED) -> DataFrame:
    """Return real and synthetic rows tagged by ``origin``, with Tomek links flagged ``removed``."""
    real_df = _to_points(examples)
    synthetic_df = oversample(examples, width, seed)
    # The link search needs a single id space, so synthetic ids are placed next to the real range.
    min_id, max_id = real_df.agg(
        F.zeroifnull(F.min("id")), F.zeroifnull(F.max("id"))
    ).first()
    id_expr = (
        f"{max_id}L + synthetic_no" if max_id < 2**62 else f"{min_id}L - synthetic_no"
    )
    combined_df = materialize(
        synthetic_df.selectExpr("*", "'synthetic' as origin", f"{id_expr} as id")
        .withColumnRenamed("synthetic_no", "item_no")
        .unionByName(
            real_df.selectExpr("*", "'real' as origin", "id as item_no"),
            allowMissingColumns=True,
        )
    )
    removed_df = materialize(
        explode_link_endpoints(_links(combined_df, width), "id")
    ).withColumn("removed", F.lit(True))
    # Both join strategies avoid sorting the large, wide side of the join.
    can_broadcast = removed_df.count() <= settings.max_broadcast_rows(
        combined_df.sparkSession
    )
    removed_df = removed_df.hint("broadcast" if can_broadcast else "shuffle_hash")
    return combined_df.join(removed_df, ["id", "set_no"], "left").selectExpr(
        "set_no",
        "origin",
        "item_no",
        "base_row",
        "neighbour",
        "gap",
        "inputs",
        LABEL,
        "removed is true as removed",
    )
