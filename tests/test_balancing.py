"""Test nearest neighbour search and class balancing against an all-pairs brute-force reference."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from staygauge.core.frames import create_local_df
from staygauge.functions.matrices import to_arrays
from staygauge.operators import balancing, cells, neighbours
from staygauge.operators.neighbours import nearest_neighbours
from staygauge.queries import sampling
from staygauge.queries.inputs import load_encoded_examples
from tests.support import assert_tables_equal, assert_scalable_plan, configured, read

SMALL_CELL_CONFIG = {"spark.staygauge.cellRows": "32"}


def create_examples_df(spark, points, labels):
    rows = zip(range(len(points)), np.asarray(points, float).tolist(), map(int, labels))
    return create_local_df(
        spark, rows, "rownumber bigint, inputs array<double>, exited int"
    )


def compute_pairwise_distances(points: np.ndarray) -> np.ndarray:
    distances = np.array([np.linalg.norm(points - point, axis=1) for point in points])
    np.fill_diagonal(distances, np.inf)
    return distances


def make_edge_case_points(seed: int) -> np.ndarray:
    """Generate Gaussian points, grid ties, a tight cluster, outliers and one-third duplicates."""
    rng = np.random.default_rng(seed)
    parts = [
        rng.normal(size=(1500, 3)),
        rng.integers(5, size=(300, 3)),
        3 + rng.normal(size=(100, 3)) * 1e-7,
        [[1e9, 0, 0], [0, -1e12, 0], [0, 0, 5e-324], [0, 0, -0.0]],
        np.full((950, 3), 0.25),
    ]
    return rng.permutation(np.vstack(parts))


@pytest.mark.parametrize("k", [1, 5])
def test_nearest_neighbours_match_brute_force_per_set(spark, any_limits, k):
    sets = {
        -1: make_edge_case_points(1),
        0: make_edge_case_points(2)[:200],
        3: np.eye(3),
        4: np.ones((1, 3)),
    }
    rows = [
        (set_no, *point)
        for set_no, points in sets.items()
        for point in enumerate(points.tolist())
    ]
    points = create_local_df(spark, rows, "set_no int, id bigint, inputs array<double>")
    result_df = nearest_neighbours(points, width=3, k=k)
    assert_scalable_plan(result_df)
    result_pdf = result_df.toPandas().sort_values(["id", "neighbour_no"])
    assert not result_pdf.duplicated(["set_no", "id", "neighbour"]).any()
    for set_no, points in sets.items():
        pairs = result_pdf[result_pdf.set_no == set_no]
        distances = compute_pairwise_distances(points)
        expected = np.sort(distances)[:, : min(k, len(points) - 1)].ravel()
        np.testing.assert_allclose(pairs.distance, expected, rtol=1e-12)
        np.testing.assert_allclose(
            distances[pairs.id, pairs.neighbour], expected, rtol=1e-12
        )


def test_tomek_links_round_distances_and_break_ties_by_lowest_rownumber(spark):
    points = make_edge_case_points(3)
    labels = np.random.default_rng(4).integers(2, size=len(points))
    nearest = np.square(compute_pairwise_distances(points)).round(9).argmin(axis=1)
    expected = {
        (row, neighbour)
        for row, neighbour in enumerate(nearest)
        if nearest[neighbour] == row and (labels[row], labels[neighbour]) == (0, 1)
    }
    with configured(spark, SMALL_CELL_CONFIG):
        links = balancing.tomek_links(
            create_examples_df(spark, points, labels), width=3
        ).collect()
    assert {(link.stayer, link.churner) for link in links} == expected


@pytest.mark.parametrize(
    ("labels", "made"),
    [
        ([], []),
        ([0, 0], []),
        ([0, 0, 0, 1], []),
        ([0, 1, 0, 1], []),
        ([0, 0, 1, 1, 1, 1], [0, 0]),
    ],
)
def test_tiny_classes_are_balanced_as_far_as_possible(spark, labels, made):
    examples = create_examples_df(spark, np.arange(len(labels))[:, None], labels)
    rows = balancing.balance(examples, width=1).collect()
    assert [row.exited for row in rows if row.origin == "synthetic"] == made
    assert len(rows) == len(labels) + len(made)


def test_oversampling_is_independent_of_partitioning_and_cell_size(spark, small_dir):
    examples, preprocessor = load_encoded_examples(spark, small_dir)
    with configured(
        spark, {"spark.sql.shuffle.partitions": "3", "spark.staygauge.cellRows": "1"}
    ):
        repartitioned = balancing.oversample(
            examples.repartition(5), preprocessor.width
        ).toArrow()
    assert_tables_equal(
        sampling.oversample_minority(spark, small_dir), repartitioned.drop("set_no")
    )


def test_balanced_set_has_correct_smote_samples_and_tomek_links(
    spark, small_dir, folder
):
    with configured(spark, SMALL_CELL_CONFIG):
        pdf = sampling.balance_and_clean(spark, small_dir, folder).toPandas()
    pdf = pdf.sort_values(["origin", "item_no"], ignore_index=True)
    synthetic = pdf[pdf.origin == "synthetic"]
    minority = pdf[(pdf.origin == "real") & (pdf.exited == 1)].set_index("item_no")
    assert list(synthetic.item_no) == list(
        range(1, (pdf.exited == 0).sum() - len(minority) + 1)
    )

    points = np.stack(minority.inputs)
    base, neighbour = (
        minority.index.get_indexer(synthetic[column])
        for column in ("base_row", "neighbour")
    )
    interpolated = points[base] + synthetic.gap.to_numpy()[:, None] * (
        points[neighbour] - points[base]
    )
    np.testing.assert_allclose(np.stack(synthetic.inputs), interpolated, atol=1e-12)
    distances = compute_pairwise_distances(points)
    neighbour_ranks = (distances[base] < distances[base, neighbour][:, None]).sum(
        axis=1
    )
    assert set(neighbour_ranks) == {0, 1, 2, 3, 4}
    assert np.ptp(np.bincount(base, minlength=len(points))) <= 1
    assert (
        np.abs(np.sort(synthetic.gap) - np.linspace(0, 1, len(synthetic))).max() < 0.1
    )

    nearest = compute_pairwise_distances(np.stack(pdf.inputs)).argmin(axis=1)
    labels = pdf.exited.to_numpy()
    is_linked = (nearest[nearest] == pdf.index) & (labels[nearest] != labels)
    assert is_linked.any() and (pdf.removed == is_linked).all()
    assert read(spark, f"{folder}/training_set").count() == (~is_linked).sum()
    counts = read(spark, f"{folder}/class_counts").where("exited = 1").first()
    assert (counts.n_before, 2 * counts.n_after) == (len(minority), (~is_linked).sum())


def test_both_rows_of_each_tomek_link_are_removed_from_training_set(
    spark, small_dir, folder
):
    links = sampling.tomek_links(spark, small_dir, folder).toPandas()
    all_ids = set(load_encoded_examples(spark, small_dir)[0].toPandas().rownumber)
    training_ids = set(read(spark, f"{folder}/training_set").toPandas().rownumber)
    assert len(links) and training_ids == all_ids - set(
        pd.concat([links.stayer, links.churner])
    )


@pytest.mark.parametrize(
    ("query", "allowed_misses"),
    [(sampling.minority_neighbours, 0), (sampling.approx_minority_neighbours, 0.05)],
)
def test_exact_and_approx_search_miss_rates_are_within_bounds(
    spark, medium_dir, query, allowed_misses
):
    minority = (
        load_encoded_examples(spark, medium_dir)[0].where("exited = 1").toPandas()
    )
    kth_distance = pd.Series(
        np.sort(compute_pairwise_distances(np.stack(minority.inputs)))[:, 4],
        minority.rownumber,
    )
    low_limit_config = {
        "spark.staygauge.cellRows": "256",
        "spark.staygauge.groupRows": "1000",
    }
    with configured(spark, low_limit_config):
        result_pdf = query(spark, medium_dir).toPandas()
    assert len(result_pdf) == 5 * len(minority)
    miss_rate = (
        result_pdf.distance > result_pdf.rownumber.map(kth_distance) + 1e-12
    ).mean()
    assert allowed_misses / 2 <= miss_rate <= allowed_misses


def test_approx_search_is_independent_of_group_row_limit(spark, medium_dir):
    results = []
    for max_group_rows in ("1000", "250000"):
        with configured(
            spark, SMALL_CELL_CONFIG | {"spark.staygauge.groupRows": max_group_rows}
        ):
            results.append(
                sampling.approx_minority_neighbours(spark, medium_dir).toArrow()
            )
    assert_tables_equal(*results)


def test_oversampling_duplicate_points_avoids_partition_skew_without_aqe(spark):
    examples = spark.range(40_000).selectExpr(
        "id as rownumber",
        "array(if(id % 3 = 0, 0d, id)) as inputs",
        "int(id < 3000) as exited",
    )
    no_aqe_or_broadcast_config = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "64",
        "spark.staygauge.broadcastRows": "0",
    }
    with configured(spark, no_aqe_or_broadcast_config):
        synthetic_df = balancing.oversample(examples, 1)
        partition_sizes = (
            synthetic_df.groupBy(F.spark_partition_id()).count().toPandas()["count"]
        )
    assert (
        partition_sizes.sum() == 34_000
        and partition_sizes.max() < 1.5 * partition_sizes.mean()
    )


def test_large_cell_search_is_exact_and_prunes_most_pairs(monkeypatch):
    points = np.random.default_rng(8).normal(size=(30_000, 4))
    pair_counts = []

    def spy_distances(
        search, queries, candidates, original=neighbours._CellSearch._rough_distances
    ):
        pair_counts.append(len(queries) * len(candidates))
        return original(search, queries, candidates)

    monkeypatch.setattr(neighbours._CellSearch, "_rough_distances", spy_distances)
    cell = pa.table({"id": np.arange(len(points)), "inputs": to_arrays(points)})
    matches = neighbours._CellSearch(5, None).at_home(cell)["matches"]
    assert sum(pair_counts) < len(points) ** 2 / 10
    for row in range(0, len(points), 150):
        nearest = np.square(points - points[row]).sum(axis=1).argsort()[1:6]
        assert [match["neighbour"] for match in matches[row].as_py()] == list(nearest)


def test_cell_split_avoids_frequent_values_despite_noise_and_outliers():
    rng = np.random.default_rng(9)
    points = np.column_stack([rng.normal(size=4000), rng.random(4000) < 0.34])
    points[:40, 1], points[-1, 0] = rng.random(40), 1e9
    assert cells.clearest_cut(points) == (1, 0.5)


def test_search_is_exact_with_multilevel_sampled_cells(spark, monkeypatch):
    monkeypatch.setattr(cells, "FAN_OUT", 8)
    monkeypatch.setattr(cells, "_SAMPLE_POINTS", 128)
    points = make_edge_case_points(5)
    examples = create_examples_df(spark, points, np.zeros(len(points)))
    with configured(spark, SMALL_CELL_CONFIG):
        result_df = nearest_neighbours(
            examples.selectExpr("0 set_no", "rownumber id", "inputs"), 3, 2
        )
        distances = result_df.toPandas().sort_values(["id", "neighbour_no"]).distance
    np.testing.assert_allclose(
        distances,
        np.sort(compute_pairwise_distances(points))[:, :2].ravel(),
        rtol=1e-12,
    )
