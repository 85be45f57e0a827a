import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.types import StructType

from tabulearn.operators.fan_out import cross_validate_by_shard, aggregate_accuracy
from tabulearn.operators.neighbours.cells import Sizing, partition_into_cells
from tabulearn.operators.neighbours.search import (
    find_approximate_neighbours,
    explode_neighbours,
    find_nearest_neighbours,
)
from tabulearn.operators.neighbours.tasks import Search
from tabulearn.operators.splits import split_exactly, with_random_parts
from tabulearn.plans import neighbours
from tests.compare import assert_share, query, squared_distances
from tests.tables import write_table

FEATURE_COLUMNS = ["a", "b", "c"]
MANY_CELLS_SIZING = Sizing(rows_per_cell=60, rows_per_task=10_000)
SPLIT_CELLS_SIZING = Sizing(rows_per_cell=300, rows_per_task=150, min_cells=4)
# The sample size allows only two regions, so nearly all partitioning happens on the executors.
SUBDIVIDED_REGIONS_SIZING = Sizing(
    rows_per_cell=60, rows_per_task=200, max_sample_values=3 * 120
)


def _make_skewed_points(count=1500):
    """Generate a coarse grid with many ties, a third of the rows at one point, and a few outliers.

    Folds are ranges of the first feature, so a row's nearest neighbours in other folds can be far.
    """
    rng = np.random.default_rng(1)
    points = np.round(rng.normal(size=(count, 3)) * 8) / 4
    points[rng.random(count) < 1 / 3] = [0.25, 0.0, -0.5]
    points[:6] *= 1000
    pdf = pd.DataFrame(points, columns=FEATURE_COLUMNS)
    pdf["id"] = np.sort(rng.choice(10 * count, count, replace=False)) - count
    pdf["label"] = rng.choice(["x", "y", "z"], count)
    pdf["fold"] = np.digitize(pdf.a, [-1, 2])
    pdf["shard"] = np.where(np.arange(count) < 3, 7, rng.integers(0, 3, count))
    return pdf


def _predict_knn_brute_force(points, train_points, train_labels, k):
    """Predict labels with brute-force k-NN. The training rows must be sorted by id."""
    nearest = np.argsort(
        squared_distances(points, train_points), axis=1, kind="stable"
    )[:, :k]
    return np.array(
        [np.bincount(row).argmax() for row in np.asarray(train_labels, int)[nearest]]
    )


def _count_correct_predictions(pdf, is_test, k):
    test, train = pdf[is_test], pdf[~is_test]
    if train.empty:
        return 0
    return (
        _predict_knn_brute_force(np.stack(test.x), np.stack(train.x), train.target, k)
        == test.target
    ).sum()


def _load_specimens_with_ids(spark, data_dir, assign):
    """Load labelled specimens sorted by id, joined to the columns ``assign`` adds to their ids."""
    pdf = query(
        data_dir, f"FROM ({neighbours.MEASURED_SPECIMENS_SQL}) WHERE target NOTNULL"
    )
    assignments = assign(spark.createDataFrame(pdf[["specimen_id"]])).toPandas()
    return pdf.merge(assignments).sort_values("specimen_id")


@pytest.mark.parametrize(
    "sizing",
    [MANY_CELLS_SIZING, SPLIT_CELLS_SIZING, SUBDIVIDED_REGIONS_SIZING],
    ids=["many", "sliced", "divided"],
)
@pytest.mark.parametrize("rule", [{}, {"within": "shard"}, {"across": "fold"}], ids=str)
def test_exact_search_equals_brute_force(spark, sizing, rule):
    pdf = _make_skewed_points()
    df = spark.createDataFrame(pdf.sample(frac=1, random_state=0))
    result_df = find_nearest_neighbours(
        df,
        df,
        5,
        key="id",
        features=FEATURE_COLUMNS,
        label="label",
        sizing=sizing,
        **rule,
    )

    distances = squared_distances(
        pdf[FEATURE_COLUMNS].to_numpy(), pdf[FEATURE_COLUMNS].to_numpy()
    )
    for constraint, column in rule.items():
        same_group = np.equal.outer(pdf[column].values, pdf[column].values)
        distances[same_group if constraint == "across" else ~same_group] = np.inf
    expected = [
        [
            (row[index], pdf.id[index], pdf.label[index])
            for index in np.argsort(row, kind="stable")[:5]
            if np.isfinite(row[index])
        ]
        for row in distances
    ]
    assert [row.neighbours for row in result_df.orderBy("id").collect()] == expected


def _get_first_pass_task_sizes(spark, pdf, sizing):
    """Return the query and candidate counts for each task in the first search pass."""
    df = spark.createDataFrame(pdf[["id", *FEATURE_COLUMNS]].assign(label=0, group=0))
    cells = partition_into_cells(
        df, df, Search(FEATURE_COLUMNS, k=5, across=False), sizing
    )

    def count_task_rows(queries, candidates):
        task_row = queries[:1].append_column("asking", [[len(queries)]])
        return task_row.append_column("offered", [[len(candidates)]])

    counts_schema = StructType().add("asking", "long").add("offered", "long")
    return cells.visit(cells.queries, count_task_rows, counts_schema).toPandas()


def test_duplicate_points_do_not_cause_task_skew(spark):
    task_sizes = _get_first_pass_task_sizes(
        spark, _make_skewed_points(), SPLIT_CELLS_SIZING
    )
    assert task_sizes.groupby("cell").asking.sum().max() > 500
    assert (
        task_sizes[["asking", "offered"]].max().max()
        < 1.3 * SPLIT_CELLS_SIZING.rows_per_task
    )


def test_work_scales_with_row_count_despite_small_sample(spark):
    def get_task_sizes(count):
        points = pd.DataFrame(
            np.random.default_rng(0).normal(size=(count, 3)), columns=FEATURE_COLUMNS
        )
        return _get_first_pass_task_sizes(
            spark, points.assign(id=range(count)), SUBDIVIDED_REGIONS_SIZING
        )

    small = get_task_sizes(1500)
    large = get_task_sizes(15_000)
    assert (
        large.region.nunique() == 2
        and large.offered.max() <= SUBDIVIDED_REGIONS_SIZING.rows_per_task
    )
    assert 5 * len(small) <= len(large) <= 16 * len(small)
    assert large.asking @ large.offered <= 16 * small.asking @ small.offered


def test_query_without_candidates_returns_empty_list(spark):
    df = spark.createDataFrame(_make_skewed_points(10))
    result_df = find_nearest_neighbours(
        df, df.limit(0), 5, key="id", features=FEATURE_COLUMNS, label="label"
    )
    assert [row.neighbours for row in result_df.collect()] == [[]] * 10


def _assert_approximate_neighbours(pairs, ids, points):
    distances = np.sqrt(squared_distances(points, points))
    np.fill_diagonal(distances, np.inf)
    k = min(5, len(ids) - 1)
    pairs = pairs.sort_values(["query_id", "distance", "neighbour_id"])
    assert list(pairs.place) == list(range(1, k + 1)) * len(ids)
    assert not pairs.duplicated(["query_id", "neighbour_id"]).any()
    query_idx = np.searchsorted(ids, pairs.query_id)
    neighbour_idx = np.searchsorted(ids, pairs.neighbour_id)
    np.testing.assert_allclose(pairs.distance, distances[query_idx, neighbour_idx])
    kth_distances = np.sort(distances, axis=1)[:, k - 1]
    assert np.mean(pairs.distance <= kth_distances[query_idx] + 1e-12) >= 0.95


def test_approximate_join_has_high_recall(spark, filled_dir):
    pdf = query(
        filled_dir, f"FROM ({neighbours.MEASURED_SPECIMENS_SQL}) ORDER BY specimen_id"
    )
    pairs = neighbours.approx_knn_join(spark, filled_dir).toPandas()
    _assert_approximate_neighbours(pairs, pdf.specimen_id, np.stack(pdf.x))


@pytest.mark.parametrize(
    ("count", "sizing"),
    [(3, MANY_CELLS_SIZING), (1500, MANY_CELLS_SIZING), (1500, SPLIT_CELLS_SIZING)],
)
def test_approximate_search_on_skewed_points(spark, count, sizing):
    pdf = _make_skewed_points(count)
    df = spark.createDataFrame(pdf)
    result_df = find_approximate_neighbours(
        df, 5, key="id", features=FEATURE_COLUMNS, sizing=sizing
    )
    _assert_approximate_neighbours(
        explode_neighbours(result_df, "id").toPandas(),
        pdf.id,
        pdf[FEATURE_COLUMNS].to_numpy(),
    )


@pytest.mark.parametrize(
    "sizing", [MANY_CELLS_SIZING, SUBDIVIDED_REGIONS_SIZING], ids=["many", "divided"]
)
def test_approximate_search_meets_distance_bound_on_heavy_tailed_data(spark, sizing):
    points = np.random.default_rng(0).standard_cauchy((1500, 3))
    df = spark.createDataFrame(
        pd.DataFrame(points, columns=FEATURE_COLUMNS).assign(id=range(1500))
    )
    result_df = find_approximate_neighbours(
        df, 5, key="id", features=FEATURE_COLUMNS, sizing=sizing
    )
    pairs = (
        explode_neighbours(result_df, "id")
        .toPandas()
        .sort_values(["query_id", "place"])
    )
    _assert_approximate_neighbours(pairs, np.arange(1500), points)
    exact_distances = np.sqrt(
        np.sort(squared_distances(points, points), axis=1)[:, 1:6]
    )
    assert (pairs.distance <= 2 * exact_distances.ravel() + 1e-9).all()


def test_classification_equals_brute_force_on_same_split(spark, filled_dir):
    result_df = neighbours.knn_classify(spark, filled_dir)
    pdf = _load_specimens_with_ids(spark, filled_dir, lambda _: result_df)
    test = pdf[pdf.split == "test"]
    train = pdf[pdf.split == "train"]
    assert (len(test), len(pdf)) == (3 * len(pdf) // 10, result_df.count())
    for _, class_pdf in pdf.groupby("target"):
        assert_share(class_pdf.split == "test", 0.3, 2.5)
    assert train.prediction.isna().all()
    expected = _predict_knn_brute_force(
        np.stack(test.x), np.stack(train.x), train.target, 5
    )
    np.testing.assert_array_equal(test.prediction, expected)
    accuracy = neighbours.knn_test_accuracy(spark, filled_dir).first().accuracy
    assert accuracy == pytest.approx(np.mean(expected == test.target))


def test_sweep_equals_one_search_per_k(spark, filled_dir):
    pdf = _load_specimens_with_ids(
        spark,
        filled_dir,
        lambda ids_df: split_exactly(ids_df, "specimen_id", 0.25, 0, math.ceil),
    )
    total = math.ceil(len(pdf) / 4)
    correct_by_k = {
        k: _count_correct_predictions(pdf, pdf.split == "test", k) for k in range(1, 11)
    }
    assert sorted(neighbours.knn_sweep(spark, filled_dir).collect()) == [
        (k, correct, total, correct / total) for k, correct in correct_by_k.items()
    ]


def test_sweep_returns_null_accuracy_for_empty_table(spark, empty_dir):
    expected = [(k, 0, 0, None) for k in range(1, 11)]
    assert sorted(neighbours.knn_sweep(spark, empty_dir).collect()) == expected


@pytest.mark.parametrize(
    "job",
    [
        neighbours.approx_knn_join,
        neighbours.knn_classify,
        neighbours.knn_per_shard,
        neighbours.user_learner_fan_out,
    ],
    ids=lambda job: job.__name__,
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


def test_shards_are_classified_independently(spark, filled_dir):
    def assign_splits(ids_df):
        sharded_df = with_random_parts(ids_df, "specimen_id", 5, "shard", 0)
        return split_exactly(sharded_df, "specimen_id", 0.25, 0, math.ceil, "shard")

    assert sorted(neighbours.knn_per_shard(spark, filled_dir).collect()) == [
        (
            shard,
            len(pdf),
            _count_correct_predictions(pdf, pdf.split == "test", 5),
            math.ceil(len(pdf) / 4),
        )
        for shard, pdf in _load_specimens_with_ids(
            spark, filled_dir, assign_splits
        ).groupby("shard")
    ]


@pytest.mark.parametrize("rows_per_shard", [50_000, 200])
def test_cross_validation_aggregates_all_shards_and_folds(
    spark, filled_dir, rows_per_shard
):
    def assign_folds(ids_df):
        num_shards = math.ceil(ids_df.count() / rows_per_shard)
        sharded_df = with_random_parts(ids_df, "specimen_id", num_shards, "shard", 0)
        return with_random_parts(sharded_df, "specimen_id", 4, "fold", 0)

    specimens = _load_specimens_with_ids(spark, filled_dir, assign_folds)
    runs = [
        (pdf, fold) for _, pdf in specimens.groupby("shard") for fold in set(pdf.fold)
    ]
    totals_df = neighbours.user_learner_fan_out(
        spark, filled_dir, rows_per_shard=rows_per_shard
    )
    totals_df = totals_df.drop("accuracy")
    correct_by_k = {
        k: sum(
            _count_correct_predictions(pdf, pdf.fold == fold, k) for pdf, fold in runs
        )
        for k in range(1, 11)
    }
    assert sorted(totals_df.collect()) == [
        (k, len(runs), correct_by_k[k], len(specimens)) for k in correct_by_k
    ]


def test_cross_validation_job_accepts_custom_estimator(spark, tmp_path):
    class ThresholdClassifier:
        def __init__(self, cut):
            self.cut = cut

        def fit(self, features, labels):
            pass

        def predict(self, features):
            return (features[:, 0] > self.cut).astype(int)

    write_table(
        tmp_path, "specimens", [(n, int(n >= 30), [float(n)] * 4) for n in range(40)]
    )
    totals_df = neighbours.user_learner_fan_out(
        spark, str(tmp_path), ThresholdClassifier, "cut", [9.5, 29.5]
    )
    counts_df = totals_df.select("cut", "correct", "total")
    assert sorted(counts_df.collect()) == [(9.5, 20, 40), (29.5, 40, 40)]


def test_cross_validation_adds_shards_to_limit_shard_size(spark):
    class ConstantClassifier:
        def __init__(self, answer):
            self.answer = answer

        def fit(self, features, labels):
            assert features.shape == (len(labels), 3)

        def predict(self, features):
            return np.full(len(features), self.answer)

    pdf = _make_skewed_points()
    df = spark.createDataFrame(pdf)
    runs_df = cross_validate_by_shard(
        df,
        ConstantClassifier,
        ["x", "z"],
        key="id",
        features=FEATURE_COLUMNS,
        label="label",
        rows_per_shard=100,
    )
    per_shard = aggregate_accuracy(runs_df.where("setting = 0"), ["shard"]).toPandas()
    assert len(per_shard) == 15 and per_shard.total.max() < 150
    assert dict(
        aggregate_accuracy(runs_df, ["setting"]).select("setting", "correct").collect()
    ) == {
        0: (pdf.label == "x").sum(),
        1: (pdf.label == "z").sum(),
    }
