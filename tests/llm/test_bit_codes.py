import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tabulearn.llm.bit_codes import CONFIDENCE, Quantizer, top_k_in_tile, build_index

SCHEMA = "vec_id bigint, embedding array<double>"


def _table(spark, vectors):
    columns = {"vec_id": range(len(vectors)), "embedding": vectors.tolist()}
    return spark.createDataFrame(pa.table(columns))


def _make_point_clouds(num_vectors=1200):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(num_vectors, 24))
    with_duplicates = vectors.copy()
    with_duplicates[::3] = vectors[0]
    return {
        "round": vectors,
        "off centre": vectors + 30,
        "uneven lengths": vectors * np.exp(2 * rng.normal(size=(num_vectors, 1))),
        "a third are copies": with_duplicates,
    }


@pytest.mark.parametrize("kind", _make_point_clouds())
def test_recall_against_brute_force_over_many_tiles(spark, kind):
    vectors = _make_point_clouds()[kind]
    df = _table(spark, vectors)
    results_df = build_index(df).search(
        df.where("vec_id % 2 = 0"), 10, block_values=24 * 400
    )
    results = results_df.toPandas().sort_values(["query_id", "rank"])
    query_ids = np.arange(0, len(vectors), 2)
    scores = (vectors[query_ids, None] * vectors).sum(axis=2)
    scores[np.arange(len(query_ids)), query_ids] = -np.inf
    expected_ids = np.argsort(-scores, axis=1, kind="stable")[:, :10]

    assert list(results["rank"]) == list(range(1, 11)) * len(query_ids)
    assert results.equals(
        results.sort_values(["query_id", "score", "id"], ascending=[1, 0, 1])
    )
    np.testing.assert_allclose(
        results.score, scores[results.query_id // 2, results.id], rtol=1e-12
    )
    hits = results.id.to_numpy().reshape(-1, 10, 1) == expected_ids[:, None, :]
    assert hits.sum() / expected_ids.size >= 0.99


def test_estimates_are_unbiased_and_within_error_bound():
    vectors = _make_point_clouds(4000)["off centre"]
    quantizer = Quantizer(vectors.mean(axis=0), bits=256, seed=0)
    rotation = quantizer.rotation()
    codes, centroid_dot, scale, error_std = quantizer.encode(vectors, rotation)
    assert codes.shape == (4000, 32)
    directions, norms = quantizer.directions(vectors[:50], rotation)
    signs = np.unpackbits(codes, axis=1) * 2.0 - 1
    estimates = norms[:, None] * (directions @ signs.T) * scale + centroid_dot
    errors = (
        estimates
        + (vectors[:50] @ quantizer.centre)[:, None]
        - vectors[:50] @ vectors.T
    )
    errors /= norms[:, None] * error_std
    assert abs(errors.mean()) < 0.05 and errors.std() < 1.05
    assert np.mean(errors < -CONFIDENCE) < 0.01


def test_error_bounds_prune_most_candidates_before_reranking(spark):
    index = build_index(_table(spark, _make_point_clouds(4000)["round"]))
    rows = index.table.toArrow()
    results, num_reranked = top_k_in_tile(
        rows[:100], rows, index.quantizer, 10, CONFIDENCE
    )
    assert len(results) == 1000 and num_reranked < 0.05 * 100 * 4000


def test_search_handles_edge_case_rows_and_fewer_than_k_candidates(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [2.0, 1.0]),
        (3, [2.0]),
        (4, [-1.0, 0.0, 5.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [*valid_rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)]
    df = spark.createDataFrame(rows, SCHEMA).coalesce(2).withColumn("id", F.lit("x"))
    results_df = build_index(df).search(df.where("vec_id = 1 OR vec_id >= 10"), 20)
    assert sorted(results_df.collect()) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (1, 3, 4, -1.0),
    ]


def test_search_finds_neighbours_with_extreme_norms(spark):
    vectors = _make_point_clouds(300)["round"]
    vectors[1] *= 1e160
    vectors[2] *= 1e-160
    df = _table(spark, vectors)
    results_df = (
        build_index(df).search(df.where("vec_id < 3"), 3).orderBy("query_id", "rank")
    )
    with np.errstate(over="ignore"):
        scores = vectors[:3] @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    assert list(results_df.toPandas().id) == list(np.argsort(-scores)[:, :3].ravel())


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]], ids=["no rows", "one row"])
def test_search_without_candidates_returns_no_rows(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA).coalesce(1)
    assert build_index(df).search(df, 5).collect() == []
