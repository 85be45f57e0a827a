from itertools import pairwise, permutations
from math import fsum, inf, nan

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import functions as F

from tabulearn.functions import vectors
from tabulearn.functions.sql import register_get_element
from tabulearn.functions.user import make_row_udf
from tabulearn.operators.sparse import dot_products, sum_entries
from tabulearn.plans import vectors as jobs
from tabulearn.plans.vectors import DOT_PRODUCTS_SQL, labeled_examples
from tabulearn.sources.tables import read_vector_entries
from tests.compare import assert_matches_sql, assert_same_rows
from tests.tables import write_table

DENSE_VECTORS = [
    None,
    [],
    [0.0, 0.0],
    [1.5],
    [0.0, -2.0, 0.0, 0.0, 5e-324, 0.0],
    [nan, inf, 0.0, -inf],
]


@pytest.mark.parametrize(
    "forms",
    [
        ["list", "sparse", "list"],
        ["list", "sparse", "ml_vector", "list"],
        ["list", "sparse", "ml_vector", "sparse", "list"],
        ["list", "ml_vector", "sparse", "list"],
    ],
    ids="-".join,
)
def test_round_trip_conversions_are_lossless(spark, forms):
    df = spark.createDataFrame(
        [(values,) for values in DENSE_VECTORS], "values array<double>"
    )
    for source, target in pairwise(forms):
        convert = getattr(vectors, f"{source}_to_{target}")
        df = df.select(convert(F.col("values")).alias("values"))
    assert repr([row["values"] for row in df.collect()]) == repr(DENSE_VECTORS)


def test_sparse_to_ml_vector_preserves_sparsity(spark):
    sparse = vectors.sparse_vector(F.lit(2**31 - 1), F.lit([7]), F.lit([2.0]))
    (vector,) = spark.range(1).select(vectors.sparse_to_ml_vector(sparse)).first()
    assert vector == Vectors.sparse(2**31 - 1, {7: 2.0})


def test_vector_columns_round_trip_through_parquet(spark, awkward_dir, tmp_path):
    labeled_examples(spark, awkward_dir, as_vectors=True).write.parquet(
        str(tmp_path / "examples")
    )
    loaded_df = spark.read.parquet(str(tmp_path / "examples"))
    assert loaded_df.schema["features"].dataType == VectorUDT()
    assert_same_rows(
        loaded_df.withColumn("features", vector_to_array(F.col("features"))).collect(),
        labeled_examples(spark, awkward_dir).collect(),
    )


@pytest.mark.parametrize(
    ("position", "expected"), [(-1, None), (0, 0.0), (2, 7.0), (3, None)]
)
def test_element_access_in_python_and_sql(spark, position, expected):
    register_get_element(spark)
    df = spark.createDataFrame(
        [(None,), ([0.0, 0.0, 7.0],), ([],)], "dense array<double>"
    )
    df = df.coalesce(1).withColumn("sparse", vectors.list_to_sparse(F.col("dense")))
    sql_exprs = [
        F.expr(f"get_element({name}, {position})") for name in ("dense", "sparse")
    ]
    result = df.select(
        vectors.get_sparse_element(F.col("sparse"), position), *sql_exprs
    )
    assert result.collect() == [(None,) * 3, (expected,) * 3, (None,) * 3]


def test_sql_query_can_mix_dense_and_sparse_vectors(spark, tmp_path):
    write_table(tmp_path, "flowers", [(1, 1.0, (4, [1], [0.5]))])
    sql = "SELECT get_element(features, 1), get_element(array(1, 2.5), 1) FROM flower_vectors"
    assert jobs.vector_element_sql(spark, str(tmp_path), sql).collect() == [(0.5, 2.5)]
    assert jobs.vector_element_sql(spark, str(tmp_path)).collect() == [(1, 0.0, 0.5)]
    assert spark.sql(sql).collect() == [(0.5, 2.5)]


def test_udfs_are_callable_from_sql(spark, tmp_path):
    write_table(tmp_path, "specimens", [(1, 0, [1.0, 2.0]), (2, 0, None)])
    functions = {
        "scaled": (
            lambda values, factor: [value * factor for value in values],
            "array<double>",
        ),
        "halved_id": (lambda number: number // 2, "int"),
    }
    sql = "SELECT halved_id(specimen_id), scaled(measures, 1.5) FROM specimen_measures"
    result = jobs.user_function_sql(spark, str(tmp_path), sql, functions)
    assert [dtype for _, dtype in result.dtypes] == ["int", "array<double>"]
    assert result.collect() == [(0, [1.5, 3.0]), (1, None)]


@pytest.mark.parametrize("files", [1, 3])
def test_cancelling_entries_sum_to_zero_in_any_order(spark, tmp_path, files):
    orderings = enumerate(permutations([0.1, 0.2, -0.1, -0.2]))
    rows = [
        (vector_id, 7, value) for vector_id, values in orderings for value in values
    ]
    for file_index in range(files):
        write_table(tmp_path, "vector_entries", rows[file_index::files])
    sparse_rows = jobs.sparse_from_entries(spark, str(tmp_path)).collect()
    assert sorted(sparse_rows) == [(vector_id, 5000, [], []) for vector_id in range(24)]
    assert jobs.sparse_feature_summary(spark, str(tmp_path)).collect() == []


def test_sums_are_order_independent_and_accurate_across_magnitudes(spark):
    rng, groups = np.random.default_rng(0), [
        [1e308, 5e-324, -1e308],
        [2.0**26, -0.5, 0.5],
    ]
    for max_exponent in (1, 20, 300):
        values = (
            rng.normal(size=30) * 10.0 ** rng.integers(-max_exponent, max_exponent, 30)
        ).tolist()
        groups += [
            values,
            values + [-value for value in values[1:]],
            [*values[:1], -values[0] / 2],
        ]
    rows = [
        (permutation_id, idx, float(value))
        for permutation_id in range(4)
        for idx, values in enumerate(groups)
        for value in rng.permutation(values)
    ]
    df = spark.createDataFrame(rows, "id int, idx int, val double").repartition(3)
    sums = (
        sum_entries(df, "id", len(groups))
        .select("idx", "val")
        .distinct()
        .orderBy("idx")
    )
    expected = pytest.approx(list(map(fsum, groups)), rel=1e-15, abs=0)
    assert [row.val for row in sums.collect()] == expected


@pytest.mark.parametrize("p", [1, 2, 3, inf])
def test_norms_match_numpy(spark, p):
    values = [3.0, -4.0, 0.5]
    norm, unit_vector, zero_vector = (
        spark.range(1)
        .select(
            vectors.norm(F.lit(values), p),
            vectors.normalize(F.lit(values), p),
            vectors.normalize(F.lit([0.0, 0.0]), p),
        )
        .first()
    )
    assert norm == pytest.approx(np.linalg.norm(values, p))
    assert unit_vector == pytest.approx(np.divide(values, norm))
    assert zero_vector == [0.0, 0.0]


@pytest.mark.parametrize("scale", [1e-200, 1e200])
def test_extreme_values_are_normalized(spark, scale):
    (unit_vector,) = (
        spark.range(1).select(vectors.normalize(F.lit([3 * scale, -4 * scale]))).first()
    )
    assert unit_vector == pytest.approx([0.6, -0.8])


def test_dot_product(spark):
    products = spark.range(1).select(
        vectors.dot(F.lit([1.0, 2.0, 3.0]), F.lit([4.0, -5.0, 6.0])),
        vectors.dot(F.lit([1.0, 2.0]), F.lit([1.0])),
    )
    assert products.first() == (12.0, None)


def test_dot_products_of_vectors_too_wide_to_broadcast(spark, filled_dir, as_if_large):
    result = dot_products(read_vector_entries(spark, filled_dir), "vector_id", 5000, 10)
    assert_matches_sql(result, DOT_PRODUCTS_SQL, filled_dir)


def test_udf_accepts_columns_and_literals(spark):
    df = spark.createDataFrame(
        [(2**60 + 1, "a"), (None, "b")], "number bigint, letter string"
    )
    format_udf = make_row_udf(
        lambda prefix, n, suffixes, key: f"{prefix}{n}{suffixes[key]}", "string"
    )
    result = df.select(format_udf("#", F.col("number"), {"a": "st"}, F.col("letter")))
    assert result.collect() == [(f"#{2**60 + 1}st",), (None,)]


def test_udf_receives_lists_unchanged(spark):
    lists = [[1.0, None, nan], [], None, [2.0]]
    df = spark.createDataFrame([(values,) for values in lists], "values array<double>")
    result = df.coalesce(1).select(make_row_udf(repr, "string")(F.col("values")))
    assert [text for (text,) in result.collect()] == [
        "[1.0, None, nan]",
        "[]",
        None,
        "[2.0]",
    ]


def test_udf_accepts_and_returns_vectors(spark):
    rows = [
        (Vectors.sparse(4, {1: 3.0, 3: 4.0}),),
        (Vectors.dense(0.0, 0.0, 1.0),),
        (None,),
    ]
    slice_udf = make_row_udf(
        lambda vector, n: Vectors.dense(vector.toArray()[:n]), VectorUDT()
    )
    norm_udf = make_row_udf(lambda vector, p: float(vector.norm(p)), "double")
    identity_udf = make_row_udf(lambda vector: vector, VectorUDT())
    vector_col = F.col("vector")
    result = spark.createDataFrame(rows, ["vector"]).select(
        slice_udf(vector_col, 2), norm_udf(vector_col, 2), identity_udf(vector_col)
    )
    assert result.collect() == [
        (Vectors.dense(0.0, 3.0), 5.0, rows[0][0]),
        (Vectors.dense(0.0, 0.0), 1.0, rows[1][0]),
        (None, None, None),
    ]


def test_udf_requires_column_argument(spark):
    with pytest.raises(ValueError, match="column"):
        make_row_udf(abs, "double")(-1.0)
