"""Jobs on array columns and sparse vectors."""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulearn.functions.sql import (
    DENSE_GET_ELEMENT_SQL,
    SPARSE_GET_ELEMENT_SQL,
    run_vector_query,
)
from tabulearn.functions.user import register_row_udf, make_row_udf
from tabulearn.functions.vectors import is_finite, list_to_ml_vector, sparse_to_list
from tabulearn.operators import sparse, statistics
from tabulearn.operators.examples import (
    SPECIMEN_FEATURES,
    with_specimen_features,
    with_zero_based_label,
)
from tabulearn.runtime import register_module_by_value
from tabulearn.sources.tables import read_flowers, read_specimens, read_vector_entries

register_module_by_value(__name__)

ENTRY_VECTOR_SIZE = 5000

SEPAL_QUERY = """
SELECT flower_id, get_element(features, 0) AS sepal_length, get_element(features, 1) AS sepal_width
FROM flower_vectors
"""

NORM_QUERY = """
SELECT target, count(*) AS total_rows, count(norm) AS measured_rows,
       avg(norm) AS mean_norm, max(norm) AS max_norm,
       avg(first_measure) FILTER (WHERE norm IS NOT NULL) AS mean_first_measure
FROM (SELECT target, p_norm(measures, 2) AS norm, get_element(measures, 0) AS first_measure
      FROM specimen_measures)
GROUP BY target
"""


def array_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract scalar feature columns from each specimen's ``measures`` array of any length."""
    return with_specimen_features(read_specimens(spark, data_dir)).select(
        "specimen_id",
        F.array_size("measures").alias("element_count"),
        *SPECIMEN_FEATURES,
    )


def elementwise_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the element-wise sum of ``measures`` across all specimens."""
    return statistics.elementwise_sum(read_specimens(spark, data_dir), "measures")


def apply_user_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply three example Python UDFs to the ``measures`` column.

    Arrays with fewer than two elements, or with a null or non-finite element, yield null.
    """
    is_valid = (F.size("measures") >= 2) & F.forall("measures", is_finite)
    specimens = read_specimens(spark, data_dir).select(
        "specimen_id", F.when(is_valid, F.col("measures")).alias("measures")
    )
    measures = F.col("measures")
    return specimens.select(
        "specimen_id",
        make_row_udf(_get_element, "double")(measures, 0).alias("first_measure"),
        make_row_udf(_take_first, "array<double>")(measures, 2).alias("first_two"),
        make_row_udf(_p_norm, "double")(measures, 2).alias("norm"),
    )


def vector_element_sql(
    spark: SparkSession, data_dir: str, question: str = SEPAL_QUERY
) -> DataFrame:
    """Run a SQL query on individual vector elements. The default selects the sepal measurements.

    The query can use the view ``flower_vectors`` and the function ``get_element``.
    """
    read_flowers(spark, data_dir).createOrReplaceTempView("flower_vectors")
    return run_vector_query(spark, question, SPARSE_GET_ELEMENT_SQL)


def user_function_sql(
    spark: SparkSession,
    data_dir: str,
    question: str = NORM_QUERY,
    functions: Mapping[str, tuple[Callable, str]] | None = None,
) -> DataFrame:
    """Run a SQL query with custom Python UDFs. The default summarizes vector norms per species.

    ``functions`` maps each SQL name to a function and its return type, and defaults to ``p_norm``.
    The query can also use the view ``specimen_measures`` and the function ``get_element``.
    """
    for name, (function, return_type) in (
        functions or {"p_norm": (_p_norm, "double")}
    ).items():
        register_row_udf(spark, name, function, return_type)
    read_specimens(spark, data_dir).createOrReplaceTempView("specimen_measures")
    return run_vector_query(spark, question, DENSE_GET_ELEMENT_SQL)


def labeled_examples(
    spark: SparkSession, data_dir: str, as_vectors: bool = False
) -> DataFrame:
    """Convert labeled flowers with sparse features to dense examples with zero-based labels.

    With ``as_vectors`` the features are a Spark ML vector column instead of an array.
    """
    labeled_df = read_flowers(spark, data_dir).filter(
        "label IS NOT NULL AND features IS NOT NULL"
    )
    dense = sparse_to_list(F.col("features"))
    features = list_to_ml_vector(dense) if as_vectors else dense
    return with_zero_based_label(labeled_df).select(
        "flower_id", "label", features.alias("features")
    )


def sparse_from_entries(
    spark: SparkSession, data_dir: str, size: int = ENTRY_VECTOR_SIZE
) -> DataFrame:
    """Build one sparse vector per ID from unsorted COO entries, summing duplicate indices."""
    summed_entries = sparse.sum_entries(
        read_vector_entries(spark, data_dir), "vector_id", size
    )
    return sparse.collect_entries(summed_entries, "vector_id", size)


def vector_dot_norm(
    spark: SparkSession, data_dir: str, size: int = ENTRY_VECTOR_SIZE
) -> DataFrame:
    """Compute each sparse vector's L2 norm and its dot product with the sum of all vectors."""
    return sparse.dot_products(read_vector_entries(spark, data_dir), "vector_id", size)


def sparse_feature_summary(
    spark: SparkSession, data_dir: str, size: int = ENTRY_VECTOR_SIZE
) -> DataFrame:
    """Compute summary statistics for each active vector index, including implicit zeros."""
    return sparse.describe_positions(
        read_vector_entries(spark, data_dir), "vector_id", size
    )


def _get_element(values: Sequence[float], position: int) -> float:
    return values[position]


def _take_first(values: Sequence[float], count: int) -> list[float]:
    return list(values[:count])


def _p_norm(values: Sequence[float | None], p: float) -> float | None:
    if not values or None in values or not all(map(math.isfinite, values)):
        return None
    max_abs = max(map(abs, values))
    return max_abs and max_abs * math.fsum(
        abs(value / max_abs) ** p for value in values
    ) ** (1 / p)


# Equivalent DuckDB queries, used by the tests as reference results.

ARRAY_ELEMENTS_SQL = """
SELECT specimen_id, len(measures)::INT AS element_count, measures[1] AS measure_0,
       measures[2] AS measure_1, measures[3] AS measure_2, measures[4] AS measure_3
FROM specimens
"""

ELEMENTWISE_SUM_SQL = """
SELECT pos::INT AS pos, count(*) FILTER (isfinite(value)) AS value_count,
       coalesce(sum(value) FILTER (isfinite(value)), 0) AS total
FROM (SELECT generate_subscripts(measures, 1) - 1 AS pos, unnest(measures) AS value FROM specimens)
GROUP BY pos
"""

LEADING_MEASURES_AND_NORM_SQL = """
SELECT specimen_id, usable[1] AS first_measure, usable[1:2] AS first_two,
       sqrt(list_sum([value * value FOR value IN usable])) AS norm
FROM (
    SELECT specimen_id,
           CASE WHEN len(measures) >= 2
                 AND len([value FOR value IN measures IF isfinite(value)]) = len(measures)
                THEN measures END AS usable
    FROM specimens
)
"""

NORMS_BY_SPECIES_SQL = """
SELECT target, count(*) AS total_rows, count(norm) AS measured_rows, avg(norm) AS mean_norm,
       max(norm) AS max_norm, avg(measures[1]) FILTER (norm IS NOT NULL) AS mean_first_measure
FROM (
    SELECT *, CASE WHEN len([value FOR value IN measures IF isfinite(value)]) = len(measures)
                   THEN sqrt(list_sum([value * value FOR value IN measures])) END AS norm
    FROM specimens
)
GROUP BY target
"""

DENSE_FLOWERS_SQL = """
SELECT flower_id, label,
       [coalesce(features.vals[list_position(features.indices, pos)], 0)
        FOR pos IN range(features.size)] AS x
FROM flowers
"""

SEPAL_ELEMENTS_SQL = f"""
SELECT flower_id, x[1] AS sepal_length, x[2] AS sepal_width FROM ({DENSE_FLOWERS_SQL})
"""

LABELED_EXAMPLES_SQL = f"""
SELECT flower_id, label - 1 AS label, x AS features
FROM ({DENSE_FLOWERS_SQL}) WHERE label IS NOT NULL AND x IS NOT NULL
"""

VECTOR_POSITIONS_SQL = """
SELECT vector_id, idx, val
FROM (SELECT DISTINCT vector_id FROM vector_entries)
LEFT JOIN (
    SELECT vector_id, idx, sum(val) AS val FROM vector_entries
    WHERE idx BETWEEN 0 AND 4999 AND isfinite(val)
    GROUP BY vector_id, idx HAVING sum(val) <> 0
) USING (vector_id)
"""

SPARSE_VECTORS_SQL = f"""
SELECT vector_id, 5000 AS size,
       coalesce(list(idx ORDER BY idx) FILTER (idx IS NOT NULL), []) AS indices,
       coalesce(list(val ORDER BY idx) FILTER (idx IS NOT NULL), []) AS vals
FROM ({VECTOR_POSITIONS_SQL}) GROUP BY vector_id
"""

DOT_PRODUCTS_SQL = f"""
SELECT vector_id, coalesce(sum(val * val), 0) AS self_dot, sqrt(self_dot) AS norm,
       coalesce(sum(val * total), 0) AS total_dot
FROM (SELECT *, sum(val) OVER (PARTITION BY idx) AS total FROM ({VECTOR_POSITIONS_SQL}))
GROUP BY vector_id
"""

POSITION_SUMMARY_SQL = f"""
WITH stored AS (
    SELECT idx, val, (SELECT count(DISTINCT vector_id) FROM vector_entries) AS n,
           sum(val) OVER (PARTITION BY idx) AS total
    FROM ({VECTOR_POSITIONS_SQL}) WHERE idx IS NOT NULL
)
SELECT idx, count(*) AS nonzero_count, total / n AS mean,
       sqrt((sum((val - total / n) ** 2) + (n - count(*)) * (total / n) ** 2) / nullif(n - 1, 0))
           AS stddev,
       if(count(*) < n, least(min(val), 0), min(val)) AS min_value,
       if(count(*) < n, greatest(max(val), 0), max(val)) AS max_value
FROM stored GROUP BY idx, n, total
"""
