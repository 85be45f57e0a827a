"""SQL functions for token filtering and vector element access."""

from collections.abc import Collection
from contextlib import suppress

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulearn.functions.text import DIGIT_OR_UNDERSCORE, MIN_WORD_LENGTH
from tabulearn.runtime import register_module_by_value

register_module_by_value(__name__)

# Spark inlines these SQL UDFs into the calling query, but each supports only one vector type.
SPARSE_GET_ELEMENT_SQL = """
CREATE TEMPORARY FUNCTION get_element(
    vector STRUCT<size: INT, indices: ARRAY<INT>, vals: ARRAY<DOUBLE>>, pos INT)
RETURNS DOUBLE
RETURN CASE WHEN pos >= 0 AND pos < vector.size
            THEN coalesce(get(vector.vals, int(array_position(vector.indices, pos)) - 1), 0D) END
"""

DENSE_GET_ELEMENT_SQL = """
CREATE TEMPORARY FUNCTION get_element(vector ARRAY<DOUBLE>, pos INT)
RETURNS DOUBLE
RETURN get(vector, pos)
"""

_DROP_GET_ELEMENT_SQL = "DROP TEMPORARY FUNCTION IF EXISTS get_element"

_REMOVE_WORDS_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION remove_words(tokens ARRAY<STRING>)
RETURNS ARRAY<STRING>
RETURN filter({unlisted}, token -> length(token) >= {min_length} AND token NOT RLIKE '{forbidden}')
"""


def register_get_element(spark: SparkSession) -> None:
    """Define ``get_element(vector, position)`` for both dense lists and sparse vectors.

    Positions count from 0. An unstored one gives 0, and one outside the vector gives null.
    """
    spark.sql(_DROP_GET_ELEMENT_SQL)
    spark.udf.register("get_element", F.arrow_udf(_get_element, "double"))


def run_vector_query(
    spark: SparkSession, query: str, get_element_ddl: str
) -> DataFrame:
    """Run a SQL query that may call ``get_element`` on dense or sparse vectors.

    ``get_element_ddl`` defines a SQL UDF for the expected type, so queries using only that type
    stay in the JVM. Others fall back to the Arrow UDF for both types, which is always left registered.
    """
    spark.sql(_DROP_GET_ELEMENT_SQL)
    spark.sql(get_element_ddl)
    try:
        with suppress(AnalysisException):
            return spark.sql(query)
    finally:
        register_get_element(spark)
    return spark.sql(query)


def register_remove_words(spark: SparkSession, non_stop_words_sql: str) -> None:
    """Register ``remove_words(tokens)``, given a SQL expression for ``tokens`` minus stop words."""
    rules = {"min_length": MIN_WORD_LENGTH, "forbidden": DIGIT_OR_UNDERSCORE}
    spark.sql(_REMOVE_WORDS_SQL.format(unlisted=non_stop_words_sql, **rules))


def build_in_predicate(name: str, values: Collection[str]) -> str:
    """Build a SQL ``IN`` predicate that matches a column or variable against the given strings.

    The values are encoded as hexadecimal literals, so they never need escaping.
    """
    literals = ", ".join(
        f"CAST(X'{value.encode().hex()}' AS STRING)" for value in sorted(values)
    )
    return f"({name} IN ({literals}))" if values else "false"


def _get_element(vectors: pa.Array, positions: pa.Array) -> pa.Array:
    if vectors.null_count == len(vectors):
        return pa.nulls(len(vectors), pa.float64())
    target_pos = positions.cast(pa.int64()).fill_null(-1).to_numpy()
    if not pa.types.is_struct(vectors.type):
        sizes = vectors.value_lengths().fill_null(0).to_numpy()
        flat_indices = pa.array(
            np.cumsum(sizes) - sizes + target_pos,
            mask=(target_pos < 0) | (target_pos >= sizes),
        )
        return vectors.flatten().take(flat_indices).cast(pa.float64())
    sizes, indices, values = vectors.flatten()
    row_indices = np.repeat(
        np.arange(len(vectors)), indices.value_lengths().fill_null(0)
    )
    is_match = indices.flatten().to_numpy() == target_pos[row_indices]
    result = np.zeros(len(vectors))
    result[row_indices[is_match]] = (
        values.flatten().cast(pa.float64()).to_numpy()[is_match]
    )
    return pa.array(
        result, mask=(target_pos < 0) | (target_pos >= sizes.fill_null(0).to_numpy())
    )
