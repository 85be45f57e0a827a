"""Vector column helpers, with lossless conversions between three representations.

* list: ``array<double>``
* sparse: ``struct<size: int, indices: array<int>, vals: array<double>>`` with ascending indices
* Spark ML vector, dense or sparse, as used by estimators

All conversions preserve nulls.
"""

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F

_ML_SPARSE_TYPE = 0


def is_finite(value: Column) -> Column:
    """Return false for infinities and NaN (which Spark orders above infinity), null for null."""
    return F.abs(value) < math.inf


def all_finite(columns: Iterable[str]) -> Column:
    return reduce(operator.and_, (is_finite(F.col(name)) for name in columns))


def sparse_vector(size: Column, indices: Column, vals: Column) -> Column:
    return F.struct(size.alias("size"), indices.alias("indices"), vals.alias("vals"))


def get_sparse_element(sparse: Column, position: int) -> Column:
    """Return the value at a 0-based position: 0 if it is not stored, null if out of bounds."""
    stored_value = F.get(
        sparse["vals"], F.array_position(sparse["indices"], position).cast("int") - 1
    )
    return F.when(
        (sparse["size"] > position) & (position >= 0),
        F.coalesce(stored_value, F.lit(0.0)),
    )


def sparse_to_list(sparse: Column) -> Column:
    """Convert a sparse vector to a dense list, in time linear in its size."""
    indices = sparse["indices"]

    def zeros_before(entry_index: Column, position: Column) -> Column:
        previous_position = F.coalesce(F.get(indices, entry_index - 1), F.lit(-1))
        return F.array_repeat(F.lit(0.0), position - previous_position - 1)

    segments = F.transform(
        sparse["vals"],
        lambda value, i: F.concat(zeros_before(i, F.get(indices, i)), F.array(value)),
    )
    dense = F.concat(F.flatten(segments), zeros_before(F.size(indices), sparse["size"]))
    return F.when(F.size(indices) == sparse["size"], sparse["vals"]).otherwise(dense)


def list_to_sparse(values: Column) -> Column:
    """Convert a dense list to a sparse vector, storing only the non-zero elements."""
    positions = F.transform(
        values, lambda value, position: F.when(value != 0, position)
    )
    nonzero_values = F.filter(values, lambda value: value != 0)
    return F.when(
        values.isNotNull(),
        sparse_vector(F.size(values), F.array_compact(positions), nonzero_values),
    )


def list_to_ml_vector(values: Column) -> Column:
    return F.when(values.isNotNull(), array_to_vector(values))


def ml_vector_to_list(vector: Column) -> Column:
    return F.when(vector.isNotNull(), vector_to_array(vector))


def sparse_to_ml_vector(sparse: Column) -> Column:
    """Convert a sparse struct to a sparse Spark ML vector without densifying it."""
    fields = F.struct(
        F.lit(_ML_SPARSE_TYPE).cast("tinyint").alias("type"),
        sparse["size"].alias("size"),
        sparse["indices"].alias("indices"),
        sparse["vals"].alias("values"),
    )
    # Spark cannot cast a struct to a vector, but an identity Arrow UDF can return it as VectorUDT.
    to_vector_udf = F.arrow_udf(lambda batch: batch, VectorUDT())
    return to_vector_udf(F.when(sparse.isNotNull(), fields))


def ml_vector_to_sparse(vector: Column) -> Column:
    """Convert a dense or sparse Spark ML vector to the sparse struct form."""
    fields = F.unwrap_udt(vector)
    sparse = sparse_vector(fields["size"], fields["indices"], fields["values"])
    return F.when(fields["type"] == _ML_SPARSE_TYPE, sparse).otherwise(
        list_to_sparse(fields["values"])
    )


def dot(left: Column, right: Column) -> Column:
    """Return the dot product of two lists, or null if their lengths differ."""
    return _array_sum(F.zip_with(left, right, lambda a, b: a * b))


def norm(values: Column, p: float = 2.0) -> Column:
    """Return the p-norm of a list, or of the ``vals`` of a sparse vector."""
    if p < 1:
        raise ValueError(f"p must be at least 1, not {p}")
    if p == 2:
        # Unlike a sum of squares, hypot neither overflows nor underflows.
        return F.aggregate(values, F.lit(0.0), lambda acc, value: F.hypot(acc, value))
    if p == math.inf:
        return F.aggregate(
            values, F.lit(0.0), lambda acc, value: F.greatest(acc, F.abs(value))
        )
    return F.pow(
        _array_sum(F.transform(values, lambda value: F.pow(F.abs(value), p))), 1 / p
    )


def normalize(values: Column, p: float = 2.0) -> Column:
    """Scale a list to unit p-norm. A zero vector is returned unchanged."""
    norms = F.array_repeat(norm(values, p), F.size(values))
    return F.zip_with(
        values,
        norms,
        lambda value, p_norm: F.when(p_norm == 0, value).otherwise(value / p_norm),
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)
