"""Wrappers that run row-wise Python functions as Arrow UDFs."""

from collections.abc import Callable, Iterable, Sequence
from itertools import islice, repeat
from typing import Any

import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tabulearn.runtime import register_module_by_value

register_module_by_value(__name__)

_VECTOR_UDT = VectorUDT()


def make_row_udf(
    func: Callable[..., Any], return_type: DataType | str
) -> Callable[..., Column]:
    """Wrap a Python function as a UDF that accepts any mix of columns and literals.

    Rows are sent to Python in Arrow batches. The function gets lists for arrays, dicts for structs
    and ``pyspark.ml.linalg`` vectors for vector columns. Literals are bound once instead of being
    sent with every row, so they can be any picklable object. If any column argument is null, the
    result is null and the function is not called. ``return_type`` is a Spark type, such as
    ``"double"``, ``"array<double>"`` or ``VectorUDT()``.
    """
    spark_type = _resolve_data_type(return_type)

    def apply_udf(*args: Any) -> Column:
        column_indices = [i for i, arg in enumerate(args) if isinstance(arg, Column)]
        if not column_indices:
            raise ValueError("At least one argument must be a column.")
        literals = [None if isinstance(arg, Column) else arg for arg in args]

        def process_batch(*batches):
            inputs = [repeat(literal) for literal in literals]
            for i, batch in zip(column_indices, batches, strict=True):
                inputs[i] = _to_python(batch)
            return _to_arrow(_apply_to_rows(func, inputs, column_indices), spark_type)

        return F.arrow_udf(process_batch, spark_type)(
            *[args[i] for i in column_indices]
        )

    return apply_udf


def register_row_udf(
    spark: SparkSession,
    name: str,
    func: Callable[..., Any],
    return_type: DataType | str,
) -> None:
    """Register a Python function as a UDF callable from SQL as ``name``.

    Behaves like ``make_row_udf``. SQL passes literals as constant columns, so a null literal also
    yields null. Decimals, including SQL literals such as ``2.5``, are converted to floats.
    """
    spark_type = _resolve_data_type(return_type)

    def process_batch(*batches):
        inputs = [
            _to_python(batch.cast(_decimals_to_doubles(batch.type)))
            for batch in batches
        ]
        return _to_arrow(_apply_to_rows(func, inputs, range(len(inputs))), spark_type)

    spark.udf.register(name, F.arrow_udf(process_batch, spark_type))


def _resolve_data_type(data_type: DataType | str) -> DataType:
    return DataType.fromDDL(data_type) if isinstance(data_type, str) else data_type


def _apply_to_rows(
    func: Callable[..., Any], inputs: list[Iterable], column_indices: Sequence[int]
) -> list:
    return [
        None if any(row[i] is None for i in column_indices) else func(*row)
        for row in zip(*inputs, strict=False)
    ]


def _decimals_to_doubles(arrow_type: pa.DataType) -> pa.DataType:
    if pa.types.is_list(arrow_type):
        return pa.list_(_decimals_to_doubles(arrow_type.value_type))
    return pa.float64() if pa.types.is_decimal(arrow_type) else arrow_type


def _to_python(batch: pa.Array) -> list:
    """Like ``to_pylist``, but deserializes ML vectors and is much faster on numeric lists."""
    arrow_type = batch.type
    if (
        pa.types.is_floating(arrow_type) or pa.types.is_integer(arrow_type)
    ) and not batch.null_count:
        return batch.to_numpy().tolist()
    if pa.types.is_list(arrow_type):
        elements = iter(_to_python(batch.flatten()))
        lengths = _to_python(batch.value_lengths().fill_null(-1))
        return [
            None if length < 0 else list(islice(elements, length)) for length in lengths
        ]
    values = batch.to_pylist()
    if (
        pa.types.is_struct(arrow_type)
        and arrow_type.names == _VECTOR_UDT.sqlType().names
    ):
        return [
            fields and _VECTOR_UDT.deserialize(tuple(fields.values()))
            for fields in values
        ]
    return values


def _to_arrow(values: list, spark_type: DataType) -> pa.Array:
    if isinstance(spark_type, VectorUDT):
        values = [
            None if value is None else _VECTOR_UDT.serialize(value) for value in values
        ]
    return pa.array(values, to_arrow_type(spark_type))
