"""Arrow helpers for processing whole texts in Python, in batches of bounded byte size."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# Limits memory use, since intermediate arrays are several times the size of the input text.
SLICE_BYTES = 2 << 20


def text_bytes(column: str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def apply_arrow_udf(
    start: Callable[[], Callable[..., pa.Array]],
    return_type: pa.DataType,
    *inputs: Column,
) -> Column:
    """Apply an Arrow UDF to a binary column and any additional input columns.

    ``start`` runs once per task and returns the processing function. Each call to that function
    receives about ``SLICE_BYTES`` of the first input, or a single value that exceeds the limit.
    """

    def process_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        process_slice = start()
        for batch in batches:
            arrays = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in _iter_slice_bounds(arrays[0]):
                yield process_slice(*(array[row_slice] for array in arrays))

    udf = F.arrow_udf(process_batches, from_arrow_type(return_type))
    # The UDF is deterministic. The flag only stops Spark from re-evaluating it for every reference.
    return udf.asNondeterministic()(*inputs)


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with existing columns."""
    return f"work_{uuid.uuid4().hex}"


def with_struct_fields(table: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing any columns with the same names."""
    temp_col = temp_column_name()
    table = table.withColumn(temp_col, struct)
    fields = table.schema[temp_col].dataType.names
    return table.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def apply_row_filter(
    table: DataFrame, flag_rows: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the rows that ``flag_rows`` marks as ``kept``, with their original columns and values."""
    original_col = temp_column_name()
    return (
        flag_rows(table.withColumn(original_col, F.struct("*")))
        .where("kept")
        .select(f"{original_col}.*")
    )


def struct_array(columns: Sequence, kind: pa.StructType) -> pa.StructArray:
    """Build an Arrow struct array from one sequence of values per field."""
    arrays = [
        pa.array(values, field.type)
        for values, field in zip(columns, kind, strict=True)
    ]
    return pa.StructArray.from_arrays(arrays, fields=list(kind))


def iter_binary_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Array]:
    """Yield size-bounded slices of each batch's first column, which must be binary."""
    for batch in batches:
        values = batch.column(0)
        for row_slice in _iter_slice_bounds(values):
            yield values[row_slice]


def get_binary_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and the zero-based offsets that delimit them."""
    is_large = pa.types.is_large_binary(values.type) or pa.types.is_large_string(
        values.type
    )
    _, offsets_buffer, data = values.buffers()
    count = values.offset + len(values) + 1
    offsets = np.frombuffer(offsets_buffer, np.int64 if is_large else np.int32, count)[
        values.offset :
    ]
    offsets = offsets.astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from bytes and offsets; inverse of ``get_binary_buffers``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element in a flattened array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def _iter_slice_bounds(values: pa.Array) -> Iterator[slice]:
    if not len(values):
        return
    _, offsets = get_binary_buffers(values)
    start = 0
    while start < len(values):
        end_within_limit = (
            int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, "right")) - 1
        )
        end = max(end_within_limit, start + 1)
        yield slice(start, end)
        start = end
