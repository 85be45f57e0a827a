"""Schema validation for raw input rows."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType


class ValidationResult(NamedTuple):
    """Valid and rejected rows. Every input row is in exactly one of the two DataFrames."""

    admitted: DataFrame
    rejected: DataFrame


def apply_schema(df: DataFrame, schema: StructType) -> ValidationResult:
    """Validate a DataFrame against ``schema`` and split it into valid and rejected rows.

    Valid rows have the declared types, nullability and field metadata. Rejected rows keep their
    original values, with a ``reason`` column that names the first invalid field.
    """
    reason = F.coalesce(*[_violation_reason(field) for field in schema])
    valid_df = df.filter(reason.isNull()).select(
        *[_conform_to_field(field) for field in schema]
    )
    rejected_df = df.withColumn("reason", reason).filter(F.col("reason").isNotNull())
    return ValidationResult(valid_df.to(schema), rejected_df)


def _violation_reason(field: StructField) -> Column:
    value = F.col(field.name)
    null_error = None if field.nullable else f"{field.name} is null"
    type_error = f"{field.name} is not a {field.dataType.simpleString()}"
    return F.when(value.isNull(), null_error).when(
        value.try_cast(field.dataType).isNull(), type_error
    )


def _conform_to_field(field: StructField) -> Column:
    value = F.col(field.name).try_cast(field.dataType)
    if not field.nullable:
        # Filtering nulls does not mark a column non-nullable, but exploding a compacted array does.
        value = F.explode(F.array_compact(F.array(value)))
    return value.alias(field.name)
