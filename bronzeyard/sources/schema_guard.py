"""Validate DataFrames against a declared schema before writing."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if
from pyspark.sql.types import StructType, TimestampNTZType


class SchemaMismatch(ValueError):
    """Raised when rows don't match the target schema. ``column`` names the offending column."""

    def __init__(self, column: str, reason: str):
        super().__init__(f"column {column} {reason}")
        self.column = column


def check_columns(rows: DataFrame, expected_schema: StructType) -> None:
    """Validate that column names and types match exactly, in any order. Reads no data."""
    actual_schema = rows.schema
    for field in actual_schema:
        if field.name not in expected_schema.names:
            raise SchemaMismatch(field.name, "is not declared")
        if actual_schema.names.count(field.name) > 1:
            raise SchemaMismatch(field.name, "is given twice")
    for field in expected_schema:
        if field.name not in actual_schema.names:
            raise SchemaMismatch(field.name, "is missing")
        expected_type = field.dataType.simpleString()
        actual_type = actual_schema[field.name].dataType.simpleString()
        if actual_type != expected_type:
            raise SchemaMismatch(field.name, f"is {actual_type}, not {expected_type}")


def required_timestamp_columns(schema: StructType) -> list[str]:
    """Return the non-nullable TIMESTAMP_NTZ columns, which get no Parquet predicate pushdown."""
    return [
        f.name for f in schema if not f.nullable and f.dataType == TimestampNTZType()
    ]


def count_nulls(rows: DataFrame, names: list[str]) -> DataFrame:
    """Return a single row with the null count of each named column.

    The filter is pushed down to the scan, which skips row groups whose statistics show no nulls,
    unless one of the columns is a TIMESTAMP_NTZ.
    """
    null_rows = rows.where(reduce(or_, [rows[name].isNull() for name in names]))
    return null_rows.agg(*[count_if(rows[name].isNull()).alias(name) for name in names])


def check_not_null(
    rows: DataFrame,
    expected_schema: StructType,
    counted: Mapping[str, int] | None = None,
) -> None:
    """Validate NOT NULL constraints, which file formats don't enforce.

    ``counted`` holds precomputed null counts for columns the caller has already scanned.
    """
    required_cols = {field.name for field in expected_schema if not field.nullable}
    cols_to_check = [
        field.name
        for field in rows.schema
        if field.nullable and field.name in required_cols
    ]
    null_counts = dict(counted or {})
    if uncounted_cols := [name for name in cols_to_check if name not in null_counts]:
        null_counts |= count_nulls(rows, uncounted_cols).first().asDict()
    for name in cols_to_check:
        if null_counts[name]:
            raise SchemaMismatch(name, f"holds {null_counts[name]} nulls")
