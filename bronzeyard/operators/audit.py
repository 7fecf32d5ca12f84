"""Helpers for building audit table rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from bronzeyard import schemas


def run_status(already_loaded: Column) -> Column:
    """Return the run status: skipped if the batch was already loaded, otherwise succeeded."""
    return when(already_loaded, schemas.SKIPPED).otherwise(schemas.SUCCEEDED)


def audit_rows(batches: DataFrame, **overrides: Column | str | int | bool) -> DataFrame:
    """Build one audit row per input row. Columns not in ``overrides`` come from the input."""
    return batches.select(
        *[
            lit(overrides.get(field.name, col(field.name)))
            .cast(field.dataType)
            .alias(field.name)
            for field in schemas.AUDIT
        ]
    )
