"""Append externally enveloped records, which may not match the table schema."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct

from bronzeyard.core.frames import create_literal_df
from bronzeyard.schemas import BOOLEAN, INT, LONG, STRING, columns
from bronzeyard.sources.batch_tables import BatchTable
from bronzeyard.sources.schema_guard import SchemaMismatch

_APPEND_RESULT_SCHEMA = columns(
    offer_number=INT,
    accepted=BOOLEAN,
    offending_column=STRING,
    stored_records=LONG,
    stored_sources=LONG,
)


def try_appends(records: BatchTable, dfs: Iterable[DataFrame]) -> DataFrame:
    """Append each DataFrame that matches the table schema, and return one result row per attempt.

    An append that fails schema validation writes nothing and doesn't block later ones.
    """
    results = []
    for attempt_number, df in enumerate(dfs, start=1):
        offending_column = None
        try:
            records.append(df)
        except SchemaMismatch as error:
            offending_column = error.column
        table_counts = (
            records.read().agg(count("*"), count_distinct("source_system")).first()
        )
        results.append(
            (attempt_number, offending_column is None, offending_column, *table_counts)
        )
    return create_literal_df(records.spark, results, _APPEND_RESULT_SCHEMA)
