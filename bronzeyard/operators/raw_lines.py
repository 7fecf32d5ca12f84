"""Lineage extraction, validation and parsing for raw JSON lines.

A *lines* DataFrame has ``file_path``, ``line_no``, ``line_text`` and the folder's
``source_system``, ``entity_type`` and ``batch_id``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, regexp_extract, trim, when
from pyspark.sql.types import NumericType

from bronzeyard import schemas
from bronzeyard.core.ordering import group_ordered, running_sum
from bronzeyard.entities import STANDARD_ENTITIES, Entity
from bronzeyard.functions.json_values import (
    json_boolean,
    json_number,
    json_string,
    parse_fields,
)
from bronzeyard.sources.raw_files import FOLDER_KEY
from bronzeyard.sources.tables import Workspace

OK = "ok"
_DATA_FILE_PATTERN = r"\AFiles/raw/([^/]+)/([^/]+)/batch_id=([^/]+)/[^/]+\.json\z"


def add_line_numbers(df: DataFrame) -> DataFrame:
    """Replace ``place`` with a per-file ``line_no`` that is independent of input splits."""
    numbered = group_ordered(df, ["file_path"], ["place"]).scan(
        line_no=running_sum(lit(1))
    )
    return numbered.rows.withColumn("line_no", col("line_no").cast("int")).drop("place")


def extract_data_lines(file_lines: DataFrame) -> DataFrame:
    """Return non-blank lines of data files in the plain layout, with lineage from their paths."""
    lineage = {
        name: regexp_extract("file_path", _DATA_FILE_PATTERN, group)
        for group, name in enumerate(FOLDER_KEY, start=1)
    }
    is_data = col("file_path").rlike(_DATA_FILE_PATTERN) & (trim("line_text") != "")
    return file_lines.where(is_data).withColumns(lineage)


def parse_lines(
    lines: DataFrame,
    fields: Sequence[str] = (),
    entities: Sequence[Entity] = STANDARD_ENTITIES,
) -> DataFrame:
    """Add ``outcome``, ``source_record_id`` and the given fields, cast to their declared types.

    The outcome is 'ok', 'no_id' or 'malformed'. Values of the wrong JSON type become null.
    """
    declared_types = {
        f.name: f.dataType for entity in entities for f in entity.payload_schema
    }
    types = {"source_record_id": schemas.STRING} | {
        name: declared_types[name] for name in fields
    }
    payload = col("payload")
    typed_cols = {}
    for name, data_type in types.items():
        if isinstance(data_type, NumericType):
            typed_cols[name] = json_number(payload[name]).try_cast(data_type)
        elif data_type == schemas.BOOLEAN:
            typed_cols[name] = json_boolean(payload[name])
        else:
            typed_cols[name] = json_string(payload[name]).try_cast(data_type)
    outcome = (
        when(payload.isNull(), "malformed")
        .when(col("source_record_id").isNull(), "no_id")
        .otherwise(OK)
    )
    parsed = lines.withColumn("payload", parse_fields("line_text", types))
    return parsed.withColumns(typed_cols).withColumn("outcome", outcome).drop("payload")


def get_invalid_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return the lines that failed validation, projected to the quarantine schema."""
    return parsed_lines.where(col("outcome") != OK).select(
        *schemas.QUARANTINED_LINES.names
    )


def parse_and_store_lines(
    lines: DataFrame, fields: Sequence[str], workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Store the fields of valid lines and quarantine the rest with their raw text; return both."""
    parsed = parse_lines(lines, fields)
    return workspace.store_with_quarantine(
        "typed_lines",
        parsed,
        is_sound=col("outcome") == OK,
        columns=parsed.drop("line_text").columns,
        quarantine_columns=parsed.columns,
    )
