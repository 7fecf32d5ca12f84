"""Parse stored payloads into typed columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from bronzeyard import schemas
from bronzeyard.entities import OPPORTUNITIES, Entity
from bronzeyard.functions.json_values import json_number, json_string, parse_fields
from bronzeyard.functions.scalars import parse_decimal, parse_iso_date
from bronzeyard.sources.tables import Workspace

_TEXT_FIELDS = ["title", "buyer_id", "category_raw", "status_raw", "currency_code"]
_DATE_FIELDS = ["published_date", "closing_date"]


def with_payload(
    records: DataFrame, entity: Entity, fields: Sequence[str] = ()
) -> DataFrame:
    """Filter to one entity type and parse ``fields`` into ``payload`` (null if malformed)."""
    entity_records = records.where(col("entity_type") == entity.name)
    return entity_records.withColumn(
        "payload", parse_fields("raw_payload_json", fields)
    )


def filter_valid_payloads(
    records: DataFrame, entity: Entity, fields: Sequence[str]
) -> DataFrame:
    """Like ``with_payload``, but keep only records whose payload is a single valid JSON object."""
    return with_payload(records, entity, fields).where(col("payload").isNotNull())


def get_buyer_references(records: DataFrame) -> DataFrame:
    """Return the opportunity records that reference a buyer, with ``buyer_id`` extracted."""
    opportunities = filter_valid_payloads(records, OPPORTUNITIES, ["buyer_id"])
    return opportunities.withColumn(
        "buyer_id", json_string(col("payload.buyer_id"))
    ).dropna(subset="buyer_id")


def parse_opportunities(
    records: DataFrame, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Write opportunities of all schema versions to a typed table; return it and the quarantine.

    An invalid field becomes null without rejecting its record. Records with a malformed payload
    are quarantined unchanged.
    """
    payload = col("payload")
    value = payload.estimated_value
    fields = {name: json_string(payload[name]) for name in _TEXT_FIELDS}
    fields |= {
        name: parse_iso_date(json_string(payload[name])) for name in _DATE_FIELDS
    }
    fields["estimated_value"] = coalesce(
        json_number(value), parse_decimal(json_string(value))
    )
    return workspace.store_with_quarantine(
        "typed_opportunities",
        with_payload(records, OPPORTUNITIES, list(fields)).withColumns(fields),
        is_sound=payload.isNotNull(),
        columns=[
            *schemas.SOURCE_RECORD_KEY,
            "schema_version",
            "_ingestion_batch_id",
            *fields,
        ],
        quarantine_columns=records.columns,
    )
