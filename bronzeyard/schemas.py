"""Schema definitions for the Bronze tables, payloads and inputs.

All timestamps are UTC values stored as TIMESTAMP_NTZ, so the session time zone affects no result.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIMESTAMP_NTZ = TimestampNTZType()


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType([StructField(name, dtype) for name, dtype in types.items()])


def required_columns(**types: DataType) -> StructType:
    """Build a schema of non-nullable columns in the given order."""
    return StructType(
        [StructField(name, dtype, False) for name, dtype in types.items()]
    )


def concat_schemas(*schemas: StructType) -> StructType:
    """Concatenate the fields of several schemas in order."""
    return StructType([field for schema in schemas for field in schema])


# Keys for a manifest row, a payload schema, a record within its entity type, and a record globally.
FEED_KEY = ["source_system", "entity_type"]
VERSION_KEY = ["entity_type", "schema_version"]
SOURCE_RECORD_KEY = ["source_system", "source_record_id"]
RECORD_KEY = ["entity_type", *SOURCE_RECORD_KEY]

# Sort order for a record's stored deliveries. Batch id and payload are only tiebreakers.
DELIVERY_ORDER = ["_ingested_at_utc", "_ingestion_batch_id", "raw_payload_json"]

# Audit row statuses. A failed run raises and writes no audit row.
SUCCEEDED = "Succeeded"
SKIPPED = "SkippedAlreadyLoaded"

BASE_SCHEMA_VERSION = "1.0"

MANIFEST = required_columns(
    source_system=STRING,
    source_display_name=STRING,
    source_type=STRING,
    entity_type=STRING,
    enabled_flag=INT,
    schema_version=STRING,
    records_per_run=INT,
    raw_path_pattern=STRING,
    updated_at_utc=TIMESTAMP_NTZ,
)

RECORDS = required_columns(
    entity_type=STRING,
    source_system=STRING,
    source_record_id=STRING,
    schema_version=STRING,
    raw_payload_json=STRING,
    _ingestion_batch_id=STRING,
    _ingested_at_utc=TIMESTAMP_NTZ,
    _source_environment=STRING,
    _is_synthetic=BOOLEAN,
)

# A batch's record count can overflow a 32-bit integer.
AUDIT = required_columns(
    ingestion_batch_id=STRING,
    source_environment=STRING,
    started_at_utc=TIMESTAMP_NTZ,
    completed_at_utc=TIMESTAMP_NTZ,
    manifest_row_count=INT,
    raw_record_count=LONG,
    status=STRING,
    is_synthetic=BOOLEAN,
)

# Audit schema used by other Bronze layers. The record count is widened to long on import.
NARROW_AUDIT = required_columns(
    **{f.name: f.dataType for f in AUDIT} | {"raw_record_count": INT}
)

REJECTS = columns(
    entity_type=STRING,
    source_system=STRING,
    source_record_id=STRING,
    raw_payload_json=STRING,
    reject_reason=STRING,
    _ingestion_batch_id=STRING,
    _ingested_at_utc=TIMESTAMP_NTZ,
    _source_environment=STRING,
    _is_synthetic=BOOLEAN,
)

QUARANTINED_LINES = columns(
    file_path=STRING,
    line_no=INT,
    line_text=STRING,
    outcome=STRING,
    source_system=STRING,
    entity_type=STRING,
    batch_id=STRING,
)

INGESTED_FILES = columns(
    file_path=STRING,
    source_system=STRING,
    entity_type=STRING,
    batch_id=STRING,
    _ingested_at_utc=TIMESTAMP_NTZ,
)

BUYER_PAYLOAD = columns(
    source_record_id=STRING,
    buyer_id=STRING,
    buyer_name=STRING,
    buyer_type=STRING,
    country=STRING,
    country_code=STRING,
    region=STRING,
    website=STRING,
    source_system=STRING,
    is_synthetic=BOOLEAN,
)

OPPORTUNITY_PAYLOAD = columns(
    source_record_id=STRING,
    opportunity_id=STRING,
    external_reference=STRING,
    title=STRING,
    description=STRING,
    buyer_id=STRING,
    buyer_name=STRING,
    category_raw=STRING,
    status_raw=STRING,
    country=STRING,
    country_code=STRING,
    region=STRING,
    published_date=STRING,
    closing_date=STRING,
    currency_code=STRING,
    estimated_value=DOUBLE,
    official_source_url=STRING,
    duplicate_group_hint=STRING,
    source_system=STRING,
    is_synthetic=BOOLEAN,
)

EVENT_PAYLOAD = columns(
    event_id=LONG,
    ts=TIMESTAMP_NTZ,
    user_id=LONG,
    event_type=STRING,
    value=DOUBLE,
    props=STRING,
)

COLLECTOR_METADATA = columns(
    delivery_id=LONG,
    batch_id=STRING,
    extracted_at_utc=TIMESTAMP_NTZ,
    received_at_utc=TIMESTAMP_NTZ,
)
BUYER_FEED = concat_schemas(COLLECTOR_METADATA, BUYER_PAYLOAD)
OPPORTUNITY_FEED = concat_schemas(COLLECTOR_METADATA, OPPORTUNITY_PAYLOAD)

REGISTRY = columns(
    source_system=STRING,
    source_display_name=STRING,
    source_base_url=STRING,
    source_type=STRING,
    list_order=INT,
)

FIELD_SPECS = columns(
    entity_type=STRING,
    schema_version=STRING,
    field_name=STRING,
    json_type=STRING,
    is_required=BOOLEAN,
)

RUN_REQUESTS = columns(
    request_id=LONG,
    requested_at_utc=TIMESTAMP_NTZ,
    attempt=INT,
    p_ingestion_batch_id=STRING,
    p_source_environment=STRING,
    p_random_state=STRING,
)

FILE_LINES = columns(file_path=STRING, line_no=INT, line_text=STRING)
