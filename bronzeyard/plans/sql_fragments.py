"""DuckDB SQL fragments shared by the jobs' ``*_SQL`` statements."""

FEED_ROWS = """feed_rows AS (
    SELECT *, source_record_id IS NOT NULL
        AND source_system IN (SELECT source_system FROM source_registry) AS accepted
    FROM (
        SELECT 'buyers' AS entity_type, * FROM buyer_feed
        UNION ALL BY NAME
        SELECT 'opportunities' AS entity_type, * FROM opportunity_feed
    )
)"""

STORED_BATCHES = """stored AS (
    SELECT _ingestion_batch_id AS ingestion_batch_id, count(*) AS record_rows,
        count(DISTINCT _ingested_at_utc) AS loads
    FROM bronze_raw_records GROUP BY ALL
), audited AS (
    SELECT ingestion_batch_id, count(*) AS ledger_rows, max(raw_record_count)::BIGINT AS claimed
    FROM bronze_ingestion_runs GROUP BY ALL
)"""

CURRENT_OPPORTUNITIES = """listings AS (
    SELECT * FROM opportunity_feed WHERE source_record_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY source_system, source_record_id
        ORDER BY extracted_at_utc DESC, delivery_id DESC) = 1
)"""

DELIVERY_ORDER = "_ingested_at_utc, _ingestion_batch_id, raw_payload_json"
LATEST_FIRST = "_ingested_at_utc DESC, _ingestion_batch_id DESC, raw_payload_json DESC"


def json_object(expr: str) -> str:
    """Return SQL that parses ``expr`` as a JSON object, yielding null if it is not one."""
    return f"CASE WHEN json_type(try_cast({expr} AS JSON)) = 'OBJECT' THEN {expr}::JSON END"


def json_type_name(expr: str) -> str:
    """Return SQL for the JSON type name of ``expr``, yielding null for null values."""
    return f"""CASE json_type({expr}) WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' WHEN 'DOUBLE' THEN 'number'
        WHEN 'BIGINT' THEN 'number' WHEN 'UBIGINT' THEN 'number' END"""


def string_field(name: str) -> str:
    """Return SQL that extracts a string field from ``doc``, yielding null for other types."""
    return f"CASE WHEN json_type(doc, '{name}') = 'VARCHAR' THEN doc ->> '{name}' END"


def number_field(name: str) -> str:
    """Return SQL that extracts a numeric field from ``doc``, yielding null for other types."""
    return f"""CASE WHEN json_type(doc, '{name}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        THEN (doc ->> '{name}')::DOUBLE END"""


def iso_date(expr: str) -> str:
    """Return SQL that parses ``expr`` as a yyyy-MM-dd date, yielding null if it is invalid."""
    return f"""CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
        AND {expr} >= '0001' THEN try_cast({expr} AS DATE) END"""


def strip_whitespace(expr: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace from ``expr``."""
    whitespace = r"[\t-\r\x{85}\p{Z}]+"
    return f"regexp_replace({expr}, '^{whitespace}|{whitespace}$', '', 'g')"


def seconds(start: str, end: str) -> str:
    """Return SQL for the elapsed time from ``start`` to ``end``, in fractional seconds."""
    return f"(epoch_us({end}) - epoch_us({start})) / 1e6"


PARSED_RECORDS = f"""parsed AS (
    SELECT *, {json_object("raw_payload_json")} AS doc FROM bronze_raw_records
)"""

DATA_LINES = f"""lines AS (
    SELECT *, split_part(file_path, '/', 3) AS source_system,
        split_part(file_path, '/', 4) AS entity_type,
        substr(split_part(file_path, '/', 5), 10) AS batch_id,
        {json_object("line_text")} AS doc
    FROM raw_file_lines
    WHERE regexp_full_match(file_path, 'Files/raw/[^/]+/[^/]+/batch_id=[^/]+/[^/]+[.]json')
        AND replace(line_text, ' ', '') <> ''
)"""

RESOLVED_REQUESTS = f"""resolved AS (
    SELECT request_id, requested_at_utc,
        nullif({strip_whitespace("p_ingestion_batch_id")}, '') AS ingestion_batch_id,
        {strip_whitespace("coalesce(p_random_state, '42')")} AS seed_text,
        regexp_full_match(seed_text, '[+-]?[0-9]+')
            AND try_cast(seed_text AS BIGINT) IS NOT NULL AS is_valid
    FROM run_requests
)"""
