"""Jobs that sync the manifest with the source registry and derive landing paths from it."""

from pyspark.sql import DataFrame, SparkSession

from bronzeyard.operators.envelope import wrap_in_envelope
from bronzeyard.operators.manifest import (
    build_manifest,
    number_sources,
    plan_landing,
    sync_manifest,
)
from bronzeyard.plans import sql_fragments as sql
from bronzeyard.schemas import FEED_KEY
from bronzeyard.sources.area import BronzeArea
from bronzeyard.sources.inputs import Inputs

_SETTING_COLUMNS = [
    "source_display_name",
    "source_type",
    "enabled_flag",
    "schema_version",
    "records_per_run",
]


def manifest_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the manifest from the indexed registry, overwriting both its data and schema."""
    inputs = Inputs(spark, data_dir)
    area = BronzeArea.scratch(spark).import_history(manifest=inputs.manifest)
    indexed_registry = number_sources(inputs.registry)
    area.manifest.overwrite(
        build_manifest(indexed_registry, extra_columns=["source_index"])
    )
    return area.manifest.read().select(
        *FEED_KEY, *_SETTING_COLUMNS, "raw_path_pattern", "source_index"
    )


REBUILT_MANIFEST_SQL = """
SELECT source_system, entity_type, source_display_name, source_type, 1 AS enabled_flag,
    '1.0' AS schema_version, if(entity_type = 'buyers', 6, 60) AS records_per_run,
    'Files/raw/' || source_system || '/' || entity_type || '/batch_id={batch_id}'
        AS raw_path_pattern,
    dense_rank() OVER (ORDER BY list_order, source_system)::INT AS source_index
FROM (SELECT *, unnest(['buyers', 'opportunities']) AS entity_type FROM source_registry)
"""


def manifest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the registry into the manifest, keeping manual settings; return each row's action."""
    inputs = Inputs(spark, data_dir)
    area = BronzeArea.scratch(spark).import_history(manifest=inputs.manifest)
    actions = sync_manifest(area.manifest, inputs.registry)
    return (
        area.manifest.read()
        .join(actions, FEED_KEY)
        .select(*FEED_KEY, *_SETTING_COLUMNS, "action")
    )


MERGED_MANIFEST_SQL = f"""
SELECT source_system, entity_type,
    coalesce(w.source_display_name, s.source_display_name) AS source_display_name,
    coalesce(w.source_type, s.source_type) AS source_type,
    if(w.enabled_flag IS NULL, 0, coalesce(s.enabled_flag, 1)) AS enabled_flag,
    coalesce(s.schema_version, w.schema_version) AS schema_version,
    coalesce(s.records_per_run, w.records_per_run) AS records_per_run,
    CASE WHEN s.enabled_flag IS NULL THEN 'inserted' WHEN w.enabled_flag IS NULL THEN 'retired'
        WHEN s.source_display_name = w.source_display_name AND s.source_type = w.source_type
        THEN 'unchanged' ELSE 'updated' END AS action
FROM bronze_ingestion_manifest s
FULL JOIN ({REBUILT_MANIFEST_SQL}) w USING (source_system, entity_type)
"""


def raw_path_render(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return landing paths and row counts for each pending batch, without writing anything."""
    inputs = Inputs(spark, data_dir)
    return plan_landing(wrap_in_envelope(inputs.feeds), inputs.manifest)


LANDING_PLAN_SQL = f"""
WITH {sql.FEED_ROWS}
SELECT source_system, entity_type, batch_id,
    replace(raw_path_pattern, '{{batch_id}}', batch_id) AS raw_path,
    regexp_full_match(batch_id, '[A-Za-z0-9_-]+') AS path_safe, count(*) AS feed_rows
FROM feed_rows JOIN bronze_ingestion_manifest USING (source_system, entity_type)
WHERE enabled_flag = 1 GROUP BY ALL
"""
