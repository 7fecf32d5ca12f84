"""The manifest: which entity types are ingested from which sources, and with what settings."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    explode,
    format_string,
    lit,
    replace,
    row_number,
    struct,
    when,
)

from bronzeyard import schemas
from bronzeyard.core.scratch import materialize
from bronzeyard.core.skew import look_up
from bronzeyard.entities import STANDARD_ENTITIES, Entity
from bronzeyard.functions.scalars import is_full_match
from bronzeyard.functions.times import time_literal, utc_now
from bronzeyard.schemas import FEED_KEY
from bronzeyard.sources.raw_files import FOLDER_KEY, PLAIN_LAYOUT
from bronzeyard.sources.tables import Table

_REGISTRY_COLUMNS = ["source_display_name", "source_type"]


def enabled_rows(manifest: DataFrame) -> DataFrame:
    """Return the enabled manifest rows."""
    return manifest.where(col("enabled_flag") == 1)


def number_sources(registry: DataFrame) -> DataFrame:
    """Add ``source_index``, a source's 1-based position in the manually maintained portal list."""
    window = Window.orderBy("list_order", "source_system")
    return registry.withColumn("source_index", row_number().over(window))


def build_manifest(
    registry: DataFrame,
    entities: Sequence[Entity] = STANDARD_ENTITIES,
    updated_at: datetime | None = None,
    layout: str = PLAIN_LAYOUT,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Build a manifest with one enabled row per registered source and entity type.

    ``layout`` is the path template of the raw area that the manifest describes, and
    ``extra_columns`` lists registry columns to pass through.
    """
    records_per_run = {entity.name: entity.records_per_run for entity in entities}
    per_entity = explode(
        create_map(*[lit(x) for pair in records_per_run.items() for x in pair])
    )
    return (
        registry.select("*", per_entity.alias("entity_type", "records_per_run"))
        .withColumns(
            {
                "enabled_flag": lit(1),
                "schema_version": lit(schemas.BASE_SCHEMA_VERSION),
                "raw_path_pattern": format_string(
                    layout, "source_system", "entity_type"
                ),
                "updated_at_utc": time_literal(updated_at or utc_now()),
            }
        )
        .select(*schemas.MANIFEST.names, *extra_columns)
    )


def merge_manifest(
    stored: DataFrame, desired: DataFrame, merged_at: datetime
) -> DataFrame:
    """Upsert the desired manifest into the stored one, preserving manually configured settings.

    Display names and source types come from the registry, and feeds missing from ``desired`` are
    disabled. ``action`` gives the outcome for each row; only changed rows get a new timestamp.
    """
    value_columns = [name for name in schemas.MANIFEST.names if name not in FEED_KEY]
    old, new = col("old"), col("new")
    joined = stored.select(*FEED_KEY, struct(*value_columns).alias("old")).join(
        desired.select(*FEED_KEY, struct(*value_columns).alias("new")), FEED_KEY, "full"
    )
    registry_changed = struct(*[old[n] for n in _REGISTRY_COLUMNS]) != struct(
        *[new[n] for n in _REGISTRY_COLUMNS]
    )
    action = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "retired")
        .when(registry_changed, "updated")
        .otherwise("unchanged")
    )
    has_changed = when(new.isNull(), old.enabled_flag != 0).otherwise(
        action != "unchanged"
    )
    merged = {name: coalesce(old[name], new[name]) for name in value_columns}
    merged |= {name: coalesce(new[name], old[name]) for name in _REGISTRY_COLUMNS}
    merged["enabled_flag"] = when(new.isNull(), 0).otherwise(merged["enabled_flag"])
    merged["updated_at_utc"] = when(has_changed, time_literal(merged_at)).otherwise(
        old.updated_at_utc
    )
    return joined.withColumns(merged).select(
        *schemas.MANIFEST.names, action.alias("action")
    )


def sync_manifest(
    manifest: Table,
    registry: DataFrame,
    entities: Sequence[Entity] = STANDARD_ENTITIES,
    layout: str = PLAIN_LAYOUT,
) -> DataFrame:
    """Merge the registry into the stored manifest, and return the action taken for each feed."""
    now = utc_now()
    desired = build_manifest(registry, entities, now, layout)
    merged = materialize(merge_manifest(manifest.read(), desired, now))
    manifest.rewrite(merged.drop("action"))
    return merged.select(*FEED_KEY, "action")


def with_stored_record_counts(manifest: DataFrame, records: DataFrame) -> DataFrame:
    """Return each feed's manifest settings with its ``stored_records`` count."""
    counts = records.groupBy(*FEED_KEY).agg(count("*").alias("stored_records"))
    settings = manifest.select(
        *FEED_KEY, "enabled_flag", "schema_version", "records_per_run"
    )
    return settings.join(counts, FEED_KEY, "left").fillna(0, "stored_records")


def plan_landing(feed_rows: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return the raw path and row count for each pending batch of an enabled feed.

    ``path_safe`` is false for batch ids that can't be used in a path without escaping.
    """
    pending_batches = feed_rows.groupBy(*FOLDER_KEY).agg(count("*").alias("feed_rows"))
    return look_up(pending_batches, enabled_rows(manifest), FEED_KEY, "inner").select(
        *FOLDER_KEY,
        replace("raw_path_pattern", lit("{batch_id}"), "batch_id").alias("raw_path"),
        is_full_match(col("batch_id"), "[A-Za-z0-9_-]+").alias("path_safe"),
        "feed_rows",
    )
