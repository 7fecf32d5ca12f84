"""Load synthetic records into a Bronze area, using the record counts in its manifest."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, zeroifnull

from bronzeyard import schemas
from bronzeyard.core.frames import (
    load_into_memory,
    create_literal_df,
    run_concurrently,
    union_all,
)
from bronzeyard.core.scratch import workspace
from bronzeyard.entities import BUYERS, OPPORTUNITIES, STANDARD_ENTITIES, Entity, Feed
from bronzeyard.operators import synthesis
from bronzeyard.operators.ingest import RunSummary, ingest
from bronzeyard.operators.manifest import build_manifest
from bronzeyard.operators.parameters import resolve_seed
from bronzeyard.schemas import FEED_KEY
from bronzeyard.sources.area import BronzeArea

# Fictional portals used when no registry is provided: (key, display name, URL, source type).
SAMPLE_SOURCES = [
    (
        "lantern_gazette",
        "Lantern Gazette",
        "https://lantern.example",
        "official_journal",
    ),
    ("quayside_bids", "Quayside Bids", "https://quayside.example", "town_noticeboard"),
    (
        "upland_buying_club",
        "Upland Buying Club",
        "https://upland.example",
        "joint_purchasing",
    ),
]

_GENERATORS = {
    BUYERS.name: synthesis.invent_buyers,
    OPPORTUNITIES.name: synthesis.invent_opportunities,
}


def sample_registry(spark: SparkSession) -> DataFrame:
    """Build a source registry from the sample sources."""
    rows = [
        (*source, list_order)
        for list_order, source in enumerate(SAMPLE_SOURCES, start=1)
    ]
    return create_literal_df(spark, rows, schemas.REGISTRY)


def load_synthetic(
    area: BronzeArea,
    registry: DataFrame | None = None,
    *,
    batch_id: str | None = None,
    environment: str | None = None,
    seed: int | str | None = None,
    entities: Sequence[Entity] = STANDARD_ENTITIES,
    keep_manifest: bool = False,
    volumes: DataFrame | None = None,
) -> RunSummary:
    """Generate and ingest one batch for the registered or sample sources, then validate its counts.

    The manifest is rebuilt with each entity's ``records_per_run``. With ``keep_manifest``, the
    stored manifest is used instead, including its disabled rows and edited counts. ``volumes``,
    as returned by ``synthesis.feed_volumes``, overrides the counts and may exceed the manifest's
    32-bit limit.
    """
    seed = resolve_seed(seed)
    registry = sample_registry(area.spark) if registry is None else registry
    if volumes is None:
        manifest = (
            area.manifest.snapshot()
            if keep_manifest
            else build_manifest(registry, entities)
        )
        volumes = synthesis.manifest_volumes(manifest)
    sources = load_into_memory(synthesis.sized_sources(registry, volumes))
    with workspace(area.spark) as scratch:

        def generate_feed(entity: Entity) -> Feed:
            return Feed(entity, scratch.store(_GENERATORS[entity.name](sources, seed)))

        summary = ingest(
            area,
            run_concurrently(
                area.spark, *[partial(generate_feed, entity) for entity in entities]
            ),
            None if keep_manifest else registry,
            batch_id=batch_id,
            environment=environment,
            is_synthetic=True,
        )
    if summary.status == schemas.SUCCEEDED:
        entity_names = [entity.name for entity in entities]
        expected_counts = sources.unpivot(
            "source_system", entity_names, "entity_type", "wanted"
        )
        _check_counts(area, summary.ingestion_batch_id, expected_counts)
    return summary


def _check_counts(area: BronzeArea, batch_id: str, expected_counts: DataFrame) -> None:
    stored = area.records.read_batch(batch_id).select(*FEED_KEY, lit(1).alias("stored"))
    totals = [
        zeroifnull(F.sum(column)).alias(column) for column in ("stored", "wanted")
    ]
    feed_counts = (
        union_all([stored, expected_counts], fill_missing=True)
        .groupBy(*FEED_KEY)
        .agg(*totals)
    )
    if mismatch := feed_counts.where("stored != wanted").first():
        raise RuntimeError(
            f"batch {batch_id} holds {mismatch.stored} {mismatch.entity_type} of {mismatch.source_system}, "
            f"but the manifest asks for {mismatch.wanted}"
        )
