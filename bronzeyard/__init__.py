"""Auditable raw-data ingestion on Spark: manifest, raw files, records and audit log."""

from bronzeyard.entities import BUYERS, OPPORTUNITIES, Entity, Feed
from bronzeyard.operators.backlog import ingest_backlog, serve_requests
from bronzeyard.operators.ingest import RunSummary, Step, ingest
from bronzeyard.operators.synthetic_load import load_synthetic
from bronzeyard.sources.area import BronzeArea
from bronzeyard.sources.inputs import Inputs
from bronzeyard.sources.schema_guard import SchemaMismatch

__all__ = [
    "BUYERS",
    "OPPORTUNITIES",
    "BronzeArea",
    "Entity",
    "Feed",
    "Inputs",
    "RunSummary",
    "SchemaMismatch",
    "Step",
    "ingest",
    "ingest_backlog",
    "load_synthetic",
    "serve_requests",
]
