"""Entity types and their input feeds. To add a type, define a new ``Entity``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from bronzeyard import schemas


@dataclass(frozen=True)
class Entity:
    """A record type, defined by its name, ID column and payload schema.

    ``records_per_run`` is the expected record count per source and batch in a new manifest.
    """

    name: str
    id_column: str
    payload_schema: StructType
    records_per_run: int = 0


@dataclass(frozen=True)
class Feed:
    """Input rows for one entity type, as a batch or streaming DataFrame.

    The rows need a ``source_system`` column unless ``source_system`` is set for the whole feed.
    """

    entity: Entity
    rows: DataFrame
    source_system: str | None = None


BUYERS = Entity("buyers", "source_record_id", schemas.BUYER_PAYLOAD, records_per_run=6)
OPPORTUNITIES = Entity(
    "opportunities", "source_record_id", schemas.OPPORTUNITY_PAYLOAD, records_per_run=60
)
STANDARD_ENTITIES = (BUYERS, OPPORTUNITIES)
