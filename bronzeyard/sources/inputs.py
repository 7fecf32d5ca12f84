"""Read the input tables in a data directory with their declared schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from bronzeyard import schemas
from bronzeyard.entities import BUYERS, OPPORTUNITIES, Feed
from bronzeyard.functions.json_values import allow_duplicate_keys
from bronzeyard.sources.new_files import MAX_BYTES_PER_TRIGGER, new_files_reader


@dataclass(frozen=True)
class Inputs:
    """Reader for input tables stored as ``<name>.parquet``, either a file or a directory."""

    spark: SparkSession
    data_dir: str

    def __post_init__(self):
        allow_duplicate_keys(self.spark)

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.data_dir}/{name}.parquet")

    @property
    def registry(self) -> DataFrame:
        return self._read("source_registry", schemas.REGISTRY)

    @property
    def manifest(self) -> DataFrame:
        return self._read("bronze_ingestion_manifest", schemas.MANIFEST)

    @property
    def field_specs(self) -> DataFrame:
        return self._read("payload_field_specs", schemas.FIELD_SPECS)

    @property
    def buyers(self) -> DataFrame:
        return self._read("buyer_feed", schemas.BUYER_FEED)

    @property
    def opportunities(self) -> DataFrame:
        return self._read("opportunity_feed", schemas.OPPORTUNITY_FEED)

    @property
    def feeds(self) -> list[Feed]:
        return [Feed(BUYERS, self.buyers), Feed(OPPORTUNITIES, self.opportunities)]

    def watch_feeds(
        self, max_bytes_per_trigger: int = MAX_BYTES_PER_TRIGGER
    ) -> list[Feed]:
        """Return both feeds as streams of the files that collectors add to their tables."""

        def read_stream(name: str, schema: StructType) -> DataFrame:
            # A glob pattern lets the path match a single file as well as a directory.
            path = f"{self.data_dir}/{{{name}.parquet}}"
            return (
                new_files_reader(self.spark, max_bytes_per_trigger)
                .schema(schema)
                .parquet(path)
            )

        return [
            Feed(BUYERS, read_stream("buyer_feed", schemas.BUYER_FEED)),
            Feed(
                OPPORTUNITIES, read_stream("opportunity_feed", schemas.OPPORTUNITY_FEED)
            ),
        ]

    @property
    def events(self) -> DataFrame:
        return self._read("events", schemas.EVENT_PAYLOAD)

    @property
    def run_requests(self) -> DataFrame:
        return self._read("run_requests", schemas.RUN_REQUESTS)

    @property
    def file_lines(self) -> DataFrame:
        return self._read("raw_file_lines", schemas.FILE_LINES)

    @property
    def records(self) -> DataFrame:
        return self._read("bronze_raw_records", schemas.RECORDS)

    @property
    def audit(self) -> DataFrame:
        return self._read("bronze_ingestion_runs", schemas.NARROW_AUDIT)
