"""Raw file storage: JSON Lines in the source schema, by source system, entity type and batch."""

import json
import re
import warnings
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameReader, Row, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    from_json,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    replace,
    struct,
    substr,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from bronzeyard import schemas
from bronzeyard.core.folders import Folder
from bronzeyard.core.frames import create_literal_df, run_concurrently, union_all
from bronzeyard.core.scratch import held_briefly
from bronzeyard.core.skew import look_up
from bronzeyard.entities import Entity
from bronzeyard.functions.json_values import TIME_OPTIONS, to_json_text
from bronzeyard.schemas import FEED_KEY
from bronzeyard.sources.new_files import new_files_reader

FOLDER_KEY = ["source_system", "entity_type", "batch_id"]

# Path templates that take a source system and an entity type. Collectors use the plain layout.
# The partitioned layout is Hive-style, so Spark can prune and overwrite across sources in one job.
PLAIN_LAYOUT = "Files/raw/%s/%s/batch_id={batch_id}"
PARTITIONED_LAYOUT = "Files/raw/source_system=%s/entity_type=%s/batch_id={batch_id}"

_CHUNK = "piece"
_PAYLOAD_COLUMN_PREFIX = "payload_of_"
_WHOLE, _IN_PIECES = "Files/raw", "Files/streamed"
_PARTITION_COLUMNS = {_WHOLE: FOLDER_KEY, _IN_PIECES: [*FOLDER_KEY, _CHUNK]}
_PLAIN_PATTERN = re.compile(
    r"([A-Za-z0-9_-]+(?:/[A-Za-z0-9_-]+)*)/batch_id=\{batch_id\}"
)
# Spark's placeholder for an empty partition value in a directory name.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_WRITES_AT_ONCE, _IDS_PER_SEARCH = 8, 200
_BASE_DIRS_SCHEMA = schemas.columns(
    **dict.fromkeys(["home", *FEED_KEY], schemas.STRING)
)


def payload_column(entity: Entity) -> str:
    """Return the name of the struct column that holds this entity type's payloads for writing."""
    return _PAYLOAD_COLUMN_PREFIX + entity.name


def payload_json(df: DataFrame, keep_nulls: bool) -> Column:
    """Serialize each row's payload to JSON. A row populates only its own entity type's column."""
    payload_cols = [
        name for name in df.columns if name.startswith(_PAYLOAD_COLUMN_PREFIX)
    ]
    return concat_ws(
        "", *[to_json_text(col(f"`{name}`"), keep_nulls) for name in payload_cols]
    )


def get_plain_base_dirs(manifest: DataFrame) -> dict[str, tuple[str, str]]:
    """Map each plain-layout base directory to the enabled feed that stores its batches there.

    A path pattern qualifies if it is simple path segments followed by ``/batch_id={batch_id}``
    and is unique among enabled rows. This keeps paths inside the area and feeds separate.
    """
    feeds = _get_enabled_patterns(manifest)
    pattern_counts = Counter(pattern for pattern, _, _ in feeds)
    return {
        match[1]: (source, entity)
        for pattern, source, entity in feeds
        if pattern_counts[pattern] == 1 and (match := _PLAIN_PATTERN.fullmatch(pattern))
    }


def _get_enabled_patterns(manifest: DataFrame) -> list[Row]:
    return (
        manifest.where("enabled_flag = 1")
        .select("raw_path_pattern", *FEED_KEY)
        .collect()
    )


class RawFiles:
    """Reads and writes an area's raw files. Spark escapes special characters in partition values.

    Complete batches are stored in their feed's plain-layout base directory, if the manifest defines
    one, and otherwise under ``Files/raw`` in the partitioned layout. Streamed batches are stored
    under ``Files/streamed``, with an extra partition level for the chunks of each batch.
    """

    def __init__(self, root: Folder):
        self._spark, self._root = root.spark, root
        # Registry of base directories, so their files can be found even after the manifest changes.
        self._register = root / "_raw_homes"

    def land(self, df: DataFrame, manifest: DataFrame) -> None:
        """Write the rows to the paths configured in the manifest.

        Feeds with a shared or unsupported pattern use the partitioned layout, with a warning.
        """
        base_dirs = get_plain_base_dirs(manifest)
        plain_feeds = set(base_dirs.values())
        for pattern, source, entity in _get_enabled_patterns(manifest):
            fallback = PARTITIONED_LAYOUT % (source, entity)
            if (source, entity) not in plain_feeds and pattern != fallback:
                warnings.warn(
                    f"{pattern} is shared or not plain; using {fallback}", stacklevel=2
                )
        if base_dirs:
            self.replace_at_homes(df, base_dirs)
            df = look_up(df, self._listed(base_dirs), FEED_KEY, "anti")
        self.replace_folders(df)

    def replace_at_homes(
        self, df: DataFrame, base_dirs: dict[str, tuple[str, str]]
    ) -> None:
        """Write each feed's rows as ``.json`` files to its path from ``get_plain_base_dirs``.

        This runs one job per feed. The rows are first materialized sorted by base directory, so
        each job scans only its own feed's rows.
        """

        def write_feed(base_dir: str, df: DataFrame) -> None:
            feed_df = df.where(col("home") == base_dir).hint("rebalance", "batch_id")
            writer = feed_df.select(
                f"`{_PAYLOAD_COLUMN_PREFIX}{base_dirs[base_dir][1]}`.*", "batch_id"
            ).write
            writer.options(
                partitionOverwriteMode="dynamic", ignoreNullFields=True, **TIME_OPTIONS
            )
            writer.partitionBy("batch_id").json(
                (self._root / base_dir).path, "overwrite"
            )

        matched_df = look_up(df, self._listed(base_dirs), FEED_KEY, "inner")
        sorted_df = matched_df.hint("rebalance", "home").sortWithinPartitions("home")
        with held_briefly(sorted_df) as staged_df:
            target_dirs = [
                base_dir
                for (base_dir,) in staged_df.select("home").distinct().collect()
            ]
            self._claim({base_dir: base_dirs[base_dir] for base_dir in target_dirs})
            for group in batched(target_dirs, _WRITES_AT_ONCE):
                run_concurrently(
                    self._spark,
                    *[partial(write_feed, base_dir, staged_df) for base_dir in group],
                )

    def has_folders(self, batch_id: str) -> bool:
        return any(self._folders_of([batch_id]))

    def empty_batches(self, batch_ids: Iterable[str]) -> None:
        """Overwrite each partition of the batches with one empty line, which readers skip."""
        rows_by_dir = defaultdict(list)
        for base_dir, partition_path in self._folders_of(batch_ids):
            values = [
                unquote(segment.partition("=")[2])
                for segment in partition_path.split("/")
            ]
            rows_by_dir[base_dir].append(["", *values])
        for base_dir, rows in rows_by_dir.items():
            partition_cols = _PARTITION_COLUMNS.get(base_dir, ["batch_id"])
            writer = create_literal_df(
                self._spark, rows, _partitioned_text_schema(partition_cols)
            ).write.mode("overwrite")
            writer.option("partitionOverwriteMode", "dynamic").partitionBy(
                *partition_cols
            )
            writer.text((self._root / base_dir).path)

    def replace_folders(self, df: DataFrame, piece: str | None = None) -> None:
        """Write each row's payload as a JSON line in the partitioned layout, omitting null fields.

        Partitions that receive rows are overwritten. If ``piece`` is given, only that chunk is.
        """
        base_dir = _WHOLE if piece is None else _IN_PIECES
        root = self._root / base_dir
        partition_cols = _PARTITION_COLUMNS[base_dir]
        df = df.withColumn(_CHUNK, lit(piece))
        (
            # Rebalancing gives small partitions one file and splits large ones across tasks.
            # Payloads are shuffled as structs, which are smaller than their JSON.
            df.hint("rebalance", *FOLDER_KEY)
            .select(payload_json(df, keep_nulls=False).alias("value"), *partition_cols)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_cols)
            .text(root.path)
        )

    def lines(self) -> DataFrame:
        """Return every stored line with its exact partition values and file path."""
        return self._read().select(*FOLDER_KEY, "file_path", "line_text")

    def placed_lines(self) -> DataFrame:
        """Return ``lines`` plus a ``place`` sort key that gives the line order within each file."""
        return self._read().select(
            *FOLDER_KEY, "file_path", "line_text", _line_position()
        )

    def read(self, entity: Entity) -> DataFrame:
        """Read one entity type's lines with a parsed ``payload``. Missing fields are null."""
        lines = self.lines().where(col("entity_type") == entity.name)
        return lines.withColumn(
            "payload", from_json("line_text", entity.payload_schema)
        )

    def lines_at_homes(self, base_dirs: dict[str, tuple[str, str]]) -> DataFrame:
        """Read the lines under ``base_dirs`` with their feed key, batch ID and ``raw_path``."""
        existing_dirs = [
            base_dir
            for base_dir in base_dirs
            if (self._root / base_dir).find("batch_id=*")
        ]
        if not existing_dirs:
            return self._no_lines().withColumn("raw_path", lit(""))
        paths = [
            (self._root / f"{base_dir}/batch_id=*").path for base_dir in existing_dirs
        ]
        lines = self._spark.read.text(
            paths, recursiveFileLookup=True, pathGlobFilter="*.json"
        )
        relative_path = substr("file_path", lit(len(self._root.path) + 2))
        base_dir, escaped_id = (
            regexp_extract(relative_path, "(.+?)/batch_id=([^/]*)/", n) for n in (1, 2)
        )
        batch_id = when(escaped_id == _HIVE_DEFAULT_PARTITION, "").otherwise(
            _percent_decode(escaped_id)
        )
        keyed_df = lines.select(*_line_and_file_columns()).withColumns(
            {"home": base_dir, "batch_id": batch_id}
        )
        return (
            look_up(keyed_df, self._listed(base_dirs), ["home"], "inner")
            .withColumn("raw_path", concat_ws("/batch_id=", "home", "batch_id"))
            .drop("home")
        )

    def _read(self) -> DataFrame:
        dfs = [
            self._read_tree(self._root / base_dir, partition_cols)
            for base_dir, partition_cols in _PARTITION_COLUMNS.items()
            if (self._root / base_dir).find(f"{partition_cols[0]}=*")
        ]
        if base_dirs := self._registered_homes():
            dfs.append(self.lines_at_homes(base_dirs).drop("raw_path"))
        return union_all(dfs).where(col("line_text") != "") if dfs else self._no_lines()

    def _read_tree(self, root: Folder, partition_cols: list[str]) -> DataFrame:
        reader = self._spark.read.schema(
            _partitioned_text_schema(partition_cols)
        ).option("basePath", root.path)
        # Spark reads an empty partition value back as null.
        key_cols = [coalesce(name, lit("")).alias(name) for name in FOLDER_KEY]
        return reader.text(f"{root.path}/{partition_cols[0]}=*").select(
            *key_cols, *_line_and_file_columns()
        )

    def _no_lines(self) -> DataFrame:
        string_fields = dict.fromkeys(
            [*FOLDER_KEY, "line_text", "file_path"], schemas.STRING
        )
        schema = schemas.columns(**string_fields, file_block_start=schemas.LONG)
        return create_literal_df(self._spark, [], schema)

    def _folders_of(self, batch_ids: Iterable[str]) -> Iterator[tuple[str, str]]:
        """Yield (base directory, partition path) for the batches, listing no other partitions."""
        catalog_utils = (
            self._spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
        )
        cols_by_dir = _PARTITION_COLUMNS | dict.fromkeys(
            self._registered_homes(), ["batch_id"]
        )
        for group in batched(batch_ids, _IDS_PER_SEARCH):
            escaped_ids = [
                catalog_utils.escapePathName(batch_id) or _HIVE_DEFAULT_PARTITION
                for batch_id in group
            ]
            id_glob = (
                "{"
                + ",".join(re.sub(r"([,}])", r"\\\1", value) for value in escaped_ids)
                + "}"
            )
            for base_dir, partition_cols in cols_by_dir.items():
                pattern = "/".join(
                    f"{c}={id_glob if c == 'batch_id' else '*'}" for c in partition_cols
                )
                yield from (
                    (base_dir, path) for path in (self._root / base_dir).find(pattern)
                )

    def _listed(self, base_dirs: dict[str, tuple[str, str]]) -> DataFrame:
        return create_literal_df(
            self._spark,
            [(base_dir, *feed) for base_dir, feed in base_dirs.items()],
            _BASE_DIRS_SCHEMA,
        )

    def _registered_homes(self) -> dict[str, tuple[str, str]]:
        file_names = [
            name for name in self._register.children() if name.endswith(".json")
        ]
        entries = [json.loads(self._register.read_note(name)) for name in file_names]
        return {
            base_dir: tuple(feed)
            for entry in entries
            for base_dir, feed in entry.items()
        }

    def _claim(self, base_dirs: dict[str, tuple[str, str]]) -> None:
        registered = self._registered_homes()
        if conflicts := [
            base_dir
            for base_dir, feed in base_dirs.items()
            if registered.get(base_dir, feed) != feed
        ]:
            raise ValueError(
                f"the folder {conflicts[0]} already holds another feed's raw files"
            )
        if new_dirs := {
            base_dir: feed
            for base_dir, feed in base_dirs.items()
            if base_dir not in registered
        }:
            with self._register.temporary_child() as temp_file:
                self._register.write_note(temp_file.name, json.dumps(new_dirs))
                temp_file.move_to(self._register / f"{temp_file.name}.json")


def _partitioned_text_schema(partition_cols: list[str]) -> StructType:
    """Declare partition columns as strings so a batch ID like 00123 isn't inferred as a number."""
    return schemas.columns(**dict.fromkeys(["value", *partition_cols], schemas.STRING))


def read_plain_layout(spark: SparkSession, root: str) -> DataFrame:
    """Read all lines under ``root/Files/raw`` with their positions and root-relative file paths."""
    folder = Folder(spark, root)
    if folder.find(f"Files/*/{FOLDER_KEY[0]}=*"):
        raise ValueError(
            f"{root} has partitioned raw folders; read it as a Bronze area"
        )
    return _load_plain_lines(spark.read, folder).select(
        "file_path", "line_text", _line_position()
    )


def stream_plain_layout(
    spark: SparkSession, root: str, max_bytes_per_trigger: int
) -> DataFrame:
    """Stream the lines under ``root/Files/raw`` with their file split's ``file_block_start``."""
    return _load_plain_lines(
        new_files_reader(spark, max_bytes_per_trigger), Folder(spark, root)
    )


def _load_plain_lines(
    reader: DataFrameReader | DataStreamReader, root: Folder
) -> DataFrame:
    raw_df = reader.text(f"{root.path}/Files/raw", recursiveFileLookup=True)
    relative_path = substr("file_path", lit(len(root.path) + 2))
    return raw_df.select(*_line_and_file_columns()).withColumn(
        "file_path", relative_path
    )


def _percent_decode(text: Column | str) -> Column:
    return url_decode(replace(text, lit("+"), lit("%2B")))


def _line_and_file_columns() -> list[Column]:
    path = _percent_decode("_metadata.file_path")
    block_start = col("_metadata.file_block_start")
    return [col("value").alias("line_text"), path.alias("file_path"), block_start]


def _line_position() -> Column:
    return struct("file_block_start", monotonically_increasing_id().alias("row")).alias(
        "place"
    )
