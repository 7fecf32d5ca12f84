"""Map-side deduplication, so resent rows don't overload the task that holds their key's state."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_within_arrow_batches(
    stream: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep the first row per key in each Arrow batch, without state or a shuffle.

    Call this before a streaming ``dropDuplicates``, which does no map-side deduplication.
    """
    keys = list(keys)

    def keep_first_per_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "_row", pa.arange(0, len(batch))
            )
            first_rows = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_rows["_row_min"].combine_chunks())

    return stream.mapInArrow(keep_first_per_key, stream.schema)
