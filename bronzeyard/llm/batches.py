"""Helpers for running NumPy code on Arrow batches in Spark tasks with bounded memory."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit

from bronzeyard.core.folders import Folder
from bronzeyard.core.scratch import new_scratch_path

Batches = Iterator[pa.RecordBatch]

# Keep chunks small: per-byte, per-word and per-token arrays use far more memory than the text.
CHUNK_BYTES = 2 * 2**20

_ARCHIVE = "bronzeyard-tasks.zip"


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors so tasks can import it without installation."""
    if any(path.endswith(_ARCHIVE) for path in spark.sparkContext.listFiles):
        return
    package = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package.rglob("*.py"):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    folder = Folder(spark, new_scratch_path(spark, "code"))
    folder.write_file(_ARCHIVE, buffer.getvalue())
    spark.sparkContext.addPyFile((folder / _ARCHIVE).path)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Ship this package to the executors and apply ``func`` with ``mapInArrow``."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def make_text_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to chunks of a text column and any extra columns.

    Text is passed as UTF-8 bytes, with nulls replaced by empty strings.
    """

    def apply_in_chunks(*arrays: pa.Array) -> pa.Array:
        chunks = chunk_slices(arrays[0])
        return pa.concat_arrays(
            [func(*[array[chunk] for array in arrays]) for chunk in chunks]
        )

    ship_package(spark)
    # Mark the UDF nondeterministic so the optimiser doesn't re-evaluate it for each reference.
    udf = arrow_udf(apply_in_chunks, return_type).asNondeterministic()
    return lambda text, *args: udf(encode_utf8(text), *args)


def encode_utf8(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as an empty string."""
    return coalesce(text, lit("")).cast("binary")


def chunk_slices(texts: pa.Array) -> list[slice]:
    """Return consecutive slices of whole texts, each at most ``CHUNK_BYTES`` plus one text."""
    sizes = pc.binary_length(texts).to_numpy()
    return [
        slice(*bounds)
        for bounds in pairwise(run_bounds(sizes_to_offsets(sizes)[:-1] // CHUNK_BYTES))
    ]


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each text."""
    _, offset_buffer, data = (texts := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split an array at the given element offsets into Arrow binary values."""
    offset_buffer = pa.array(offsets * data.itemsize).cast(pa.int32()).buffers()[1]
    buffers = [None, offset_buffer, pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes: Iterable[int]) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    return np.cumulative_sum(np.asarray(sizes, np.int64), include_initial=True)


def spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand per-parent child counts into each child's parent index and position in that parent."""
    parents = np.repeat(np.arange(len(counts)), counts)
    return parents, np.arange(len(parents)) - sizes_to_offsets(counts)[parents]


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive rows with equal keys."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def iter_groups(
    batches: Batches, *keys: str
) -> Iterator[tuple[tuple[int, ...], Batches]]:
    """Yield each group's key and batches. The input must be sorted by the integer ``keys``."""

    def split_by_key() -> Iterator[tuple[tuple[int, ...], pa.RecordBatch]]:
        for batch in batches:
            key_arrays = [batch[key].to_numpy() for key in keys]
            for start, stop in pairwise(run_bounds(*key_arrays).tolist()):
                yield tuple(int(array[start]) for array in key_arrays), batch[
                    start:stop
                ]

    for key, group in groupby(split_by_key(), lambda item: item[0]):
        yield key, (batch for _, batch in group)


def rebatch_by_group(batches: Batches, key: str) -> Batches:
    """Rebatch input sorted by ``key`` so no group spans two batches. Group size must be bounded."""
    pending = None
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        if last_start := run_bounds(pending[key].to_numpy())[-2]:
            yield pending[:last_start]
            pending = pending[last_start:]
    if pending is not None:
        yield pending
