"""Pack documents into fixed-length training sequences, splitting only documents that don't fit.

The pipeline is ``chunk_documents``, ``pack``, then ``assemble_sequences``. Only the histogram of
chunk lengths is collected to the driver, to plan which lengths are packed together.
"""

from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    lit,
    make_valid_utf8,
    posexplode,
    sort_array,
    struct,
    when,
)

from bronzeyard.core.scratch import materialize
from bronzeyard.llm.batches import sizes_to_offsets, split_bytes, make_text_udf, spread
from bronzeyard.llm.configurations import Configuration, plan_configurations
from bronzeyard.llm.numbering import number_rows_by_key
from bronzeyard.llm.tokens import load_encoder


def chunk_documents(
    documents: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Return one row per chunk: ``doc_id``, ``piece`` (from 0), ``start``, ``length`` and ``ids``.

    Each text is tokenized and terminated with ``end_id``, so a null or empty text is one token.
    Documents longer than ``capacity`` are split into chunks of that length, except that the first
    may be shorter. ``ids`` holds little-endian 32-bit integers. Each row is chunked independently,
    including duplicates and rows with a null id.
    """
    chunk_udf = make_text_udf(
        documents.sparkSession,
        partial(
            _tokenize_and_chunk,
            tokenizer_path=tokenizer_path,
            capacity=capacity,
            end_id=end_id,
        ),
        "array<struct<start: long, length: long, ids: binary>>",
    )
    return (
        documents.select("doc_id", chunk_udf(make_valid_utf8("text")).alias("pieces"))
        .select("doc_id", posexplode("pieces").alias("piece", "found"))
        .select("doc_id", "piece", "found.*")
    )


def pack(chunks: DataFrame, capacity: int) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` in that sequence, leaving no gaps.

    Chunks require ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; other columns are
    passed through. Sequences are numbered from 0. Chunks of the same length fill that length's slots
    in hash order of ``doc_id`` and ``piece``, so results are deterministic. Duplicate rows each get
    their own slot. Empty input produces no sequences.
    """
    chunks = materialize(chunks.drop("sequence_id", "offset"))
    counts = np.zeros(capacity + 1, np.int64)
    valid_length = when(col("length").between(1, capacity), col("length"))
    for length, count in chunks.groupBy(valid_length).count().collect():
        if length is None:
            raise ValueError(f"{count} pieces have no length from 1 to {capacity}")
        counts[length] = count

    # Chunks and planned slots are both ordered by length, so they can be matched by position.
    chunk_starts = sizes_to_offsets(counts)
    lengths, first_sequences, first_offsets, copies, num_sequences = _build_placements(
        plan_configurations(counts)
    )
    slot_starts = sizes_to_offsets(copies * num_sequences)

    @arrow_udf("sequence_id long, offset long")
    def assign_slot(length: pa.Array, rank: pa.Array) -> pa.Array:
        position = chunk_starts[length.to_numpy()] + rank.to_numpy()
        placement = np.searchsorted(slot_starts, position, side="right") - 1
        sequence_idx, copy_idx = np.divmod(
            position - slot_starts[placement], copies[placement]
        )
        fields = [
            first_sequences[placement] + sequence_idx,
            first_offsets[placement] + copy_idx * lengths[placement],
        ]
        return pa.StructArray.from_arrays(fields, ["sequence_id", "offset"])

    nested = chunks.select(struct("*").alias("own"), "length")
    ranked = number_rows_by_key(
        nested, "length", counts, struct("own.doc_id", "own.piece"), "rank"
    )
    return ranked.select("own", assign_slot("length", "rank").alias("place")).select(
        "own.*", "place.*"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and chunk ``offsets``."""
    chunks = sort_array(collect_list(struct("offset", "ids")))
    ids = aggregate(chunks["ids"], lit(b""), lambda acc, x: concat(acc, x))
    return packed.groupBy("sequence_id").agg(
        ids.alias("ids"), chunks["offset"].alias("offsets")
    )


def _tokenize_and_chunk(
    texts: pa.Array, tokenizer_path: str, capacity: int, end_id: int
) -> pa.Array:
    ids, bounds = load_encoder(tokenizer_path).ids(texts)
    ids = np.insert(ids, bounds[1:], end_id)
    sizes = np.diff(bounds) + 1
    num_full_chunks, first_chunk_ends = np.divmod(sizes - 1, capacity)
    doc_idx, chunk_idx = spread(num_full_chunks + 1)
    stops = first_chunk_ends[doc_idx] + 1 + chunk_idx * capacity
    lengths = np.minimum(stops, capacity)
    chunks = pa.StructArray.from_arrays(
        [stops - lengths, lengths, split_bytes(ids, sizes_to_offsets(lengths))],
        ["start", "length", "ids"],
    )
    return pa.ListArray.from_arrays(sizes_to_offsets(num_full_chunks + 1), chunks)


def _build_placements(plan: Counter[Configuration]) -> np.ndarray:
    """Build one placement for each distinct length in each configuration.

    Returns arrays of length, first sequence id, first offset, copies per sequence and sequence count.
    """
    placements, sequence_id = [], 0
    for configuration, num_sequences in plan.items():
        offset = 0
        for length, copies in Counter(configuration).items():
            placements.append((length, sequence_id, offset, copies, num_sequences))
            offset += length * copies
        sequence_id += num_sequences
    return np.array(sorted(placements), np.int64).reshape(-1, 5).T
