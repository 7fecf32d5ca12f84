"""Cross-document substring deduplication using suffix automata built over reference shards.

Text is streamed through a shard's automaton to compute matching statistics against earlier
documents, and every maximal match at least one window long is removed. The corpus is matched
against itself, so streaming all text through every shard would be quadratic. Instead, each window
is routed to a single shard:

1. A window's anchor is its minimizer, the smallest hash of its word n-grams, so identical windows
   have the same anchor. An anchor's owner is the document with the smallest id that contains it.
   Anchors that occur in only one document are dropped.
2. Consecutive windows with the same owner form a passage. Passages from the owners themselves make
   up the reference shards, and all others are streamed through their owner's shard.
3. A window not found in its owner may still be duplicated among later documents. These windows are
   retried, anchored by a hash of the whole window, until none is left unresolved.

Hashes are used only for routing; the automata compare the actual words. A shard stores each owner's
text once, regardless of the number of copies, and very long owners are split across shards by
section.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, count, groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    floor,
    lit,
    min_by,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from bronzeyard.core.frames import get_shuffle_partitions, union_all
from bronzeyard.core.scratch import ScratchSpace, materialize, workspace
from bronzeyard.core.skew import look_up
from bronzeyard.llm.batches import (
    Batches,
    sizes_to_offsets,
    flatten_bytes,
    map_batches,
    make_text_udf,
    chunk_slices,
    run_bounds,
    spread,
    iter_groups,
)
from bronzeyard.llm.suffix_automaton import SuffixAutomaton

# A document is keyed by its id and text hash. A segment of it begins at word offset ``start``.
_DOCUMENT_KEY = ["doc_id", "version"]
_SEGMENT_KEY = [*_DOCUMENT_KEY, "start"]
_SEGMENT_KEY_DDL = "doc_id long, version int, start int"
# Matched spans have null text. Unmatched segments keep their text for the next pass.
_MATCH_RESULT_DDL = f"{_SEGMENT_KEY_DDL}, stop int, text binary"
_MATCH_RESULT_ARROW_TYPE = pa.struct(
    {
        "doc_id": "int64",
        "version": "int32",
        "start": "int32",
        "stop": "int32",
        "text": "binary",
    }
)
_REFERENCE, _STREAMED = 0, 1
_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


@dataclass(frozen=True)
class PartitionConfig:
    """Partitioning settings. These affect performance only, not results."""

    # Target words per shard, also the section length. An automaton uses about 350 bytes per word.
    shard_words: int = 20_000
    # Broadcast this many of the hottest shards' automata, each at most twice ``shard_words``.
    broadcast_shards: int = 6
    # Other shards are shuffled only to the tasks that need them, each streaming this many words.
    lane_words: int = 1_000_000


def remove_duplicate_substrings(
    documents: DataFrame,
    window_words: int = 13,
    sizing: PartitionConfig = PartitionConfig(),
) -> DataFrame:
    """Remove the words of every window that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly, and windows are matched against the
    original input. Whitespace in ``text`` is preserved, except after removed words. All rows are
    returned, with added columns ``n_words``, ``n_removed`` and ``removed_spans`` (maximal spans, as
    zero-based word offsets with an exclusive ``stop``).

    Null text stays null and has no words. Repeats within a document are kept, and rows with the
    same id are not matched against each other. Rows with a null id are excluded from matching.
    """
    if window_words < 1:
        raise ValueError("a window has at least one word")
    spark = documents.sparkSession
    key_columns = [col("doc_id").cast("long"), F.hash("text").alias("version")]
    texts = documents.select(
        *key_columns, lit(0).alias("start"), col("text").cast("binary")
    )
    spans = _find_duplicate_spans(texts.dropna(), window_words, sizing)

    remove_spans_udf = make_text_udf(
        spark,
        _remove_spans,
        "struct<text: binary, n_words: long, n_removed: long,"
        " removed_spans: array<struct<start: long, stop: long>>>",
    )
    joined = documents.select(*key_columns, struct("*").alias("row")).join(
        spans, _DOCUMENT_KEY, "left"
    )
    text = col("row")["text"]
    row = col("row").withField(
        "text", when(text.isNotNull(), col("cut.text").cast("string"))
    )
    for name in ("n_words", "n_removed", "removed_spans"):
        row = row.withField(name, col("cut")[name])
    cleaned = joined.withColumn("cut", remove_spans_udf(text, col("spans"))).select(
        row.alias("row")
    )
    return cleaned.select("row.*")


def _find_duplicate_spans(
    segments: DataFrame, window: int, sizing: PartitionConfig
) -> DataFrame:
    """Return sorted, possibly overlapping ``spans`` for each document with duplicate text."""
    matched = []
    with workspace(segments.sparkSession) as scratch:
        for iteration in count():
            anchor_words = window if iteration else max(window // 2, 1)
            passages = _route_passages(
                scratch, segments, window, anchor_words, sizing, seed=iteration
            )
            results = _match_passages(scratch, passages, window, sizing)
            matched.append(results.where("text IS NULL"))
            segments = results.where("text IS NOT NULL").drop("stop")
            if segments.isEmpty():
                break
        spans = sort_array(collect_list(struct("start", "stop"))).alias("spans")
        return materialize(union_all(matched).groupBy(_DOCUMENT_KEY).agg(spans))


def _route_passages(
    scratch: ScratchSpace,
    segments: DataFrame,
    window: int,
    anchor_words: int,
    sizing: PartitionConfig,
    seed: int,
) -> DataFrame:
    """Return passages sharing an anchor with another document, with ``owner`` and ``section``.

    If an anchor occurs in several of its owner's sections, any one can be used for all its windows.
    """
    section = floor((col("start") + col("first")) / sizing.shard_words).cast("int")
    route = struct("first", "windows", "owner", "section")
    with workspace(segments.sparkSession) as temp_scratch:
        anchors = temp_scratch.store(
            map_batches(
                segments,
                partial(
                    _extract_anchors,
                    window=window,
                    anchor_words=anchor_words,
                    seed=seed,
                ),
                f"{_SEGMENT_KEY_DDL}, anchor long, first int, windows int",
            )
        )
        owners = temp_scratch.store(
            anchors.groupBy("anchor")
            .agg(
                F.min("doc_id").alias("owner"),
                F.max("doc_id").alias("last"),
                min_by(section, "doc_id").alias("section"),
            )
            .where("owner < last")
            .drop("last")
        )
        routes = scratch.store(
            look_up(anchors, owners, ["anchor"], "inner")
            .repartition(*_SEGMENT_KEY)
            .groupBy(_SEGMENT_KEY)
            .agg(sort_array(collect_set(route)).alias("marks"))
        )
    return scratch.store(
        map_batches(
            segments.join(routes, _SEGMENT_KEY).dropDuplicates(_SEGMENT_KEY),
            partial(_extract_passages, window=window),
            f"{_SEGMENT_KEY_DDL}, owner long, section int, words long, text binary",
        )
    )


def _match_passages(
    scratch: ScratchSpace, passages: DataFrame, window: int, sizing: PartitionConfig
) -> DataFrame:
    """Stream each non-reference passage through its shard's automaton."""
    spark = passages.sparkSession
    is_reference = col("doc_id") == col("owner")
    reference_words, streamed_words = (
        F.sum(when(cond, col("words"))) for cond in (is_reference, ~is_reference)
    )
    num_shards = math.ceil(
        (passages.agg(reference_words).first()[0] or 1) / sizing.shard_words
    )
    passages = passages.withColumn(
        "shard", pmod(xxhash64("owner", "section"), num_shards)
    )
    shard_stats = scratch.store(
        passages.groupBy("shard").agg(
            reference_words.alias("held"), streamed_words.alias("load")
        )
    )

    broadcastable = shard_stats.where(col("held") <= 2 * sizing.shard_words)
    hot_shards = (
        broadcastable.orderBy(desc("load"), "shard")
        .limit(sizing.broadcast_shards)
        .collect()
    )
    is_broadcast = col("shard").isin([row.shard for row in hot_shards])
    references = passages.where(is_broadcast & is_reference).toArrow()
    sorted_refs = references.sort_by(
        [("shard", "ascending"), ("doc_id", "ascending")]
    ).to_batches()
    build = partial(_build_automaton, window=window, piece_words=sizing.shard_words)
    automata = spark.sparkContext.broadcast(
        {shard: build(group) for (shard,), group in iter_groups(sorted_refs, "shard")}
    )
    broadcast_results = map_batches(
        passages.where(is_broadcast & ~is_reference),
        partial(_match_broadcast, automata=automata, window=window),
        _MATCH_RESULT_DDL,
    )

    lane_counts = shard_stats.select(
        "shard", ceil(col("load") / sizing.lane_words).alias("lanes")
    )
    num_lanes = coalesce("lanes", lit(1))
    target_lanes = when(is_reference, sequence(lit(0), num_lanes - 1)).otherwise(
        array(pmod(xxhash64(*_SEGMENT_KEY), num_lanes))
    )
    partitioned_results = map_batches(
        look_up(
            passages.where(~is_broadcast), lane_counts.where("lanes > 1"), ["shard"]
        )
        .withColumn("lane", explode(target_lanes))
        .withColumn("role", when(is_reference, _REFERENCE).otherwise(_STREAMED))
        .repartition(get_shuffle_partitions(spark), "shard", "lane")
        .sortWithinPartitions("shard", "lane", "role", "doc_id"),
        partial(_match_partitioned, build=build, window=window),
        _MATCH_RESULT_DDL,
    )
    try:
        return scratch.store(broadcast_results.union(partitioned_results))
    finally:
        automata.destroy()


def _extract_anchors(
    batches: Batches, window: int, anchor_words: int, seed: int
) -> Batches:
    """Emit one row for each run of consecutive windows with the same anchor."""
    factors = (
        np.random.default_rng(seed).integers(2**64, size=anchor_words, dtype=np.uint64)
        | 1
    )
    for chunk in (
        batch[part] for batch in batches for part in chunk_slices(batch["text"])
    ):
        hashes = [
            np.fromiter(map(xxh3_64_intdigest, text.split()), np.uint64)
            for text in chunk["text"].to_pylist()
        ]
        bounds = sizes_to_offsets([*map(len, hashes)])
        word_hashes = np.concatenate([*hashes, np.zeros(2 * window, np.uint64)])
        ngram_hashes = sum(
            word_hashes[i:][: bounds[-1] + window] * factor
            for i, factor in enumerate(factors)
        )
        min_hashes = ngram_hashes[: bounds[-1]]
        for i in range(1, window - anchor_words + 1):
            min_hashes = np.minimum(min_hashes, ngram_hashes[i:][: bounds[-1]])

        row_idx, first = spread(np.maximum(np.diff(bounds) - window + 1, 0))
        anchors = min_hashes[bounds[row_idx] + first].view(np.int64)
        run_offsets = run_bounds(row_idx, anchors)
        values = [
            anchors[run_offsets[:-1]],
            np.int32(first[run_offsets[:-1]]),
            np.int32(np.diff(run_offsets)),
        ]
        keys = chunk.select(_SEGMENT_KEY).take(row_idx[run_offsets[:-1]]).columns
        yield pa.record_batch(
            [*keys, *values], [*_SEGMENT_KEY, "anchor", "first", "windows"]
        )


def _word_spans(texts: pa.Array) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated bytes, word start and end offsets, and each text's word bounds."""
    content, text_bounds = flatten_bytes(texts)
    is_word_byte = ~_IS_SPACE[content]
    is_mid_word = np.zeros(len(content) + 1, bool)
    is_mid_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
    is_mid_word[text_bounds] = False
    starts = np.flatnonzero(is_word_byte & ~is_mid_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~is_mid_word[1:]) + 1
    return content.tobytes(), starts, ends, np.searchsorted(starts, text_bounds)


def _extract_passages(batches: Batches, window: int) -> Batches:
    """Extract the windows in ``marks``, merging consecutive ones with equal owner and section."""
    for chunk in (
        batch[part] for batch in batches for part in chunk_slices(batch["text"])
    ):
        content, starts, ends, word_bounds = _word_spans(chunk["text"])
        row_idx, _ = spread(chunk["marks"].value_lengths().to_numpy())
        first, window_counts, owner, section = (
            f.to_numpy() for f in chunk["marks"].flatten().flatten()
        )
        run_offsets = run_bounds(
            row_idx, owner, section, first - sizes_to_offsets(window_counts)[:-1]
        )
        row_idx, first, owner, section = (
            values[run_offsets[:-1]] for values in (row_idx, first, owner, section)
        )
        word_counts = np.diff(sizes_to_offsets(window_counts)[run_offsets]) + window - 1
        word_idx = word_bounds[row_idx] + first
        slices = map(
            slice, starts[word_idx].tolist(), ends[word_idx + word_counts - 1].tolist()
        )
        columns = {name: chunk[name].take(row_idx) for name in _DOCUMENT_KEY} | {
            "start": chunk["start"].to_numpy()[row_idx] + first,
            "owner": owner,
            "section": section,
            "words": word_counts,
            "text": pa.array(
                [content[byte_slice] for byte_slice in slices], pa.binary()
            ),
        }
        yield pa.record_batch(columns)


def _rows(batches: Iterable[pa.RecordBatch], *columns: str) -> Iterator[tuple]:
    return chain.from_iterable(
        zip(*[batch[c].to_pylist() for c in columns]) for batch in batches
    )


def _build_automaton(
    references: Batches, window: int, piece_words: int
) -> SuffixAutomaton:
    automaton = SuffixAutomaton()
    for doc_id, text in _rows(references, "doc_id", "text"):
        automaton.add_windows(doc_id, text.split(), window, piece_words)
    return automaton


def _match_broadcast(batches: Batches, automata: Broadcast, window: int) -> Batches:
    sorted_batches = (batch.sort_by("shard") for batch in batches)
    for (shard,), group in iter_groups(sorted_batches, "shard"):
        yield from _scan_passages(group, automata.value[shard], window)


def _match_partitioned(
    batches: Batches, build: Callable[[Batches], SuffixAutomaton], window: int
) -> Batches:
    for (_, _, role), group in iter_groups(batches, "shard", "lane", "role"):
        if role == _REFERENCE:
            automaton = build(group)
        else:
            yield from _scan_passages(group, automaton, window)


def _scan_passages(
    passages: Batches, automaton: SuffixAutomaton, window: int
) -> Batches:
    """Split each passage into maximal runs of matched and unmatched windows."""
    for batch in passages:
        results = []
        for doc_id, version, start, text in _rows([batch], *_SEGMENT_KEY, "text"):
            words, first = text.split(), 0
            lengths = automaton.matching_statistics(words, doc_id)[window - 1 :]
            for is_matched, run in groupby(length >= window for length in lengths):
                stop = first + len(list(run)) + window - 1
                unmatched_text = None if is_matched else b" ".join(words[first:stop])
                results.append(
                    (doc_id, version, start + first, start + stop, unmatched_text)
                )
                first = stop - window + 1
        yield pa.RecordBatch.from_struct_array(
            pa.array(results, _MATCH_RESULT_ARROW_TYPE)
        )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    content, starts, _, word_bounds = _word_spans(texts)
    text_bounds = flatten_bytes(texts)[1]
    cleaned_texts, removed_spans = [], []
    for i, doc_spans in enumerate(spans.to_pylist()):
        merged: list[dict[str, int]] = []
        for span in doc_spans or []:
            if merged and span["start"] <= merged[-1]["stop"]:
                merged[-1]["stop"] = max(merged[-1]["stop"], span["stop"])
            else:
                merged.append(span)
        begin, end = text_bounds[i : i + 2]
        byte_offsets = np.append(starts[word_bounds[i] : word_bounds[i + 1]], end)
        bounds = [
            begin,
            *[byte_offsets[idx] for span in merged for idx in span.values()],
            end,
        ]
        cleaned_texts.append(
            b"".join(content[a:b] for a, b in zip(bounds[::2], bounds[1::2]))
        )
        removed_spans.append(merged)
    span_type = pa.struct({"start": "int64", "stop": "int64"})
    fields = {
        "text": pa.array(cleaned_texts, pa.binary()),
        "n_words": pa.array(np.diff(word_bounds)),
        "n_removed": pa.array(
            [sum(s["stop"] - s["start"] for s in row) for row in removed_spans]
        ),
        "removed_spans": pa.array(removed_spans, pa.list_(span_type)),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
