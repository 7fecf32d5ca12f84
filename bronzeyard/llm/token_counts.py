"""Token counts per field or section, computed by tokenizing the whole document once.

Tokenizing sections separately gives wrong counts because tokens can cross section boundaries.
Instead, each token's character span is joined to the section intervals, and an attribution rule
assigns tokens that overlap several sections, so section counts always sum to the document total.
"""

from collections.abc import Sequence
from functools import partial
from typing import Literal, get_args

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    make_valid_utf8,
    posexplode,
    regexp_extract_all,
    struct,
    transform,
)

from bronzeyard.llm.batches import sizes_to_offsets, make_text_udf, run_bounds, spread
from bronzeyard.llm.tokens import load_encoder

AttributionRule = Literal["first", "last", "largest"]

_COUNT_COLUMNS = ["start", "end", "tokens", "crossing_tokens", "document_tokens"]


def line_sections(text: str = "text") -> Column:
    """Split text into sections named ``line``, keeping line breaks. Null yields one empty line."""
    lines = regexp_extract_all(coalesce(text, lit("")), lit(r"[^\n]+\n?|\n|\A\z"), 0)
    return transform(lines, lambda line: _section("line", line))


def field_sections(columns: Sequence[str], separator: str = "\n") -> Column:
    """Build one section per text column. All but the last end with ``separator``; null is empty."""
    suffixes = [separator] * (len(columns) - 1) + [""]
    texts = [
        concat_ws("", name, lit(suffix)) for name, suffix in zip(columns, suffixes)
    ]
    return array(*map(_section, columns, texts))


def _section(name: str, text: Column) -> Column:
    return struct(lit(name).alias("name"), text.alias("text"))


def count_tokens(
    documents: DataFrame,
    sections: Column,
    tokenizer_path: str,
    rule: AttributionRule = "largest",
) -> DataFrame:
    """Return one row per section: ``doc_id``, 0-based ``section``, ``name``, interval and counts.

    ``sections`` is an array of (``name``, ``text``) structs, e.g. from ``line_sections`` or
    ``field_sections``; the concatenated texts form the document. ``start`` and ``end`` (exclusive)
    are code point offsets into it. ``rule`` assigns a token that overlaps several sections to the
    ``first``, the ``last``, or the one with the ``largest`` overlap (the earliest on a tie).
    ``crossing_tokens`` is how many of a section's ``tokens`` were assigned this way, and
    ``document_tokens`` is the document total.

    Empty and null sections have zero tokens, and a document with no sections produces no rows.
    Input rows are counted independently, including duplicates and null ids. No shuffle is required.
    """
    if rule not in get_args(AttributionRule):
        raise ValueError(f"unknown rule {rule!r}")
    attribution_udf = make_text_udf(
        documents.sparkSession,
        partial(_attribute_tokens, tokenizer_path=tokenizer_path, rule=rule),
        f"array<struct<{', '.join(f'{name}: long' for name in _COUNT_COLUMNS)}>>",
    )
    texts = transform(
        "parts.text", lambda text: make_valid_utf8(coalesce(text, lit("")))
    )
    counts = attribution_udf(
        array_join("texts", ""), transform("texts", lambda text: length(text))
    )
    return (
        documents.select("doc_id", coalesce(sections, array()).alias("parts"))
        .select("doc_id", col("parts.name").alias("name"), texts.alias("texts"))
        .select("doc_id", "name", counts.alias("counts"))
        .select(
            "doc_id", posexplode(arrays_zip("name", "counts")).alias("section", "found")
        )
        .select("doc_id", "section", "found.name", "found.counts.*")
    )


def _attribute_tokens(
    texts: pa.Array, lengths: pa.Array, tokenizer_path: str, rule: AttributionRule
) -> pa.Array:
    """Assign tokens to sections using global offsets into the concatenated documents."""
    sections_per_doc = lengths.value_lengths().to_numpy()
    doc_offsets = sizes_to_offsets(sections_per_doc)
    section_offsets = sizes_to_offsets(lengths.flatten().to_numpy())
    starts, ends, token_offsets = load_encoder(tokenizer_path).spans(texts)
    tokens_per_doc = np.diff(token_offsets)
    doc_starts, doc_ends = (
        np.repeat(section_offsets[idx], tokens_per_doc)
        for idx in (doc_offsets[:-1], doc_offsets[1:])
    )
    # Some tokenizers trim whitespace tokens to an empty span. Widen those spans to one character.
    starts = np.minimum(starts + doc_starts, doc_ends - 1)
    ends = np.maximum(ends + doc_starts, starts + 1)

    first_section = np.searchsorted(section_offsets, starts, side="right") - 1
    crossing_idx = np.flatnonzero(ends > section_offsets[first_section + 1])
    last_section = np.searchsorted(section_offsets, ends[crossing_idx]) - 1
    assignments = first_section.copy()
    if rule == "last":
        assignments[crossing_idx] = last_section
    elif rule == "largest":
        group_idx, position = spread(last_section - first_section[crossing_idx] + 1)
        token_idx = crossing_idx[group_idx]
        section_idx = first_section[crossing_idx[group_idx]] + position
        overlap = np.minimum(
            ends[token_idx], section_offsets[section_idx + 1]
        ) - np.maximum(starts[token_idx], section_offsets[section_idx])
        assignments[crossing_idx] = section_idx[
            np.lexsort([-overlap, group_idx])[run_bounds(group_idx)[:-1]]
        ]

    section_doc_starts = np.repeat(section_offsets[doc_offsets[:-1]], sections_per_doc)
    counts = [
        section_offsets[:-1] - section_doc_starts,
        section_offsets[1:] - section_doc_starts,
        np.bincount(assignments, minlength=doc_offsets[-1]),
        np.bincount(assignments[crossing_idx], minlength=doc_offsets[-1]),
        np.repeat(tokens_per_doc, sections_per_doc),
    ]
    return pa.ListArray.from_arrays(
        doc_offsets, pa.StructArray.from_arrays(counts, _COUNT_COLUMNS)
    )
