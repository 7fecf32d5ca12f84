import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when
from tokenizers import Tokenizer

from bronzeyard.llm import tokens
from bronzeyard.llm.token_counts import count_tokens, field_sections, line_sections
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text, table
from tests.support import collect_tuples

BYTE_LEVEL, WORD_LEVEL = map(
    tokens.tokenizer_file, ["byte_bpe_50k.json", "word_bpe_49k.json"]
)
COUNT_COLUMNS = (
    "doc_id",
    "section",
    "start",
    "end",
    "tokens",
    "crossing_tokens",
    "document_tokens",
)


def test_wordwise_encoder_matches_reference_tokenizer(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 50)
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(BYTE_LEVEL)
    fragments = [*"   \n\t\r\x1c\x85\xa0  　'sa1.é中😀«", "'ll", "the", "<|endoftext|>"]
    encoder = tokens.load_encoder(BYTE_LEVEL)
    assert isinstance(encoder, tokens.WordwiseEncoder)
    for batch_size in [0, 1, 1, 500, 500, 500]:
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(30)))
            for _ in range(batch_size)
        ] + [""]
        input_array = pa.array(["skipped", *texts], pa.binary())[1:]
        expected = tokenizer.encode_batch(texts, add_special_tokens=False)
        (ids, bounds), (starts, ends, _) = encoder.ids(input_array), encoder.spans(
            input_array
        )
        assert [part.tolist() for part in np.split(ids, bounds[1:-1])] == [
            e.ids for e in expected
        ]
        assert [*zip(starts, ends)] == [span for e in expected for span in e.offsets]


def brute_force(doc_id, sections, tokenizer, rule) -> list[tuple]:
    boundaries = np.cumsum([0, *map(len, sections)]).tolist()
    spans = tokenizer.encode("".join(sections), add_special_tokens=False).offsets
    section_counts = [[0, 0] for _ in sections]
    for start, end in spans:
        overlaps = [
            min(end, b) - max(start, a) for a, b in zip(boundaries, boundaries[1:])
        ]
        spanned_sections = [i for i, overlap in enumerate(overlaps) if overlap > 0]
        section_idx = {
            "first": spanned_sections[0],
            "last": spanned_sections[-1],
            "largest": np.argmax(overlaps),
        }[rule]
        section_counts[section_idx][0] += 1
        section_counts[section_idx][1] += len(spanned_sections) > 1
    return [
        (doc_id, i, *boundaries[i : i + 2], *counts, len(spans))
        for i, counts in enumerate(section_counts)
    ]


@pytest.mark.parametrize("rule", ["first", "last", "largest"])
@pytest.mark.parametrize("path", [BYTE_LEVEL, WORD_LEVEL])
def test_tokens_spanning_fields_are_assigned_by_rule(spark, path, rule):
    rng = random.Random(1)
    tokenizer = Tokenizer.from_file(path)
    text = "international understanding é😀 of information"
    split_points = [sorted(rng.choices(range(len(text)), k=2)) for _ in range(150)]
    rows = [
        (doc_id, text[:a], text[a:b] or None, text[b:])
        for doc_id, (a, b) in enumerate(split_points)
    ]
    rows.append((200, None, None, ""))
    input_df = table(spark, rows, "doc_id long, title string, lead string, body string")
    counts_df = count_tokens(
        input_df, field_sections(["title", "lead", "body"], ""), path, rule
    )
    expected = [
        brute_force(doc_id, [field or "" for field in fields], tokenizer, rule)
        for doc_id, *fields in rows
    ]
    assert collect_tuples(counts_df, *COUNT_COLUMNS) == sum(expected, [])


def test_line_token_counts_sum_to_document_total(spark):
    texts = [*EDGE_CASE_TEXTS, "\n\n\na\n\n", random_text(0, 30_000)]
    rows = [*enumerate(texts), (4, texts[4]), (None, "x")]
    tokenizer = Tokenizer.from_file(BYTE_LEVEL)
    expected = []
    for doc_id, text in rows:
        *terminated_lines, last_line = (text or "").split("\n")
        lines = [line + "\n" for line in terminated_lines] + [last_line] * (
            bool(last_line) or not terminated_lines
        )
        expected += brute_force(doc_id, lines, tokenizer, "largest")
    counts_df = count_tokens(documents(spark, rows), line_sections(), BYTE_LEVEL)
    assert sorted(collect_tuples(counts_df, *COUNT_COLUMNS), key=str) == sorted(
        expected, key=str
    )


def test_empty_input_or_null_sections_return_no_rows(spark):
    assert not collect_tuples(
        count_tokens(documents(spark, []), line_sections(), BYTE_LEVEL)
    )
    null_sections = when(col("doc_id") < 0, line_sections())
    assert not collect_tuples(
        count_tokens(documents(spark, [(1, "a")]), null_sections, BYTE_LEVEL)
    )
