import math
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from bronzeyard.llm.configurations import plan_configurations, solve_relaxation
from bronzeyard.llm.packing import assemble_sequences, chunk_documents, pack
from bronzeyard.llm.tokens import tokenizer_file
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text, table
from tests.support import dicts, collect_tuples

TOKENIZER = tokenizer_file("byte_bpe_50k.json")


def count_packed_lengths(plan, size: int) -> np.ndarray:
    return sum(
        count * np.bincount(lengths, minlength=size) for lengths, count in plan.items()
    )


@pytest.mark.parametrize(("pieces", "factor"), [(300, 1), (20_000, 1), (20_000, 10**8)])
def test_plan_packs_all_chunks_with_minimal_padding(pieces, factor):
    lengths = np.random.default_rng(0).lognormal(5, 1, pieces).astype(int) % 256 + 1
    counts = np.bincount(lengths, minlength=257) * factor
    plan = plan_configurations(counts)
    assert (count_packed_lengths(plan, 257) == counts).all() and max(
        map(sum, plan)
    ) <= 256
    assert plan.total() <= 1.002 * math.ceil(factor * lengths.sum() / 256) + 3


def test_lp_relaxation_handles_greedy_packing_worst_case():
    counts = np.zeros(101, int)
    counts[[51, 27, 26, 23]] = 6000, 6000, 6000, 12_000
    relaxed_plan = solve_relaxation(counts)
    assert count_packed_lengths(relaxed_plan, 101) == pytest.approx(counts, rel=0.2)
    # The optimal packing uses 9,000 sequences; best-fit decreasing uses 11,000.
    assert plan_configurations(counts).total() <= 9200


def test_packed_sequences_round_trip_all_documents(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *[random_text(n, n) for n in range(70)],
        " a" * 63,
        " a" * 64,
        random_text(0, 9000),
    ]
    rows = [*enumerate(texts), *[(20, texts[20])] * 40, (None, "no id")]
    packed_df = pack(
        chunk_documents(documents(spark, rows), TOKENIZER, 64, end_id=2), 64
    )
    sequences = {
        row["sequence_id"]: row["ids"] for row in dicts(assemble_sequences(packed_df))
    }
    assert sorted(sequences) == [*range(len(sequences))]
    assert max(map(len, sequences.values())) <= 256

    actual = Counter()
    for chunk in dicts(packed_df):
        ids = np.frombuffer(sequences[chunk["sequence_id"]], "<u4")[
            chunk["offset"] :
        ].tolist()
        actual[
            chunk["doc_id"], chunk["piece"], chunk["start"], *ids[: chunk["length"]]
        ] += 1
    tokenizer = Tokenizer.from_file(TOKENIZER)
    expected = Counter()
    for n, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        bounds = [0, *range(len(ids), 0, -64)[::-1]]
        expected.update(
            (n, i, a, *ids[a:b]) for i, (a, b) in enumerate(zip(bounds, bounds[1:]))
        )
    assert actual == expected


def test_empty_input_produces_no_sequences(spark):
    assert not collect_tuples(
        pack(chunk_documents(documents(spark, []), TOKENIZER, 64, 2), 64)
    )


def test_rejects_oversized_and_null_length_chunks(spark):
    rows = [(1, 0, 9), (2, 0, None), (3, 0, 8)]
    chunks_df = table(spark, rows, "doc_id long, piece int, length long")
    with pytest.raises(ValueError, match="2 pieces"):
        pack(chunks_df, 8)
    assert collect_tuples(pack(chunks_df.where("doc_id = 3"), 8), "rank", "offset") == [
        ("rank", 0)
    ]
