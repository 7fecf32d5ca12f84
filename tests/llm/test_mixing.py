from collections import Counter

import pytest

from bronzeyard.llm import mixing
from bronzeyard.llm.mixing import cyclic_weights, plan_mix
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    uses_python_udf,
    table,
    split_words,
)
from tests.support import dicts, collect_tuples

WEIGHTS_SCHEMA = "source string, weight double"


def water_fill(sizes: dict, weights: dict, max_epochs=3) -> dict:
    targets, uncapped = {}, dict(weights)
    while uncapped:
        level = (sum(sizes.values()) - sum(targets.values())) / sum(uncapped.values())
        over_cap = [
            source
            for source in uncapped
            if uncapped[source] * level > max_epochs * sizes[source]
        ]
        if not over_cap:
            return targets | {
                source: weight * level for source, weight in uncapped.items()
            }
        for source in over_cap:
            targets[source] = max_epochs * sizes[source]
            del uncapped[source]
    return targets


def assert_valid_allocation(allocation: list[dict], rows: list[tuple]) -> None:
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = water_fill(
        sizes, {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    )
    assert Counter((row["doc_id"], row["size"]) for row in allocation) == Counter(
        (n, len(split_words(text))) for n, text, _ in rows
    )
    for source, target in targets.items():
        source_rows = [row for row in allocation if row["source"] == source]
        repeats = [row["repeats"] for row in source_rows]
        assert {row["source_size"] for row in source_rows} == {sizes[source]}
        assert [*{row["target"] for row in source_rows}] == [pytest.approx(target)]
        assert (
            abs(sum(row["taken"] for row in source_rows) - target)
            <= max(row["size"] for row in source_rows) / 2
        )
        assert max(repeats) <= min(min(repeats) + 1, 3)


@pytest.fixture(scope="module")
def rows():
    counts = {
        "hot": 9000,
        "b": 3000,
        "c": 700,
        "Z": 20,
        "😀": 900,
        "￮": 2500,
        None: 300,
    }
    sources = [source for source, count in counts.items() for _ in range(count)]
    base_rows = [(n, "w " * (n * 7 % 23), source) for n, source in enumerate(sources)]
    edge_case_rows = [
        (-n, text, "odd") for n, text in enumerate([*EDGE_CASE_TEXTS, "w " * 30_000], 1)
    ]
    return [
        *base_rows,
        *edge_case_rows,
        (-20, None, "wordless"),
        (None, "no id", "b"),
        base_rows[1],
    ]


def test_sources_meet_their_capped_targets(spark, rows, as_if_large):
    input_df = documents(spark, rows)
    mix = plan_mix(input_df, cyclic_weights(input_df, [5, 2, 1]))
    allocation = dicts(mix.allotment())
    mixed_df = mix.documents()
    assert_valid_allocation(allocation, rows)
    expected_counts = Counter(
        (row["doc_id"],) for row in allocation for _ in range(row["repeats"])
    )
    assert Counter(collect_tuples(mixed_df, "doc_id")) == expected_counts
    assert mixed_df.dtypes == input_df.dtypes and not uses_python_udf(mixed_df)


def test_sample_depends_on_seed_not_partitioning(spark, rows):
    input_df = documents(spark, rows)
    weights_df = table(spark, [("hot", 1.0)], WEIGHTS_SCHEMA)
    baseline, repartitioned, reseeded = (
        collect_tuples(
            plan_mix(
                input_df.repartition(num_partitions), weights_df, seed=seed
            ).allotment()
        )
        for num_partitions, seed in [(2, 1), (5, 1), (2, 2)]
    )
    assert baseline == repartitioned != reseeded


def test_range_refinement_finds_same_cutoff(spark, rows, monkeypatch):
    input_df = documents(spark, rows)
    weights_df = cyclic_weights(input_df, [5, 2, 1])
    expected = collect_tuples(plan_mix(input_df, weights_df).allotment())
    monkeypatch.setattr(mixing, "RANGE_BITS", 3)
    monkeypatch.setattr(mixing, "SORTED_ROWS", 30)
    assert collect_tuples(plan_mix(input_df, weights_df).allotment()) == expected


def test_range_refinement_terminates_on_identical_rows(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SORTED_ROWS", 5)
    input_df = documents(spark, [(1, "a b")] * 10)
    weights_df = table(spark, [("web", 1.0)], WEIGHTS_SCHEMA)
    assert (
        collect_tuples(
            plan_mix(input_df, weights_df, budget_share=1.75).allotment(), "repeats"
        )
        == [(2,)] * 10
    )


def test_weighted_sources_are_capped_when_budget_is_unreachable(spark):
    input_df = documents(spark, [(n, "a b", "abc"[n % 3]) for n in range(12)])
    weights_df = table(spark, [("a", 1.0), ("b", 0.0), ("absent", 9.0)], WEIGHTS_SCHEMA)
    grouped = (
        plan_mix(input_df, weights_df, max_epochs=1.5)
        .allotment()
        .groupBy("source", "target")
    )
    assert collect_tuples(grouped.sum("taken")) == [
        ("a", 12.0, 12),
        ("b", 0.0, 0),
        ("c", 0.0, 0),
    ]


def test_empty_input_produces_empty_mix(spark):
    empty_df = documents(spark, [])
    mix = plan_mix(empty_df, cyclic_weights(empty_df, [1]))
    assert not dicts(mix.allotment()) and not dicts(mix.documents())
