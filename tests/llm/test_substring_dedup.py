import random

import pytest

from bronzeyard.llm.substring_dedup import PartitionConfig, remove_duplicate_substrings
from bronzeyard.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text, split_words
from tests.support import dicts, collect_tuples


def brute_force(rows, window: int) -> list[tuple]:
    def enumerate_ngrams(words):
        return enumerate(zip(*[words[offset:] for offset in range(window)]))

    first_doc_ids, results = {}, []
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for _, ngram in enumerate_ngrams(split_words(text)):
            first_doc_ids.setdefault(ngram, doc_id)
    for doc_id, text in rows:
        words = split_words(text)
        starts = [
            i
            for i, ngram in enumerate_ngrams(words)
            if doc_id is not None and first_doc_ids[ngram] < doc_id
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(window)
        }
        remaining_words = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        results.append((doc_id, len(words), len(removed_positions), remaining_words))
    return sorted(results, key=str)


def test_matching_statistics_match_brute_force():
    rng = random.Random(0)
    for _ in range(200):
        texts = ["".join(rng.choices("ab", k=rng.randrange(12))) for _ in range(6)]
        automaton, query = SuffixAutomaton(enumerate(texts)), "".join(
            rng.choices("aabbc", k=20)
        )
        cutoff_id = rng.randrange(7)
        earlier_text = " ".join(texts[:cutoff_id])
        expected = [
            max(n for n in range(end + 1) if query[end - n : end] in earlier_text)
            for end in range(1, 21)
        ]
        assert automaton.matching_statistics(query, cutoff_id) == expected


def test_repetitive_text_builds_compact_automaton():
    automaton = SuffixAutomaton()
    words = [*"abc" * 10_000, *"xyz", *"abc" * 10_000]
    automaton.add_windows(1, words, window=5, piece_words=100)
    assert automaton.states < 1000
    assert min(automaton.matching_statistics(words, 2)[4:]) >= 5
    assert max(automaton.matching_statistics("abcxabcyzz", 2)) < 5


def test_long_document_is_split_into_bounded_shards(spark, monkeypatch):
    state_counts = []
    broadcast = spark.sparkContext.broadcast

    def broadcast_spy(automata: dict):
        state_counts.extend(automaton.states for automaton in automata.values())
        return broadcast(automata)

    monkeypatch.setattr(spark.sparkContext, "broadcast", broadcast_spy)
    input_df = documents(spark, [(n, random_text(0, 20_000)) for n in (1, 2)])
    deduped_df = remove_duplicate_substrings(
        input_df, sizing=PartitionConfig(shard_words=1000, broadcast_shards=100)
    )
    assert collect_tuples(deduped_df, "doc_id", "n_removed") == [(1, 0), (2, 20_000)]
    assert len(state_counts) > 3 and max(state_counts) < 4000


@pytest.mark.parametrize(
    ("window", "sizing"),
    [
        (13, PartitionConfig()),
        (13, PartitionConfig(150, 2, 200)),
        (5, PartitionConfig(300, 0, 500)),
        (1, PartitionConfig()),
    ],
)
def test_removed_words_match_brute_force(spark, window, sizing):
    rng = random.Random(1)
    texts = [*EDGE_CASE_TEXTS, random_text(9, 50_000), "loop " * 100, "loop " * 14]
    for n in range(60):
        mutated_words = random_text(0, 80).split()
        mutated_words[rng.randrange(20, 40)] = "edit"
        shared_text = " ".join(random_text(1, 40).split()[: rng.randrange(10, 16)])
        texts += [
            "\n".join(mutated_words),
            f"{random_text(n, 9)}\t{shared_text} {n}",
            random_text(n, 70, vocabulary=2),
        ]
    rows = [*zip(rng.sample(range(-50, 500), len(texts)), texts)]
    rows += [
        rows[20],
        (rows[21][0], texts[22]),
        (None, texts[9]),
        (600, random_text(9, 30_000)),
    ]
    deduped_rows = dicts(
        remove_duplicate_substrings(documents(spark, rows), window, sizing)
    )
    actual = [
        (r["doc_id"], r["n_words"], r["n_removed"], split_words(r["text"]))
        for r in deduped_rows
    ]
    assert sorted(actual, key=str) == brute_force(rows, window)


def test_preserves_whitespace_in_remaining_text(spark, as_if_large):
    rows = [(1, "a b c"), (2, "d e f"), (3, " x\n\na\tb c d e f  y\n"), (4, None)]
    input_df = documents(spark, rows + [(n, "a b c") for n in range(10, 40)])
    deduped_df = remove_duplicate_substrings(input_df, window_words=3)
    assert deduped_df.columns == [
        *input_df.columns,
        "n_words",
        "n_removed",
        "removed_spans",
    ]
    assert collect_tuples(
        deduped_df.where("doc_id <= 10"), "doc_id", "text", "removed_spans"
    ) == [
        (1, "a b c", []),
        (2, "d e f", []),
        (3, " x\n\ny\n", [{"start": 1, "stop": 7}]),
        (4, None, []),
        (10, "", [{"start": 0, "stop": 3}]),
    ]


def test_empty_input_returns_no_rows(spark):
    assert not dicts(remove_duplicate_substrings(documents(spark, [])))
