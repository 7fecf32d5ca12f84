"""Integration tests for the built-in queries and corpus pipeline against the stored tables."""

import hashlib
import math
import zlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from bronzeyard.core.scratch import materialize
from bronzeyard.llm import queries
from tests.llm import test_embedding_dedup, test_mixing, test_simhash
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text
from tests.support import row_multiset, dicts, run_sql, stored, collect_tuples


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


def get_doc_texts(rows: list[dict]) -> list[tuple]:
    return [(row["doc_id"], row["text"]) for row in rows]


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.nearest_embeddings, queries.HIGHEST_INNER_PRODUCTS_SQL),
        (queries.repeated_passages, queries.WORDS_AFTER_SUBSTRING_DEDUP_SQL),
    ],
    ids=["nearest_embeddings", "repeated_passages"],
)
def test_query_matches_reference_sql(spark, data_dir, query, statement):
    assert row_multiset(query(spark, data_dir).toArrow()) == row_multiset(
        run_sql(data_dir, statement)
    )


def test_simhash_fingerprints_and_clusters_match_brute_force(spark, data_root):
    sf_dir = str(data_root / "sf0.001")
    expected = test_simhash.brute_force(get_doc_texts(stored(sf_dir, "documents")))
    actual = collect_tuples(queries.simhash_clusters(spark, sf_dir))
    assert actual == [
        (n, f"{fingerprint:016x}", cluster_id)
        for n, fingerprint, cluster_id in expected
    ]


def test_embedding_clusters_match_brute_force(spark, data_dir):
    rows = [tuple(row.values()) for row in stored(data_dir, "embeddings")]
    expected = [
        (*row, row[0] == row[2]) for row in test_embedding_dedup.brute_force(rows)
    ]
    assert collect_tuples(queries.embedding_clusters(spark, data_dir)) == expected


def test_predicts_held_out_labels_without_leakage(spark, data_dir, tmp_path):
    predictions = {
        row["doc_id"]: row for row in dicts(queries.quality_scores(spark, data_dir))
    }
    labels = pq.read_table(f"{data_dir}/labels.parquet")
    held_out = [
        zlib.crc32(str(n).encode()) % 3 == 1 for n in labels["doc_id"].to_pylist()
    ]
    assert held_out == [
        predictions[n]["held_out"] for n in labels["doc_id"].to_pylist()
    ]
    for label in (0, 1):
        class_rows = [
            row
            for row in labels.filter(held_out).to_pylist()
            if row["quality"] == label
        ]
        assert sum(
            predictions[row["doc_id"]]["predicted"] == label for row in class_rows
        ) >= 0.97 * len(class_rows)

    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    pq.write_table(
        labels.filter([not is_held_out for is_held_out in held_out]),
        tmp_path / "labels.parquet",
    )
    rescored = dicts(queries.quality_scores(spark, str(tmp_path)))
    assert all(
        row["score"] == pytest.approx(predictions[row["doc_id"]]["score"])
        for row in rescored
    )


def test_shards_are_balanced_and_colocate_duplicates(spark, data_dir):
    assignments = dicts(queries.shard_assignment(spark, data_dir))
    loads = [
        sum(row["size"] for row in assignments if row["shard"] == shard)
        for shard in range(40)
    ]
    texts = [text for _, text in get_doc_texts(stored(data_dir, "documents"))]
    assert sum(loads) == sum(len(text.encode()) + 16 for text in texts)
    assert max(loads) <= 1.01 * min(loads)
    assert len({(row["text_crc32"], row["shard"]) for row in assignments}) == len(
        set(texts)
    )


def test_packing_preserves_token_counts_and_is_near_optimal(spark, data_dir):
    chunks_df = queries.packed_pieces(spark, data_dir)
    lines_df = queries.tokens_by_line(spark, data_dir)
    lengths = collect_tuples(
        chunks_df.groupBy("doc_id").agg(F.sum("length").alias("n"))
    )
    assert lengths == collect_tuples(
        lines_df.groupBy("doc_id").agg((F.sum("tokens") + 1).alias("n"))
    )
    min_sequences = math.ceil(
        sum(length for _, length in lengths) / queries.SEQUENCE_TOKENS
    )
    assert chunks_df.select("sequence_id").distinct().count() <= 1.005 * min_sequences


def test_production_mix_meets_targets(spark, data_dir):
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in stored(data_dir, "documents")
    ]
    test_mixing.assert_valid_allocation(
        dicts(queries.source_mix(spark, data_dir)), rows
    )


def collect_stage_results(spark, docs, data_dir) -> list[list[dict]]:
    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir)))
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    return [*map(dicts, results[1:])]


def test_pipeline_handles_edge_cases_and_empty_input(spark, data_dir):
    rows = [
        (-n, text, None)
        for n, text in enumerate([*EDGE_CASE_TEXTS, random_text(0, 20_000)], 1)
    ]
    results = collect_stage_results(
        spark, documents(spark, [*rows, rows[4], (None, "one", None)]), data_dir
    )
    assert [*map(len, results[:4])] == [9, 5, 5, 5]
    assert {row["doc_id"] for row in results[4]} == {-3, -4, -5, -6, -7}
    assert collect_stage_results(spark, documents(spark, []), data_dir) == [[]] * 5
