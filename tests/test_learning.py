"""Tests that evaluate the ML models on held-out data."""

import math
import random
import statistics
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import concat_ws, lit

from bronzeyard import Inputs, schemas
from bronzeyard.learning import batch_anomalies, duplicate_matches, imputation
from bronzeyard.operators.deliveries import get_latest_rows
from bronzeyard.operators.duplicates import HINT_COLUMN
from bronzeyard.plans import models
from tests.support import (
    at,
    audit_row,
    make_delivery,
    dicts,
    make_df,
    make_record,
    collect_tuples,
)

TOPICS = {"roads": ("asphalt bridge", 1e6), "food": ("meals kitchen", 1e3)}


def make_topic_listings(count=80) -> list[dict]:
    rows = []
    for i in range(count):
        label, (keywords, value) = list(TOPICS.items())[i % 2]
        targets = {"category_raw": f" {label.upper()} ", "estimated_value": value}
        rows.append(make_delivery(i, str(i), title=f"{keywords} lot{i}", **targets))
    edge_cases = [
        (1001, "  ", float("nan")),
        (1002, None, -1.0),
        (1003, "", float("inf")),
    ]
    return rows + [
        make_delivery(n, str(n), category_raw=c, estimated_value=v)
        for n, c, v in edge_cases
    ]


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_category_model_meets_accuracy_threshold_on_test_split(spark, data_root, size):
    rows = dicts(models.learn_missing_category(spark, str(data_root / size)))
    test_rows = [row for row in rows if row["split"] == "test"]
    assert (
        statistics.mean(row["label"] == row["predicted_category"] for row in test_rows)
        >= 0.8
    )
    train_labels = {row["label"] for row in rows if row["split"] == "train"}
    assert {row["predicted_category"] for row in rows} <= train_labels


def test_value_model_beats_median_baseline_on_test_split(spark, data_root):
    rows = dicts(models.learn_missing_value(spark, str(data_root / "sf0.01")))
    assert all(0 < row["predicted_value"] < math.inf for row in rows)
    median = statistics.median(
        row["known_value"] for row in rows if row["split"] == "train"
    )
    test_rows = [row for row in rows if row["split"] == "test"]
    log_error = sum(
        abs(math.log(row["predicted_value"] / row["known_value"])) for row in test_rows
    )
    assert log_error <= 0.75 * sum(
        abs(math.log(median / row["known_value"])) for row in test_rows
    )


@pytest.mark.parametrize(
    ("impute", "predict", "column", "false"),
    [
        (
            imputation.impute_categories,
            imputation.predict_categories,
            "predicted_category",
            {"category_raw": "leaked", "estimated_value": 1e12},
        ),
        # Category is a feature of this model, so changing it would legitimately affect predictions.
        (
            imputation.impute_values,
            imputation.predict_values,
            "predicted_value",
            {"estimated_value": 1e12},
        ),
    ],
)
def test_saved_model_is_independent_of_test_labels_and_row_order(
    spark, area, impute, predict, column, false
):
    rows = make_topic_listings()
    listings_df = make_df(spark, schemas.OPPORTUNITY_FEED, rows)
    result = impute(listings_df, area)
    predictions = collect_tuples(result.predictions, "delivery_id", column)
    assert result.report.head().test_rows == 16
    assert None not in [prediction for _, prediction in predictions]

    reloaded_predictions_df = predict(result.model_path, listings_df)
    assert collect_tuples(reloaded_predictions_df, "delivery_id", column) == predictions

    corrupted_rows = [
        row | false if row["delivery_id"] % 5 == 0 else row for row in reversed(rows)
    ]
    retrained = impute(
        make_df(spark, schemas.OPPORTUNITY_FEED, corrupted_rows).repartition(3), area
    )
    assert collect_tuples(retrained.predictions, "delivery_id", column) == predictions


@pytest.mark.parametrize(
    "impute", [imputation.impute_categories, imputation.impute_values]
)
def test_predictions_are_null_without_training_rows(spark, area, impute):
    result = impute(
        make_df(spark, schemas.OPPORTUNITY_FEED, make_topic_listings(1)), area
    )
    assert result.model_path is None
    assert {row[-1] for row in result.predictions.collect()} == {None}


def test_category_model_handles_high_cardinality_labels(spark, area):
    rows = [
        make_delivery(
            n,
            str(n),
            title=f"supply of a{n // 5} b{n // 5}",
            category_raw=f"kind {n // 5}",
        )
        for n in range(3000)
    ]
    result = imputation.impute_categories(
        make_df(spark, schemas.OPPORTUNITY_FEED, rows), area
    )
    assert collect_tuples(result.report) == [(600, 1.0)]


def test_value_model_is_robust_to_boilerplate_in_descriptions(spark, area, data_root):
    feed = Inputs(spark, str(data_root / "sf0.01")).opportunities
    listings_df = get_latest_rows(feed, [*imputation.VALUE_INPUTS, "estimated_value"])
    boilerplate = lit(" ".join(f"clause{i}" for i in range(520)))
    padded_df = listings_df.withColumn(
        "description", concat_ws(" ", "description", boilerplate)
    )
    report = imputation.impute_values(padded_df, area).report.head()
    assert report.mean_log_error <= 0.6 * report.baseline_log_error


def make_duplicate_listings() -> list[dict]:
    """Build listing pairs for duplicate matching.

    IDs 0-199 are duplicates with a group hint, 200-219 are duplicates without one, and 220-239
    are non-duplicates that share a description.
    """
    rng = random.Random(2)

    def random_text(num_words):
        return " ".join(f"w{rng.randrange(10**6)}" for _ in range(num_words))

    def make_tender():
        return {
            "title": random_text(4),
            "description": random_text(40),
            "buyer_name": random_text(2),
            "published_date": f"{at(days=rng.randrange(100)):%Y-%m-%d}",
            "closing_date": f"{at(days=rng.randrange(100, 200)):%Y-%m-%d}",
            "estimated_value": 10 ** rng.uniform(3, 7),
        }

    rows = [make_delivery(-1, "blank")]
    for i in range(0, 240, 2):
        left = make_tender() | {"duplicate_group_hint": f"h{i}" if i < 200 else None}
        right = (
            left if i < 220 else make_tender() | {"description": left["description"]}
        )
        rows.append(make_delivery(i, str(i), "north", **left))
        rows.append(make_delivery(i + 1, str(i), "south", **right))
    return rows


def test_exact_duplicates_are_scored_once_and_all_reported(spark, area):
    rows = make_duplicate_listings()
    north, south = (row for row in rows if row["source_record_id"] == "200")
    rows += [north | {"delivery_id": delivery_id} for delivery_id in range(1000, 1060)]
    rows += [south | {"delivery_id": delivery_id} for delivery_id in range(2000, 2060)]
    result = duplicate_matches.match_listings(
        make_df(spark, schemas.OPPORTUNITY_FEED, rows), area
    )
    pairs_df = result.pairs.where("left_record_id = '200'")
    assert collect_tuples(
        pairs_df, "relation", "left_delivery_id", "right_delivery_id"
    ) == [
        *[("copy", 200, delivery_id) for delivery_id in range(1000, 1060)],
        *[("copy", 201, delivery_id) for delivery_id in range(2000, 2060)],
        ("scored", 200, 201),
    ]
    assert set(collect_tuples(pairs_df, "left_copies", "right_copies", "is_match")) == {
        (61, 61, True)
    }


def test_pairs_just_above_the_candidate_threshold_are_scored(spark, area):
    def make_description(pair: int, side: int) -> str:
        return " ".join(f"p{pair}w{i}s{side * (i >= 43)}" for i in range(63))

    rows = [
        make_delivery(
            2 * pair + side, str(pair), source, description=make_description(pair, side)
        )
        for pair in range(1000)
        for side, source in enumerate(["north", "south"])
    ]
    result = duplicate_matches.match_listings(
        make_df(spark, schemas.OPPORTUNITY_FEED, rows), area
    )
    assert result.pairs.count() >= 990


def test_matches_unhinted_duplicates_but_not_similar_non_duplicates(spark, area):
    rows = make_duplicate_listings()
    result = duplicate_matches.match_listings(
        make_df(spark, schemas.OPPORTUNITY_FEED, rows), area
    )
    assert collect_tuples(
        result.pairs, "left_delivery_id", "right_delivery_id", "is_match"
    ) == [(left_id, left_id + 1, left_id < 220) for left_id in range(200, 240, 2)]
    report = result.report.head()
    assert report.recall == 1 and report.false_match_rate == 0


def test_matches_listings_with_same_external_reference_without_using_it_as_a_feature(
    spark, data_root
):
    data_dir = str(data_root / "sf0.01")
    listings_df = get_latest_rows(
        Inputs(spark, data_dir).opportunities, ["external_reference", HINT_COLUMN]
    )
    rows_by_reference = defaultdict(list)
    for row in dicts(
        listings_df.where("external_reference RLIKE '[0-9]'").orderBy("delivery_id")
    ):
        rows_by_reference[row["external_reference"]].append(row)
    expected_pairs = {
        (left["delivery_id"], right["delivery_id"])
        for group in rows_by_reference.values()
        for left, right in combinations(group, 2)
        if left["source_system"] != right["source_system"]
        and not (left[HINT_COLUMN] and right[HINT_COLUMN])
    }
    matches_df = models.learn_duplicate_matches(spark, data_dir).where("is_match")
    predicted_pairs = set(
        collect_tuples(matches_df, "left_delivery_id", "right_delivery_id")
    )
    assert len(predicted_pairs & expected_pairs) >= 0.9 * len(expected_pairs) > 0


def test_batches_deviating_from_baselines_are_flagged_as_anomalous(spark):
    normal_payload = {"title": "x" * 100, "region": "Central"}
    anomalous_batches = {
        "records": ([normal_payload] * 200, 60),
        "payload_bytes": ([normal_payload | {"title": "x" * 900}] * 20, 60),
        "null_rate": ([normal_payload | {"region": None}] * 20, 60),
        "unreadable_rate": ([normal_payload, '{"made up": "' + "x" * 120] * 10, 60),
        "run_seconds": ([normal_payload] * 20, 7200),
    }

    def compute_metrics(batches):
        rows = [
            make_record("r", p, batch_id)
            for batch_id, (payloads, _) in batches.items()
            for p in payloads
        ]
        runs = [
            audit_row(batch_id, end=at(seconds=duration))
            for batch_id, (_, duration) in batches.items()
        ]
        return batch_anomalies.compute_delivery_metrics(
            make_df(spark, schemas.RECORDS, rows), make_df(spark, schemas.AUDIT, runs)
        )

    history = {f"old-{n}": ([normal_payload] * (18 + n % 5), 55 + n) for n in range(12)}
    baselines = batch_anomalies.learn_baselines(
        compute_metrics(history | {"bad": anomalous_batches["records"]})
    )
    normal_batches = {
        "ok": ([normal_payload] * 21, 58),
        "one empty payload": ([normal_payload] * 11 + [""], 58),
        "one long payload": (
            [normal_payload] * 11 + [normal_payload | {"title": "x" * 9000}],
            58,
        ),
    }
    scores_df = batch_anomalies.score_batches(
        compute_metrics(anomalous_batches | normal_batches), baselines
    )
    flagged = collect_tuples(
        scores_df.where("is_anomalous"), "ingestion_batch_id", "measure"
    )
    assert flagged == sorted((metric, metric) for metric in anomalous_batches)
    assert scores_df.count() == len(anomalous_batches) + len(normal_batches)


def test_anomaly_and_match_scores_are_in_range_on_edge_case_tables(spark, odd_dir):
    scores = collect_tuples(
        models.learn_batch_anomalies(spark, odd_dir), "anomaly_score"
    )
    probabilities = collect_tuples(
        models.learn_duplicate_matches(spark, odd_dir), "match_probability"
    )
    assert scores and all(0 <= score < math.inf for (score,) in scores)
    assert probabilities and all(
        0 <= probability <= 1 for (probability,) in probabilities
    )
