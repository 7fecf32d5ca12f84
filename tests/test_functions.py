"""Tests for column expressions. All malformed JSON here is synthetic test data."""

import json
import random
import re
from collections import Counter
from datetime import UTC, date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros

from bronzeyard import schemas
from bronzeyard.core.frames import create_literal_df
from bronzeyard.functions import json_values, scalars, times, wording
from bronzeyard.functions.draws import RandomDraws
from tests.odd_tables import (
    SPECIAL_CHARS_TEXT,
    DST_GAP_TIMESTAMP,
    INVALID_JSON_OBJECTS,
    EDGE_CASE_JSON_OBJECTS,
)
from tests.support import dicts, parse_json_object, typed, within_sampling_error


def texts(spark, values):
    return create_literal_df(
        spark, [[value] for value in values], schemas.columns(text=schemas.STRING)
    )


def apply(spark, function, values) -> dict:
    result_df = texts(spark, values).select(
        "text", function(col("text")).alias("result")
    )
    return {row["text"]: row["result"] for row in dicts(result_df)}


def corrupt_text(text: str, rng: random.Random) -> str:
    start = rng.randrange(len(text))
    end = start + rng.randrange(4)
    return text[:start] + rng.choice(["", *'{}[]",:\\ 0e.-']) + text[end:]


@pytest.mark.parametrize(
    "parse",
    [json_values.parse_all_fields, lambda text: json_values.parse_fields(text, ["a"])],
)
def test_parser_accepts_only_a_single_valid_json_object(spark, parse):
    rng = random.Random(1)
    valid_json = (
        '{"a": {"b": [1, -2.5e3, null]}, "c": "x\\"\\u00e9", "d": true, "e": [{}]}'
    )
    samples = [
        *INVALID_JSON_OBJECTS,
        *EDGE_CASE_JSON_OBJECTS,
        *[corrupt_text(valid_json, rng) for _ in range(1500)],
        "",
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": 1, "a": 2}',
        '{"_seal": [1], "fault": "x", "parts": 3}',
        '{}],"parts":[{},{}',
        "{},{}]}",
        "{}]}",
        "{},",
        '{},{"a":[1',
    ]
    parsed_df = texts(spark, samples).withColumn("fields", parse("text"))
    results = dicts(parsed_df.select("text", col("fields").isNotNull().alias("found")))
    mismatches = [
        row
        for row in results
        if row["found"] != (parse_json_object(row["text"]) is not None)
    ]
    assert (len(results), mismatches) == (len(samples), [])


def test_parsed_fields_preserve_json_types(spark):
    values = ["12", 12, 1.5, True, [1], {"k": 1}, None, SPECIAL_CHARS_TEXT]
    df = texts(spark, [json.dumps({"v": value}) for value in values])
    value = col("fields.v")
    result_df = df.withColumn("fields", json_values.parse_fields("text", ["v"])).select(
        json_values.json_type(value),
        json_values.json_string(value),
        json_values.json_number(value),
        json_values.json_boolean(value),
    )
    assert list(map(tuple, result_df.collect())) == [
        ("string", "12", None, None),
        ("number", None, 12.0, None),
        ("number", None, 1.5, None),
        ("boolean", None, None, True),
        ("array", None, None, None),
        ("object", None, None, None),
        (None, None, None, None),
        ("string", SPECIAL_CHARS_TEXT, None, None),
    ]


def test_canonicalized_objects_compare_by_value_not_formatting(spark):
    values = [
        "1",
        "1.0",
        "10e-1",
        '"1"',
        "true",
        '"true"',
        "0",
        "-0.0",
        "1e21",
        "0.1",
        "1E-1",
    ]
    values += [
        "9007199254740993",
        "9007199254740992",
        '"é"',
        '"\\u00e9"',
        '"e\\u0301"',
        "null",
    ]
    values += [
        '{"x":1,"y":[2.0,"3"]}',
        '{"y":[2,"3"],"x":1}',
        '{"y":[2,3],"x":1}',
        '{"x":null}',
    ]
    samples = [
        "{}",
        '{"a":{}}',
        '{"a":2,"a":1}',
        *[f'{{"a": {value}}}' for value in values],
    ]
    parsed_df = texts(spark, samples).withColumn(
        "fields", json_values.parse_all_fields("text")
    )
    canonical_col = json_values.canonicalize_object(col("fields"))
    canonical_forms = dict(parsed_df.select("text", canonical_col).collect())

    def normalize(text):
        return typed(
            {key: value for key, value in json.loads(text).items() if value is not None}
        )

    for sample in samples:
        assert [
            other
            for other in samples
            if canonical_forms[other] == canonical_forms[sample]
        ] == [other for other in samples if normalize(other) == normalize(sample)]


def test_serialized_json_has_recursively_sorted_keys(spark):
    df = spark.sql(
        """SELECT 1 AS z, array(named_struct('b', 1, 'a', NULL)) AS list, map('y', 1, 'x', 2) AS m,
        CAST(NULL AS string) AS gone, TIMESTAMP_NTZ '2026-03-08 02:30:00.123456' AS at"""
    )
    payload = json_values.sorted_struct(df.schema)
    json_cols = [
        json_values.to_json_text(payload, keep_nulls) for keep_nulls in (True, False)
    ]
    with_nulls, without_nulls = df.select(*json_cols).head()
    prefix = '{"at":"2026-03-08T02:30:00.123456",'
    assert (
        with_nulls
        == prefix + '"gone":null,"list":[{"a":null,"b":1}],"m":{"x":2,"y":1},"z":1}'
    )
    assert without_nulls == prefix + '"list":[{"b":1}],"m":{"x":2,"y":1},"z":1}'


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (scalars.strip_white_space, {"\t a b \n": "a b", "　": "", "​a": "​a"}),
        (
            scalars.parse_integer,
            {"+07": 7, "-1": -1, "1.0": None, "1\n": None, "9" * 19: None},
        ),
        (
            scalars.parse_decimal,
            {"-1.50": -1.5, "3": 3.0, "1e3": None, ".5": None, "NaN": None},
        ),
        (
            scalars.parse_iso_date,
            {
                "2024-02-29": date(2024, 2, 29),
                "2026-02-29": None,
                "2026-2-01": None,
                None: None,
            },
        ),
    ],
)
def test_scalar_parsing_is_strict(spark, function, expected):
    assert apply(spark, function, expected) == expected


def test_time_arithmetic_ignores_session_timezone(spark):
    start = times.time_literal(DST_GAP_TIMESTAMP)
    end = datetime(2026, 3, 8, 5, 30, tzinfo=timezone(timedelta(hours=1)))
    result_df = spark.range(1).select(
        times.seconds_between(start, times.time_literal(end)),
        unix_micros(times.to_zoned_timestamp(start)),
    )
    since_epoch = DST_GAP_TIMESTAMP.replace(tzinfo=UTC) - datetime.fromtimestamp(0, UTC)
    assert tuple(result_df.head()) == (
        7199.876544,
        since_epoch // timedelta(microseconds=1),
    )


def test_shingles_cover_the_whole_text(spark):
    long_text = " ".join(f"w{i}" for i in range(20_000))
    samples = ["", "two words", "a-b c, A B_C", SPECIAL_CHARS_TEXT, long_text]
    shingle_counts = apply(
        spark, lambda text: F.size(wording.shingles(wording.words(text), 3)), samples
    )
    for text in samples:
        words = re.findall(r"[^\W_]+", text.lower())
        assert shingle_counts[text] == len(set(zip(words, words[1:], words[2:])))


def collect_random_draws(spark, num_partitions, seed=42):
    draws = RandomDraws(seed, "id")
    df = spark.range(20_000, numPartitions=num_partitions).select(
        "id",
        draws.integer("die", 1, 6).alias("die"),
        draws.choice("side", ["heads", "tails"]).alias("side"),
        draws.weighted_choice("size", {"s": 7, "never": 0, "m": 2, "l": 1}).alias(
            "size"
        ),
        draws.chance("rare", 0.07).alias("rare"),
        draws.amount("price", 10, 20).alias("price"),
    )
    return dicts(df)


def test_random_draws_depend_only_on_seed_and_key(spark):
    assert (
        collect_random_draws(spark, 1)
        == collect_random_draws(spark, 7)
        != collect_random_draws(spark, 7, seed=43)
    )


def test_random_draws_are_independent_and_match_expected_distribution(spark):
    rows = collect_random_draws(spark, 3)
    outcomes = Counter(
        (row["die"], row["side"], row["size"], row["rare"]) for row in rows
    )
    assert {outcome[0] for outcome in outcomes} == {1, 2, 3, 4, 5, 6}
    for (_, _, size, rare), count in outcomes.items():
        probability = (
            {"s": 0.7, "m": 0.2, "l": 0.1}[size] * (0.07 if rare else 0.93) / 12
        )
        assert within_sampling_error(count, len(rows), probability)
    assert all(
        10 <= row["price"] <= 20 and row["price"] == round(row["price"], 2)
        for row in rows
    )


def test_random_draws_reject_invalid_arguments(spark):
    draws = RandomDraws(1, "id")
    with pytest.raises(ValueError):
        draws.chance("x", 1.5)
    with pytest.raises(ValueError):
        draws.choice("x", [])
    with pytest.raises(ValueError):
        draws.weighted_choice("x", {"a": 2, "b": -1})
