"""Test that skew-resistant joins, windows and graph algorithms match their naive equivalents."""

import random
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    lit,
    repeat,
    spark_partition_id,
    when,
)

from bronzeyard.core import scratch
from bronzeyard.core.components import connected_components
from bronzeyard.core.folders import Folder
from bronzeyard.core.frames import has_small_inputs, create_literal_df
from bronzeyard.core.ordering import (
    lead_scan,
    group_ordered,
    lag_scan,
    rank_descending,
    running_max,
    running_sum,
)
from bronzeyard.core.skew import find_hot_keys, look_up
from bronzeyard.schemas import LONG, STRING, columns
from tests.support import row_multiset, collect_tuples

ROW_SCHEMA = columns(key=STRING, place=LONG, value=LONG)


@pytest.fixture
def skewed(spark):
    """Return `(rows, df)` where a third of the rows share a hot key and another third have a null key."""
    rng = random.Random(0)
    rows = [
        (["hot", None, f"k{n % 50}"][n % 3], n, rng.choice([None, n, n // 2, -n]))
        for n in range(600)
    ]
    return rows, create_literal_df(spark, rng.sample(rows, len(rows)), ROW_SCHEMA)


def test_detects_hot_keys_with_default_thresholds(spark):
    key = when(col("id") % 3 == 0, -1).otherwise(col("id"))
    df = spark.range(3_000_000).select(key.alias("key"))
    hot_keys = find_hot_keys(df, ["key"])
    assert not has_small_inputs(df)
    assert collect_tuples(df.where(hot_keys.contain(["key"])).distinct()) == [(-1,)]


def test_salt_bucket_count_scales_with_key_frequency(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "100")
    row_id = col("id")
    key = (
        when(row_id % 3 == 0, -1)
        .when(row_id % 30 == 1, -2)
        .otherwise(row_id)
        .alias("key")
    )
    hot_keys = find_hot_keys(session.range(3_000_000).select(key), ["key"])
    bucket_counts_df = (
        session.range(3)
        .select(key)
        .select("key", hot_keys.pieces_of(["key"]).alias("pieces"))
    )
    assert collect_tuples(bucket_counts_df) == [(-2, 32), (-1, 512), (2, 1)]


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, as_if_large, how):
    _, df = skewed
    dim_rows = [("hot", "H"), ("k2", "two"), (None, "none"), ("unused", "-")]
    dim_df = create_literal_df(spark, dim_rows, columns(key=STRING, name=STRING))
    salted_df = look_up(df, dim_df, ["key"], how)
    assert row_multiset(salted_df.toArrow()) == row_multiset(
        df.join(dim_df, "key", how).toArrow()
    )


def test_salted_join_distributes_hot_key_across_partitions(spark):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key")
    df = spark.range(3_000_000, numPartitions=16).select(key)
    dim_df = spark.range(3_000_000)
    joined_df = look_up(df, dim_df.toDF("key"), ["key"])
    partition_counts = (
        joined_df.groupBy(spark_partition_id()).agg(count_if(col("key") == 0)).collect()
    )
    assert sum(hot_count for _, hot_count in partition_counts) == 1_000_000
    assert max(hot_count for _, hot_count in partition_counts) <= 500_000


@pytest.mark.parametrize(
    ("count", "width", "is_broadcast"),
    [(1000, 1, True), (2_000_000, 1, False), (99, 10**6, False)],
)
def test_broadcast_depends_on_row_count_and_width_not_file_size(
    spark, tmp_path, count, width, is_broadcast
):
    keys_df = spark.range(count, numPartitions=2).toDF("key")
    writer = keys_df.withColumn("name", repeat(lit("x"), width)).write
    writer.option("parquet.writer.version", "v2").parquet(
        str(tmp_path / "t"), compression="zstd"
    )
    dim_df = spark.read.parquet(str(tmp_path / "t"))
    assert has_small_inputs(dim_df)
    joined_df = look_up(spark.range(10).toDF("key"), dim_df, ["key"])
    assert (
        "Broadcast" in joined_df._jdf.queryExecution().executedPlan().toString()
    ) == is_broadcast


@pytest.mark.parametrize("keys", [["key"], []])
def test_partitioned_windows_match_sequential_scan(skewed, as_if_large, keys):
    rows, df = skewed
    result = group_ordered(df, keys, ["place"]).scan(
        before=lag_scan("value"),
        after=lead_scan("value"),
        total=running_sum("place"),
        high=running_max("value"),
        earlier_high=running_max("value", inclusive=False),
    )

    def get_max_value(group):
        return max((value for _, _, value in group if value is not None), default=None)

    expected = []
    for row in rows:
        group = [other for other in rows if not keys or other[0] == row[0]]
        i = group.index(row)
        values = [None, *[value for _, _, value in group], None]
        total = sum(position for _, position, _ in group[: i + 1])
        running_maxima = get_max_value(group[: i + 1]), get_max_value(group[:i])
        expected.append((*row, values[i], values[i + 2], total, *running_maxima))
    assert Counter(map(tuple, result.rows.collect())) == Counter(expected)


def test_identical_rows_are_split_across_partitions(spark, as_if_large):
    df = spark.range(4000, numPartitions=8).select(
        lit("k").alias("key"), lit(1).alias("at")
    )
    numbered_df = group_ordered(df, ["key"], ["at"]).scan(n=running_sum(lit(1))).rows
    assert collect_tuples(numbered_df, "n") == [(n,) for n in range(1, 4001)]
    assert len(numbered_df.inputFiles()) > 4


def to_groups(pairs) -> set[frozenset]:
    groups = {}
    for pair in pairs:
        merged = frozenset(pair).union(*[groups.get(node, ()) for node in pair])
        groups.update(dict.fromkeys(merged, merged))
    return set(groups.values())


def test_connected_components_on_chain_star_and_random_graphs(spark, as_if_large):
    rng = random.Random(3)
    chain = rng.sample(range(300), 300)
    edges = list(zip(chain, chain[1:])) + [(1000, leaf) for leaf in range(1001, 1200)]
    edges += [
        (rng.randrange(2000, 2150), rng.randrange(2150, 2300)) for _ in range(150)
    ]
    input_edges = edges + edges[:20] + [(5000, 5000), (None, 1)]
    actual = collect_tuples(
        connected_components(
            create_literal_df(spark, input_edges, columns(a=LONG, b=LONG))
        )
    )
    assert len(actual) == len({node for edge in edges for node in edge})
    assert to_groups(actual) == to_groups(edges)


def test_long_chain_forms_single_component(spark):
    chain_df = spark.range(150_000).select("id", col("id") + 1)
    counts_df = connected_components(chain_df).agg(
        F.count("*"), count_distinct("component")
    )
    assert collect_tuples(counts_df) == [(150_001, 1)]


def test_empty_graph_has_no_components(spark):
    assert connected_components(
        create_literal_df(spark, [], columns(a=STRING, b=STRING))
    ).isEmpty()


def test_materialize_writes_to_shared_directory(spark):
    (path,) = scratch.materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert scratch.shared_folder(spark).removeprefix("file:") in path


def test_temporary_materialization_deletes_files_on_exit(spark):
    with scratch.held_briefly(spark.range(3, numPartitions=1)) as df:
        (path,) = df.inputFiles()
        assert df.count() == 3
    assert not Folder(spark, path).exists()


def test_workspace_deletes_files_and_restores_config_on_exit(spark):
    original_conf = spark.conf.get(scratch._SHUFFLE_CLEANUP_CONF)
    with scratch.workspace(spark) as workspace:
        df, count = workspace.store_counted(spark.range(3, numPartitions=1))
        (path,) = df.inputFiles()
    assert count == 3 and not Folder(spark, path).exists()
    assert spark.conf.get(scratch._SHUFFLE_CLEANUP_CONF) == original_conf


def test_cluster_requires_checkpoint_dir():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(sparkContext=cluster_context, conf={}))


@pytest.mark.parametrize("count", [0, 900])
def test_ties_across_partitions_share_rank(spark, count):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    values = [[50, None, n % 101][n % 3] for n in range(count)]
    df = create_literal_df(
        session, [("k", *row) for row in enumerate(values)], ROW_SCHEMA
    ).repartition(16)
    filled_values = [-1 if value is None else value for value in values]
    expected = [
        1 + sum(other > value for other in filled_values) for value in filled_values
    ]
    assert collect_tuples(rank_descending(df, "value", "rank"), "place", "rank") == [
        *enumerate(expected)
    ]
