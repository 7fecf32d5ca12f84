import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from bronzeyard.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import table
from tests.support import collect_tuples

SCHEMA = "doc_id long, site string, bytes long"


@pytest.fixture(scope="module")
def rows():
    """Return skewed data where one site accounts for a third of the rows."""
    rng = random.Random(0)
    base_rows = [
        (
            n,
            f"site{rng.randrange(4000)}" if n % 3 else "hot",
            int(rng.lognormvariate(5, 1.2)),
        )
        for n in range(6000)
    ]
    return (
        base_rows
        + base_rows[:9]
        + [(None, None, 10), (7000, None, None), (7001, "", -4)]
    )


def get_shard_loads(assigned_df, rows) -> Counter:
    actual = collect_tuples(assigned_df, "doc_id", "site", "bytes", "shard", "slot")
    assert Counter(row[:3] for row in actual) == Counter(rows)
    assert len({(site, shard) for _, site, _, shard, _ in actual}) == len(
        {row[1] for row in rows}
    )
    loads, slots = Counter(), defaultdict(list)
    for _, _, size, shard, slot in actual:
        loads[shard] += max(size or 0, 0)
        slots[shard].append(slot)
    assert all(
        sorted(shard_slots) == [*range(len(shard_slots))]
        for shard_slots in slots.values()
    )
    return loads


def test_single_partition_matches_greedy_lpt_schedule(spark, rows):
    group_sizes, expected = Counter(), [0] * 7
    for _, site, size in rows:
        group_sizes[site] += max(size or 0, 0)
    for size in sorted(group_sizes.values(), reverse=True):
        expected[expected.index(min(expected))] += size
    loads = get_shard_loads(
        assign_shards(table(spark, rows, SCHEMA), 7, "site", "bytes"), rows
    )
    assert sorted(loads.values()) == sorted(expected)


def test_parallel_assignment_is_balanced_and_deterministic_with_hot_key(
    spark, rows, as_if_large
):
    first_df, second_df = (
        assign_shards(
            table(spark, rows, SCHEMA, num_partitions),
            7,
            "site",
            "bytes",
            lane_groups=200,
        )
        for num_partitions in (2, 5)
    )
    *other_loads, hot_load = sorted(get_shard_loads(first_df, rows).values())
    assert hot_load == sum(size for _, site, size in rows if site == "hot")
    assert len(other_loads) == 6 and max(other_loads) <= 1.005 * min(other_loads)
    assert collect_tuples(first_df, "doc_id", "shard", "slot") == collect_tuples(
        second_df, "doc_id", "shard", "slot"
    )


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    input_df = table(spark, [(n, str(n), 0) for n in range(30)], SCHEMA)
    write_shards(assign_shards(input_df, 3, "site", "bytes"), str(tmp_path / "out"))
    for shard in range(3):
        files = sorted(tmp_path.glob(f"out/shard={shard}/*.parquet"))
        assert pq.read_table(files)["slot"].to_pylist() == [*range(10)]


def test_empty_input_produces_no_shards(spark):
    assert assign_shards(table(spark, [], SCHEMA), 3, "site", "bytes").isEmpty()
