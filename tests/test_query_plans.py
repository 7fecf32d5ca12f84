"""Tests for the physical plan properties that jobs need to scale on a large cluster."""

import re
from unittest.mock import Mock

import pytest

from bronzeyard import Inputs, ingest, schemas
from bronzeyard.functions.times import time_literal
from bronzeyard.operators import history
from bronzeyard.operators.envelope import accepted_records, build_arrivals, with_lineage
from bronzeyard.operators.manifest import build_manifest
from bronzeyard.plans import estimates, ingestion, matching, quality, records, reports
from bronzeyard.plans.recovery import count_area_rows
from tests.support import (
    START,
    make_delivery,
    feeds,
    make_df,
    make_record,
    registry,
    collect_tuples,
)


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_envelope_plan_has_no_shuffle_or_python_udf(spark, odd_dir, plan_of):
    inputs = Inputs(spark, odd_dir)
    arrivals_df = build_arrivals(inputs.feeds, build_manifest(inputs.registry), "b1")
    plan = plan_of(
        accepted_records(with_lineage(arrivals_df, time_literal(START), "live", False))
    )
    assert "BroadcastHashJoin" in plan
    assert not re.search("hashpartitioning|Python|Arrow", plan)


def test_reject_filter_is_pushed_down_to_feed_scans(
    spark, area, odd_dir, plan_of, monkeypatch
):
    inputs = Inputs(spark, odd_dir)
    put_spy = Mock(wraps=area.rejects.put)
    monkeypatch.setattr(area.rejects, "put", put_spy)
    ingest(area, inputs.feeds, inputs.registry)
    plan = plan_of(*put_spy.call_args.args)
    assert len(re.findall(r"PushedFilters: .*IsNull\(source_record_id\)", plan)) == 2


@pytest.mark.parametrize(
    "job",
    [
        reports.bronze_validation_counts,
        reports.records_by_batch,
        reports.reconcile_manifest_counts,
        reports.reconcile_audit_to_records,
        ingestion.batch_gate_status,
        quality.record_number_gaps,
    ],
)
def test_count_jobs_prune_payload_column(spark, odd_dir, plan_of, job):
    assert "raw_payload_json" not in plan_of(job(spark, odd_dir))


@pytest.mark.parametrize(
    "job",
    [
        estimates.approx_heavy_buyers,
        matching.cross_source_duplicate_groups,
        quality.payload_schema_drift,
        quality.feed_field_profile,
        records.current_buyers,
        records.records_as_of,
        records.opportunity_buyer_denormalize,
    ],
)
def test_jobs_use_partial_aggregation_and_avoid_cross_joins(
    spark, odd_dir, plan_of, job
):
    plan = plan_of(job(spark, odd_dir))
    assert "partial_" in plan
    assert not re.search("Cartesian|NestedLoop|Python", plan)


def test_entity_filter_is_pushed_down_and_json_is_parsed_once(spark, odd_dir, plan_of):
    plan = plan_of(records.current_buyers(spark, odd_dir))
    assert re.search(r"PushedFilters: .*EqualTo\(entity_type,buyers\)", plan)
    assert plan.count("from_json(") == 1


@pytest.mark.parametrize("operator", [history.field_changes, history.versions])
def test_history_operators_shuffle_each_payload_once(spark, odd_dir, plan_of, operator):
    plan = plan_of(operator(Inputs(spark, odd_dir).records))
    exchange_input = re.search(r"\) Exchange\nInput (.*)", plan)[1]
    expected_columns = [*schemas.RECORD_KEY, *schemas.DELIVERY_ORDER]
    assert sorted(re.findall(r"(\w+)#", exchange_input)) == sorted(expected_columns)


def test_count_area_rows_uses_single_aggregation(spark, area, plan_of):
    assert collect_tuples(count_area_rows(area)) == [(0, 0, 0)]
    rows = [make_delivery(1, "a"), make_delivery(1, "a"), make_delivery(2, None)]
    ingest(area, feeds(spark, rows), registry(spark, "north"))
    area.records.put(
        make_df(spark, schemas.RECORDS, [make_record("without a raw line")])
    )
    assert plan_of(count_area_rows(area)).count(") Exchange") == 1
    assert collect_tuples(count_area_rows(area)) == [(3, 2, 1)]


def test_read_batch_prunes_other_partitions(spark, area):
    area.records.put(
        make_df(
            spark, schemas.RECORDS, [make_record("a", batch=batch) for batch in "xyz"]
        )
    )
    assert len(area.records.folders()) == 3
    assert len(area.records.read_batch("y").inputFiles()) == 1
