"""Tests comparing each deterministic query with its reference SQL, on sample data with added edge-case rows."""

from functools import partialmethod

import pyarrow.parquet as pq
import pytest

from somnolake.operators import keys
from somnolake.operators.skew import LookupTable
from somnolake.queries.index import all_queries
from somnolake.queries.sql import has_statement, build_statement
from somnolake.sources.snapshots import INPUT_SCHEMAS
from tests.compare import assert_same_rows, run_sql

QUERIES = all_queries()


@pytest.fixture(scope="module")
def empty_snapshot(snapshot, tmp_path_factory) -> str:
    snapshot_dir = tmp_path_factory.mktemp("empty")
    for name in INPUT_SCHEMAS:
        pq.write_table(
            pq.read_schema(f"{snapshot}/{name}.parquet").empty_table(),
            snapshot_dir / f"{name}.parquet",
        )
    return str(snapshot_dir)


@pytest.mark.parametrize("name", list(filter(has_statement, QUERIES)))
def test_query_matches_reference_sql(spark, snapshot, name):
    expected = run_sql(build_statement(name), snapshot)
    assert expected.num_rows > 0
    assert_same_rows(QUERIES[name](spark, snapshot), expected)


@pytest.mark.parametrize("name", ["stream_device_status", "stream_desaturation_alerts"])
def test_query_matches_reference_sql_with_large_layout(
    spark, snapshot, large_layout, name
):
    assert_same_rows(
        QUERIES[name](spark, snapshot), run_sql(build_statement(name), snapshot)
    )


def test_compaction_changes_only_file_count(spark, snapshot):
    monthly_stats = QUERIES["bronze_compaction"](spark, snapshot).toArrow()
    content_stats = monthly_stats.drop_columns(["files_before", "files_after"])
    assert_same_rows(content_stats, run_sql(build_statement("ingest_months"), snapshot))
    for month in monthly_stats.to_pylist():
        assert month["files_after"] == (
            1 if month["compacted"] else month["files_before"]
        )


@pytest.mark.parametrize(
    "name",
    [
        "clock_drift_correction",
        "reidentify_audited",
        "pseudonym_rotation",
        "stream_replay_dedupe",
    ],
)
def test_query_matches_reference_sql_above_broadcast_thresholds(
    spark, snapshot, monkeypatch, name
):
    monkeypatch.setattr(
        LookupTable, "__init__", partialmethod(LookupTable.__init__, broadcast_up_to=0)
    )
    monkeypatch.setattr(keys, "MAX_BROADCAST_HASHES", 0)
    assert_same_rows(
        QUERIES[name](spark, snapshot), run_sql(build_statement(name), snapshot)
    )


@pytest.mark.parametrize(
    "name",
    [
        "medallion_daily_run",
        "quality_gate_abort",
        "fleet_model_rollup",
        "device_sharing_groups",
        "stream_desaturation_alerts",
        "stream_device_status",
        "export_jsonl",
        "landing_backlog_archive",
        "ingest_rollback",
        "telemetry_export_reconcile",
    ],
)
def test_query_matches_reference_sql_on_empty_input(spark, empty_snapshot, name):
    assert_same_rows(
        QUERIES[name](spark, empty_snapshot),
        run_sql(build_statement(name), empty_snapshot),
    )


@pytest.mark.parametrize("name", [name for name in QUERIES if not has_statement(name)])
def test_estimates_and_models_return_no_rows_on_empty_input(
    spark, empty_snapshot, name
):
    assert QUERIES[name](spark, empty_snapshot).collect() == []
