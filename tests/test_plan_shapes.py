"""Tests for the physical plan properties that determine whether a query scales on a large cluster."""

import re

import pytest

from somnolake.queries.index import all_queries
from somnolake.transforms.silver import RECENCY_COLUMNS, UPLOAD_ORDER

# Maximum number of shuffles per query, from raw records to the final result.
SHUFFLE_BUDGETS = {
    "dq_flags": 0,
    "silver_events": 0,
    "silver_sessions": 1,
    "compliance_summary": 1,
    "local_time": 1,
    "events_conformed": 1,
    "nest_events": 1,
    "event_clusters": 1,
    "ahi_from_events": 1,
    "event_type_indices": 2,
    "fleet_health": 2,
    "patient_nights": 3,
    "adherence_30d": 3,
    "stitch_sessions": 3,
}


@pytest.fixture
def plan_of(spark, snapshot, capsys):
    def explain(query_name: str, data_dir: str = snapshot) -> str:
        all_queries()[query_name](spark, data_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def steps(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(("name", "budget"), SHUFFLE_BUDGETS.items())
def test_shuffles_stay_within_budget(plan_of, name, budget):
    plan = plan_of(name)
    assert plan.count("device_sessions.parquet") == 1
    assert steps(plan).count("Exchange") <= budget


@pytest.mark.parametrize(
    ("name", "budget"),
    [
        ("ahi_trend", 4),
        ("overlapping_sessions", 11),
        ("assignment_as_of", 6),
        ("consent_filter", 11),
    ],
)
def test_skew_handling_stays_within_shuffle_budget_and_avoids_expensive_operators(
    plan_of, name, budget
):
    plan = plan_of(name)
    assert steps(plan).count("Exchange") <= budget
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition|Python|InPandas|InArrow", plan
    )


def test_sessions_are_partially_deduplicated_before_shuffle(plan_of):
    operators = steps(plan_of("silver_sessions"))
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


@pytest.mark.parametrize(
    "name", ["silver_sessions", "dq_clean", "ahi_from_events", "layer_reconciliation"]
)
def test_unused_event_fields_are_pruned_from_scans(plan_of, test_data, name):
    read_schemas = re.findall(
        "ReadSchema: .*", plan_of(name, str(test_data / "sf0.001"))
    )
    assert read_schemas and not any("event_id" in schema for schema in read_schemas)


def test_dedupe_report_prunes_tiebreaker_columns_before_shuffle(plan_of):
    (shuffle_input,) = re.findall(r"\) Exchange\nInput .*", plan_of("dedupe_latest"))
    assert (
        tuple(name for name in UPLOAD_ORDER if f"{name}#" in shuffle_input)
        == RECENCY_COLUMNS
    )


@pytest.mark.parametrize(
    "name", ["event_clusters", "event_type_indices", "telemetry_export_reconcile"]
)
def test_event_arrays_are_aggregated_before_shuffle(plan_of, name):
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", plan_of(name))
    assert shuffle_inputs and not any(
        "events#" in columns for columns in shuffle_inputs
    )
