"""Tests comparing sketch-based approximations with exact results."""

import math

import pytest

from somnolake.queries import estimates
from somnolake.queries.common import SALT
from somnolake.queries.sql import build_statement
from somnolake.transforms.estimates import MEASURES, QUANTILES
from tests.builders import values
from tests.compare import run_sql

SESSIONS_CTE = f"WITH sessions AS ({build_statement('silver_sessions')})"


@pytest.fixture(params=["odd rows", "sf0.1"])
def data_dir(request, snapshot, test_data) -> str:
    return snapshot if request.param == "odd rows" else str(test_data / request.param)


def test_active_counts_are_within_five_percent(spark, data_dir):
    sql = f"""{SESSIONS_CTE}
        SELECT
            day AS session_date,
            count(*) FILTER (session_start_utc::DATE = day) AS session_count,
            count(DISTINCT patient_key) FILTER (session_start_utc::DATE = day) AS patients_1d,
            count(DISTINCT patient_key) AS patients_30d,
            count(DISTINCT device_id) AS devices_30d
        FROM (SELECT DISTINCT session_start_utc::DATE AS day FROM sessions)
        JOIN sessions ON session_start_utc::DATE BETWEEN day - 29 AND day
        GROUP BY day ORDER BY day
    """
    estimated = sorted(estimates.approx_active_patients(spark, data_dir).collect())
    for row, exact in zip(estimated, run_sql(sql, data_dir).to_pylist(), strict=True):
        assert (row.session_date, row.session_count) == (
            exact["session_date"],
            exact["session_count"],
        )
        for name in ("patients_1d", "patients_30d", "devices_30d"):
            assert row[name] == pytest.approx(exact[name], rel=0.05)


def test_percentile_rank_error_is_within_one_percent(spark, data_dir):
    sql = f"""{SESSIONS_CTE}
        SELECT coalesce(device_model, 'unknown') AS model, measure, list(value ORDER BY value) AS sorted
        FROM (UNPIVOT sessions ON {", ".join(MEASURES)} INTO NAME measure VALUE value)
        WHERE isfinite(value) GROUP BY ALL
    """
    exact = {
        (row["model"], row["measure"]): row["sorted"]
        for row in run_sql(sql, data_dir).to_pylist()
    }
    estimated = estimates.approx_measure_percentiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in estimated) == sorted(exact)
    for row in estimated:
        sorted_values = exact[row[:2]]
        count = row.value_count
        assert (count, row.min_value, row.max_value) == (
            len(sorted_values),
            sorted_values[0],
            sorted_values[-1],
        )
        for name, quantile in QUANTILES.items():
            min_rank = max(math.floor((quantile - 0.01) * count), 1)
            max_rank = min(math.ceil((quantile + 0.01) * count), count)
            assert (
                sorted_values[min_rank - 1] <= row[name] <= sorted_values[max_rank - 1]
            )


def test_finds_all_frequent_ids_and_pseudonymizes_patients(spark, data_dir):
    sql = f"""
        SELECT kind, id, count(*)
        FROM (
            UNPIVOT (SELECT sha256(patient_id || '{SALT}') AS patient, device_id AS device FROM device_sessions)
            ON patient, device INTO NAME kind VALUE id
        )
        GROUP BY ALL HAVING count(*) > 0.01 * (SELECT count(*) FROM device_sessions) ORDER BY ALL
    """
    exact = [tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()]
    assert exact
    assert (
        values(
            estimates.approx_frequent_ids(spark, data_dir),
            "id_kind",
            "id_value",
            "estimated_rows",
        )
        == exact
    )
