"""Test model quality on held-out data and check features for look-ahead leakage."""

from datetime import date, timedelta
from random import Random

import numpy as np
import pytest

from somnolake.models import anomalies, examples, predictions
from somnolake.queries import estimates
from somnolake.queries.common import load_nights
from somnolake.queries.sql import build_statement
from somnolake.transforms.nights import patient_nights
from tests.builders import make_df, make_silver_df, upload, values
from tests.compare import assert_same_rows, run_sql
from tests.models.cohort import write_cohort

NIGHTS_CTE = f"WITH nights AS ({build_statement('patient_nights')})"
NEXT_WEEK_SQL = f"""{NIGHTS_CTE}
    SELECT
        n.patient_key, n.therapy_night, n.ahi,
        avg(later.ahi) AS actual_next_week,
        (max(later.max_ahi) >= 15)::INT AS high_ahi_next_week
    FROM nights n
    LEFT JOIN nights later ON later.patient_key = n.patient_key
        AND later.therapy_night BETWEEN n.therapy_night + 1 AND n.therapy_night + 7
    WHERE n.ahi IS NOT NULL AND n.therapy_night >= '{estimates.HOLDOUT_NIGHTS_START}'
    GROUP BY ALL
"""
FIRST_MONTH_SQL = f"""{NIGHTS_CTE}
    SELECT
        patient_key, first_night,
        sum(compliant_night) FILTER (therapy_night < first_night + 7)::INT AS first_week,
        if(first_night > '{estimates.LAST_LABELLED_START}', NULL, sum(compliant_night) < 21)::INT AS missed_adherence
    FROM (SELECT *, min(therapy_night) OVER (PARTITION BY patient_key) AS first_night FROM nights)
    WHERE first_night >= '{estimates.HOLDOUT_PATIENTS_START}' AND therapy_night < first_night + 30
    GROUP BY patient_key, first_night
"""


@pytest.fixture(scope="module", params=["made-up cohort", "sf0.1"])
def sample(request, test_data, tmp_path_factory) -> str:
    if request.param == "sf0.1":
        return str(test_data / request.param)
    data_dir = tmp_path_factory.mktemp("cohort")
    write_cohort(data_dir)
    return str(data_dir)


def check_and_join_ground_truth(
    result, sql: str, data_dir: str, keys: list[str], label: str
):
    """Validate the result's keys and labels against the reference SQL, then join the two and return the labelled rows."""
    scored = result.toArrow()
    ground_truth = run_sql(sql, data_dir)
    assert_same_rows(scored.select([*keys, label]), ground_truth.select([*keys, label]))
    assert all(column.null_count == 0 for column in scored.drop_columns(label).columns)
    return (
        scored.to_pandas()
        .merge(ground_truth.drop_columns(label).to_pandas(), on=keys)
        .dropna(subset=label)
    )


def area_under_roc(score, label) -> float:
    positives = label.sum()
    negatives = (1 - label).sum()
    return (score.rank()[label == 1].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def assert_beats_baseline(risk, label, baseline_score) -> None:
    assert risk.between(0, 1).all()
    assert area_under_roc(risk, label) >= area_under_roc(baseline_score, label) - 0.02
    assert ((risk - label) ** 2).mean() <= 0.8 * label.var(ddof=0)


def test_ahi_risk_meets_baseline_and_persists_model_and_metrics(
    spark, lake, sample, tmp_path
):
    nights = load_nights(spark, sample)
    model_dir = tmp_path / "model"
    result = predictions.predict_high_ahi(
        lake, nights, estimates.HOLDOUT_NIGHTS_START, str(model_dir)
    )
    rows = check_and_join_ground_truth(
        result,
        NEXT_WEEK_SQL,
        sample,
        ["patient_key", "therapy_night"],
        "high_ahi_next_week",
    )

    assert_beats_baseline(rows.risk, rows.high_ahi_next_week, rows.ahi)
    assert (model_dir / "metadata").is_dir()
    metrics = dict(values(lake.model_quality.read(), "metric", "value"))
    assert metrics["area_under_roc"] == pytest.approx(
        area_under_roc(rows.risk, rows.high_ahi_next_week), abs=1e-3
    )


def test_forecast_beats_persistence_baseline(spark, sample):
    result = estimates.ahi_forecast(spark, sample)
    rows = check_and_join_ground_truth(
        result,
        NEXT_WEEK_SQL,
        sample,
        ["patient_key", "therapy_night"],
        "actual_next_week",
    )
    actual = rows.actual_next_week
    assert (rows.forecast_ahi >= 0).all()
    assert (rows.forecast_ahi - actual).abs().mean() <= 0.95 * (
        rows.ahi - actual
    ).abs().mean()


def test_forecast_is_unclipped_and_finite_for_extreme_inputs(spark, lake):
    uploads = [
        upload(ahi=5_000.0),
        upload(ahi=1.7e308, patient_id="BEN", device_id="D2"),
    ]
    forecasts = predictions.forecast_ahi(
        lake, patient_nights(make_silver_df(spark, *uploads)), date(2026, 1, 1)
    )
    high, extreme = values(forecasts, "forecast_ahi")
    assert high == pytest.approx(5_000) and np.isfinite(extreme)


def test_adherence_risk_meets_baseline(spark, sample):
    result = estimates.adherence_risk_model(spark, sample)
    rows = check_and_join_ground_truth(
        result,
        FIRST_MONTH_SQL,
        sample,
        ["patient_key", "first_night"],
        "missed_adherence",
    )
    assert_beats_baseline(rows.risk, rows.missed_adherence, -rows.first_week)


def test_features_do_not_leak_future_data(spark):
    rng, first_night = Random(3), date(2026, 3, 1)
    uploads = [
        upload(
            f"{first_night + timedelta(days=day)} 22:00",
            rng.randint(60, 500),
            ahi=rng.uniform(0, 30),
        )
        for day in range(20)
    ]
    first_week, all_nights = (
        patient_nights(make_silver_df(spark, *batch))
        for batch in (uploads[:7], uploads)
    )

    def collect_ahi_features(nights) -> list:
        return [
            row.features
            for row in examples.build_ahi_examples(nights)
            .orderBy("therapy_night")
            .collect()
        ]

    assert collect_ahi_features(first_week) == collect_ahi_features(all_nights)[:7]
    assert (
        len(
            {
                examples.build_adherence_examples(nights, first_night).first().features
                for nights in (first_week, all_nights)
            }
        )
        == 1
    )


def test_single_class_training_data_falls_back_to_base_rate(spark, lake, tmp_path):
    nights = patient_nights(
        make_silver_df(
            spark,
            upload("2025-12-01 22:00"),
            upload("2026-02-01 22:00", patient_id="BEN"),
        )
    )
    scored = predictions.predict_missed_adherence(
        lake, nights, date(2026, 1, 1), date(2026, 1, 31), str(tmp_path)
    )
    assert values(scored, "missed_adherence", "risk") == [(None, pytest.approx(2 / 3))]


def test_therapy_profiles_converge_to_compact_clusters(spark, sample):
    sql = f"""
        SELECT
            patient_key,
            avg(duration_minutes) AS mean_minutes, avg(ahi) AS mean_ahi, avg(leak_rate_avg_lpm) AS mean_leak_lpm
        FROM ({build_statement("silver_sessions")})
        WHERE isfinite(ahi) AND isfinite(leak_rate_avg_lpm) GROUP BY ALL HAVING count(*) >= 7
    """
    result = estimates.therapy_profiles(spark, sample).toArrow()
    assert_same_rows(result.drop_columns("profile_id"), run_sql(sql, sample))

    patients = result.to_pandas()
    features = patients[["mean_minutes", "mean_ahi", "mean_leak_lpm"]]
    points = ((features - features.mean()) / features.std(ddof=0)).to_numpy()
    assert set(patients.profile_id) == {0, 1, 2, 3}
    centroids = np.array(
        [points[patients.profile_id == profile].mean(axis=0) for profile in range(4)]
    )
    nearest_centroid = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_centroid == patients.profile_id).mean() >= 0.98
    assert ((points - centroids[patients.profile_id]) ** 2).sum() <= 0.6 * (
        points**2
    ).sum()


def test_leak_anomalies_are_scored_relative_to_device_model(spark):
    rng = Random(4)
    devices = [
        (f"{model}-{n}", model, leak)
        for model, leak in (("tight", 5), ("vented", 30))
        for n in range(20)
    ]
    uploads = [
        upload(
            f"2026-03-{day:02} 22:00",
            device_id=device,
            device_model=model,
            leak_rate_avg_lpm=rng.gauss(leak, 1),
        )
        for device, model, leak in [*devices, ("cracked", "tight", 30)]
        for day in range(1, 15)
    ]
    device_models = make_df(
        spark,
        "device_models",
        [(model, "Maker", "cpap", 24.0) for model in ("tight", "vented")],
    )
    scores = anomalies.device_anomaly_scores(
        make_silver_df(spark, *uploads, upload(leak_rate_avg_lpm=float("nan"))),
        device_models,
    )

    ranked = values(
        scores,
        "anomaly_rank",
        "device_id",
        "main_signal",
        "is_anomalous",
        "anomaly_score",
    )
    assert [row[0] for row in ranked] == list(range(1, 43))
    assert [row[:3] for row in ranked if row[3]] == [(1, "cracked", "leak_lpm")]
    assert [row[4] for row in ranked] == sorted(
        (row[4] for row in ranked), reverse=True
    )


def test_every_device_has_finite_score_with_edge_case_rows(spark, snapshot):
    scores = estimates.device_anomaly_scores(spark, snapshot).toArrow()
    devices = run_sql(
        f"SELECT device_id, total_sessions AS session_count FROM ({build_statement('fleet_health')})",
        snapshot,
    )
    assert_same_rows(scores.select(devices.column_names), devices)
    assert np.isfinite(scores["anomaly_score"].to_numpy()).all()
