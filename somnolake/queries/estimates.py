"""Approximate aggregation and ML queries, validated by error tolerance rather than exact equality."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from somnolake.models import anomalies, predictions, profiles
from somnolake.queries.common import (
    SALT,
    load_bronze,
    create_lake,
    load_nights,
    load_sessions,
)
from somnolake.sources.snapshots import load
from somnolake.transforms import estimates

HOLDOUT_NIGHTS_START = date(2026, 2, 22)
HOLDOUT_PATIENTS_START = date(2026, 1, 1)
# Patients who started later cannot be labelled: the snapshot ends before their first 30 days plus upload lag.
LAST_LABELLED_START = date(2026, 2, 28)


def approx_active_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active patient and device counts for each date and its trailing 30-day window."""
    return estimates.estimate_active_patients(load_sessions(spark, data_dir))


def approx_measure_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of AHI, oxygen saturation, leak, pressure and usage per device model."""
    sessions = load_sessions(spark, data_dir)
    return estimates.estimate_measure_percentiles(sessions)


def approx_frequent_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs that appear in over 1% of uploads. These are placeholders rather than real patients or devices."""
    return estimates.find_frequent_ids(load_bronze(spark, data_dir), SALT)


def ahi_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the risk of a moderate or severe session in the week after each holdout night."""
    lake = create_lake(spark)
    nights = load_nights(spark, data_dir)
    return predictions.predict_high_ahi(
        lake, nights, HOLDOUT_NIGHTS_START, f"{lake.root}/models/ahi_risk"
    )


def ahi_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecast and actual mean AHI for the week after each holdout night."""
    return predictions.forecast_ahi(
        create_lake(spark), load_nights(spark, data_dir), HOLDOUT_NIGHTS_START
    )


def adherence_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each holdout patient's risk of failing the payer adherence rule from their first week of therapy."""
    lake = create_lake(spark)
    nights = load_nights(spark, data_dir)
    model_folder = f"{lake.root}/models/adherence_risk"
    return predictions.predict_missed_adherence(
        lake, nights, HOLDOUT_PATIENTS_START, LAST_LABELLED_START, model_folder
    )


def therapy_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster patients into four profiles by usage, residual AHI and leak."""
    return profiles.build_therapy_profiles(load_sessions(spark, data_dir))


def device_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all devices by anomaly score relative to devices of the same model."""
    sessions = load_sessions(spark, data_dir)
    return anomalies.device_anomaly_scores(
        sessions, load(spark, data_dir, "device_models")
    )
