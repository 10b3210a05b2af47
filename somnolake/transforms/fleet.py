"""Reports for device fleet management."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somnolake.functions.clinical import compliance_flag
from somnolake.functions.numbers import array_lower_median, finite_or_null, is_finite
from somnolake.functions.times import HOUR, to_micros, micros_between
from somnolake.operators.effects import compute_adjusted_unit_means
from somnolake.operators.medians import aggregate_with_median
from somnolake.operators.ordered import with_preceding
from somnolake.operators.skew import LookupTable
from somnolake.schema import SESSION_KEY
from somnolake.transforms.silver import with_instants

FRESHNESS_LIMIT = 72 * HOUR
UNKNOWN = "unknown"

BASELINE_SESSIONS = 14
MIN_BASELINE_SESSIONS = 5
SPIKE_FACTOR = 2

LEAK = "leak_rate_avg_lpm"


def compute_device_freshness(
    clean_records: DataFrame, now: datetime, threshold: timedelta = FRESHNESS_LIMIT
) -> DataFrame:
    """Compute each device's lag from session end to export, and flag devices with no recently ingested data."""
    uploads = with_instants(clean_records).withColumn(
        "lag", micros_between("session_end_utc", "source_export_ts_utc")
    )
    device_stats = aggregate_with_median(
        uploads,
        ["device_id"],
        "lag",
        F.count("*").alias("upload_count"),
        F.max("session_end_utc").alias("last_session_end_utc"),
        F.max("_ingested_at_utc").alias("last_ingested_utc"),
        F.max("lag").alias("max_lag"),
        F.count_if(F.col("lag") > to_micros(threshold)).alias("late_uploads"),
    )
    return device_stats.select(
        "device_id",
        "upload_count",
        "last_session_end_utc",
        "last_ingested_utc",
        (F.col("median") / to_micros(HOUR)).alias("median_lag_hours"),
        (F.col("max_lag") / to_micros(HOUR)).alias("max_lag_hours"),
        "late_uploads",
        (micros_between("last_ingested_utc", F.lit(now)) > to_micros(threshold)).alias(
            "is_stale"
        ),
    )


def detect_leak_spikes(sessions: DataFrame, models: DataFrame) -> DataFrame:
    """Find sessions whose leak rate exceeds twice the median of the previous 14 for the same patient and device."""
    sessions_with_leak_rate = sessions.filter(is_finite(LEAK))
    history = with_preceding(
        sessions_with_leak_rate,
        ["patient_key", "device_id"],
        "session_start_utc",
        LEAK,
        BASELINE_SESSIONS,
    )
    spikes = (
        history.filter(F.array_size("preceding") >= MIN_BASELINE_SESSIONS)
        .withColumn("baseline_lpm", array_lower_median(F.col("preceding")))
        .filter(F.col(LEAK) > SPIKE_FACTOR * F.col("baseline_lpm"))
    )
    leak_limits = LookupTable(
        models.select("device_model", "leak_limit_lpm"), "device_model"
    )
    is_over_limit = (F.col(LEAK) > F.col("leak_limit_lpm")).alias("over_limit")
    return leak_limits.join(spikes).select(
        *SESSION_KEY, "patient_key", LEAK, "baseline_lpm", is_over_limit
    )


def compute_leak_attribution(sessions: DataFrame) -> DataFrame:
    """Compute each device's mean leak rate, adjusted for patient effects such as poor mask fit."""
    patient_device_means = (
        sessions.filter(is_finite(LEAK))
        .groupBy(
            F.col("patient_key").alias("subject"), F.col("device_id").alias("unit")
        )
        .agg(F.avg(LEAK).alias("value"))
    )
    return compute_adjusted_unit_means(patient_device_means).toDF(
        "device_id", "patient_count", "observed_leak_lpm", "adjusted_leak_lpm"
    )


def with_catalogue_model(df: DataFrame, models: DataFrame) -> DataFrame:
    """Look up ``maker`` in the model catalogue, setting it and ``device_model`` to ``unknown`` for unmatched rows."""
    joined = LookupTable(models.select("device_model", "maker"), "device_model").join(
        df
    )
    model = F.when(F.col("maker").isNotNull(), F.col("device_model")).otherwise(UNKNOWN)
    return joined.withColumns(
        {"device_model": model, "maker": F.coalesce("maker", F.lit(UNKNOWN))}
    )


def build_model_rollup(sessions: DataFrame, models: DataFrame) -> DataFrame:
    """Roll up usage and leak rate by maker, model and mask type; ``detail_level`` 0 is the fleet-wide total."""
    dimensions = ["maker", "device_model", "mask_type"]
    mask_type = F.when(F.col("mask_type") != "", F.lower("mask_type")).otherwise(
        UNKNOWN
    )
    # Pre-aggregate per device and patient, because the rollup and distinct counts expand their input 12x.
    patient_device_totals = (
        with_catalogue_model(sessions, models)
        .withColumn("mask_type", mask_type)
        .groupBy(*dimensions, "device_id", "patient_key")
        .agg(
            F.count("*").alias("sessions"),
            F.sum(compliance_flag(F.col("duration_minutes"))).alias("compliant"),
            F.sum(finite_or_null(LEAK)).alias("leak_total"),
            F.count(finite_or_null(LEAK)).alias("leak_count"),
        )
    )
    totals = patient_device_totals.rollup(*dimensions).agg(
        F.sum("sessions").alias("session_count"),
        F.count_distinct("device_id").alias("device_count"),
        F.count_distinct("patient_key").alias("patient_count"),
        F.try_divide(F.sum("leak_total"), F.sum("leak_count")).alias(
            "avg_leak_rate_lpm"
        ),
        (F.sum("compliant") / F.sum("sessions")).alias("compliant_share"),
    )
    return totals.select(
        F.array_size(F.array_compact(F.array(*dimensions))).alias("detail_level"), "*"
    )
