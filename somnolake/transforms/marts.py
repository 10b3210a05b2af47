"""The three gold marts, each built from silver sessions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from somnolake.functions.clinical import compliance_flag
from somnolake.functions.numbers import exact_mean, finite_or_null, to_fixed_decimal
from somnolake.functions.times import DAY, utc_date
from somnolake.operators.trailing import with_trailing_sums

# The seven-night window covers the current session and all sessions that started in the preceding six days.
TREND_LOOKBACK = 6 * DAY
# Values that overflow a decimal are summed as doubles, divided by this factor to keep the sum finite.
_OVERFLOW_SCALE = 2.0**64

COMPLIANCE_MEASURES = (
    "duration_minutes",
    "ahi",
    "avg_spo2_pct",
    "min_spo2_pct",
    "leak_rate_avg_lpm",
)
TREND_INPUTS = ("patient_key", "session_start_utc", "ahi", "severity_label_device")


def session_date() -> Column:
    """Return the UTC date of the session start."""
    return utc_date("session_start_utc").alias("session_date")


def compliance_summary(sessions: DataFrame) -> DataFrame:
    """Flag individual sessions of at least four hours. For nightly totals, see ``nights.patient_nights``."""
    compliant_flag = compliance_flag(F.col("duration_minutes")).alias("compliant_night")
    return sessions.select(
        "patient_key", "device_id", session_date(), *COMPLIANCE_MEASURES, compliant_flag
    )


def with_rolling_ahi(
    sessions: DataFrame, partition_keys: Sequence[str] = ("patient_key",)
) -> DataFrame:
    """Add ``ahi_7night_avg``, the exact mean of finite AHI values in the trailing window, rounded to two decimals."""
    ahi = finite_or_null("ahi")
    decimal_ahi = to_fixed_decimal(F.col("ahi"))
    sum_columns = {
        "_ahi_count": ahi.isNotNull().cast("int"),
        "_ahi_total": decimal_ahi,
        "_huge_total": F.when(decimal_ahi.isNull(), ahi / _OVERFLOW_SCALE),
    }
    lookback_seconds = int(TREND_LOOKBACK.total_seconds())
    sessions_with_sums = with_trailing_sums(
        sessions,
        partition_keys,
        F.unix_seconds("session_start_utc"),
        lookback_seconds,
        sum_columns,
    )
    overflow_term = F.try_divide("_huge_total", "_ahi_count") * _OVERFLOW_SCALE
    mean = (
        exact_mean(F.col("_ahi_total"), F.col("_ahi_count"), decimals=2) + overflow_term
    )
    return sessions_with_sums.withColumn("ahi_7night_avg", mean).drop(*sum_columns)


def select_trend_columns(sessions: DataFrame) -> DataFrame:
    """Select the trend mart columns from sessions that already have ``ahi_7night_avg``."""
    return sessions.select(
        "patient_key", session_date(), "ahi", "ahi_7night_avg", "severity_label_device"
    )


def ahi_trend(sessions: DataFrame) -> DataFrame:
    """Compute each patient's rolling seven-night mean AHI at every session."""
    return select_trend_columns(with_rolling_ahi(sessions.select(*TREND_INPUTS)))


def aggregate_device_totals(sessions: DataFrame, *extra_keys: Column) -> DataFrame:
    """Compute mergeable partial aggregates for the fleet mart, grouped by device and ``extra_keys``."""
    return sessions.groupBy("device_id", *extra_keys).agg(
        F.max("session_start_utc").alias("last_session_start_utc"),
        F.count("*").alias("session_count"),
        F.sum("leak_rate_avg_lpm").alias("leak_sum"),
        F.count("leak_rate_avg_lpm").alias("leak_count"),
    )


def build_fleet_health_from_totals(totals: DataFrame) -> DataFrame:
    """Build the fleet mart by merging all ``aggregate_device_totals`` rows for each device."""
    return totals.groupBy("device_id").agg(
        F.max("last_session_start_utc").alias("last_session_start_utc"),
        F.sum("session_count").alias("total_sessions"),
        F.try_divide(F.sum("leak_sum"), F.sum("leak_count")).alias("avg_leak_rate_lpm"),
    )


def fleet_health(sessions: DataFrame) -> DataFrame:
    """Compute each device's latest session start, total session count and average leak rate."""
    return build_fleet_health_from_totals(aggregate_device_totals(sessions))
