"""Residual apnea severity classification and trends."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from somnolake.functions.clinical import MILD_AHI, severity_band
from somnolake.functions.numbers import finite_or_null, is_finite, weighted_mean
from somnolake.functions.times import utc_month
from somnolake.operators.medians import aggregate_with_median
from somnolake.schema import SESSION_KEY
from somnolake.transforms.adherence import patient_night_window

FLOAT_TOLERANCE = 1e-9

# The pressure range of therapy devices, and the minimum sessions needed to compare a pressure level.
PRESSURE_RANGE_CMH2O = (4, 30)
MIN_SESSIONS_AT_PRESSURE = 3


def assign_severity_bands(sessions: DataFrame) -> DataFrame:
    """Assign each session a severity band and check whether the device-reported label matches."""
    band = severity_band(F.col("ahi"))
    return sessions.select(
        *SESSION_KEY,
        "patient_key",
        "ahi",
        "severity_label_device",
        band.alias("severity_band"),
        (F.lower(F.trim("severity_label_device")) == band).alias("label_agrees"),
    )


def count_band_transitions(sessions: DataFrame) -> DataFrame:
    """Count patients per month-over-month severity band transition, based on monthly median AHI."""
    scored = sessions.filter(is_finite("ahi")).withColumn(
        "from_month", utc_month("session_start_utc")
    )
    medians = aggregate_with_median(scored, ["patient_key", "from_month"], "ahi")

    patient_window = Window.partitionBy("patient_key").orderBy("from_month")
    has_next_month = F.lead("from_month").over(patient_window) == F.add_months(
        "from_month", 1
    )
    to_band = F.when(
        has_next_month, F.lead("from_band").over(patient_window)
    ).otherwise("no_data")
    from_band_window = Window.partitionBy("from_month", "from_band")
    return (
        medians.withColumn("from_band", severity_band(F.col("median")))
        .withColumn("to_band", to_band)
        .groupBy("from_month", "from_band", "to_band")
        .agg(F.count("*").alias("patients"))
        .withColumn(
            "patient_share",
            F.col("patients") / F.sum("patients").over(from_band_window),
        )
    )


def build_trend_features(nights: DataFrame) -> DataFrame:
    """Compute each scored night's rolling 7-day AHI mean and slope, and the change since the previous scored night."""
    window_7d = patient_night_window().rangeBetween(-6, 0)
    features = nights.filter(F.col("ahi").isNotNull()).select(
        "patient_key",
        "therapy_night",
        "ahi",
        F.count("*").over(window_7d).cast("int").alias("nights_7d"),
        F.avg("ahi").over(window_7d).alias("ahi_mean_7d"),
        F.regr_slope("ahi", F.unix_date("therapy_night"))
        .over(window_7d)
        .alias("ahi_slope_7d"),
        (F.col("ahi") - F.lag("ahi").over(patient_night_window())).alias("ahi_change"),
        F.datediff(
            "therapy_night", F.lag("therapy_night").over(patient_night_window())
        ).alias("days_since_previous"),
    )
    return features.withColumns(
        {
            name: _zero_within_tolerance(F.col(name))
            for name in ("ahi_slope_7d", "ahi_change")
        }
    )


def compute_pressure_response(sessions: DataFrame) -> DataFrame:
    """Aggregate AHI and leak rate per patient and integer pressure level for clinical titration review.

    ``is_lowest_effective`` marks the lowest pressure with enough sessions and a normal AHI.
    """
    minutes = F.col("duration_minutes")
    is_effective = (F.col("session_count") >= MIN_SESSIONS_AT_PRESSURE) & (
        F.col("ahi") < MILD_AHI
    )
    min_effective_pressure = F.min(F.when(is_effective, F.col("pressure_cmh2o"))).over(
        Window.partitionBy("patient_key")
    )
    return (
        sessions.filter(
            is_finite("ahi")
            & F.col("pressure_avg_cmh2o").between(*PRESSURE_RANGE_CMH2O)
        )
        .groupBy(
            "patient_key",
            F.floor("pressure_avg_cmh2o").cast("int").alias("pressure_cmh2o"),
        )
        .agg(
            F.count("*").alias("session_count"),
            (F.sum(minutes) / 60).alias("therapy_hours"),
            weighted_mean(F.col("ahi"), minutes).alias("ahi"),
            weighted_mean(finite_or_null("leak_rate_avg_lpm"), minutes).alias(
                "leak_rate_lpm"
            ),
        )
        .withColumn(
            "is_lowest_effective",
            F.col("pressure_cmh2o").eqNullSafe(min_effective_pressure),
        )
    )


def _zero_within_tolerance(difference: Column) -> Column:
    """Set values within ``FLOAT_TOLERANCE`` of zero to zero, so floating-point error is not reported as a trend."""
    return F.when(F.abs(difference) <= FLOAT_TOLERANCE, 0.0).otherwise(difference)
