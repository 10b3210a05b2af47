"""Build training examples from patient nights: point-in-time ``features`` and future outcomes."""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from somnolake.functions.clinical import ADHERENCE_DAYS, MODERATE_AHI, is_adherent
from somnolake.functions.numbers import clamp_to_finite, sum_or_zero
from somnolake.transforms.adherence import patient_night_window

DAYS_PER_WEEK = 7
FULL_NIGHT_MINUTES = 480


def log_ahi(ahi: Column) -> Column:
    """Log-transform AHI for modelling, so that night-to-night variance is roughly constant across levels."""
    return F.log1p(clamp_to_finite(ahi))


def _assemble_features(*columns: Column) -> Column:
    return array_to_vector(
        F.array(*(column.cast("double") for column in columns))
    ).alias("features")


def build_ahi_examples(nights_df: DataFrame) -> DataFrame:
    """For each night with an AHI, return features up to that night and the next week's mean and maximum AHI."""
    past_week = patient_night_window().rangeBetween(1 - DAYS_PER_WEEK, 0)
    past_month = patient_night_window().rangeBetween(1 - 4 * DAYS_PER_WEEK, 0)
    full_history = patient_night_window().rangeBetween(Window.unboundedPreceding, 0)
    next_week = patient_night_window().rangeBetween(1, DAYS_PER_WEEK)
    nightly_log_ahi = log_ahi(F.col("ahi"))
    is_high_ahi = (F.col("max_ahi") >= MODERATE_AHI).cast("int")
    return nights_df.filter(F.col("ahi").isNotNull()).select(
        "patient_key",
        "therapy_night",
        "ahi",
        _assemble_features(
            nightly_log_ahi,
            F.avg(nightly_log_ahi).over(patient_night_window().rowsBetween(-2, 0)),
            F.avg(nightly_log_ahi).over(past_week),
            F.avg(nightly_log_ahi).over(past_month),
            F.avg(nightly_log_ahi).over(full_history),
            log_ahi(F.max("max_ahi").over(past_week)),
            F.avg(is_high_ahi).over(past_month),
            F.count("*").over(past_week),
        ),
        F.avg("ahi").over(next_week).alias("mean_next_week"),
        F.max("max_ahi").over(next_week).alias("worst_next_week"),
    )


def build_adherence_examples(nights_df: DataFrame, label_cutoff: date) -> DataFrame:
    """Return each patient's first-week features, labelled 1 if the first 30 days failed the payer adherence rule.

    The label is null for patients who started after ``label_cutoff``, as their first 30 days may be incomplete.
    """
    day = F.col("day")
    is_compliant = F.col("compliant_night") == 1
    in_first_week = day < DAYS_PER_WEEK
    usage_ratio = F.least(F.col("total_minutes") / FULL_NIGHT_MINUTES, F.lit(1.0))
    first_night = F.min("therapy_night")
    is_non_adherent = ~is_adherent(F.count_if(is_compliant))
    return (
        nights_df.withColumn(
            "day",
            F.datediff(
                "therapy_night", F.first("therapy_night").over(patient_night_window())
            ),
        )
        .filter(day < ADHERENCE_DAYS)
        .groupBy("patient_key")
        .agg(
            first_night.alias("first_night"),
            _assemble_features(
                F.count_if(in_first_week & is_compliant),
                F.count_if(in_first_week),
                sum_or_zero(F.when(in_first_week, usage_ratio)),
                F.count_if(in_first_week & is_compliant & (day >= DAYS_PER_WEEK - 3)),
            ),
            F.when(first_night <= label_cutoff, is_non_adherent.cast("int")).alias(
                "label"
            ),
        )
    )
