"""Therapy adherence metrics computed from the output of ``nights.patient_nights``.

The input has one row per patient and date, so each patient's window partition is bounded by the number of days.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from somnolake.functions.clinical import ADHERENCE_DAYS, is_adherent
from somnolake.functions.numbers import lower_median
from somnolake.functions.pseudonyms import patient_key

MIN_GAP_NIGHTS = 3


def patient_night_window() -> WindowSpec:
    """Return a per-patient window ordered by night, with range frames measured in calendar days."""
    return Window.partitionBy("patient_key").orderBy(F.unix_date("therapy_night"))


def _adherence_window() -> WindowSpec:
    return patient_night_window().rangeBetween(1 - ADHERENCE_DAYS, 0)


def compute_rolling_adherence(nights: DataFrame) -> DataFrame:
    """Evaluate the payer adherence rule for each 30-day period that has usage and ends by the patient's last night."""
    # Generate rows for the unused dates after each night, as long as a period ending on that date includes the night.
    days_to_next = F.datediff(
        F.lead("therapy_night").over(patient_night_window()), "therapy_night"
    )
    idle_days = F.least(F.coalesce(days_to_next, F.lit(1)), F.lit(ADHERENCE_DAYS)) - 1
    date_spine = (
        nights.withColumn("idle_days", idle_days)
        .withColumn("days_after", F.explode(F.sequence(F.lit(0), "idle_days")))
        .select(
            "patient_key",
            F.date_add("therapy_night", "days_after").alias("therapy_night"),
            F.when(F.col("days_after") == 0, F.col("compliant_night")).alias(
                "compliant_night"
            ),
        )
    )
    days_in_therapy = (
        F.datediff(
            "therapy_night", F.first("therapy_night").over(patient_night_window())
        )
        + 1
    )
    periods = date_spine.select(
        "patient_key",
        F.col("therapy_night").alias("period_end"),
        F.count("compliant_night")
        .over(_adherence_window())
        .cast("int")
        .alias("nights_used"),
        F.sum("compliant_night")
        .over(_adherence_window())
        .cast("int")
        .alias("compliant_nights"),
        (days_in_therapy < ADHERENCE_DAYS).alias("is_partial"),
    )
    return periods.select(
        "patient_key",
        "period_end",
        "nights_used",
        "compliant_nights",
        (F.col("compliant_nights") / ADHERENCE_DAYS).alias("compliant_share"),
        is_adherent(F.col("compliant_nights")).alias("is_adherent"),
        "is_partial",
    )


def find_therapy_gaps(
    nights: DataFrame, report_date: date, min_nights: int = MIN_GAP_NIGHTS
) -> DataFrame:
    """Find gaps in therapy up to the report date. A gap that extends to that date is marked as open."""
    gap_end = F.coalesce(
        F.date_sub(F.lead("therapy_night").over(patient_night_window()), 1),
        F.lit(report_date),
    )
    return (
        nights.filter(F.col("therapy_night") <= report_date)
        .withColumn("gap_end", gap_end)
        .select(
            "patient_key",
            F.date_add("therapy_night", 1).alias("gap_start"),
            "gap_end",
            F.datediff("gap_end", "therapy_night").alias("missed_nights"),
            (F.col("gap_end") == report_date).alias("is_open"),
            F.col("total_minutes").alias("minutes_before"),
        )
        .filter(F.col("missed_nights") >= min_nights)
    )


def build_patient_overview(nights: DataFrame, report_date: date) -> DataFrame:
    """Build one dashboard row per patient: usage history, longest streak, first adherent date and 30-day metrics."""
    night = F.col("therapy_night")
    is_compliant = F.col("compliant_night") == 1
    follows_compliant = (
        F.lag(F.when(is_compliant, night))
        .over(patient_night_window())
        .eqNullSafe(F.date_sub(night, 1))
    )
    streak_start = F.max(F.when(~F.col("follows_compliant"), night)).over(
        patient_night_window()
    )
    is_recent = night > report_date - timedelta(days=ADHERENCE_DAYS)
    recent_compliant_count = F.count_if(is_recent & is_compliant)
    return (
        nights.filter(night <= report_date)
        .withColumn("follows_compliant", follows_compliant)
        .withColumn(
            "streak",
            F.when(is_compliant, F.datediff(night, streak_start) + 1).otherwise(0),
        )
        .withColumn(
            "adherent", is_adherent(F.sum("compliant_night").over(_adherence_window()))
        )
        .groupBy("patient_key")
        .agg(
            F.min(night).alias("first_night"),
            F.max(night).alias("last_night"),
            F.count("*").cast("int").alias("nights_used"),
            F.max("streak").alias("longest_streak"),
            F.min(F.when(F.col("adherent"), night)).alias("first_adherent_date"),
            recent_compliant_count.cast("int").alias("compliant_nights_30d"),
            F.avg(F.when(is_recent, F.col("ahi"))).alias("mean_ahi_30d"),
            is_adherent(recent_compliant_count).alias("is_adherent"),
        )
    )


def build_clinic_report(nights: DataFrame, registry: DataFrame, salt: str) -> DataFrame:
    """Report monthly usage and adherence per clinic. Patients without a known clinic share a null ``clinic_id``."""
    patient_month_window = Window.partitionBy("patient_key", "report_month")
    days_in_month = F.dayofmonth(F.last_day("report_month"))
    is_first_night_in_month = F.col("therapy_night") == F.col("first_of_month")
    return (
        nights.join(
            registry.select(patient_key(salt), "clinic_id"), "patient_key", "left"
        )
        .withColumn("report_month", F.trunc("therapy_night", "month"))
        .withColumn("first_of_month", F.min("therapy_night").over(patient_month_window))
        .withColumn(
            "adherent",
            is_adherent(
                F.sum("compliant_night").over(patient_month_window), days_in_month
            ),
        )
        .groupBy("clinic_id", "report_month")
        .agg(
            F.count_if(is_first_night_in_month).alias("patients"),
            F.count("*").alias("nights_used"),
            F.sum("compliant_night").alias("compliant_nights"),
            F.count_if(is_first_night_in_month & F.col("adherent")).alias(
                "adherent_patients"
            ),
            # Whole minutes have low cardinality, so the aggregation buffer stays small for a clinic of any size.
            lower_median("total_minutes").cast("long").alias("median_minutes"),
        )
    )
