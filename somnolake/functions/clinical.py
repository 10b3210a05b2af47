"""Clinical thresholds and payer adherence rules for sleep therapy."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from somnolake.functions.numbers import is_finite

# Payer adherence rule: at least four hours of usage on at least 70% of nights in a 30-day period.
MIN_COMPLIANT_MINUTES = 240
MIN_ADHERENCE_PERCENT = 70
ADHERENCE_DAYS = 30

# Lower bound of each severity band, in respiratory events per hour (the apnea-hypopnea index, AHI).
MILD_AHI = 5
MODERATE_AHI = 15
SEVERE_AHI = 30


def compliance_flag(usage_minutes: Column) -> Column:
    """Return 1 for at least four hours of usage, otherwise 0."""
    return (usage_minutes >= MIN_COMPLIANT_MINUTES).cast("int")


def is_adherent(
    compliant_nights: Column, period_days: Column | int = ADHERENCE_DAYS
) -> Column:
    """Check whether the ratio of compliant nights to calendar days meets the adherence threshold."""
    return compliant_nights * 100 >= period_days * MIN_ADHERENCE_PERCENT


def severity_band(ahi: Column) -> Column:
    """Classify the AHI as ``normal``, ``mild``, ``moderate`` or ``severe``, or return null if it is not finite."""
    return (
        F.when(ahi < MILD_AHI, F.when(is_finite(ahi), "normal"))
        .when(ahi < MODERATE_AHI, "mild")
        .when(ahi < SEVERE_AHI, "moderate")
        .when(is_finite(ahi), "severe")
    )
