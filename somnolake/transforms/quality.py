"""Data quality rules, gates and metrics for bronze records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from somnolake.functions.numbers import array_lower_median
from somnolake.functions.times import (
    HOUR,
    parse_timestamp_sql,
    to_micros,
    micros_between,
    utc_date,
)
from somnolake.operators.rules import (
    PASSED_COLUMN,
    Rule,
    filter_accepted,
    filter_rejected,
    with_rule_flags,
)

# Plausible value ranges (inclusive), and the reject rate above which a run fails.
SPO2_RANGE_PCT = (50, 100)
DURATION_RANGE_MINUTES = (1, 1440)
MAX_REJECT_RATE = 0.10

# A daily ingest is late after this gap, and low-volume below this fraction of the previous seven ingest days' median.
MAX_INGEST_GAP = 30 * HOUR
MIN_VOLUME_RATIO = 0.5


def null_or_between_sql(column: str, bounds: tuple[float, float]) -> str:
    """Return a SQL predicate that is true if the column is null or within the inclusive bounds."""
    return f"coalesce({column} BETWEEN {bounds[0]} AND {bounds[1]}, true)"


# Validation rules for session records. Out-of-range SpO2 is only a warning and does not reject the record.
SESSION_RULES = (
    Rule("non_null_patient_id", "patient_id IS NOT NULL"),
    Rule("non_null_device_id", "device_id IS NOT NULL"),
    Rule(
        "session_end_after_start",
        f"{parse_timestamp_sql('session_end_utc')} > {parse_timestamp_sql('session_start_utc')}",
    ),
    Rule("ahi_non_negative", "ahi IS NULL OR ahi >= 0"),
    Rule(
        "spo2_in_range",
        null_or_between_sql("avg_spo2_pct", SPO2_RANGE_PCT),
        severity="warn",
    ),
    Rule(
        "duration_plausible",
        null_or_between_sql("duration_minutes", DURATION_RANGE_MINUTES),
    ),
)


def flag_records(bronze: DataFrame) -> DataFrame:
    """Add a pass/fail flag per rule and an overall result to each record."""
    return with_rule_flags(bronze, SESSION_RULES)


def get_clean_records(bronze: DataFrame) -> DataFrame:
    """Return the records that pass validation, unchanged."""
    return filter_accepted(bronze, SESSION_RULES)


def get_quarantined_records(bronze: DataFrame) -> DataFrame:
    """Return the records that fail validation, with their rule flags."""
    return filter_rejected(bronze, SESSION_RULES)


def ingest_date() -> Column:
    """Return the UTC date of the run that ingested a record."""
    return utc_date("_ingested_at_utc").alias("ingest_date")


def is_only_missing_patient_id() -> Column:
    """Return whether a null ``patient_id`` is a flagged record's only error."""
    patient_id_flag, *other_flags = (
        rule.flag for rule in SESSION_RULES if rule.severity == "error"
    )
    return F.expr(" AND ".join([f"NOT {patient_id_flag}", *other_flags]))


def quality_count_aggregates(among: Column | bool = True) -> list[Column]:
    """Return aggregates for the total and rejected counts of flagged records matching ``among``."""
    return [
        F.count_if(F.lit(among)).alias("total_rows"),
        F.count_if(~F.col(PASSED_COLUMN) & among).alias("rejected_rows"),
    ]


def evaluate_quality_gate(
    flagged: DataFrame, threshold: float = MAX_REJECT_RATE
) -> DataFrame:
    """Return one row with the reject rate (0 for empty input) and whether it is within the threshold."""
    reject_rate = F.coalesce(F.try_divide("rejected_rows", "total_rows"), F.lit(0.0))
    return flagged.agg(*quality_count_aggregates()).withColumns(
        {"quarantine_rate": reject_rate, "gate_passed": reject_rate <= threshold}
    )


def evaluate_quality_gate_by_batch(
    flagged: DataFrame, threshold: float = MAX_REJECT_RATE
) -> DataFrame:
    """Apply the threshold per ingest day and cumulatively, since the cumulative rate can hide a bad batch."""
    # An unpartitioned window is safe here because there is only one row per day.
    date_window = Window.orderBy("ingest_date")
    batch_rate = F.col("rejected_rows") / F.col("total_rows")
    cumulative_rate = F.sum("rejected_rows").over(date_window) / F.sum(
        "total_rows"
    ).over(date_window)
    return (
        flagged.groupBy(ingest_date())
        .agg(*quality_count_aggregates())
        .withColumns({"batch_rate": batch_rate, "cumulative_rate": cumulative_rate})
        .withColumn("batch_passed", F.col("batch_rate") <= threshold)
        .withColumn("cumulative_passed", F.col("cumulative_rate") <= threshold)
    )


def detect_ingest_anomalies(bronze: DataFrame) -> DataFrame:
    """Flag ingest days that were late or had low volume compared with the previous seven ingest days.

    The quality gate only validates records that arrived; these freshness and volume checks detect missing data.
    """
    # An unpartitioned window is safe here because there is only one row per day.
    date_window = Window.orderBy("ingest_date")
    gap_micros = micros_between(
        F.lag("last_run_utc").over(date_window), "first_run_utc"
    )
    median_row_count = array_lower_median(
        F.collect_list("row_count").over(date_window.rowsBetween(-7, -1))
    )
    daily_stats = bronze.groupBy(ingest_date()).agg(
        F.count("*").alias("row_count"),
        F.min("_ingested_at_utc").alias("first_run_utc"),
        F.max("_ingested_at_utc").alias("last_run_utc"),
    )
    return daily_stats.select(
        "ingest_date",
        "row_count",
        median_row_count.alias("usual_row_count"),
        (gap_micros / to_micros(HOUR)).alias("hours_since_previous"),
        F.coalesce(gap_micros > to_micros(MAX_INGEST_GAP), F.lit(False)).alias(
            "is_late"
        ),
        F.coalesce(
            F.col("row_count") < MIN_VOLUME_RATIO * median_row_count, F.lit(False)
        ).alias("is_thin"),
    )


def compute_rule_metrics(bronze: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Count failing rows and devices per ingest day and rule, including rules with no failures."""
    # Only failing rows keep their device_id, so partial aggregation collapses the passing majority before the shuffle.
    fails_any = F.array_contains(F.array(*(rule.flag for rule in rules)), False)
    per_device = (
        with_rule_flags(bronze, rules)
        .groupBy(
            ingest_date(), F.when(fails_any, F.col("device_id")).alias("device_id")
        )
        .agg(
            F.count("*").alias("rows"),
            *(F.count_if(~F.col(rule.flag)).alias(rule.flag) for rule in rules),
        )
    )
    rule_metrics = [
        F.struct(
            F.lit(rule.name).alias("rule_name"),
            F.lit(rule.severity).alias("severity"),
            F.sum("rows").alias("checked_rows"),
            F.sum(rule.flag).alias("failed_rows"),
            (F.sum(rule.flag) / F.sum("rows")).alias("failure_rate"),
            F.count(F.when(F.col(rule.flag) > 0, F.col("device_id"))).alias(
                "failed_devices"
            ),
        )
        for rule in rules
    ]
    per_day = per_device.groupBy("ingest_date").agg(
        F.array(*rule_metrics).alias("outcomes")
    )
    return per_day.select("ingest_date", F.inline("outcomes"))
