"""Evaluate and audit staff requests to re-identify pseudonymised patients."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from somnolake.functions.times import DAY, to_micros, utc_date
from somnolake.operators.ordered import with_running_aggregates, time_slices, sum_agg
from somnolake.operators.skew import LookupTable

AUTHORISED_GROUP = "phi_admin"
RESOLVED = "resolved"
DENIED = "denied"
UNKNOWN_KEY = "unknown_key"


def _requested_key_if(condition: Column) -> Column:
    return F.when(condition, F.lower("requested_key"))


def evaluate_requests(requests: DataFrame, vault: LookupTable) -> DataFrame:
    """Return one audit row per request, with its ``outcome`` but without the patient ID.

    A request must come from the authorised group and give a reason. A denial does not reveal whether the key exists.
    """
    is_authorised = (F.col("requester_group") == AUTHORISED_GROUP) & (
        F.trim("reason_text") != ""
    )
    outcome = (
        F.when(F.col("patient_id").isNotNull(), RESOLVED)
        .when(is_authorised, UNKNOWN_KEY)
        .otherwise(DENIED)
    )
    audit_df = requests.withColumnRenamed("patient_key", "requested_key")
    joined_df = vault.join(
        audit_df.withColumn("patient_key", _requested_key_if(is_authorised))
    )
    return joined_df.select(*audit_df.columns, outcome.alias("outcome"))


def build_responses(audit_df: DataFrame, vault: LookupTable) -> DataFrame:
    """Build the response to each audited request: its outcome and, if ``resolved``, the patient ID."""
    joined_df = vault.join(
        audit_df.withColumn(
            "patient_key", _requested_key_if(F.col("outcome") == RESOLVED)
        )
    )
    return joined_df.select(
        "request_id", "requested_by", "requested_at_utc", "outcome", "patient_id"
    )


def build_access_review(audit_df: DataFrame) -> DataFrame:
    """Report requests by outcome, patients re-identified and peak 24-hour request count per requester and quarter."""
    group_keys = ["requested_by", "review_quarter"]
    requests = audit_df.withColumn(
        "review_quarter", F.trunc(utc_date("requested_at_utc"), "quarter")
    )
    outcome = F.col("outcome")
    counts = requests.groupBy(*group_keys).agg(
        F.count("*").alias("request_count"),
        F.count_if(outcome == RESOLVED).alias("resolved_count"),
        F.count_if(outcome == DENIED).alias("denied_count"),
        F.count_if(outcome == UNKNOWN_KEY).alias("unknown_count"),
        F.count_distinct(_requested_key_if(outcome == RESOLVED)).alias(
            "patients_revealed"
        ),
    )

    # Emit +1 at request time and -1 a day later, so the running sum is the rolling 24-hour count.
    offset_micros = F.when(F.col("change") < 0, to_micros(DAY)).otherwise(0)
    deltas = (
        requests.withColumn("change", F.explode(F.lit([1, -1])))
        .groupBy(
            *group_keys,
            F.timestamp_micros(F.unix_micros("requested_at_utc") + offset_micros).alias(
                "at"
            )
        )
        .agg(F.sum("change").alias("change"))
    )
    rolling_counts = with_running_aggregates(
        deltas,
        group_keys,
        ["at"],
        {"level": sum_agg(F.col("change"))},
        time_slices(deltas, "at"),
    )
    return counts.join(
        rolling_counts.groupBy(*group_keys).agg(F.max("level").alias("peak_24h")),
        group_keys,
    )
