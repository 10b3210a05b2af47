"""Approximate dashboard metrics that use fixed-size sketches to avoid large shuffles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somnolake.functions.numbers import is_finite
from somnolake.functions.pseudonyms import salted_hash
from somnolake.transforms.marts import session_date

ACTIVE_WINDOW_DAYS = 30
# 2^14 HyperLogLog registers give a standard error of about 0.8%.
SKETCH_BITS = 14

MEASURES = (
    "ahi",
    "avg_spo2_pct",
    "leak_rate_avg_lpm",
    "pressure_95th_cmh2o",
    "duration_minutes",
)
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000

MIN_FREQUENT_ID_SUPPORT = 0.01


def estimate_active_patients(sessions: DataFrame) -> DataFrame:
    """Estimate daily and trailing 30-day active patient counts for each date with sessions."""
    # Hash the ids first because the sketch ignores empty strings.
    daily_sketches = sessions.groupBy(session_date()).agg(
        F.count("*").alias("sessions"),
        F.hll_sketch_agg(F.xxhash64("patient_key"), SKETCH_BITS).alias("patients"),
        F.hll_sketch_agg(F.xxhash64("device_id"), SKETCH_BITS).alias("devices"),
    )
    is_same_day = F.col("days_later") == 0
    return (
        daily_sketches.withColumn(
            "days_later", F.explode(F.lit(list(range(ACTIVE_WINDOW_DAYS))))
        )
        .groupBy(F.date_add("session_date", "days_later").alias("session_date"))
        .agg(
            F.max(F.when(is_same_day, F.col("sessions"))).alias("session_count"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("patients"))).alias(
                "patients_1d"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("patients")).alias("patients_30d"),
            F.hll_sketch_estimate(F.hll_union_agg("devices")).alias("devices_30d"),
        )
        .dropna(subset="session_count")
    )


def estimate_measure_percentiles(sessions: DataFrame) -> DataFrame:
    """Compute the exact min and max and approximate percentiles of the main measures per device model."""
    model = F.coalesce("device_model", F.lit("unknown")).alias("device_model")
    quantiles = F.percentile_approx(
        "value", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        sessions.select(model, *(F.col(name).cast("double") for name in MEASURES))
        .unpivot("device_model", list(MEASURES), "measure_name", "value")
        .filter(is_finite("value"))
        .groupBy("device_model", "measure_name")
        .agg(
            F.count("*").alias("value_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            *(
                quantiles[position].alias(name)
                for position, name in enumerate(QUANTILES)
            ),
        )
    )


def find_frequent_ids(
    bronze: DataFrame, salt: str, min_support: float = MIN_FREQUENT_ID_SUPPORT
) -> DataFrame:
    """Find patient and device ids in more than ``min_support`` of uploads, such as placeholders and factory serials.

    A frequent-items sketch returns at most ``2 / min_support`` candidates per id type, with no false negatives.
    Only the candidates are counted, which avoids shuffling the many infrequent ids.
    """
    ids = bronze.select(
        F.col("patient_id").alias("patient"), F.col("device_id").alias("device")
    )
    # Identify candidates by hash to keep patient ids out of the query plan.
    hashes = ids.select(
        *(F.xxhash64(id_kind).alias(id_kind) for id_kind in ids.columns)
    )
    candidates = [
        candidate
        for frequent_items in hashes.freqItems(ids.columns, min_support / 2).first()
        for candidate in frequent_items
    ]
    display_id = F.when(
        F.col("id_kind") == "patient", salted_hash("id", salt)
    ).otherwise(F.col("id"))
    return (
        ids.unpivot([], ids.columns, "id_kind", "id")
        .filter(F.col("id").isNotNull() & F.xxhash64("id").isin(candidates))
        .groupBy("id_kind", "id")
        .count()
        .filter(F.col("count") > min_support * bronze.count())
        .select(
            "id_kind",
            display_id.alias("id_value"),
            F.col("count").alias("estimated_rows"),
        )
    )
