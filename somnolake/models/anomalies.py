"""Detect failing devices as outliers among devices of the same model."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from somnolake.functions.numbers import finite_or_null
from somnolake.functions.times import HOUR, to_micros, micros_between
from somnolake.operators.medians import value_slice
from somnolake.operators.ordered import with_running_aggregates, sum_agg
from somnolake.operators.skew import with_group_aggregate
from somnolake.sources.scratch import materialize
from somnolake.transforms.fleet import UNKNOWN, with_catalogue_model

# Lower bound on each signal's estimated standard deviation, in the signal's own unit. Prevents tiny
# differences from producing huge z-scores when a device model has near-zero variance.
MIN_SPREAD = {
    "leak_lpm": 1.0,
    "large_leaks_per_hour": 0.05,
    "pressure_cmh2o": 0.5,
    "pressure_swing_cmh2o": 0.25,
    "events_per_hour": 1.0,
    "export_lag_hours": 3.0,
}
# Means over few sessions are noisy, so z-scores are shrunk towards zero. At this session count they are halved.
SHRINKAGE_PRIOR_SESSIONS = 5
# Interquartile range of a normal distribution, in standard deviations.
STANDARD_NORMAL_IQR = 1.349
ANOMALY_Z_THRESHOLD = 3.5


def _signal_columns() -> dict[str, Column]:
    return {
        "leak_lpm": F.col("leak_rate_avg_lpm"),
        "large_leaks_per_hour": F.col("leak_large_event_count")
        * 60.0
        / F.col("duration_minutes"),
        "pressure_cmh2o": F.col("pressure_avg_cmh2o"),
        "pressure_swing_cmh2o": F.col("pressure_95th_cmh2o")
        - F.col("pressure_avg_cmh2o"),
        "events_per_hour": F.col("ahi"),
        "export_lag_hours": micros_between("session_end_utc", "source_export_ts_utc")
        / to_micros(HOUR),
    }


def device_anomaly_scores(
    sessions_df: DataFrame, device_models_df: DataFrame
) -> DataFrame:
    """Rank all devices by how far their mean signals deviate from those of the same device model.

    Each ``_z`` column is a robust z-score based on the device model's median and IQR, so failing devices
    do not distort the baseline. ``anomaly_score`` is the L2 norm of the z-scores, and ``main_signal`` is the
    signal with the largest absolute z-score. Each device is assigned to its latest catalogued model.
    """
    catalogued_at = F.when(F.col("device_model") != UNKNOWN, F.col("session_start_utc"))
    devices_df = materialize(
        with_catalogue_model(sessions_df, device_models_df)
        .groupBy("device_id")
        .agg(
            F.coalesce(F.max_by("device_model", catalogued_at), F.lit(UNKNOWN)).alias(
                "device_model"
            ),
            F.count("*").alias("session_count"),
            *(
                F.struct(
                    F.avg(finite_or_null(value)).alias("mean"),
                    F.count(finite_or_null(value)).alias("count"),
                ).alias(name)
                for name, value in _signal_columns().items()
            ),
        )
    )
    quartiles = (
        F.percentile_approx(f"{name}.mean", [0.25, 0.5, 0.75]).alias(name)
        for name in MIN_SPREAD
    )
    with_quartiles_df = with_group_aggregate(
        devices_df,
        "device_model",
        "device_id",
        devices_df,
        F.struct(*quartiles).alias("peers"),
    )

    z_scores = {f"{name}_z": _robust_z_score(name) for name in MIN_SPREAD}
    top_signal = F.greatest(
        *(
            F.expr(f"struct(abs({name}_z) AS size, '{name}' AS name)")
            for name in MIN_SPREAD
        )
    )
    scored_df = with_quartiles_df.withColumns(z_scores).select(
        "device_id",
        "device_model",
        "session_count",
        F.sqrt(sum(F.col(name) ** 2 for name in z_scores)).alias("anomaly_score"),
        (top_signal["size"] > ANOMALY_Z_THRESHOLD).alias("is_anomalous"),
        F.when(top_signal["size"] > 0, top_signal["name"]).alias("main_signal"),
        *z_scores,
    )
    negated_score = -F.col("anomaly_score")
    return with_running_aggregates(
        scored_df,
        [],
        [negated_score, "device_id"],
        {"anomaly_rank": sum_agg(F.lit(1))},
        value_slice(negated_score),
    )


def _robust_z_score(signal: str) -> Column:
    """Return a robust z-score, shrunk for low session counts, or 0 if the device never reported the signal."""
    device_stats = F.col(signal)
    q1, median, q3 = (F.col("peers")[signal][i] for i in range(3))
    robust_std = F.greatest((q3 - q1) / STANDARD_NORMAL_IQR, F.lit(MIN_SPREAD[signal]))
    shrinkage_factor = device_stats["count"] / (
        device_stats["count"] + SHRINKAGE_PRIOR_SESSIONS
    )
    return F.coalesce(
        (device_stats["mean"] - median) / robust_std * shrinkage_factor, F.lit(0.0)
    )
