"""Ridge regression with one effect per subject and one per unit, solved with joins and aggregates.

The model is ``value = mean + subject effect + unit effect``, with an L2 penalty of 1 on each effect.
There is one unknown per subject and per unit, so they are kept in DataFrames. The subject effects are eliminated
in closed form, and the remaining system is solved by preconditioned conjugate gradients. All joins are
shuffle joins, because broadcasting would collect every unknown on the driver in every iteration.
"""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from somnolake.operators.skew import NUM_SHARDS, with_group_aggregate
from somnolake.sources.scratch import materialize, temporary_folder

MAX_ITERATIONS = 500
CONVERGENCE_TOLERANCE = 1e-11


def compute_adjusted_unit_means(
    pairs_df: DataFrame, tolerance: float = 5e-4
) -> DataFrame:
    """Estimate each unit's mean, adjusted for the effects of the subjects it was observed with.

    ``pairs_df`` must have one row per ``subject`` and ``unit``, with a finite ``value``. Returns ``unit``,
    ``pair_count``, ``observed`` (the unadjusted mean) and ``adjusted`` (the global mean plus the unit effect).
    ``adjusted`` is within a relative ``tolerance`` of the exact solution.
    """
    with temporary_folder(pairs_df.sparkSession) as temp_dir:
        pairs_df = materialize(pairs_df, temp_dir)
        global_mean = pairs_df.agg(F.coalesce(F.avg("value"), F.lit(0.0))).first()[0]
        pairs_df = pairs_df.hint("merge")
        state_df = materialize(_init_solver_state(pairs_df, global_mean), temp_dir)

        for _ in range(MAX_ITERATIONS):
            observation = Observation()
            state_df = materialize(
                _with_matrix_vector_product(state_df, pairs_df).observe(
                    observation, *_iteration_metrics()
                ),
                temp_dir,
            )
            metrics = observation.get
            if not metrics["error"] or metrics["error"] <= max(
                tolerance * metrics["smallest"], CONVERGENCE_TOLERANCE
            ):
                return materialize(
                    state_df.select("unit", "pair_count", "observed", "adjusted")
                )
            state_df = _conjugate_gradient_step(state_df, metrics)
    raise RuntimeError(f"the unit effects did not converge in {MAX_ITERATIONS} steps")


def _subject_effect(residual: Column) -> Column:
    """Return the closed-form ridge estimate of a subject's effect from its residuals."""
    return (F.sum(residual) / (F.count("*") + 1)).alias("subject_effect")


def _subject_shard() -> Column:
    """Hash the subject to a shard, to salt joins on skewed units. Each unit tracks its occupied ``shards``."""
    return F.pmod(F.xxhash64("subject"), F.lit(NUM_SHARDS))


def _init_solver_state(pairs_df: DataFrame, global_mean: float) -> DataFrame:
    """Initialise unit effects to zero and compute each unit's residual, matrix diagonal entry and row sum."""
    centred = F.col("value") - global_mean
    subject_stats = F.struct(
        _subject_effect(centred), (1 / (F.count("*") + 1)).alias("share")
    ).alias("of")
    return (
        with_group_aggregate(pairs_df, "subject", "unit", pairs_df, subject_stats)
        .groupBy("unit")
        .agg(
            F.count("*").alias("pair_count"),
            F.avg("value").alias("observed"),
            F.sum(centred - F.col("of.subject_effect")).alias("residual"),
            (F.count("*") + 1 - F.sum("of.share")).alias("diagonal"),
            (1 + F.sum("of.share")).alias("row_sum"),
            F.collect_set(_subject_shard()).alias("shards"),
        )
        .withColumns(
            {
                "adjusted": F.lit(global_mean),
                "direction": F.col("residual") / F.col("diagonal"),
            }
        )
    )


def _with_matrix_vector_product(state_df: DataFrame, pairs_df: DataFrame) -> DataFrame:
    """Add ``image``, the product of the system matrix and the search direction."""
    sharded_df = state_df.select(
        "unit", "direction", F.explode("shards").alias("shard")
    )
    directions_df = pairs_df.withColumn("shard", _subject_shard()).join(
        sharded_df, ["unit", "shard"], "left"
    )
    absorbed_df = (
        with_group_aggregate(
            pairs_df,
            "subject",
            "unit",
            directions_df,
            _subject_effect(F.col("direction")),
        )
        .groupBy("unit")
        .agg(F.sum("subject_effect").alias("absorbed"))
    )
    product = (F.col("pair_count") + 1) * F.col("direction") - F.col("absorbed")
    return (
        state_df.join(absorbed_df.hint("merge"), "unit")
        .withColumn("image", product)
        .drop("absorbed")
    )


def _iteration_metrics() -> list[Column]:
    """Return the convergence metrics and inner products for one iteration, observed while its state is written."""
    return [
        # The matrix is diagonally dominant, so this is an upper bound on the error of every effect.
        F.expr("max(abs(residual) / row_sum) AS error"),
        F.expr("min(abs(adjusted)) AS smallest"),
        F.expr("sum(direction * image) AS curvature"),
        F.expr("sum(residual * residual / diagonal) AS residual_norm"),
        F.expr("sum(residual * image / diagonal) AS mixed"),
        F.expr("sum(image * image / diagonal) AS image_norm"),
    ]


def _conjugate_gradient_step(
    state_df: DataFrame, metrics: dict[str, float]
) -> DataFrame:
    alpha = metrics["residual_norm"] / metrics["curvature"]
    next_residual_norm = (
        metrics["residual_norm"]
        - 2 * alpha * metrics["mixed"]
        + alpha**2 * metrics["image_norm"]
    )
    beta = max(next_residual_norm, 0.0) / metrics["residual_norm"]
    residual = F.col("residual") - alpha * F.col("image")
    return state_df.withColumns(
        {
            "adjusted": F.col("adjusted") + alpha * F.col("direction"),
            "residual": residual,
            "direction": residual / F.col("diagonal") + beta * F.col("direction"),
        }
    )
