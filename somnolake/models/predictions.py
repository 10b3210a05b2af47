"""Predictive models trained on earlier nights, then scored and evaluated on later ones.

Each run logs its holdout metrics and appends them to ``lake.model_quality``.
"""

import logging
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somnolake.functions.clinical import MODERATE_AHI
from somnolake.functions.numbers import clamp_to_finite
from somnolake.models.examples import (
    DAYS_PER_WEEK,
    build_adherence_examples,
    build_ahi_examples,
    log_ahi,
)
from somnolake.sources.lake import Lake
from somnolake.sources.literals import create_literal_df
from somnolake.sources.scratch import materialize

log = logging.getLogger(__name__)

# L2 penalty as an equivalent number of examples: it regularises small fleets and is negligible for large ones.
PRIOR_EXAMPLES = 2.0


def predict_high_ahi(
    lake: Lake, nights_df: DataFrame, score_from: date, model_path: str
) -> DataFrame:
    """Predict the risk of a moderate or severe session within a week, for each night from ``score_from`` onwards."""
    label = (F.col("worst_next_week") >= MODERATE_AHI).cast("int")
    train_df, test_df = _split_train_test(
        build_ahi_examples(nights_df).withColumn("label", label), score_from
    )
    scored_df = _train_and_score(lake, "ahi_risk", train_df, test_df, model_path)
    return scored_df.select(
        "patient_key",
        "therapy_night",
        F.col("label").alias("high_ahi_next_week"),
        "risk",
    )


def predict_missed_adherence(
    lake: Lake,
    nights_df: DataFrame,
    score_from: date,
    label_cutoff: date,
    model_path: str,
) -> DataFrame:
    """Predict the risk of non-adherence in the first 30 days for patients who started on or after ``score_from``."""
    examples_df = materialize(build_adherence_examples(nights_df, label_cutoff))
    in_train_period = F.col("first_night") < score_from
    train_df = examples_df.filter(in_train_period).dropna(subset="label")
    scored_df = _train_and_score(
        lake,
        "adherence_risk",
        train_df,
        examples_df.filter(~in_train_period),
        model_path,
    )
    return scored_df.select(
        "patient_key", "first_night", F.col("label").alias("missed_adherence"), "risk"
    )


def forecast_ahi(lake: Lake, nights_df: DataFrame, score_from: date) -> DataFrame:
    """Forecast the next week's mean AHI for each night from ``score_from`` onwards.

    Falls back to the current night's AHI if there is no training data.
    """
    actual = F.col("mean_next_week")
    train_df, test_df = _split_train_test(
        build_ahi_examples(nights_df).withColumn("label", log_ahi(actual)), score_from
    )
    if train_count := train_df.count():
        test_df = (
            LinearRegression(solver="normal", regParam=PRIOR_EXAMPLES / train_count)
            .fit(train_df)
            .transform(test_df)
        )
    else:
        test_df = test_df.withColumn("prediction", log_ahi(F.col("ahi")))

    forecast = clamp_to_finite(F.greatest(F.expm1("prediction"), F.lit(0.0)))
    metrics_df = test_df.agg(
        F.avg(F.abs(forecast - actual)).alias("mean_absolute_error"),
        F.avg(F.abs(F.col("ahi") - actual)).alias("mean_absolute_error_of_no_change"),
    )
    _record_model_metrics(
        lake,
        "ahi_forecast",
        {"training_examples": train_count, **metrics_df.first().asDict()},
    )
    return test_df.select(
        "patient_key",
        "therapy_night",
        actual.alias("actual_next_week"),
        forecast.alias("forecast_ahi"),
    )


def score_with_stored_model(examples_df: DataFrame, model_path: str) -> DataFrame:
    """Add ``risk``, the positive-class probability from a saved logistic regression model."""
    scored_df = LogisticRegressionModel.load(model_path).transform(examples_df)
    return scored_df.select(
        *examples_df.columns, vector_to_array(F.col("probability"))[1].alias("risk")
    )


def _split_train_test(
    examples_df: DataFrame, score_from: date
) -> tuple[DataFrame, DataFrame]:
    """Split examples at ``score_from``. Labels look a week ahead, so training ends a week early to avoid leakage."""
    examples_df = materialize(examples_df)
    night = F.col("therapy_night")
    train_df = examples_df.filter(
        night < score_from - timedelta(days=DAYS_PER_WEEK)
    ).dropna(subset="label")
    return train_df, examples_df.filter(night >= score_from)


def _train_and_score(
    lake: Lake,
    model_name: str,
    train_df: DataFrame,
    test_df: DataFrame,
    model_path: str,
) -> DataFrame:
    """Fit a logistic regression, save it to a new directory, and use the saved model to add ``risk`` to ``test_df``.

    If either class is missing from the training data, no model is fitted and every row gets the smoothed base rate.
    """
    label = F.col("label")
    train_count, positive_count = train_df.agg(
        F.count("*"), F.count_if(label == 1)
    ).first()
    base_rate = (positive_count + 1) / (train_count + 2)
    if 0 < positive_count < train_count:
        LogisticRegression(regParam=PRIOR_EXAMPLES / train_count, tol=1e-4).fit(
            train_df
        ).save(model_path)
        scored_df = score_with_stored_model(test_df, model_path)
    else:
        log.warning(
            "%s: the training examples show only one outcome; using the base rate",
            model_name,
        )
        scored_df = test_df.withColumn("risk", F.lit(base_rate))

    labelled_df = scored_df.dropna(subset="label")
    metrics_df = labelled_df.agg(
        F.avg(label).alias("positive_share"),
        F.avg((F.col("risk") - label) ** 2).alias("mean_squared_error"),
        F.avg((base_rate - label) ** 2).alias("mean_squared_error_of_base_rate"),
    )
    metrics = {"training_examples": train_count, **metrics_df.first().asDict()}
    if metrics["positive_share"] not in (None, 0, 1):
        metrics["area_under_roc"] = BinaryClassificationEvaluator(
            rawPredictionCol="risk"
        ).evaluate(labelled_df)
    _record_model_metrics(lake, model_name, metrics)
    return scored_df


def _record_model_metrics(
    lake: Lake, model_name: str, metrics: dict[str, float | None]
) -> None:
    log.info("%s: %s", model_name, metrics)
    rows = [
        (model_name, metric, float(value))
        for metric, value in metrics.items()
        if value is not None
    ]
    metrics_df = create_literal_df(
        lake.spark, rows, "model string, metric string, value double"
    )
    lake.model_quality.append(
        metrics_df.withColumn("reported_at_utc", F.current_timestamp())
    )
