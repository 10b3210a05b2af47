"""Add columns that are too expensive to evaluate more than once per row."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add columns like ``withColumns``, using a single-row generator as an optimization barrier.

    Spark inlines a projected expression into every downstream filter and lambda that uses it, so a JSON
    line would be parsed once per predicate. It never inlines through a generator.
    """
    values = F.struct(*(value.alias(name) for name, value in columns.items()))
    passthrough_cols = [name for name in df.columns if name not in columns]
    return df.withColumn("_once", F.explode_outer(F.array(values))).selectExpr(
        *passthrough_cols, "_once.*"
    )
