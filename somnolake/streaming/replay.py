"""Replay archived rows through a streaming job to rebuild its tables or test a change."""

from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from somnolake.sources.scratch import temporary_folder


def split_into_batches(
    df: DataFrame, timestamp_column: str, num_batches: int
) -> list[DataFrame]:
    """Split rows into roughly equal batches ordered by a non-null timestamp, keeping ties in the same batch."""
    if num_batches == 1:
        return [df]
    epoch_micros = F.unix_micros(timestamp_column)
    quantiles = df.agg(
        F.percentile_approx(
            epoch_micros, [i / num_batches for i in range(1, num_batches)]
        )
    ).first()[0]
    bounds = [-(2**63), *(quantiles or [0] * (num_batches - 1)), 2**63 - 1]
    return [
        df.filter((epoch_micros > lower) & (epoch_micros <= upper))
        for lower, upper in pairwise(bounds)
    ]


def replay(
    batches: Sequence[DataFrame], start_query: Callable[[DataFrame], StreamingQuery]
) -> None:
    """Write each batch to a file source, then resume the query and wait for it to finish before writing the next."""
    spark = batches[0].sparkSession
    schema = batches[0].schema
    with temporary_folder(spark) as source_dir:
        for batch_df in batches:
            batch_df.write.mode("append").parquet(source_dir)
            start_query(
                spark.readStream.schema(schema).parquet(source_dir)
            ).awaitTermination()
