"""Start streaming queries that apply micro-batches to the lake's tables.

The streams keep their state in tables instead of using watermarks. Devices routinely report days late,
and a watermark drops late data, so results would depend on arrival order.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start_stream(
    df: DataFrame,
    checkpoint_dir: str,
    apply_batch: Callable[[DataFrame, str], None],
    every: timedelta | None = None,
) -> StreamingQuery:
    """Start a query that processes the available input and stops or, if ``every`` is set, triggers at that interval.

    Spark retries interrupted micro-batches, so ``apply_batch`` must be idempotent. Its second argument is
    a load ID that is stable across retries and never reused for another batch, even with a new checkpoint.
    """

    def apply_with_load_id(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        apply_batch(batch_df, f"{query_id}-{batch_id}")

    trigger = (
        {"availableNow": True}
        if every is None
        else {"processingTime": f"{every.total_seconds()} seconds"}
    )
    return (
        df.writeStream.foreachBatch(apply_with_load_id)
        .trigger(**trigger)
        .start(checkpointLocation=checkpoint_dir)
    )
