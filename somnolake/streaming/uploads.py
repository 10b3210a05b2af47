"""Streaming jobs that handle late and duplicate sessions in bronze records."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from somnolake.plans.incremental import merge_uploads
from somnolake.plans.layers import check_salt, refresh_vault
from somnolake.plans.standing_orders import without_erased
from somnolake.schema import SESSION_KEY
from somnolake.sources.lake import Lake
from somnolake.streaming.runner import start_stream
from somnolake.transforms.quality import get_clean_records
from somnolake.transforms.silver import pseudonymise, with_instants

DEDUPE_KEY = ("device_id", "patient_key", "session_start_utc")


def start_silver_upsert(
    lake: Lake, bronze_df: DataFrame, salt: str, every: timedelta | None = None
) -> StreamingQuery:
    """Upsert each micro-batch into silver sessions, so the table matches a full rebuild from all records so far."""
    check_salt(lake, salt)

    def upsert_batch(batch_df: DataFrame, _load_id: str) -> None:
        merge_uploads(lake, batch_df, salt)

    return start_stream(
        bronze_df.drop("events"), lake.checkpoint("silver_upsert"), upsert_batch, every
    )


def start_replay_dedupe(
    lake: Lake, bronze_df: DataFrame, salt: str, every: timedelta | None = None
) -> StreamingQuery:
    """Store each session's first clean upload in ``lake.first_uploads``, dropping duplicates no matter how late."""
    check_salt(lake, salt)
    uploads = with_instants(get_clean_records(bronze_df)).select(
        *SESSION_KEY, "patient_id", "_ingested_at_utc", "record_id"
    )

    def deduplicate_batch(batch_df: DataFrame, _load_id: str) -> None:
        batch_df = without_erased(lake, batch_df)
        refresh_vault(lake, batch_df, salt)
        pseudonymised_df = pseudonymise(batch_df, salt)
        earliest = F.min(
            F.struct(F.col("_ingested_at_utc").alias("first_ingested_utc"), "record_id")
        )
        deduped_df = (
            pseudonymised_df.groupBy(*DEDUPE_KEY)
            .agg(earliest.alias("first"))
            .select(*DEDUPE_KEY, "first.*")
        )
        lake.first_uploads.insert_missing(
            deduped_df, DEDUPE_KEY, source=pseudonymised_df
        )

    return start_stream(
        uploads, lake.checkpoint("replay_dedupe"), deduplicate_batch, every
    )
