"""Correct or void stored silver sessions. Bronze retains the raw device data."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somnolake.functions.times import timestamp_or_now
from somnolake.operators.keys import possibly_matching
from somnolake.plans.incremental import restate_sessions, read_latest_uploads
from somnolake.plans.standing_orders import get_voided_sessions
from somnolake.schema import SESSION_KEY
from somnolake.sources.lake import Lake
from somnolake.sources.scratch import materialize, temporary_folder
from somnolake.transforms.amendments import AMENDABLE_COLUMNS, consolidate_requests


def apply_amendments(
    lake: Lake, requests: DataFrame, applied_at: datetime | None = None
) -> None:
    """Store the requests and apply them to silver and any marts, writing each change to the audit log first.

    Amendments also apply to all later runs. Requests that match no session yet are recorded as unmatched.
    Applying amendments is idempotent.
    """
    lake.amendments.insert_missing(requests, ["amendment_id"])
    key_cols = list(SESSION_KEY)
    requests = lake.amendments.read()
    request_count, partitions = lake.sessions.footprint(requests)
    sessions = possibly_matching(
        lake.sessions.read(partitions), requests.select(key_cols), request_count
    )
    amended_cols = {name: F.coalesce(f"new_{name}", name) for name in AMENDABLE_COLUMNS}
    is_changed = (amended_cols["ahi"] != F.col("ahi")) | (
        amended_cols["duration_minutes"] != F.col("duration_minutes")
    )
    is_voided = F.col("voided")

    with temporary_folder(lake.spark) as temp_dir:
        matched = materialize(
            sessions.join(consolidate_requests(requests), key_cols), temp_dir
        )
        changes = matched.filter(is_voided | is_changed)

        audit = changes.select(
            *key_cols,
            "patient_key",
            F.when(is_voided, "void").otherwise("correct").alias("action"),
            *(F.col(name).alias(f"old_{name}") for name in amended_cols),
            *(
                F.when(~is_voided, value).alias(f"new_{name}")
                for name, value in amended_cols.items()
            ),
            "latest_amendment_id",
        )
        lake.amendment_audit.insert_missing(
            audit.withColumn("applied_at_utc", timestamp_or_now(applied_at)),
            audit.columns,
        )

        # A session voided by an earlier run is no longer in silver, but its requests still count as matched.
        matched_keys = matched.select(key_cols).union(
            lake.amendment_audit.read().select(key_cols)
        )
        lake.unmatched_amendments.replace(
            requests.join(matched_keys, key_cols, "left_anti")
        )

        if lake.events.exists():
            lake.events.delete(get_voided_sessions(lake))
        restate_sessions(
            lake,
            read_latest_uploads(lake, changes.select(key_cols)).join(
                changes, key_cols, "left_semi"
            ),
        )
