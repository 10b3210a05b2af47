"""Jobs that build the identity vault, the silver tables and the gold marts."""

import logging
from collections.abc import Collection
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somnolake.functions.pseudonyms import salted_hash
from somnolake.functions.times import parse_timestamp
from somnolake.operators.keys import (
    possibly_matching,
    surely_unmatched,
    align_key_types,
)
from somnolake.plans.parallel import run_in_parallel
from somnolake.plans.standing_orders import with_amendments, without_voided
from somnolake.schema import SESSION_KEY
from somnolake.sources.lake import Lake
from somnolake.sources.layout import LOAD_COLUMN, PARQUET_OPTIONS
from somnolake.sources.scratch import materialize, temporary_folder
from somnolake.transforms import marts
from somnolake.transforms.amendments import get_hidden_uploads, get_published_sessions
from somnolake.transforms.events import build_events
from somnolake.transforms.silver import (
    build_vault_rows,
    build_typed_uploads,
    get_latest_uploads,
)

log = logging.getLogger(__name__)


class SilverCounts(NamedTuple):
    """Row counts of the two silver tables."""

    sessions: int
    events: int


def check_salt(lake: Lake, salt: str) -> None:
    """Raise ``ValueError`` if the salt does not match the vault. A wrong salt would make every patient appear new."""
    salt_matches = salted_hash("patient_id", salt) == F.col("patient_key")
    if lake.vault.exists() and lake.vault.read().select(salt_matches).first() == (
        False,
    ):
        raise ValueError(
            "this is not the salt that the lake's pseudonyms were made with"
        )


def refresh_vault(
    lake: Lake, records: DataFrame, salt: str, clock: datetime | None = None
) -> None:
    """Insert new patients into the vault, leaving existing rows unchanged.

    Every job calls this before storing a pseudonym, since rotation finds patients only through the vault.
    """
    check_salt(lake, salt)
    lake.vault.insert_missing(build_vault_rows(records, salt, clock), ["patient_key"])


def replace_silver(lake: Lake, salt: str) -> SilverCounts:
    """Rebuild both silver tables from the stored clean table, overwriting data and schema."""
    clean = lake.clean.read_loads()
    run_in_parallel(
        lake.spark,
        lambda: _replace_sessions(lake, clean, salt),
        lambda: lake.events.replace(
            without_voided(lake, build_events(clean, salt, LOAD_COLUMN)),
            new_schema=True,
        ),
    )
    counts = SilverCounts(
        *run_in_parallel(lake.spark, lake.sessions.count, lake.events.count)
    )
    log.info("silver rebuilt: %s", counts)
    return counts


def _replace_sessions(lake: Lake, clean: DataFrame, salt: str) -> None:
    """Overwrite silver sessions. Hidden uploads are also stored so that a late-arriving older one cannot replace them."""
    with temporary_folder(lake.spark) as temp_folder:
        latest_uploads = _deduplicate_uploads(lake, clean, salt, temp_folder)
        run_in_parallel(
            lake.spark,
            lambda: lake.sessions.replace(
                get_published_sessions(latest_uploads), new_schema=True, measure=True
            ),
            lambda: lake.dropped_sessions.replace(
                get_hidden_uploads(latest_uploads), new_schema=True
            ),
        )


def _deduplicate_uploads(
    lake: Lake, clean: DataFrame, salt: str, temp_folder: str
) -> DataFrame:
    """Return the latest upload per session with its ``amendment``. The result is cheap to read repeatedly.

    Most sessions are uploaded only once and never amended, so they skip the shuffle and materialization.
    """
    uploads = clean.withColumn("_start", parse_timestamp("session_start_utc"))
    keys = (
        uploads.groupBy("device_id", "_start").count().filter("count > 1").drop("count")
    )
    if lake.amendments.exists():
        keys = keys.union(
            align_key_types(
                uploads, lake.amendments.read().select(*SESSION_KEY).toDF(*keys.columns)
            )
        )
    keys = materialize(keys, temp_folder)
    key_count = keys.count()
    unique_uploads = build_typed_uploads(
        surely_unmatched(uploads, keys, key_count, bloom=True), salt
    )
    deduplicated = with_amendments(
        lake,
        get_latest_uploads(
            possibly_matching(uploads, keys, key_count, bloom=True), salt
        ),
    )
    return unique_uploads.unionByName(
        materialize(deduplicated, temp_folder, **PARQUET_OPTIONS),
        allowMissingColumns=True,
    )


def load_silver_events(lake: Lake, loads: Collection[str], salt: str) -> None:
    """Write the events of the given clean loads to silver, overwriting any from a previous attempt."""
    lake.events.replace_partitions(
        loads,
        without_voided(
            lake, build_events(lake.clean.read_loads(loads), salt, LOAD_COLUMN)
        ),
    )


def build_silver(lake: Lake, salt: str, clock: datetime | None = None) -> SilverCounts:
    """Run the full silver stage. The vault is refreshed first so that every published pseudonym can be resolved."""
    refresh_vault(lake, lake.clean.read(), salt, clock)
    return replace_silver(lake, salt)


def build_gold(lake: Lake) -> None:
    """Rebuild the three marts from the stored sessions. Dashboards depend on their schemas, which must not change."""
    sessions = lake.sessions.read()
    run_in_parallel(
        lake.spark,
        lambda: lake.compliance.replace_aligned(marts.compliance_summary(sessions)),
        lambda: lake.ahi_trend.replace(marts.ahi_trend(sessions)),
        lambda: build_fleet_mart(lake),
    )


def build_fleet_mart(lake: Lake) -> None:
    """Rebuild the fleet mart and the monthly totals that let incremental updates avoid a full scan of sessions."""
    lake.device_months.replace(device_months(lake, lake.sessions.read()))
    lake.fleet_health.replace(
        marts.build_fleet_health_from_totals(lake.device_months.read())
    )


def device_months(lake: Lake, sessions: DataFrame) -> DataFrame:
    """Aggregate sessions by device and by the ``month`` in which their partition starts."""
    return marts.aggregate_device_totals(
        sessions, F.trunc(lake.sessions.partitioning.value(), "month").alias("month")
    )
