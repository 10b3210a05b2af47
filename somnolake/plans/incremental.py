"""Incremental session updates to silver and gold, limited to the affected partitions."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somnolake.operators.keys import filter_by_keys, possibly_matching, align_key_types
from somnolake.plans.layers import device_months, refresh_vault
from somnolake.plans.parallel import run_in_parallel
from somnolake.plans.standing_orders import (
    with_amendments,
    without_erased,
    without_withdrawn,
)
from somnolake.schema import SESSION_KEY
from somnolake.sources.lake import Lake
from somnolake.sources.scratch import materialize, temporary_folder
from somnolake.transforms import marts, silver
from somnolake.transforms.amendments import get_hidden_uploads, get_published_sessions
from somnolake.transforms.quality import get_clean_records

_PATIENT_DAY_KEY = ["patient_key", "session_date"]


class _ChangeSet(NamedTuple):
    """Keys of the changed sessions, their latest uploads (valid or not), and the affected partitions."""

    keys: DataFrame
    winners: DataFrame
    partitions: list[str]

    def merged_into(self, sessions: DataFrame) -> DataFrame:
        return filter_by_keys(sessions, self.keys, "left_anti").unionByName(
            get_published_sessions(self.winners)
        )


def merge_uploads(
    lake: Lake, bronze: DataFrame, salt: str, log_as: str | None = None
) -> None:
    """Upsert and delete sessions so that silver and any marts match a full rebuild from all uploads so far.

    The merge is idempotent, and batches may arrive in any order. New patients are added to the vault first.
    """
    clean = without_withdrawn(lake, without_erased(lake, get_clean_records(bronze)))
    refresh_vault(lake, clean, salt)
    merge_clean(lake, clean, salt, log_as)


def merge_clean(
    lake: Lake, clean: DataFrame, salt: str, log_as: str | None = None
) -> None:
    """Like ``merge_uploads``, but for clean records whose patients are already in the vault."""
    latest_uploads = silver.get_latest_uploads(clean, salt)
    if lake.sessions.exists():
        latest_uploads = _filter_superseding_uploads(
            lake, latest_uploads, keys=silver.with_instants(clean).select(*SESSION_KEY)
        )
    restate_sessions(lake, latest_uploads, log_as=log_as)


def restate_sessions(
    lake: Lake,
    winners: DataFrame,
    keys: DataFrame | None = None,
    log_as: str | None = None,
) -> None:
    """Upsert ``winners`` as the latest uploads of their sessions, and delete any other sessions listed in ``keys``.

    Existing marts are updated for the affected patients and devices, and the restated trend values are logged
    under ``log_as`` in ``lake.trend_changes``. Silver is written last, so a retry before that write repeats the
    same work and a retry after it is a no-op.
    """
    with temporary_folder(lake.spark) as temp_folder:
        winners = materialize(with_amendments(lake, winners), temp_folder)
        keys = (
            winners.select(*SESSION_KEY)
            if keys is None
            else materialize(keys, temp_folder)
        )
        lake.sessions.create(get_published_sessions(winners).schema)
        change_set = _ChangeSet(keys, winners, lake.sessions.partitions_of(keys))
        if log_as or (change_set.partitions and lake.fleet_health.exists()):
            run_in_parallel(
                lake.spark,
                lambda: _refresh_patient_marts(lake, change_set, log_as, temp_folder),
                lambda: _refresh_fleet_mart(lake, change_set, temp_folder),
            )
        if change_set.partitions:
            lake.sessions.replace_keys(keys, get_published_sessions(winners))
            lake.dropped_sessions.replace_keys(
                keys, get_hidden_uploads(winners), change_set.partitions
            )


def read_latest_uploads(lake: Lake, keys: DataFrame) -> DataFrame:
    """Read the original latest upload for each key, even if hidden or amended in silver. May include other sessions."""
    key_count, partitions = lake.sessions.footprint(keys)
    sessions = possibly_matching(
        lake.sessions.read(partitions), keys, key_count, bloom=True
    )
    originals = possibly_matching(
        lake.dropped_sessions.read(partitions, or_like=sessions),
        keys,
        key_count,
        bloom=True,
    )
    return filter_by_keys(
        sessions, originals.select(*SESSION_KEY), "left_anti"
    ).unionByName(originals)


def _filter_superseding_uploads(
    lake: Lake, uploads: DataFrame, keys: DataFrame
) -> DataFrame:
    """Return the uploads that belong to a new session or rank above their session's stored upload."""
    rank = F.struct(*silver.UPLOAD_ORDER)
    stored_uploads = read_latest_uploads(lake, keys).select(
        *(F.col(name).alias(f"rival_{name}") for name in SESSION_KEY),
        rank.alias("rival"),
    )
    same_session = [F.col(name) == F.col(f"rival_{name}") for name in SESSION_KEY]
    return uploads.join(
        stored_uploads, [*same_session, F.col("rival") >= rank], "left_anti"
    )


def _filter_sessions_by_keys(sessions: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the sessions matching the materialized ``keys``, prefiltering so that few non-matching rows are shuffled."""
    return filter_by_keys(
        possibly_matching(
            sessions, align_key_types(sessions, keys), keys.count(), bloom=True
        ),
        keys,
    )


def _refresh_fleet_mart(lake: Lake, change_set: _ChangeSet, temp_folder: str) -> None:
    """Recompute totals for the affected devices and months, then roll up all months for those devices."""
    stored_partitions = lake.sessions.partitions()
    if not lake.device_months.exists():
        lake.device_months.replace(device_months(lake, lake.sessions.read()))
    months = sorted({_month_start(partition) for partition in change_set.partitions})
    devices = materialize(change_set.keys.select("device_id").distinct(), temp_folder)
    sessions = lake.sessions.read(
        [
            partition
            for partition in stored_partitions
            if _month_start(partition) in months
        ]
    )
    totals = device_months(
        lake, change_set.merged_into(_filter_sessions_by_keys(sessions, devices))
    )
    lake.device_months.replace_keys(devices, totals, months)
    lake.fleet_health.replace_keys(
        devices,
        marts.build_fleet_health_from_totals(
            filter_by_keys(lake.device_months.read(), devices)
        ),
    )


def _month_start(day: str) -> str:
    return f"{day[:-2]}01"


def _refresh_patient_marts(
    lake: Lake, change_set: _ChangeSet, log_as: str | None, temp_folder: str
) -> None:
    window_days = materialize(_get_trend_window_days(lake, change_set), temp_folder)
    restated_days = window_days.filter("restated").select(_PATIENT_DAY_KEY)

    candidates = lake.sessions.read(lake.ahi_trend.partitions_of(window_days)).select(
        "*", marts.session_date()
    )
    before = _filter_sessions_by_keys(
        candidates, window_days.select(_PATIENT_DAY_KEY)
    ).drop("session_date")
    after = change_set.merged_into(before)
    versions = before.withColumn("is_new", F.lit(False)).unionByName(
        after.withColumn("is_new", F.lit(True))
    )
    required_columns = dict.fromkeys(
        ("is_new", *SESSION_KEY, *marts.TREND_INPUTS, *marts.COMPLIANCE_MEASURES)
    )
    rolling = marts.with_rolling_ahi(
        materialize(versions.select(*required_columns), temp_folder),
        ["patient_key", "is_new"],
    )
    restated = materialize(
        filter_by_keys(rolling.select("*", marts.session_date()), restated_days),
        temp_folder,
    )

    current = restated.filter("is_new")
    run_in_parallel(
        lake.spark,
        lambda: lake.compliance.replace_keys(
            restated_days, marts.compliance_summary(current)
        ),
        lambda: lake.ahi_trend.replace_keys(
            restated_days, marts.select_trend_columns(current)
        ),
        lambda: log_as
        and lake.trend_changes.write_load(_trend_changes(restated), log_as),
    )


def _get_trend_window_days(lake: Lake, change_set: _ChangeSet) -> DataFrame:
    """Return the patient-days whose trend may be restated, plus the lookback days needed to recompute it.

    Replaced sessions are included, since the new version may belong to a different patient.
    """
    replaced = _filter_sessions_by_keys(
        lake.sessions.read(change_set.partitions), change_set.keys
    )
    changed = replaced.unionByName(get_published_sessions(change_set.winners)).select(
        "patient_key", marts.session_date()
    )
    lookback_days = marts.TREND_LOOKBACK.days
    return (
        changed.withColumn(
            "days_after",
            F.explode(F.sequence(F.lit(-lookback_days), F.lit(lookback_days))),
        )
        .groupBy(
            "patient_key",
            F.date_add("session_date", "days_after").alias("session_date"),
        )
        .agg((F.max("days_after") >= 0).alias("restated"))
    )


def _trend_changes(versions: DataFrame) -> DataFrame:
    before = versions.filter("NOT is_new")
    after = versions.filter("is_new")
    changes = silver.diff_sessions(
        before, after, "patient_key", "ahi", "ahi_7night_avg"
    )
    value_columns = (
        F.col(side)["ahi_7night_avg"].alias(f"{side}_ahi_7night_avg")
        for side in ("old", "new")
    )
    return changes.select(*SESSION_KEY, "change_type", *value_columns)
