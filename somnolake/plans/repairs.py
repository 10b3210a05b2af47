"""Quality gate overrides: withdrawing whole ingest dates and releasing repairable records from quarantine.

Bronze is never modified. Both overrides are persisted first and then applied from stored state, so later runs
respect them and an interrupted job can be completed by rerunning it.
"""

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somnolake.functions.pseudonyms import patient_key
from somnolake.functions.times import parse_timestamp, timestamp_or_now
from somnolake.operators.copies import find_missing_rows
from somnolake.operators.intervals import as_of
from somnolake.operators.keys import filter_by_keys, possibly_matching
from somnolake.operators.skew import LookupTable
from somnolake.plans.incremental import merge_clean, restate_sessions
from somnolake.plans.layers import check_salt, load_silver_events, refresh_vault
from somnolake.plans.loads import get_unfinished_loads
from somnolake.plans.standing_orders import (
    RELEASE_KEY,
    record_hash,
    with_released_patients,
    without_voided,
    without_withdrawn,
)
from somnolake.schema import LINEAGE_SCHEMA, SESSION_KEY
from somnolake.sources.lake import Lake
from somnolake.sources.layout import LOAD_COLUMN
from somnolake.sources.literals import create_literal_df
from somnolake.sources.scratch import materialize, temporary_folder
from somnolake.transforms import quality, silver
from somnolake.transforms.events import build_events


def withdraw_ingest_dates(lake: Lake, dates: Collection[date], salt: str) -> None:
    """Remove records ingested on the given dates from clean, silver and gold, restoring the uploads they superseded."""
    check_salt(lake, salt)
    lake.withdrawn_dates.insert_missing(
        create_literal_df(lake.spark, zip(set(dates)), "ingest_date date"),
        ["ingest_date"],
    )
    is_withdrawn = quality.ingest_date().isin(*dates)
    withdrawn = quality.get_clean_records(
        with_released_patients(lake, lake.bronze.read_loads().filter(is_withdrawn))
    )

    with temporary_folder(lake.spark) as temp_folder:
        affected = materialize(
            silver.with_instants(withdrawn).select(*SESSION_KEY, LOAD_COLUMN),
            temp_folder,
        )
        key_count, loads = affected.agg(
            F.count("*"), F.collect_set(LOAD_COLUMN)
        ).first()
        lake.clean.delete_where(is_withdrawn)
        load_silver_events(lake, loads, salt)

        keys = affected.select(*SESSION_KEY).distinct()
        uploads = lake.clean.read().withColumn(
            "_start", parse_timestamp("session_start_utc")
        )
        candidates = possibly_matching(
            uploads, keys.toDF("device_id", "_start"), key_count, bloom=True
        )
        restate_sessions(
            lake,
            filter_by_keys(silver.get_latest_uploads(candidates, salt), keys),
            keys,
        )


def release_repairable(lake: Lake, salt: str, clock: datetime | None = None) -> None:
    """Assign records missing only a patient ID to the device holder at session start, and reprocess them to gold."""
    check_salt(lake, salt)
    repairable = lake.quarantine.read().filter(quality.is_only_missing_patient_id())
    candidates = repairable.select(
        *SESSION_KEY, record_hash(), "_ingested_at_utc"
    ).distinct()
    with_start = candidates.withColumn("_start", parse_timestamp("session_start_utc"))
    with_holder = as_of(
        with_start, lake.holders.read(), ["device_id"], "_start"
    ).select(*candidates.columns, "in_force.patient_key")
    with_patient_id = LookupTable(
        lake.vault.read().select("patient_key", "patient_id"), "patient_key"
    ).join(with_holder, "inner")
    lake.released_records.insert_missing(
        with_patient_id.drop("patient_key"), RELEASE_KEY
    )

    quarantined = lake.quarantine.read_loads()
    released = with_released_patients(
        lake, quarantined.filter("patient_id IS NULL")
    ).filter("patient_id IS NOT NULL")
    loads = released.agg(F.collect_set(LOAD_COLUMN)).first()[0]
    records = with_released_patients(lake, lake.bronze.read_loads(loads))
    refresh_vault(lake, released, salt, clock)
    accepted = without_withdrawn(lake, released)
    _append_to_loads(lake, loads, accepted.select(records.columns), salt)
    merge_clean(lake, accepted, salt)

    audit = released.select(
        "record_id", *SESSION_KEY, "_ingested_at_utc", "_source_file", patient_key(salt)
    )
    new_audit_rows = find_missing_rows(
        audit, lake.release_audit.read(or_like=audit).select(audit.columns)
    )
    lake.release_audit.append(
        new_audit_rows.withColumn("released_at_utc", timestamp_or_now(clock))
    )
    lake.quarantine.replace_partitions(loads, quality.get_quarantined_records(records))


def _append_to_loads(
    lake: Lake, loads: Collection[str], released: DataFrame, salt: str
) -> None:
    """Append released records and their events to the finished loads that are missing exactly those records.

    Any other load, such as one modified by an interrupted run, is rebuilt from bronze.
    """
    loads_to_rebuild = set(get_unfinished_loads(lake, loads))
    combined = (
        lake.clean.read_loads(loads).unionByName(released)
        if lake.clean.exists()
        else released
    )
    loads_to_rebuild.update(
        _find_mismatched_loads(combined, _get_accepted_records(lake, loads))
    )
    if loads_to_rebuild or not lake.events.exists():
        lake.clean.replace_partitions(
            loads_to_rebuild, _get_accepted_records(lake, loads_to_rebuild)
        )
        load_silver_events(lake, loads_to_rebuild, salt)
    if loads_to_append := set(loads) - loads_to_rebuild:
        new_records = released.filter(F.col(LOAD_COLUMN).isin(loads_to_append))
        lake.clean.append(new_records)
        lake.events.append(
            without_voided(lake, build_events(new_records, salt, LOAD_COLUMN))
        )


def _get_accepted_records(lake: Lake, loads: Collection[str]) -> DataFrame:
    """Return the records that the clean table should contain for the given loads."""
    return without_withdrawn(
        lake,
        quality.get_clean_records(
            with_released_patients(lake, lake.bronze.read_loads(loads))
        ),
    )


def _find_mismatched_loads(actual: DataFrame, expected: DataFrame) -> list[str]:
    """Return the loads that differ between two DataFrames in row count or in a checksum of the identifying columns."""
    digest = (
        F.xxhash64("record_id", "patient_id", *SESSION_KEY, *LINEAGE_SCHEMA.names)
        .cast("decimal(20)")
        .alias("digest")
    )
    signed_digests = (
        df.select(LOAD_COLUMN, digest, F.lit(sign).alias("sign"))
        for df, sign in ((actual, 1), (expected, -1))
    )
    differs = F.expr("sum(sign) != 0 OR sum(sign * digest) != 0 AS differs")
    return [
        row[LOAD_COLUMN]
        for row in DataFrame.union(*signed_digests)
        .groupBy(LOAD_COLUMN)
        .agg(differs)
        .filter("differs")
        .collect()
    ]


def get_release_outcomes(lake: Lake, salt: str) -> DataFrame:
    """Return the outcome of each bronze record that fails the quality rules, with its pseudonym if it was released.

    The ``outcome`` is ``not_repairable``, ``no_holder``, or for a released record ``superseded``, ``filtered`` or
    ``in_silver``. Among duplicates, at most one is selected, and a record that arrived with a patient ID takes
    precedence over a released one.
    """
    output_columns = ["record_id", *SESSION_KEY, "_source_file"]
    quarantined = quality.get_quarantined_records(lake.bronze.read())
    repairable = materialize(
        with_released_patients(
            lake, quarantined.filter(quality.is_only_missing_patient_id())
        )
    )
    released = repairable.filter("patient_id IS NOT NULL")

    start = parse_timestamp("session_start_utc").alias("_start")
    keys = released.select("device_id", start)
    originally_clean = quality.get_clean_records(lake.bronze.read()).select("*", start)
    candidates = possibly_matching(originally_clean, keys, keys.count(), bloom=True)
    uploads = candidates.withColumn("_came_clean", F.lit(True)).unionByName(
        released, allowMissingColumns=True
    )
    uploads = without_withdrawn(lake, uploads).withColumn(
        "_start_text", F.col("session_start_utc")
    )
    results = silver.get_latest_uploads(
        uploads, salt, "events", "_came_clean", "_start_text"
    ).filter("_came_clean IS NULL")
    outcome = F.when(silver.is_valid_session(), "in_silver").otherwise("filtered")
    results = results.withColumns(
        {"outcome": outcome, "session_start_utc": F.col("_start_text")}
    )
    results = materialize(results.select(*output_columns, "patient_key", "outcome"))

    other_outcomes = {
        "superseded": find_missing_rows(
            released.select(*output_columns, patient_key(salt)), results.drop("outcome")
        ),
        "no_holder": repairable.filter("patient_id IS NULL").select(output_columns),
        "not_repairable": quarantined.filter(
            ~quality.is_only_missing_patient_id()
        ).select(output_columns),
    }
    for name, df in other_outcomes.items():
        results = results.unionByName(
            df.withColumn("outcome", F.lit(name)), allowMissingColumns=True
        )
    return results
