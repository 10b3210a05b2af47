"""Persistent data overrides: patient erasures, amendments, quarantine releases and withdrawn ingest dates.

Each override is stored in the lake by the job that first applies it. Every job that ingests or derives rows reapplies
the overrides through this module, so a rebuild or a redelivered file cannot revert them.
"""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from somnolake.operators.skew import LookupTable
from somnolake.schema import EXPORT_SCHEMA, LINEAGE_SCHEMA, SESSION_KEY
from somnolake.sources.lake import Lake
from somnolake.sources.literals import create_literal_df
from somnolake.transforms import amendments
from somnolake.transforms.quality import ingest_date

RELEASE_KEY = (*SESSION_KEY, "_record_hash")


def erasure_digest() -> Column:
    """Return the SHA-256 digest used to record an erased ``patient_id``. It does not depend on the salt."""
    return F.sha2(F.concat(F.lit("erased:"), "patient_id"), 256).alias(
        "erased_id_sha256"
    )


def with_erasure_flag(lake: Lake, df: DataFrame) -> DataFrame:
    """Add an ``is_erased`` flag to a DataFrame with a ``patient_id`` column."""
    if not lake.erased_patients.exists():
        return df.withColumn("is_erased", F.lit(False))
    erased_lookup = LookupTable(
        lake.erased_patients.read().withColumn("is_erased", F.lit(True)),
        "erased_id_sha256",
    )
    flagged = erased_lookup.join(df.select("*", erasure_digest()))
    return flagged.select(*df.columns, F.isnotnull("is_erased").alias("is_erased"))


def without_erased(lake: Lake, df: DataFrame) -> DataFrame:
    """Filter out rows whose ``patient_id`` has been erased."""
    return with_erasure_flag(lake, df).filter("NOT is_erased").drop("is_erased")


def admit_load(lake: Lake, records: DataFrame, load: str) -> None:
    """Write landed records as a bronze load, excluding erased patients and auditing the excluded row count."""
    if not lake.erased_patients.exists():
        lake.bronze.write_load(records, load)
        return
    observation = Observation()
    flagged = with_erasure_flag(lake, records).observe(
        observation, F.count_if("is_erased").alias("withheld")
    )
    lake.bronze.write_load(flagged.filter("NOT is_erased").drop("is_erased"), load)
    audit_df = create_literal_df(
        lake.spark,
        [(load, observation.get["withheld"])],
        "load string, withheld_rows bigint",
    )
    lake.withheld_audit.replace_keys(audit_df.select("load"), audit_df)


def record_hash() -> Column:
    """Return a hash that distinguishes a session's records with a null ``patient_id``; null for other records."""
    column_names = (
        name
        for name in (*EXPORT_SCHEMA.names, *LINEAGE_SCHEMA.names)
        if name not in ("patient_id", "events")
    )
    return F.when(
        F.col("patient_id").isNull(), F.xxhash64(F.to_json(F.struct(*column_names)))
    ).alias("_record_hash")


def with_released_patients(lake: Lake, bronze: DataFrame) -> DataFrame:
    """Fill in the missing ``patient_id`` of bronze records that were released from quarantine."""
    if not lake.released_records.exists():
        return bronze
    holders = lake.released_records.read().selectExpr(
        *RELEASE_KEY, "patient_id AS _holder"
    )
    released_lookup = LookupTable(holders, *RELEASE_KEY)

    def fill_patient_id(records: DataFrame) -> DataFrame:
        joined = released_lookup.join(records.select("*", record_hash()))
        return joined.withColumn(
            "patient_id", F.coalesce("patient_id", "_holder")
        ).select(bronze.columns)

    if released_lookup.is_small:
        return fill_patient_id(bronze)
    return bronze.filter("patient_id IS NOT NULL").unionByName(
        fill_patient_id(bronze.filter("patient_id IS NULL"))
    )


def is_withdrawn(lake: Lake) -> Column:
    """Return whether a record's ingest date is withdrawn. The dates are safe to collect: at most one per day."""
    withdrawn_dates = (
        lake.withdrawn_dates.read().collect() if lake.withdrawn_dates.exists() else []
    )
    return (
        ingest_date().isin([row.ingest_date for row in withdrawn_dates])
        if withdrawn_dates
        else F.lit(False)
    )


def without_withdrawn(lake: Lake, records: DataFrame) -> DataFrame:
    """Filter out records ingested on a withdrawn date."""
    return records.filter(~is_withdrawn(lake))


def with_amendments(lake: Lake, deduplicated_records: DataFrame) -> DataFrame:
    """Add an ``amendment`` column with the net effect of each session's stored requests, or null if it has none."""
    if not lake.amendments.exists():
        return deduplicated_records.withColumn(
            "amendment", F.lit(None).cast(amendments.AMENDMENT_SCHEMA)
        )
    return LookupTable(
        amendments.get_session_amendments(lake.amendments.read()), *SESSION_KEY
    ).join(deduplicated_records)


def get_voided_sessions(lake: Lake) -> LookupTable:
    """Return a lookup table of the session keys voided by stored amendments."""
    voided = amendments.get_session_amendments(lake.amendments.read()).filter(
        "amendment.voided"
    )
    return LookupTable(voided.select(*SESSION_KEY), *SESSION_KEY)


def without_voided(lake: Lake, events: DataFrame) -> DataFrame:
    """Filter out events that belong to voided sessions."""
    if not lake.amendments.exists():
        return events
    return get_voided_sessions(lake).join(events, "left_anti").select(events.columns)
