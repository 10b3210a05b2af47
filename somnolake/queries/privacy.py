"""Queries for consent, erasure, retention and audited access to patient identities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from somnolake.functions.pseudonyms import salted_hash
from somnolake.plans import identity
from somnolake.plans.extracts import STUDY_INPUT_COLUMNS, write_research_extract
from somnolake.plans.layers import refresh_vault
from somnolake.plans.retention import apply_retention
from somnolake.queries.common import (
    NOW,
    ROTATED_SALT,
    SALT,
    STUDY_SALT,
    load_bronze,
    create_full_lake,
    load_clean_records,
    create_silver_lake,
    create_lake,
    filter_daily_tables,
    load_sessions,
    summarize_silver_by_patient,
    materialize_sessions,
)
from somnolake.schema import SESSION_KEY
from somnolake.sources.scratch import create_scratch_folder
from somnolake.sources.snapshots import load
from somnolake.transforms import privacy
from somnolake.transforms.access import build_access_review


def consent_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sessions whose patient had active research consent at session start."""
    sessions = materialize_sessions(
        spark, data_dir, *SESSION_KEY, "patient_key", "duration_minutes", "ahi"
    )
    return privacy.filter_consented_sessions(
        sessions, load(spark, data_dir, "patient_consents"), "research", SALT
    )


def deidentify_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """De-identify sessions by dropping, hashing or generalizing columns according to their privacy class."""
    return privacy.deidentify(load_sessions(spark, data_dir), SALT)


def reidentification_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group patients by age band and postal area, and flag groups small enough to risk re-identification."""
    registry = load(spark, data_dir, "patient_registry")
    return privacy.assess_reidentification_risk(
        load_sessions(spark, data_dir), registry, SALT, NOW.date()
    )


def research_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a research extract of consented sessions with dates removed."""
    return write_research_extract(
        create_lake(spark),
        f"{create_scratch_folder(spark, 'extract')}/sessions",
        sessions=materialize_sessions(spark, data_dir, *STUDY_INPUT_COLUMNS),
        consents=load(spark, data_dir, "patient_consents"),
        erasure_requests=load(spark, data_dir, "erasure_requests"),
        registry=load(spark, data_dir, "patient_registry"),
        salt=SALT,
        study_salt=STUDY_SALT,
        as_of=NOW.date(),
    )


def reidentify_audited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log re-identification requests and resolve the authorized ones against the identity vault."""
    lake = create_lake(spark)
    refresh_vault(lake, load_clean_records(spark, data_dir), SALT, NOW)
    return identity.reidentify(lake, load(spark, data_dir, "reidentify_requests"))


def phi_access_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the quarterly review of the re-identification audit log: request counts and bursts per requester."""
    lake = create_lake(spark)
    refresh_vault(lake, load_clean_records(spark, data_dir), SALT, NOW)
    identity.reidentify(lake, load(spark, data_dir, "reidentify_requests"))
    return build_access_review(lake.access_audit.read())


def erase_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all nine daily tables, apply approved erasure requests and return row counts before and after."""
    lake = create_full_lake(spark, data_dir)
    return filter_daily_tables(
        identity.erase_patients(
            lake, load(spark, data_dir, "erasure_requests"), SALT, NOW
        ),
        lake,
    )


def pseudonym_rotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver and rotate the salt; return each patient's old key, new key and row counts under the new key."""
    lake = create_silver_lake(spark, data_dir)
    identity.rotate_pseudonyms(lake, ROTATED_SALT)
    return summarize_silver_by_patient(lake).select(
        salted_hash("patient_id", SALT).alias("old_patient_key"),
        F.col("patient_key").alias("new_patient_key"),
        "session_rows",
        "event_rows",
    )


def retention_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bronze by retention tier, dropping expired records, and return record counts per month."""
    return apply_retention(create_lake(spark), load_bronze(spark, data_dir), NOW.date())
