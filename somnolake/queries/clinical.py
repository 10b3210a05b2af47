"""Therapy adherence and effectiveness queries for clinicians and payers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from somnolake.plans.extracts import write_fhir_export
from somnolake.queries.common import (
    REPORT_DATE,
    SALT,
    load_nights,
    load_sessions,
    materialize_sessions,
)
from somnolake.sources.scratch import create_scratch_folder
from somnolake.sources.snapshots import load
from somnolake.transforms import adherence, fhir, marts, severity


def compliance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the compliance mart, flagging each session that lasts at least four hours."""
    return marts.compliance_summary(load_sessions(spark, data_dir))


def ahi_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the trend mart with each patient's rolling seven-night mean AHI at every session."""
    return marts.ahi_trend(materialize_sessions(spark, data_dir, *marts.TREND_INPUTS))


def patient_nights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return usage and AHI per patient and local night."""
    return load_nights(spark, data_dir)


def adherence_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each rolling 30-day window has the 21 compliant nights that payers require."""
    return adherence.compute_rolling_adherence(load_nights(spark, data_dir))


def therapy_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find therapy gaps of three or more nights for patient outreach."""
    return adherence.find_therapy_gaps(load_nights(spark, data_dir), REPORT_DATE)


def patient_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one summary row per patient for the clinician dashboard."""
    return adherence.build_patient_overview(load_nights(spark, data_dir), REPORT_DATE)


def clinic_adherence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly adherence per clinic, without patient identifiers."""
    return adherence.build_clinic_report(
        load_nights(spark, data_dir), load(spark, data_dir, "patient_registry"), SALT
    )


def ahi_trend_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the AHI level, slope and latest change for each patient night."""
    return severity.build_trend_features(load_nights(spark, data_dir))


def severity_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each session a clinical severity band and compare it with the device-reported label."""
    return severity.assign_severity_bands(load_sessions(spark, data_dir))


def severity_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count month-to-month patient transitions between severity bands."""
    return severity.count_band_transitions(
        materialize_sessions(spark, data_dir, "patient_key", "session_start_utc", "ahi")
    )


def pressure_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each patient's AHI and leak response to pressure, and the lowest effective pressure."""
    return severity.compute_pressure_response(load_sessions(spark, data_dir))


def fhir_observation_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export nightly AHI and usage as FHIR Observations and return the written resources with their JSON."""
    resources = write_fhir_export(
        load_nights(spark, data_dir), create_scratch_folder(spark, "fhir")
    )
    return resources.select(
        F.col("id").alias("resource_id"),
        fhir.subject_key().alias("patient_key"),
        F.to_date("effectiveDateTime").alias("therapy_night"),
        F.col("code.coding")[0]["code"].alias("observation_code"),
        F.col("valueQuantity.value").alias("value"),
        F.col("valueQuantity.code").alias("unit"),
        F.to_json(F.struct("*")).alias("resource_json"),
    )
