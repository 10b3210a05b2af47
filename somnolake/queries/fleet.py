"""Device fleet queries covering health, patient assignments and connectivity."""

from pyspark.sql import DataFrame, SparkSession

from somnolake.queries.common import NOW, SALT, load_clean_records, load_sessions
from somnolake.sources.scratch import materialize
from somnolake.sources.snapshots import load
from somnolake.transforms import custody, fleet, marts, telemetry


def fleet_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fleet mart with each device's last session, session count and mean leak."""
    return marts.fleet_health(load_sessions(spark, data_dir))


def fleet_model_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate usage and leak by manufacturer, model and mask type, with subtotals."""
    sessions = load_sessions(spark, data_dir)
    return fleet.build_model_rollup(sessions, load(spark, data_dir, "device_models"))


def freshness_sla(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each device's export lag and staleness against the 72-hour SLA."""
    return fleet.compute_device_freshness(load_clean_records(spark, data_dir), NOW)


def leak_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sessions whose leak is far above the recent baseline."""
    sessions = load_sessions(spark, data_dir)
    return fleet.detect_leak_spikes(sessions, load(spark, data_dir, "device_models"))


def leak_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the leak attributable to each device, controlling for the patients who used it."""
    return fleet.compute_leak_attribution(load_sessions(spark, data_dir))


def device_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each device's patient assignment intervals from its sessions."""
    return custody.build_device_assignments(load_sessions(spark, data_dir))


def assignment_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each session to the device's registered holder as of the session start."""
    holders = custody.build_holder_history(
        custody.prepare_handover_entries(
            load(spark, data_dir, "device_handovers"), SALT
        )
    )
    return custody.check_against_holders(
        load_sessions(spark, data_dir), materialize(holders)
    )


def device_sharing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of devices connected by shared patients, to scope a recall or misattributed records."""
    return custody.find_sharing_groups(load_sessions(spark, data_dir))


def clock_drift_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the device-reported and drift-corrected timestamps of each telemetry event."""
    return telemetry.correct_clock_drift(load(spark, data_dir, "device_telemetry"))


def telemetry_export_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile telemetry with the nightly export, reporting events missing from either per device and day."""
    valid_messages = telemetry.filter_valid_messages(
        load(spark, data_dir, "device_telemetry")
    )
    return telemetry.reconcile_channels(
        valid_messages, load_clean_records(spark, data_dir), SALT
    )
