"""Device assignment history, derived from sessions and from the supplier's handover log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somnolake.operators.components import connected_components
from somnolake.operators.copies import latest_per_key
from somnolake.operators.intervals import as_of
from somnolake.operators.ordered import build_scd2_history
from somnolake.operators.skew import with_group_aggregate
from somnolake.schema import SESSION_KEY
from somnolake.sources.scratch import materialize
from somnolake.transforms.silver import pseudonymise


def build_device_assignments(sessions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history per device, with one row per run of consecutive sessions by the same patient."""
    history = build_scd2_history(
        sessions, ["device_id"], "session_start_utc", "patient_key"
    )
    derived_columns = {
        "is_current": F.col("valid_to_utc").isNull(),
        "session_count": F.col("row_count"),
    }
    return history.withColumns(derived_columns).drop("row_count")


def prepare_handover_entries(handovers: DataFrame, salt: str) -> DataFrame:
    """Pseudonymise the log entries that have a device and effective time. A null patient means a return to stock."""
    return pseudonymise(
        handovers.dropna(subset=["device_id", "effective_at_utc"]), salt
    )


def build_holder_history(entries: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of registered holders, using the latest entry per device and effective time."""
    latest_entries = latest_per_key(
        entries, ["device_id", "effective_at_utc"], ["recorded_at_utc", "handover_id"]
    )
    history = build_scd2_history(
        latest_entries, ["device_id"], "effective_at_utc", "patient_key"
    )
    return history.filter(F.col("patient_key").isNotNull()).drop("row_count")


def check_against_holders(sessions: DataFrame, holders: DataFrame) -> DataFrame:
    """Compare each session's patient with the device's registered holder as of the session start."""
    holder_key = F.col("in_force.patient_key")
    status = F.when(holder_key.isNull(), "unassigned").when(
        holder_key == F.col("patient_key"), "match"
    )
    return as_of(sessions, holders, ["device_id"], "session_start_utc").select(
        *SESSION_KEY,
        "patient_key",
        holder_key.alias("holder_key"),
        F.col("in_force.valid_from_utc").alias("held_since_utc"),
        status.otherwise("mismatch").alias("status"),
    )


def find_sharing_groups(sessions: DataFrame) -> DataFrame:
    """Group devices into connected components, where a shared patient links two devices."""
    # Represent each patient by their minimum device id, so only the few multi-device patients produce edges.
    patient_devices = sessions.select("patient_key", "device_id").distinct()
    edges = with_group_aggregate(
        patient_devices,
        "patient_key",
        "device_id",
        patient_devices,
        F.min("device_id").alias("anchor"),
    )
    edges = materialize(
        edges.groupBy("device_id", "anchor").agg(F.count("*").alias("patients"))
    )
    components = connected_components(
        edges.filter("device_id != anchor").selectExpr("device_id AS a", "anchor AS b")
    )

    devices = (
        edges.groupBy("device_id")
        .agg(F.expr("sum(if(device_id = anchor, patients, 0)) AS patients"))
        .join(components.withColumnRenamed("node", "device_id"), "device_id", "left")
        .withColumn("component", F.coalesce("component", "device_id"))
    )
    group_stats = F.expr(
        "struct(min(device_id) AS group_id, count(*) AS group_devices, sum(patients) AS group_patients)"
    )
    return with_group_aggregate(
        devices, "component", "device_id", devices, group_stats.alias("of")
    ).select("device_id", "of.*")
