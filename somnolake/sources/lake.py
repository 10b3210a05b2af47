"""Table definitions for a data lake, organized by layer."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from somnolake.sources.catalog import create_schema
from somnolake.sources.folders import qualify_path
from somnolake.sources.layout import (
    BY_LOAD,
    DEFAULT_LAYOUT,
    LAYOUTS,
    Layout,
    Partitioning,
)
from somnolake.sources.tables import Table

SCHEMAS = ("bronze", "quarantine", "phi_restricted", "silver", "gold")


class Lake:
    """All persistent state for one environment: tables and streaming checkpoints under a root folder.

    ``prefix`` is prepended to every schema name, e.g. ``dev_`` or ``spark_catalog.dev_``. The ``bronze``,
    ``quarantine`` and ``phi_restricted`` schemas contain patient IDs and need stricter grants; ``silver`` and
    ``gold`` identify patients only by pseudonym.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        prefix: str = "",
        layout: Layout = LAYOUTS[DEFAULT_LAYOUT],
    ) -> None:
        self.spark = spark
        self.root = qualify_path(spark, root).rstrip("/")
        self.prefix = prefix
        self.tables: list[Table] = []

        def add_table(name: str, partitioning: Partitioning = BY_LOAD) -> Table:
            self.tables.append(Table(spark, name, self.root, prefix, partitioning))
            return self.tables[-1]

        by_session_start = layout.by_session_period("session_start_utc")
        by_session_date = layout.by_session_period("session_date")
        by_event_time = layout.by_event_period("event_timestamp_utc")
        by_event_date = layout.by_event_period("event_date")
        by_episode_end = layout.by_event_period("episode_end_utc")
        by_hour_start = layout.by_event_period("hour_start_utc")
        by_month = Partitioning("_month", lambda: F.col("month"), layout.gather)
        by_device = layout.by_device()

        # Daily batch job.
        self.bronze = add_table("bronze.device_sessions")
        self.quarantine = add_table("quarantine.device_sessions_rejected")
        self.clean = add_table("bronze.device_sessions_clean")
        self.vault = add_table("phi_restricted.patient_identity_map")
        self.sessions = add_table("silver.device_sessions", by_session_start)
        self.events = add_table("silver.device_events")
        self.compliance = add_table("gold.patient_compliance_summary", by_session_date)
        self.ahi_trend = add_table("gold.patient_ahi_trend", by_session_date)
        self.fleet_health = add_table("gold.device_fleet_health")
        self.daily_tables = list(self.tables)

        # Late-arriving uploads, amendments and device handovers.
        self.finished_loads = add_table("bronze.finished_loads")
        self.load_merges = add_table("bronze.load_merges")
        self.device_months = add_table("silver.device_months", by_month)
        self.dropped_sessions = add_table(
            "silver.device_sessions_dropped", by_session_start
        )
        self.first_uploads = add_table("silver.first_uploads", by_session_start)
        self.trend_changes = add_table("gold.patient_ahi_trend_changes")
        self.amendment_audit = add_table("silver.amendment_audit")
        self.unmatched_amendments = add_table("quarantine.unmatched_amendments")
        self.handover_log = add_table("silver.device_handover_log", by_device)
        self.holders = add_table("silver.device_holders", by_device)

        # Exports validated on arrival.
        self.screened_clean = add_table("bronze.screened_sessions")
        self.screened_rejects = add_table("quarantine.screened_sessions_rejected")
        self.screened_malformed = add_table("quarantine.screened_lines_malformed")
        self.malformed_lines = add_table("quarantine.malformed_lines")
        self.file_tally = add_table("bronze.export_file_tally")

        # Live telemetry.
        self.rejected_messages = add_table("quarantine.telemetry_rejected")
        self.live_events = add_table("silver.live_events", by_event_time)
        self.attributed_events = add_table("silver.attributed_events", by_event_time)
        self.device_days = add_table("silver.device_days", by_event_date)
        self.patient_device_days = add_table(
            "silver.patient_device_days", by_event_date
        )
        self.feed_counts = add_table("silver.telemetry_feed_counts", by_hour_start)
        self.episode_parts = add_table(
            "silver.desaturation_episode_parts", by_episode_end
        )
        self.hourly_events = add_table("gold.device_hourly_events", by_hour_start)
        self.alerts = add_table("gold.desaturation_alerts", by_episode_end)
        self.device_status = add_table("gold.device_status", by_device)
        self.patient_days = add_table("gold.patient_daily_events", by_event_date)
        self.feed_health = add_table("gold.telemetry_feed_health", by_hour_start)

        # Control tables recording decisions that apply to all subsequent runs.
        self.erased_patients = add_table("phi_restricted.erased_patients")
        self.amendments = add_table("silver.session_amendments")
        self.released_records = add_table("phi_restricted.released_records")
        self.withdrawn_dates = add_table("bronze.withdrawn_ingest_dates")

        # Governance.
        self.withheld_audit = add_table("phi_restricted.withheld_records_audit")
        self.release_audit = add_table("silver.release_audit")
        self.purge_audit = add_table("phi_restricted.purge_audit")
        self.tiered = add_table(
            "bronze.device_sessions_tiered",
            Partitioning("_tier", lambda: F.col("tier")),
        )
        self.retention_audit = add_table("phi_restricted.retention_audit")
        self.erasure_audit = add_table("phi_restricted.erasure_audit")
        self.extract_audit = add_table("phi_restricted.extract_audit")
        self.access_audit = add_table("phi_restricted.reidentification_audit")
        self.model_quality = add_table("gold.model_quality")

        if any(spark.catalog.databaseExists(prefix + schema) for schema in SCHEMAS):
            for table in self.tables:
                table.check_entry()

    def create_schemas(self) -> None:
        """Create the five layer schemas, so that access can be granted before any data arrives."""
        for schema in SCHEMAS:
            create_schema(self.spark, self.root, self.prefix, schema)

    def existing_tables(self) -> list[Table]:
        """Return the tables that have been created, registering any that are missing from the Spark catalog."""
        return [table for table in self.tables if table.exists()]

    def tables_with(self, *columns: str) -> list[Table]:
        """Return the existing tables that contain any of the given columns."""
        return [
            table
            for table in self.existing_tables()
            if set(columns) & set(table.read().columns)
        ]

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for a streaming query."""
        return f"{self.root}/checkpoints/{stream_name}"
