"""Data retention jobs: assigning raw records to storage tiers by age and purging expired data."""

from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from somnolake.functions.event_lists import event_count
from somnolake.functions.numbers import sum_or_zero
from somnolake.functions.times import parse_timestamp, timestamp_or_now, utc_date
from somnolake.plans.identity import (
    REMOVAL_COUNTS_SCHEMA,
    counting_removals,
    get_pseudonyms_in_use,
)
from somnolake.plans.incremental import restate_sessions
from somnolake.plans.layers import build_fleet_mart
from somnolake.plans.parallel import run_in_parallel
from somnolake.schema import SESSION_KEY
from somnolake.sources.lake import Lake
from somnolake.sources.literals import create_literal_df
from somnolake.sources.tables import Table
from somnolake.transforms.marts import TREND_LOOKBACK

# Maximum record age per tier, in months. Health records must be retained for six years.
TIER_MONTHS = {"hot": 3, "cool": 12, "archive": 72}
EXPIRED = "expired"
MIN_RETENTION_YEARS = TIER_MONTHS["archive"] // 12


def retention_tier(record_date: Column, as_of: date) -> Column:
    """Return the first tier whose age limit covers the record, or ``expired``."""
    tier_cases = (
        F.when(record_date >= F.add_months(F.lit(as_of), -max_age), tier)
        for tier, max_age in TIER_MONTHS.items()
    )
    return F.coalesce(*tier_cases, F.lit(EXPIRED))


def apply_retention(lake: Lake, bronze: DataFrame, as_of: date) -> DataFrame:
    """Write unexpired records to one folder per tier, for use by storage lifecycle rules.

    Age is based on the session start, falling back to the ingestion time if the start cannot be parsed. Returns
    monthly counts, including expired records, which are also stored in ``lake.retention_audit``.
    """
    tiered = bronze.withColumn("record_date", _record_date()).withColumn(
        "tier", retention_tier(F.col("record_date"), as_of)
    )
    with_event_count = tiered.withColumn("event_count", event_count())
    counts = with_event_count.groupBy(
        F.trunc("record_date", "month").alias("record_month"), "tier"
    ).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("patient_id").alias("patient_count"),
        sum_or_zero("event_count").alias("event_count"),
    )
    run_in_parallel(
        lake.spark,
        lambda: lake.tiered.replace(
            tiered.filter(F.col("tier") != EXPIRED).drop("record_date")
        ),
        lambda: lake.retention_audit.write_load(counts, as_of.isoformat()),
    )
    return lake.retention_audit.read([as_of.isoformat()])


def purge_expired(
    lake: Lake,
    as_of: date,
    years: int = MIN_RETENTION_YEARS,
    clock: datetime | None = None,
) -> DataFrame:
    """Delete records more than ``years`` old, and all data derived from them, from every table with session data.

    The marts are restated without them, and patients no longer referenced by any table are removed from the vault.
    Returns the row counts per table, which are also appended to ``lake.purge_audit``. Each step acts on the data
    that remains, so an interrupted purge can be completed by rerunning it.
    """
    if years < MIN_RETENTION_YEARS:
        raise ValueError(
            f"health records must be kept for at least {MIN_RETENTION_YEARS} years"
        )
    cutoff_date = F.add_months(F.lit(as_of), -12 * years)
    session_tables = lake.tables_with("session_start_utc")
    tables = [
        *session_tables,
        *(
            table
            for table in lake.daily_tables
            if table not in session_tables and table.exists()
        ),
    ]
    marts = [table for table in (lake.compliance, lake.ahi_trend) if table.exists()]

    def purge(table: Table) -> None:
        table.delete_where(_retention_date(table) < cutoff_date)

    with counting_removals(lake, tables) as counts:
        if lake.sessions.exists():
            # Only expired days within the lookback window affect retained trends. Earlier ones are simply deleted by date.
            days_before_cutoff = F.datediff(cutoff_date, utc_date("session_start_utc"))
            recently_expired = lake.sessions.read().filter(
                days_before_cutoff.between(1, TREND_LOOKBACK.days)
            )
            restate_sessions(
                lake,
                winners=recently_expired.limit(0),
                keys=recently_expired.select(*SESSION_KEY),
            )
        run_in_parallel(
            lake.spark, *(partial(purge, table) for table in (*session_tables, *marts))
        )
        if lake.fleet_health.exists():
            build_fleet_mart(lake)
        if lake.vault.exists():
            lake.vault.replace(
                lake.vault.read().join(
                    get_pseudonyms_in_use(lake), "patient_key", "left_semi"
                )
            )
    report = create_literal_df(lake.spark, counts, REMOVAL_COUNTS_SCHEMA).select(
        F.lit(as_of).alias("as_of"), "*"
    )
    lake.purge_audit.append(report.withColumn("purged_at_utc", timestamp_or_now(clock)))
    return report


def _retention_date(table: Table) -> Column:
    start_type = dict(table.read().dtypes).get("session_start_utc")
    if start_type is None:
        return F.col("session_date")
    return _record_date() if start_type == "string" else utc_date("session_start_utc")


def _record_date() -> Column:
    return utc_date(
        F.coalesce(parse_timestamp("session_start_utc"), "_ingested_at_utc")
    )
