"""Patient identity jobs: re-identification, pseudonym rotation and erasure."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from somnolake.functions.pseudonyms import salted_hash
from somnolake.functions.times import timestamp_or_now
from somnolake.operators.skew import LookupTable
from somnolake.plans.layers import build_fleet_mart, check_salt
from somnolake.plans.parallel import run_in_parallel
from somnolake.plans.standing_orders import erasure_digest
from somnolake.sources.lake import Lake
from somnolake.sources.literals import create_literal_df
from somnolake.sources.scratch import materialize, temporary_folder
from somnolake.sources.tables import Table
from somnolake.transforms.access import RESOLVED, build_responses, evaluate_requests
from somnolake.transforms.monitoring import UNASSIGNED
from somnolake.transforms.privacy import get_patients_to_erase

REMOVAL_COUNTS_SCHEMA = (
    "table_name string, rows_before bigint, rows_removed bigint, rows_after bigint"
)


class UnknownPseudonymsError(RuntimeError):
    """Raised when tables contain pseudonyms that the vault cannot resolve."""


def reidentify(lake: Lake, requests: DataFrame) -> DataFrame:
    """Log each request once and return the responses. They are built from the access log, so all are audited."""
    vault = LookupTable(
        lake.vault.read().select("patient_key", "patient_id"), "patient_key"
    )
    lake.access_audit.insert_missing(evaluate_requests(requests, vault), ["request_id"])
    return build_responses(
        lake.access_audit.read().join(requests, "request_id", "left_semi"), vault
    )


def rotate_pseudonyms(lake: Lake, new_salt: str) -> None:
    """Re-key every stored table and the access log with a new salt, using the vault instead of the raw records.

    The vault is updated last, so an interrupted rotation can be completed by rerunning it. A stored key that matches
    neither salt could never be erased afterwards, so it raises ``UnknownPseudonymsError`` before any write.
    """
    new_key = salted_hash("patient_id", new_salt)
    vault = lake.vault.read()
    keyed_tables = [
        table for table in lake.tables_with("patient_key") if table is not lake.vault
    ]
    known_keys = vault.select(
        F.explode(F.array("patient_key", new_key)).alias("patient_key")
    )
    if (
        unknown_count := get_pseudonyms_in_use(lake)
        .join(known_keys, "patient_key", "left_anti")
        .count()
    ):
        raise UnknownPseudonymsError(
            f"{unknown_count} stored pseudonyms are not in the vault"
        )

    rekey = _make_rekey_transform(vault, new_key)
    run_in_parallel(
        lake.spark, *(partial(table.update, rekey) for table in keyed_tables)
    )
    if lake.access_audit.exists():
        lake.access_audit.update(_make_rekey_transform(vault, new_key, "requested_key"))
    lake.vault.update(lambda df: df.withColumn("patient_key", new_key))


def get_pseudonyms_in_use(lake: Lake) -> DataFrame:
    """Return the distinct ``patient_key`` values stored outside the vault or marked as resolved in the access log."""
    sources = [
        table.read()
        for table in lake.tables_with("patient_key")
        if table is not lake.vault
    ]
    if lake.access_audit.exists():
        resolved = lake.access_audit.read().filter(F.col("outcome") == RESOLVED)
        sources.append(resolved.select(F.lower("requested_key").alias("patient_key")))
    keys = reduce(
        DataFrame.union,
        (df.select("patient_key") for df in [lake.vault.read().limit(0), *sources]),
    )
    return keys.filter(F.col("patient_key") != UNASSIGNED).distinct()


def erase_patients(
    lake: Lake, requests: DataFrame, salt: str, clock: datetime | None = None
) -> DataFrame:
    """Remove patients with an approved erasure request from every table, and return the row counts per table.

    The counts contain no identifiers and are also appended to ``lake.erasure_audit``. A hash of each ID is kept in the
    restricted schema to block later uploads. Access log rows are retained with the key set to null. Landing
    files and distributed extracts are outside the lake and must be handled separately.
    """
    check_salt(lake, salt)
    patient_tables = lake.tables_with("patient_id", "patient_key")
    tables = patient_tables + (
        [lake.fleet_health] if lake.fleet_health.exists() else []
    )
    with counting_removals(lake, tables) as counts, temporary_folder(
        lake.spark
    ) as temp_folder:
        patients = materialize(get_patients_to_erase(requests, salt), temp_folder)
        lake.erased_patients.insert_missing(
            patients.select(erasure_digest()), ["erased_id_sha256"]
        )
        if lake.access_audit.exists():
            lake.access_audit.update(
                _make_rekey_transform(
                    patients, F.lit(None).cast("string"), "requested_key"
                )
            )
        by_id, by_key = (
            LookupTable(patients.select(name), name)
            for name in ("patient_id", "patient_key")
        )
        run_in_parallel(
            lake.spark,
            *(
                partial(_erase_from_table, lake, table, by_id, by_key)
                for table in patient_tables
            ),
        )
        if lake.fleet_health.exists():
            build_fleet_mart(lake)
    report = create_literal_df(lake.spark, counts, REMOVAL_COUNTS_SCHEMA)
    lake.erasure_audit.append(
        report.withColumn("erased_at_utc", timestamp_or_now(clock))
    )
    return report


@contextmanager
def counting_removals(lake: Lake, tables: Sequence[Table]) -> Iterator[list[tuple]]:
    """Yield a list that is populated with one ``REMOVAL_COUNTS_SCHEMA`` row per table when the block completes."""
    counts = []
    counts_before = run_in_parallel(lake.spark, *(table.count for table in tables))
    yield counts
    counts_after = run_in_parallel(lake.spark, *(table.count for table in tables))
    counts += [
        (table.name, before, before - after, after)
        for table, before, after in zip(
            tables, counts_before, counts_after, strict=True
        )
    ]


def _erase_from_table(
    lake: Lake, table: Table, by_id: LookupTable, by_key: LookupTable
) -> None:
    if table is lake.handover_log:
        # Keep the entry as a return to stock. Otherwise the previous holder would appear to still have the device.
        table.update(_make_rekey_transform(by_key.table, F.lit(None).cast("string")))
    else:
        table.delete(by_id if "patient_id" in table.read().columns else by_key)


def _make_rekey_transform(
    patients: DataFrame, new_key: Column, column: str = "patient_key"
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that replaces each listed patient's key with ``new_key``, matching case-insensitively."""
    key_mapping = LookupTable(
        patients.select(
            F.col("patient_key").alias("_old"), F.array(new_key).alias("_new")
        ),
        "_old",
    )
    updated_key = F.expr(f"if(_new IS NULL, {column}, _new[0])")

    def rekey(df: DataFrame) -> DataFrame:
        joined = key_mapping.join(df.withColumn("_old", F.lower(column)), hashed=True)
        return joined.withColumn(column, updated_key).drop("_old", "_new")

    return rekey
