"""Tests for table write operations: what each one modifies and what it preserves."""

import os
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from somnolake.operators.skew import LookupTable
from somnolake.queries import common
from somnolake.schema import TEXT, nullable_struct
from somnolake.sources.catalog import SchemaMismatchError
from somnolake.sources.lake import Lake
from somnolake.sources.layout import LAYOUTS, LOAD_COLUMN
from somnolake.sources.scratch import materialize, get_scratch_root, temporary_folder
from somnolake.sources.tables import Table
from tests.builders import make_df, make_silver_df, upload, values
from tests.faults import reopen_with_empty_catalog
from tests.usage import measured

JANUARY, FEBRUARY, MARCH = (date(2026, month, 15) for month in (1, 2, 3))


@pytest.fixture
def rows(spark):
    return lambda *data: make_df(spark, "day date, name string", list(data))


@pytest.fixture
def table(lake, rows) -> Table:
    partitioned_table = replace(
        lake.bronze, partitioning=LAYOUTS["medium"].by_session_period("day")
    )
    partitioned_table.append(rows((JANUARY, "a"), (FEBRUARY, "b"), (MARCH, None)))
    return partitioned_table


def list_january_files(table: Table) -> list[Path]:
    return sorted(
        Path(table.location.removeprefix("file:")).glob("_month=2026-01-01/*.parquet")
    )


def test_insert_missing_is_idempotent_and_null_safe(table, rows):
    for _ in range(2):
        table.insert_missing(rows((MARCH, None), (MARCH, "c")), ["day", "name"])
    assert values(table.read(), "name") == [None, "a", "b", "c"]


def test_replace_keys_empties_partitions_and_preserves_unaffected_files(table, rows):
    january_files = list_january_files(table)
    table.replace_keys(
        rows((FEBRUARY, ""), (MARCH, "")).select("day"), rows((MARCH, "c"))
    )
    assert values(table.read(), "name") == ["a", "c"]
    assert list_january_files(table) == january_files != []


def test_delete_rewrites_only_partitions_with_matching_keys(table, rows):
    january_files = list_january_files(table)
    assert (
        table.delete(
            LookupTable(rows((MARCH, "b"), (MARCH, "z")).select("name"), "name")
        )
        == 1
    )
    assert values(table.read(), "name") == [None, "a"]
    assert list_january_files(table) == january_files


def test_replace_rejects_schema_change_unless_allowed(table, rows):
    renamed_df = rows((MARCH, "c")).toDF("day", "label")
    with pytest.raises(SchemaMismatchError):
        table.replace(renamed_df)
    assert table.count() == 3
    table.replace(renamed_df, new_schema=True)
    assert values(
        replace(table, prefix=f"{table.prefix}later_").read(), "day", "label"
    ) == [(MARCH, "c")]


def test_failed_write_leaves_table_unchanged(table):
    with pytest.raises(Exception, match="on purpose"):
        table.update(
            lambda df: df.withColumn(
                "name", F.raise_error(F.lit("on purpose")).cast("string")
            )
        )
    assert values(table.read(), "name") == [None, "a", "b"]


def test_failed_schema_overwrite_leaves_existing_rows_readable(table):
    with pytest.raises(Exception, match="on purpose"):
        table.replace(
            table.read().withColumn(
                "name", F.raise_error(F.lit("on purpose")).cast("int")
            ),
            new_schema=True,
        )
    assert values(table.read(), "name") == [None, "a", "b"]


def test_task_retry_does_not_duplicate_rows(spark, lake):
    def fail_at_end_of_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")

    df = spark.range(50_000, numPartitions=2)
    lake.bronze.write_load(
        df.mapInArrow(fail_at_end_of_first_attempt, df.schema), "first"
    )
    assert lake.bronze.count() == 50_000


def test_new_catalog_discovers_existing_files_and_rejects_layout_mismatch(table, rows):
    table.add_columns(nullable_struct(colour=TEXT))
    table.append(rows((MARCH, "c")).withColumn("colour", F.lit("red")))
    reopened_table = replace(table, prefix=f"{table.prefix}later_")
    assert values(reopened_table.read(), "name", "colour") == [
        (None, None),
        ("a", None),
        ("b", None),
        ("c", "red"),
    ]
    with pytest.raises(SchemaMismatchError, match="layout"):
        replace(
            table,
            prefix=f"{table.prefix}other_",
            partitioning=LAYOUTS["large"].by_session_period("day"),
        ).read()


def test_lake_supports_relative_root_with_special_characters(
    spark, lake, rows, tmp_path
):
    root = tmp_path / "the clinic's lake"
    Lake(spark, os.path.relpath(root), lake.prefix).bronze.append(rows((MARCH, "a")))
    assert Lake(spark, str(root), lake.prefix).bronze.count() == 1
    assert list(root.glob("bronze/device_sessions/*/*.parquet"))


def test_new_application_can_query_existing_tables_in_sql(spark, lake):
    lake.sessions.replace(make_silver_df(spark, upload()))
    (sessions_table,) = reopen_with_empty_catalog(lake).existing_tables()
    assert spark.sql(f"SELECT ahi FROM {sessions_table.catalog_name}").collect() == [
        (3.5,)
    ]


def test_two_lakes_cannot_share_a_prefix(spark, lake, tmp_path):
    lake.sessions.replace(make_silver_df(spark, upload()))
    with pytest.raises(ValueError, match="already names"):
        Lake(spark, str(tmp_path), lake.prefix)
    with pytest.raises(ValueError, match="_month"):
        Lake(spark, lake.root, lake.prefix, LAYOUTS["large"])


def test_create_lake_uses_layout_from_session_config(spark, large_layout):
    assert common.create_lake(spark).sessions.partitioning.column == "_day"


def test_temporary_folder_is_under_scratch_root_and_cleaned_up(spark):
    with temporary_folder(spark) as temp_dir:
        assert temp_dir.startswith(get_scratch_root(spark))
        assert materialize(spark.range(3), temp_dir).count() == 3
    assert not Path(temp_dir.removeprefix("file:")).exists()


def test_loads_are_copied_without_a_sort_and_stored_compactly(spark, lake, tmp_path):
    events_df = spark.range(100_000, numPartitions=1).selectExpr(
        "'event-' || id AS event_id", f"string(id % 3) AS {LOAD_COLUMN}"
    )
    with measured(spark) as baseline_metrics:
        events_df.write.partitionBy(LOAD_COLUMN).parquet(str(tmp_path / "plain"))
    with measured(spark) as metrics:
        lake.bronze.append(events_df)
        lake.clean.replace(lake.bronze.read_loads())
    assert (lake.clean.count(), lake.clean.partitions()) == (100_000, ["0", "1", "2"])
    assert metrics.task_memory_bytes == 0 < baseline_metrics.task_memory_bytes
    assert metrics.written_bytes < baseline_metrics.written_bytes
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None


def test_replace_keys_does_not_shuffle_retained_rows(spark, table, rows):
    table.append(rows(*((MARCH, str(i)) for i in range(1_000))))
    with measured(spark) as metrics:
        table.replace_keys(
            rows((MARCH, None), (MARCH, "7"), (MARCH, "8")), rows((MARCH, "8"))
        )
    assert values(table.read(), "name") == sorted(
        {"a", "b", *map(str, range(1_000))} - {"7"}
    )
    assert metrics.shuffled_rows < 20
