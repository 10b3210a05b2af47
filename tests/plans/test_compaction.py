"""Tests that load compaction and ingestion of dated landing folders neither lose nor duplicate rows."""

from datetime import date
from threading import Barrier

import pytest

from somnolake.plans import compaction
from somnolake.plans.daily import get_row_counts, run_daily, run_increment
from somnolake.sources.exports import land_files_by_date, parse_landing_path
from somnolake.sources.folders import list_subfolders
from somnolake.sources.tables import Table
from somnolake.streaming.exports import OPEN_FOLDERS, ingest_dated_folders
from tests.builders import SALT, parse_utc, bronze, make_df, line, upload, values
from tests.compare import assert_same_rows
from tests.faults import reopen_with_empty_catalog, stopped_at
from tests.usage import measured

MARCH = date(2026, 3, 1)


def write_bronze_loads(spark, lake, *days: str) -> None:
    for day in days:
        records = (
            upload(f"{day} 01:00", ahi=ahi, _ingested_at_utc=parse_utc(day))
            for ahi in (float("nan"), -1.0)
        )
        lake.bronze.write_load(bronze(spark, *records), day)


def test_next_job_completes_interrupted_compaction_without_reprocessing_rows(
    spark, lake
):
    write_bronze_loads(spark, lake, "2026-02-01", "2026-02-28", "2026-03-01")
    run_daily(lake, None, SALT, threshold=1.0)
    expected = lake.bronze.read().toArrow()
    counts = get_row_counts(lake)
    for table, method in ((lake.quarantine, "write_load"), (lake.bronze, "clear")):
        with stopped_at(table, method, after=True):
            compaction.compact_loads(lake, MARCH)

    lake = reopen_with_empty_catalog(lake)
    assert run_increment(lake, None, SALT) == []
    assert_same_rows(lake.bronze.read(), expected)
    files = values(lake.bronze.files().filter("partition != '2026-03-01'"), "file_path")
    compaction.compact_loads(lake, MARCH)
    run_daily(lake, None, SALT, threshold=1.0, stages=["gate"])
    assert (
        len(files) == 1
        and files[0] in values(lake.bronze.files(), "file_path")
        and get_row_counts(lake) == counts
    )


def test_compaction_keeps_source_files_when_verification_fails(
    spark, lake, monkeypatch
):
    write_bronze_loads(spark, lake, "2026-02-01", "2026-02-02")
    write_load = Table.write_load
    monkeypatch.setattr(
        Table,
        "write_load",
        lambda table, df, load: write_load(table, df.limit(3), load),
    )
    with pytest.raises(compaction.CompactionVerificationError):
        compaction.compact_loads(lake, MARCH)
    assert lake.bronze.count() == 4


def test_closed_folders_are_archived_on_request_and_checkpoints_removed(
    spark, lake, landing, tmp_path
):
    def write_files(day: str, *file_names: str) -> None:
        (landing / day).mkdir()
        for name in file_names:
            (landing / day / name).write_text(line(upload()))

    def ingest(archive_path: str | None) -> None:
        ingest_dated_folders(
            lake, str(landing), 1, archive=archive_path, closed_before=date(2026, 3, 2)
        )

    archive = tmp_path / "archive"
    write_files("2026-03-01", "sync.jsonl", "other.jsonl")
    write_files("2026-03-02", "sync.jsonl")
    with stopped_at(lake.bronze, "write_load", after=True):
        ingest(str(archive))
    ingest(None)
    assert (lake.bronze.count(), len(lake.bronze.partitions()), archive.exists()) == (
        3,
        3,
        False,
    )

    ingest(str(archive))
    assert (
        list_subfolders(spark, str(landing))
        == list_subfolders(spark, lake.checkpoint(OPEN_FOLDERS))
        == ["2026-03-02"]
    )
    write_files("2026-03-01", "sync.jsonl")
    ingest(str(archive))
    assert (lake.bronze.count(), len(list(archive.rglob("*.jsonl")))) == (4, 3)


def test_backlog_does_not_create_folder_or_task_per_file(spark, lake, landing):
    file_names = [f"_Ü/{i:03} *.jsonl" for i in range(200)]
    files_df = make_df(
        spark,
        "export_files",
        [(name, parse_utc("2026-03-01"), line(upload())) for name in file_names],
    )
    with measured(spark) as metrics:
        land_files_by_date(files_df, str(landing))
        ingest_dated_folders(lake, str(landing), files_per_batch=150)
    assert (
        values(
            lake.bronze.read().select(*parse_landing_path("_source_file")), "file_name"
        )
        == file_names
    )
    assert len(lake.bronze.partitions()) == 2
    assert metrics.widest_stage <= 2 * spark.sparkContext.defaultParallelism
    assert sum(path.is_dir() for path in landing.rglob("*")) == 2


def test_months_are_compacted_concurrently(spark, lake, monkeypatch):
    write_bronze_loads(
        spark, lake, "2026-01-01", "2026-01-02", "2026-02-01", "2026-02-02"
    )
    expected = lake.bronze.read().toArrow()
    barrier = Barrier(2, timeout=60)
    write_load = Table.write_load

    def write_after_barrier(table: Table, *args) -> None:
        barrier.wait()
        write_load(table, *args)

    monkeypatch.setattr(Table, "write_load", write_after_barrier)
    compaction.compact_loads(lake, MARCH)
    assert_same_rows(lake.bronze.read(), expected)
    assert lake.bronze.files().count() == 2
