"""Tests for the streaming queries over landing files and bronze records."""

import os
from datetime import timedelta

from somnolake.sources.exports import read_files
from somnolake.streaming.exports import (
    ingest_available,
    start_ingest,
    start_quality_split,
)
from somnolake.streaming.replay import replay
from somnolake.streaming.uploads import start_replay_dedupe, start_silver_upsert
from tests.builders import (
    SALT,
    parse_utc,
    bronze,
    make_event,
    write_landing_file,
    make_silver_df,
    upload,
    values,
)
from tests.compare import assert_same_rows
from tests.faults import reopen_with_empty_catalog, stopped_at


def test_ingest_does_not_duplicate_batch_written_before_crash(lake, landing):
    write_landing_file(landing, upload(events=[make_event("E1", "soon")]))
    write_landing_file(landing, upload())
    with stopped_at(lake.bronze, "write_load", after=True):
        start_ingest(lake, str(landing), files_per_batch=1).awaitTermination()
    assert lake.bronze.count() == 1

    lake = reopen_with_empty_catalog(lake)
    assert ingest_available(lake, str(landing)) == 2
    assert values(lake.bronze.read(), "events.event_id", by="record_id") == [["E1"], []]
    source_files = [
        path.rpartition("/")[2] for path in values(lake.bronze.read(), "_source_file")
    ]
    assert source_files == sorted(os.listdir(landing))


def test_running_stream_ingests_new_files_regardless_of_modification_time(
    lake, landing, tmp_path
):
    query = start_ingest(lake, str(landing), every=timedelta(milliseconds=50))
    try:
        for expected_count, file_times in enumerate([None, (10**9, 10**9)], start=1):
            write_landing_file(tmp_path, upload())
            (staged_file,) = tmp_path.glob("*.jsonl")
            os.utime(staged_file, file_times)
            staged_file.rename(landing / staged_file.name)
            query.processAllAvailable()
            assert lake.bronze.count() == expected_count
    finally:
        query.stop()


def test_quality_split_writes_each_line_exactly_once_after_crash(spark, lake, landing):
    write_landing_file(landing, upload(), upload(ahi=-1.0), "{cut off")

    def run_quality_split() -> None:
        start_quality_split(
            lake, read_files(spark.readStream, str(landing))
        ).awaitTermination()

    with stopped_at(lake.screened_rejects, "write_load"):
        run_quality_split()
    run_quality_split()
    assert lake.screened_clean.count() == 1
    assert values(
        lake.screened_rejects.read(), "_dq_ahi_non_negative", "_dq_passed"
    ) == [(False, False)]
    assert values(lake.screened_malformed.read(), "raw_line") == ["{cut off"]
    assert values(lake.file_tally.read(), "clean_rows", "over_threshold") == [(1, True)]


def test_dedupe_drops_replays_and_keeps_first_uploads_regardless_of_lateness(
    spark, lake
):
    late_ingest = {"_ingested_at_utc": parse_utc("2031-01-01")}
    duplicate = upload(
        record_id="replay", session_start_utc="2026-03-01T17:00:00-05:00", **late_ingest
    )
    batches = [
        [upload(record_id="first")],
        [duplicate, upload("2018-05-01 22:00", record_id="ancient", **late_ingest)],
    ]
    replay(
        [bronze(spark, *batch) for batch in batches],
        lambda stream_df: start_replay_dedupe(lake, stream_df, SALT),
    )
    assert values(lake.first_uploads.read(), "record_id") == ["ancient", "first"]


def test_upsert_of_stale_upload_does_not_restore_deleted_session(spark, lake):
    tombstone = upload(ahi=None, _ingested_at_utc=parse_utc("2026-03-30"))
    other_upload = upload(device_id="D2")
    batches = [
        bronze(spark, upload(), other_upload),
        bronze(spark, tombstone),
        bronze(spark, upload()),
    ]
    replay(
        batches,
        lambda stream_df: start_silver_upsert(
            reopen_with_empty_catalog(lake), stream_df, SALT
        ),
    )
    assert_same_rows(lake.sessions.read(), make_silver_df(spark, other_upload))
