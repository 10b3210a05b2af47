"""Tests for jobs that update tables in place. Each job must be idempotent."""

from random import Random

import pytest

from somnolake.plans.amendments import apply_amendments
from somnolake.plans.handovers import merge_handovers
from somnolake.plans.incremental import merge_uploads
from somnolake.plans.intake import (
    SchemaDriftError,
    evolve_schema,
    backfill,
    check_schema,
    quarantine_malformed_lines,
)
from somnolake.plans.retention import apply_retention
from somnolake.schema import TEXT, nullable_struct
from somnolake.sources.exports import read_files
from somnolake.streaming.exports import ingest_available
from somnolake.transforms.custody import prepare_handover_entries, build_holder_history
from somnolake.transforms.exports import split_lines
from tests.builders import (
    SALT,
    parse_utc,
    bronze,
    make_df,
    write_landing_file,
    line,
    make_silver_df,
    upload,
    values,
)
from tests.compare import assert_same_rows
from tests.faults import reopen_with_empty_catalog


@pytest.mark.parametrize("layout", ["medium", "large"])
def test_silver_matches_rebuild_after_each_out_of_order_batch(spark, new_lake, layout):
    rng, lake = Random(5), new_lake(layout)
    batches = [
        [
            upload(
                f"2026-0{rng.randint(1, 3)}-01 22:00",
                device_id=f"D{rng.randrange(8)}",
                ahi=rng.choice([None, -1.0, rng.random(), rng.random()]),
                _ingested_at_utc=parse_utc(f"2026-03-2{rng.randrange(3)}"),
            )
            for _ in range(25)
        ]
        for _ in range(3)
    ]
    merged_uploads = []
    for batch in [*batches, batches[0]]:
        merge_uploads(lake, bronze(spark, *batch), SALT)
        merged_uploads += batch
        assert_same_rows(lake.sessions.read(), make_silver_df(spark, *merged_uploads))


def test_merge_rewrites_only_affected_partitions_and_replay_is_noop(spark, lake):
    merge_uploads(
        lake,
        bronze(spark, upload("2026-01-01 22:00"), upload("2026-03-01 22:00")),
        SALT,
    )
    files_before = set(lake.sessions.read().inputFiles())
    batch_df = bronze(spark, upload("2026-03-02 22:00"))
    merge_uploads(lake, batch_df, SALT)
    files_after = set(lake.sessions.read().inputFiles())
    assert ["_month=2026-01-01" in path for path in files_before & files_after] == [
        True
    ]
    merge_uploads(lake, batch_df, SALT)
    assert set(lake.sessions.read().inputFiles()) == files_after


def test_amendments_are_applied_and_audited_idempotently(spark, lake):
    lake.sessions.replace(
        make_silver_df(spark, *(upload(device_id=device) for device in "ABC"))
    )
    start = parse_utc("2026-03-01 22:00")
    earlier = parse_utc("2026-03-05")
    later = parse_utc("2026-03-06")
    amendments = [
        (1, "A", start, "correct", 7.0, 5000, later),
        (2, "A", start, "correct", 9.0, 300, earlier),
        (3, "B", start, "void", None, None, earlier),
        (4, "B", start, "correct", 1.0, None, later),
        (5, "C", start, "comment", 1.0, None, later),
        (6, None, start, "void", None, None, later),
    ]
    for _ in range(2):
        apply_amendments(lake, make_df(spark, "session_amendments", amendments))
        sessions = values(lake.sessions.read(), "device_id", "ahi", "duration_minutes")
        assert sessions == [("A", 7.0, 300), ("C", 3.5, 400)]
        audit_rows = values(
            lake.amendment_audit.read(), "device_id", "action", "old_ahi", "new_ahi"
        )
        assert audit_rows == [("A", "correct", 3.5, 7.0), ("B", "void", 3.5, None)]
        assert values(lake.unmatched_amendments.read(), "amendment_id") == [6]


def test_backdated_device_return_splits_holder_interval(spark, lake):
    initial = [
        (month, "D1", "ANNA", parse_utc(f"2026-0{month}-01"), parse_utc("2026-03-01"))
        for month in (1, 3)
    ]
    backdated = [(4, "D1", None, parse_utc("2026-02-01"), parse_utc("2026-03-20"))]
    for batch in (initial, backdated, backdated):
        merge_handovers(lake, make_df(spark, "device_handovers", batch), SALT)

    intervals = values(lake.holders.read(), "valid_from_utc", "valid_to_utc")
    assert intervals == [
        (parse_utc("2026-01-01"), parse_utc("2026-02-01")),
        (parse_utc("2026-03-01"), None),
    ]
    all_handovers_df = make_df(spark, "device_handovers", initial + backdated)
    assert_same_rows(
        lake.holders.read(),
        build_holder_history(prepare_handover_entries(all_handovers_df, SALT)),
    )


def test_records_move_to_colder_tiers_and_expire_only_after_six_years(spark, lake):
    days = ["2026-01-01", "2025-12-31", "2025-03-31", "2020-04-01", "2020-03-31"]
    records_df = bronze(spark, *(upload(f"{day} 12:00") for day in days))
    counts_df = apply_retention(lake, records_df, parse_utc("2026-04-01").date())
    assert values(counts_df, "tier", by="record_month") == [
        "expired",
        "archive",
        "archive",
        "cool",
        "hot",
    ]
    assert values(lake.tiered.read(), "tier") == ["archive", "archive", "cool", "hot"]

    apply_retention(lake, records_df, parse_utc("2026-04-02").date())
    assert values(lake.tiered.read(), "tier") == ["archive", "cool", "cool"]


def test_backfill_matches_streaming_ingest_and_is_idempotent(new_lake, landing):
    write_landing_file(landing, upload(), "", "not json")
    streaming_lake = new_lake()
    backfill_lake = new_lake()
    run_time = parse_utc("2026-04-01")
    ingest_available(streaming_lake, str(landing), run_time)
    for _ in range(2):
        backfill(backfill_lake, str(landing), "2026/march", run_time)
    assert_same_rows(
        backfill_lake.bronze.read(backfill_lake.bronze.partitions()),
        streaming_lake.bronze.read(),
    )


def test_evolved_schema_persists_after_restart_and_extra_fields_are_preserved(
    spark, lake, landing
):
    lake.bronze.append(bronze(spark, upload()))
    with pytest.raises(ValueError, match="firmware-version"):
        evolve_schema(lake, nullable_struct(**{"firmware-version": TEXT}))
    evolve_schema(lake, nullable_struct(firmware_version=TEXT))
    write_landing_file(
        landing, line(upload(), firmware_version="2.0", colour=None, volts=12)
    )
    lake = reopen_with_empty_catalog(lake)
    ingest_available(lake, str(landing))
    bronze_rows = values(lake.bronze.read(), "firmware_version", "_extra_fields", "ahi")
    assert bronze_rows == [
        (None, None, 3.5),
        ("2.0", '{"colour":null,"volts":12}', 3.5),
    ]


def test_strict_schema_check_fails_on_drift(spark, landing):
    write_landing_file(landing, upload())
    assert check_schema(
        split_lines(read_files(spark.read, str(landing))), strict=True
    ).isEmpty()
    write_landing_file(landing, line(upload(), colour="red"))
    with pytest.raises(SchemaDriftError, match="'colour' is unknown"):
        check_schema(split_lines(read_files(spark.read, str(landing))), strict=True)


def test_quarantines_malformed_lines_from_same_named_files_in_different_folders(
    spark, lake, landing
):
    for folder in ("a", "b +%20"):
        (landing / folder).mkdir()
        (landing / folder / "sync.jsonl").write_text("{cut off")
        quarantine_malformed_lines(
            lake, split_lines(read_files(spark.read, str(landing)))
        )
    assert values(lake.malformed_lines.read(), "file_name") == [
        "a/sync.jsonl",
        "b +%20/sync.jsonl",
    ]
