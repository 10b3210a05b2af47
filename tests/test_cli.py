"""End-to-end tests for the CLI."""

from uuid import uuid4

import pytest

from somnolake.cli import main
from tests.builders import (
    SALT,
    parse_utc,
    make_df,
    write_landing_file,
    line,
    make_message,
    upload,
    values,
)
from tests.faults import reopen_with_empty_catalog


@pytest.fixture
def run(lake):
    """Return a CLI runner that uses a fresh catalog prefix per call to simulate a new application."""
    return lambda *args: main(
        [*map(str, args), "--root", lake.root, "--prefix", f"cli_{uuid4().hex[:8]}_"]
    )


@pytest.fixture
def salted(tmp_path) -> list:
    (tmp_path / "salt").write_text(f"{SALT}\n")
    return ["--salt-file", tmp_path / "salt"]


@pytest.fixture
def given(spark, tmp_path):
    def write_input(dataset: str, *rows) -> list:
        make_df(spark, dataset, list(rows)).write.parquet(str(tmp_path / dataset))
        return ["--input", tmp_path / dataset]

    return write_input


def test_daily_increment_amend_and_erase_commands_update_lake(
    lake, landing, run, salted, given
):
    write_landing_file(landing, upload(), upload(device_id="D2", patient_id="BEN"))
    assert (
        run("daily", "--landing", landing, "--clock", "2026-03-03T05:00", *salted) == 0
    )
    write_landing_file(landing, upload("2026-03-02 22:00"))
    assert run("increment", "--landing", landing, *salted) == 0
    correction = (
        1,
        "D1",
        parse_utc("2026-03-02 22:00"),
        "correct",
        9.0,
        None,
        parse_utc("2026-03-05"),
    )
    assert run("amend", *given("session_amendments", correction)) == 0
    assert (
        run(
            "erase",
            *given("erasure_requests", (1, "BEN", True, parse_utc("2026-03-05"))),
            *salted,
        )
        == 0
    )

    lake = reopen_with_empty_catalog(lake)
    assert values(lake.sessions.read(), "device_id", "ahi") == [
        ("D1", 3.5),
        ("D1", 9.0),
    ]
    assert values(lake.vault.read(), "patient_id", "_created_at_utc") == [
        ("ANNA", parse_utc("2026-03-03 05:00"))
    ]


def test_stages_run_as_separate_applications_on_empty_input(landing, run, salted):
    for stages in (["ingest"], ["gate"], ["vault", "silver"], ["gold"]):
        assert run("daily", "--landing", landing, *salted, "--stages", *stages) == 0


def test_failed_quality_gate_and_strict_schema_drift_check_exit_nonzero(
    landing, run, salted
):
    write_landing_file(landing, line(upload(ahi=-1.0), colour="red"))
    assert run("daily", "--landing", landing, *salted) == 1
    assert run("check-exports", "--landing", landing, "--strict") == 1


def test_backfill_and_export_succeed_after_schema_evolution(
    spark, lake, landing, run, salted, tmp_path
):
    write_landing_file(landing, line(upload(), firmware_version="2.0"))
    (tmp_path / "options").write_text(f"--landing={landing}\n--name=march\n")
    assert run("adopt-fields", "--fields", "firmware_version string") == 0
    assert run("backfill", f"@{tmp_path / 'options'}") == 0
    assert run("daily", *salted) == 0
    assert run("export-jsonl", "--output", tmp_path / "jsonl") == 0
    assert run("export-fhir", "--output", tmp_path / "fhir") == 0

    assert values(lake.clean.read(), "firmware_version") == ["2.0"]
    assert [
        spark.read.text(str(tmp_path / name)).count()
        for name in ("jsonl", "fhir/Observation")
    ] == [1, 2]


def test_telemetry_updates_only_selected_views(lake, run, given):
    assert (
        run(
            "telemetry",
            *given("device_telemetry", make_message("2026-03-01 22:00")),
            "--views",
            "status",
        )
        == 0
    )
    assert (lake.device_status.count(), lake.alerts.exists()) == (1, False)


def test_queries_are_listed_and_run_by_name(spark, snapshot, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "fleet_health" in capsys.readouterr().out
    options = [
        "--snapshot",
        snapshot,
        "--layout",
        "small",
        "--output",
        str(tmp_path / "verdict"),
    ]
    assert main(["run", "--query", "dq_gate", *options]) == 0
    assert spark.read.parquet(str(tmp_path / "verdict")).first().gate_passed
