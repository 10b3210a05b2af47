"""Tests for erasure, pseudonym rotation, re-identification and extracts, verified against the stored files."""

import json
from datetime import date
from hashlib import sha256
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from somnolake.plans.daily import run_daily
from somnolake.plans.extracts import write_fhir_export, write_research_extract
from somnolake.plans.handovers import merge_handovers
from somnolake.plans.identity import erase_patients, reidentify, rotate_pseudonyms
from somnolake.plans.intake import quarantine_malformed_lines
from somnolake.plans.layers import refresh_vault
from somnolake.queries.clinical import fhir_observation_export
from somnolake.queries.sql import build_statement
from somnolake.sources.exports import read_files
from somnolake.transforms.events import build_events
from somnolake.transforms.exports import split_lines
from somnolake.transforms.nights import patient_nights
from somnolake.transforms.privacy import deidentify
from somnolake.transforms.silver import build_sessions, build_vault_rows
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
from tests.compare import assert_same_rows, run_sql
from tests.faults import stopped_at

CLOCK = parse_utc("2026-04-01")
# Dummy salt for tests only.
NEW_SALT = "another-made-up-salt"


def hash_patient_id(patient_id: str, salt: str = SALT) -> str:
    return sha256((patient_id + salt).encode()).hexdigest()


def read_all_parquet_text(folder: str) -> str:
    """Return the contents of all Parquet files under a folder as text, including files no table references."""
    paths = list(Path(folder.removeprefix("file:")).rglob("*.parquet"))
    assert paths
    return "".join(str(pq.ParquetFile(path).read().to_pylist()) for path in paths)


@pytest.fixture
def filled(spark, lake, landing):
    """Build a lake where patient BEN appears in every layer and in a truncated input line."""
    ben_fields = {"patient_id": "BEN", "device_id": "D2"}
    uploads = [
        upload(),
        upload("2026-01-05 22:00", **ben_fields),
        upload(ahi=-1.0, **ben_fields),
        upload(patient_id=None),
    ]
    write_landing_file(landing, *uploads, line(upload(**ben_fields))[:-9])
    run_daily(lake, str(landing), SALT, CLOCK, threshold=1.0)
    quarantine_malformed_lines(lake, split_lines(read_files(spark.read, str(landing))))
    handovers = [
        (1, "D2", "ANNA", parse_utc("2025-12-01"), CLOCK),
        (2, "D2", "BEN", parse_utc("2026-01-01"), CLOCK),
    ]
    merge_handovers(lake, make_df(spark, "device_handovers", handovers), SALT)
    return lake


def test_erasure_removes_all_patient_data_and_is_idempotent(spark, filled):
    decisions = [
        ("BEN", True),
        ("BEN", True),
        ("ANNA", False),
        ("ANNA", None),
        (None, True),
        ("NOBODY", True),
    ]
    requests_df = make_df(
        spark,
        "erasure_requests",
        [(n, *decision, CLOCK) for n, decision in enumerate(decisions)],
    )
    with pytest.raises(ValueError, match="not the salt"):
        erase_patients(filled, requests_df, NEW_SALT)
    assert "BEN" in read_all_parquet_text(filled.vault.location)

    removed_counts = dict(
        values(erase_patients(filled, requests_df, SALT), "table_name", "rows_removed")
    )
    assert [removed_counts[table.name] for table in filled.daily_tables] == [
        2,
        1,
        1,
        1,
        1,
        1,
        1,
        1,
        1,
    ]
    stored_text = read_all_parquet_text(filled.root)
    assert "BEN" not in stored_text and hash_patient_id("BEN") not in stored_text
    assert "ANNA" in stored_text and hash_patient_id("ANNA") in stored_text
    assert values(filled.holders.read(), "valid_to_utc") == [parse_utc("2026-01-01")]
    assert filled.erasure_audit.count() == len(removed_counts)
    assert set(values(erase_patients(filled, requests_df, SALT), "rows_removed")) == {0}


def test_interrupted_rotation_matches_rebuild_after_rerun(filled):
    with pytest.raises(ValueError, match="salt"):
        rotate_pseudonyms(filled, "")
    with stopped_at(filled.events, "update"):
        rotate_pseudonyms(filled, NEW_SALT)
    rotate_pseudonyms(filled, NEW_SALT)

    clean_df = filled.clean.read()
    assert_same_rows(filled.vault.read(), build_vault_rows(clean_df, NEW_SALT, CLOCK))
    assert_same_rows(filled.sessions.read(), build_sessions(clean_df, NEW_SALT))
    assert_same_rows(filled.events.read(), build_events(clean_df, NEW_SALT))
    assert hash_patient_id("BEN") not in read_all_parquet_text(filled.root)
    with pytest.raises(ValueError, match="not the salt"):
        refresh_vault(filled, clean_df, SALT)


def test_reidentify_audits_each_request_once_and_leaks_nothing_on_denial(spark, lake):
    refresh_vault(lake, bronze(spark, upload()), SALT)
    cases = [
        (hash_patient_id("ANNA").upper(), "phi_admin", "recall"),
        (hash_patient_id("NOBODY"), "phi_admin", "recall"),
        (hash_patient_id("ANNA"), "phi_admin", "  "),
        (hash_patient_id("NOBODY"), "analyst", "recall"),
    ]
    requests = [
        (n, key, "someone", group, reason, CLOCK)
        for n, (key, group, reason) in enumerate(cases)
    ]
    for _ in range(2):
        responses_df = reidentify(lake, make_df(spark, "reidentify_requests", requests))
        assert lake.access_audit.count() == 4
    expected = [
        ("resolved", "ANNA"),
        ("unknown_key", None),
        ("denied", None),
        ("denied", None),
    ]
    assert values(responses_df, "outcome", "patient_id", by="request_id") == expected
    assert "ANNA" not in read_all_parquet_text(lake.access_audit.location)


def test_research_extract_audits_withheld_row_counts(spark, lake, tmp_path):
    patients = ["ANNA", "BEN", "CARA", "CARA"]
    consents = [
        (n, patient, None, "research", 1, parse_utc("2026-01-01"), None)
        for n, patient in enumerate(patients[:2])
    ]
    extract_df = write_research_extract(
        lake,
        str(tmp_path / "study"),
        sessions=make_silver_df(
            spark,
            *(
                upload(patient_id=patient, device_id=f"D{n}")
                for n, patient in enumerate(patients)
            ),
        ),
        consents=make_df(spark, "patient_consents", consents),
        erasure_requests=make_df(spark, "erasure_requests", [(1, "BEN", True, CLOCK)]),
        registry=make_df(
            spark,
            "patient_registry",
            [("ANNA", "Anna Example", date(1976, 4, 2), "12345", 1)],
        ),
        salt=SALT,
        study_salt=NEW_SALT,
        as_of=CLOCK.date(),
    )
    assert values(extract_df, "study_key", "age_band") == [
        (hash_patient_id(hash_patient_id("ANNA"), NEW_SALT), "40-49")
    ]
    assert values(
        lake.extract_audit.read(),
        "extracted",
        "withheld_for_consent",
        "withheld_for_erasure",
    ) == [(1, 2, 1)]
    assert hash_patient_id("ANNA") not in read_all_parquet_text(str(tmp_path / "study"))


def test_deidentify_rejects_column_without_privacy_classification(spark):
    with pytest.raises(ValueError, match="street"):
        deidentify(
            make_silver_df(spark, upload()).withColumn("street", F.lit("")), SALT
        )


def test_fhir_export_writes_one_observation_per_night_and_available_measure(
    spark, tmp_path
):
    def export_and_read(name: str, *uploads: dict) -> list[list[dict]]:
        write_fhir_export(
            patient_nights(make_silver_df(spark, *uploads)), str(tmp_path / name)
        )
        files = (
            (tmp_path / name / resource_type).glob("part-*")
            for resource_type in ("Observation", "Patient")
        )
        return [
            [
                json.loads(text)
                for path in paths
                for text in path.read_text().splitlines()
            ]
            for paths in files
        ]

    observations, patients = export_and_read(
        "first", upload(ahi=3.456), upload("2026-03-03 01:00", 90, ahi=float("nan"))
    )
    results = [
        (
            o["effectiveDateTime"],
            o["valueQuantity"]["code"],
            o["valueQuantity"]["value"],
        )
        for o in observations
    ]
    assert sorted(results) == [
        ("2026-03-01", "/h", 3.46),
        ("2026-03-01", "min", 400),
        ("2026-03-02", "min", 90),
    ]
    assert {(o["status"], o["subject"]["reference"]) for o in observations} == {
        ("final", f"Patient/{hash_patient_id('ANNA')}")
    }
    assert [(patient["resourceType"], patient["id"]) for patient in patients] == [
        ("Patient", hash_patient_id("ANNA"))
    ]

    revised_observations, _ = export_and_read(
        "restated", *(upload(device_id=f"D{n}") for n in range(4))
    )
    assert {o["id"] for o in revised_observations} < {o["id"] for o in observations}
    assert [o["status"] for o in revised_observations] == ["preliminary"] * 2


def test_fhir_export_round_trips_patient_nights(spark, snapshot):
    exported_df = fhir_observation_export(spark, snapshot)
    nights_df = exported_df.groupBy("patient_key", "therapy_night").agg(
        F.expr("bigint(sum(value) FILTER (WHERE unit = 'min')) AS total_minutes"),
        F.expr("count_if(unit = '/h') = 1 AS is_scored"),
    )
    columns = "patient_key, therapy_night, total_minutes, ahi IS NOT NULL AS is_scored"
    assert_same_rows(
        nights_df,
        run_sql(
            f"SELECT {columns} FROM ({build_statement('patient_nights')})", snapshot
        ),
    )
