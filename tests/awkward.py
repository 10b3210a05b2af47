"""Add synthetic hot keys, boundary values and malformed rows to a snapshot.

Timestamps use coarse steps, so intervals are often adjacent and gaps often equal a threshold exactly. One patient
and one device each get over a third of all sessions, enough to be treated as hot keys.
"""

from datetime import date, datetime, timedelta, timezone
from hashlib import sha256
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from somnolake.operators.skew import HOT_KEY_ROW_THRESHOLD
from somnolake.queries.common import SALT
from somnolake.schema import BREATHING_EVENT_TYPES
from somnolake.sources.snapshots import INPUT_SCHEMAS
from somnolake.transforms.silver import RECENCY_COLUMNS, UPLOAD_ORDER
from tests.builders import parse_utc, make_event, line, make_message, upload

NAN, INFINITY = float("nan"), float("inf")
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
TICK = timedelta(microseconds=1)

HOT_PATIENT, HOT_DEVICE = "HOT", "HOT-DEVICE"
PATIENTS = ["ANNA", "anna", " ANNA", "", "ZOË", "BEN"]
DEVICES = ["D1", "d1", "", "D2", "Ü3"]
ZONES = [
    "America/New_York",
    "Australia/Lord_Howe",
    "Asia/Kathmandu",
    "america/new_york",
    "Mars/Base",
    "EST",
    "",
    None,
]
EVENT_TYPES = [*BREATHING_EVENT_TYPES, "HYPOPNEA", " rera", "snore", None]


def write_edge_case_snapshot(source: Path, target: Path) -> None:
    """Copy the source snapshot's tables to the target directory with synthetic rows appended."""
    rng = Random(7)
    rows_by_table = {
        "device_sessions": _generate_uploads(rng),
        "export_files": _generate_export_files(rng),
        "device_telemetry": _generate_messages(rng),
        **_generate_requests_and_logs(rng),
    }
    for name in INPUT_SCHEMAS:
        table = pq.read_table(source / f"{name}.parquet")
        synthetic_table = pa.Table.from_pylist(
            rows_by_table.get(name, []), table.schema
        )
        pq.write_table(
            pa.concat_tables([table, synthetic_table]), target / f"{name}.parquet"
        )


def _random_timestamp(
    rng: Random, step: timedelta = 15 * MINUTE, days: int = 28
) -> datetime:
    return parse_utc("2026-03-01") + step * rng.randrange(days * DAY // step)


def _maybe_edge_case(rng: Random, default, *edge_cases, share: float = 0.05):
    return rng.choice(edge_cases) if rng.random() < share else default


def _format_timestamp_randomly(rng: Random, timestamp: datetime) -> str:
    iso_with_offset = timestamp.astimezone(timezone(-4.5 * HOUR)).isoformat()
    return rng.choice(
        [
            timestamp.isoformat(),
            f"{timestamp:%Y-%m-%dT%H:%M:%S.%fZ}",
            f" {timestamp:%F %T} ",
            iso_with_offset,
        ]
    )


def _generate_events(rng: Random, start: datetime) -> list | None:
    def generate_event() -> dict | None:
        event_time = _maybe_edge_case(
            rng,
            _format_timestamp_randomly(rng, start + 2.5 * MINUTE * rng.randint(-1, 14)),
            None,
            "clock not set",
        )
        spo2 = _maybe_edge_case(rng, None, 85.0, 91.0, NAN, -INFINITY, share=0.3)
        event = make_event(
            rng.choice(["A", "B", None]),
            event_time,
            _maybe_edge_case(rng, "hypopnea", *EVENT_TYPES, share=0.5),
            spo2,
        )
        return _maybe_edge_case(rng, event, None, make_event(None, "never", None))

    return _maybe_edge_case(
        rng, [generate_event() for _ in range(rng.randrange(9))], None
    )


def _generate_upload(
    rng: Random, patient_id: str, device_id: str, start: datetime
) -> dict:
    minutes = 15 * rng.choice([1, 2, 15, 16, 17, 28])
    export_lag = rng.choice(
        [-HOUR, 72 * HOUR, 72 * HOUR + TICK, rng.randrange(6000) * MINUTE]
    )
    return upload(
        patient_id=_maybe_edge_case(rng, patient_id, None, share=0.005),
        device_id=_maybe_edge_case(rng, device_id, None, share=0.005),
        device_model=rng.choice(["Zorvane C1", "zorvane c1", "unknown", None]),
        mask_type=rng.choice(["full_face", "Full_Face", "", None]),
        patient_timezone=rng.choice(ZONES),
        session_start_utc=_maybe_edge_case(
            rng,
            _format_timestamp_randomly(rng, start),
            "2026-02-30T22:00:00",
            "22:41",
            None,
            share=0.01,
        ),
        session_end_utc=_format_timestamp_randomly(
            rng, start + _maybe_edge_case(rng, minutes, 0, -15, share=0.01) * MINUTE
        ),
        duration_minutes=_maybe_edge_case(
            rng, minutes, None, 0, 1, 239, 1440, 1441, share=0.03
        ),
        ahi=_maybe_edge_case(
            rng,
            rng.randrange(4000) / 100,
            None,
            NAN,
            INFINITY,
            -0.5,
            0.0,
            5.0,
            15.0,
            30.0,
            share=0.08,
        ),
        severity_label_device=rng.choice(["mild", " Severe ", "odd", None]),
        avg_spo2_pct=_maybe_edge_case(rng, 95.5, None, 49.9, 50.0, 100.0, 100.1, NAN),
        leak_rate_avg_lpm=_maybe_edge_case(
            rng, rng.choice([2.0, 4.0, 4.0, 8.0, 8.5, 40.0]), None, NAN, INFINITY
        ),
        pressure_avg_cmh2o=_maybe_edge_case(rng, rng.uniform(4, 9), None, NAN, 99.0),
        events=_generate_events(rng, start),
        source_export_ts_utc=_maybe_edge_case(
            rng,
            _format_timestamp_randomly(rng, start + minutes * MINUTE + export_lag),
            None,
            "soon",
        ),
        _ingested_at_utc=start.replace(hour=5, minute=0)
        + rng.choice([1, 1, 2, 9]) * DAY,
    )


def _generate_uploads(rng: Random) -> list[dict]:
    hot_row_range = range(HOT_KEY_ROW_THRESHOLD * 3 // 2)
    uploads = [
        _generate_upload(
            rng, HOT_PATIENT, f"LOANER-{rng.randrange(40)}", _random_timestamp(rng)
        )
        for _ in hot_row_range
    ]
    uploads += [
        _generate_upload(
            rng,
            _maybe_edge_case(rng, "BEN", *PATIENTS),
            HOT_DEVICE,
            _random_timestamp(rng),
        )
        for _ in hot_row_range
    ]
    for _ in range(400):
        uploads.append(
            _generate_upload(
                rng,
                rng.choice(PATIENTS),
                rng.choice(DEVICES),
                _random_timestamp(rng, 4 * HOUR),
            )
        )
    tie_breakers = [*UPLOAD_ORDER[len(RECENCY_COLUMNS) : -1], *["events"] * 4]
    near_duplicates = [
        {**record, rng.choice(tie_breakers): None}
        for record in rng.sample(uploads, 150)
    ]
    return near_duplicates + uploads + rng.choices(uploads, k=150)


def _generate_export_files(rng: Random) -> list[dict]:
    def make_line(**overrides) -> str:
        return line(
            upload(f"{_random_timestamp(rng):%F %T}", device_id=rng.choice(DEVICES)),
            **overrides,
        )

    file_contents = [
        "",
        " \n\t\r\n",
        f"{make_line()}\r\n\r\n{make_line(firmware_version='2.0', colour=None)}",
        f"{make_line()[:80]}\n{make_line()} and more\n{make_line()}{make_line()}\n[{make_line()}]\nnull\n42\n{{}}\n",
        f"{make_line(ahi='high')}\n{make_line(duration_minutes=400.5)}\n{make_line(humidifier_setting=2**31)}\n{make_line(ahi=7)}\n",
        f"{make_line(schema_version=1.3)}\n{make_line(mask_type=True)}\n{make_line(events='none')}\n{make_line(record_id=None)}\n",
        f"  {make_line(device_model='Größe 😴', AHI=1)}\n" * 2,
    ]
    return [
        {
            "file_name": f"made-up-{index}.jsonl",
            "landed_at_utc": parse_utc("2026-04-05") + index * DAY,
            "file_text": text,
        }
        for index, text in enumerate(file_contents)
    ]


def _generate_messages(rng: Random) -> list[dict]:
    edge_case_delays = [
        -HOUR - TICK,
        -HOUR,
        -MINUTE,
        HOUR,
        HOUR + TICK,
        3 * DAY,
        7 * DAY,
        7 * DAY + TICK,
    ]
    messages = [
        make_message(
            f"{_random_timestamp(rng, 5 * MINUTE, days=2) + rng.choice([7, 13]) * DAY:%F %T}",
            rng.choice(
                ["heartbeat", "desaturation", "desaturation", rng.choice(EVENT_TYPES)]
            ),
            _maybe_edge_case(rng, MINUTE, *edge_case_delays, share=0.4),
            device_id=rng.choice([HOT_DEVICE, rng.choice([*DEVICES, None])]),
            event_id=rng.choice(["A", "B", "", None]),
            duration_seconds=rng.choice([None, 9.9, 10.0, 60.0, NAN]),
            spo2_min_pct=rng.choice([None, 80.0, 85.0, 89.9, 90.0, NAN, -INFINITY]),
        )
        for _ in range(5000)
    ]
    retries = [
        {
            **message,
            "message_id": -message["message_id"],
            "received_at_utc": message["received_at_utc"] + 5 * DAY,
        }
        for message in rng.sample(messages, 400)
    ]
    return messages + retries + rng.choices(messages, k=200)


def _generate_requests_and_logs(rng: Random) -> dict[str, list[dict]]:
    ids = range(10**9, 10**9 + 300)

    def random_timestamp_or_none(step: timedelta = 4 * HOUR) -> datetime | None:
        return _maybe_edge_case(rng, _random_timestamp(rng, step), None)

    def hash_patient_id(patient_id: str) -> str:
        return sha256((patient_id + SALT).encode()).hexdigest()

    birth_dates = [
        date(1936, 4, 1),
        date(1936, 4, 2),
        date(2026, 4, 1),
        date(2026, 4, 2),
        None,
        date(1976, 2, 29),
    ]
    postal_codes = ["12345", "12345-6789", " 12345", "1234", None, "١٢٣٤٥"]
    return {
        "patient_registry": [
            {
                "patient_id": patient_id,
                "birth_date": birth_date,
                "postal_code": postal_code,
                "clinic_id": rng.choice([1, None]),
            }
            for patient_id, birth_date, postal_code in zip(
                PATIENTS, birth_dates, postal_codes, strict=True
            )
        ],
        "erasure_requests": [
            {
                "erasure_id": erasure_id,
                "patient_id": patient_id,
                "approved": approved,
                "requested_at_utc": _random_timestamp(rng),
            }
            for erasure_id, (patient_id, approved) in zip(
                ids,
                [
                    ("anna", True),
                    ("anna", False),
                    ("", True),
                    (None, True),
                    ("BEN", None),
                ],
                strict=False,
            )
        ],
        "device_handovers": [
            {
                "handover_id": handover_id,
                "device_id": rng.choice([HOT_DEVICE, HOT_DEVICE, *DEVICES, None]),
                "patient_id": rng.choice(["ANNA", "BEN", None]),
                "effective_at_utc": random_timestamp_or_none(12 * HOUR),
                "recorded_at_utc": rng.choice(
                    [
                        parse_utc("2026-01-15"),
                        parse_utc("2026-02-01"),
                        parse_utc("2026-03-31"),
                    ]
                ),
            }
            for handover_id in ids
        ],
        "patient_consents": [
            {
                "consent_id": consent_id,
                "patient_id": rng.choice(
                    [HOT_PATIENT, HOT_PATIENT, rng.choice(PATIENTS)]
                ),
                "device_id": rng.choice(
                    [None, None, "LOANER-1", "LOANER-2", "D1", HOT_DEVICE]
                ),
                "consent_scope": _maybe_edge_case(
                    rng, "research", " Research ", "clinical", None, share=0.2
                ),
                "consent_version": rng.choice([None, 1, 2]),
                "valid_from_utc": (start := random_timestamp_or_none(15 * MINUTE)),
                "valid_to_utc": start
                and _maybe_edge_case(
                    rng, start + rng.randint(-2, 30) * HOUR, None, share=0.01
                ),
            }
            for consent_id in ids
        ],
        "reidentify_requests": [
            {
                "request_id": request_id,
                "patient_key": rng.choice(
                    [
                        hash_patient_id("ANNA"),
                        hash_patient_id("BEN").upper(),
                        hash_patient_id("NOBODY"),
                        None,
                    ]
                ),
                "requested_by": rng.choice(["auditor", "auditor", "Auditor"]),
                "requester_group": _maybe_edge_case(
                    rng, "phi_admin", "PHI_ADMIN", "analyst", None, share=0.3
                ),
                "reason_text": _maybe_edge_case(
                    rng, "recall", "", "  ", None, share=0.3
                ),
                "requested_at_utc": _random_timestamp(rng, 12 * HOUR) + 10 * DAY,
            }
            for request_id in ids
        ],
        "session_amendments": [
            {
                "amendment_id": amendment_id,
                "device_id": rng.choice(["D1", "D1", "d1", None]),
                "session_start_utc": random_timestamp_or_none(),
                "amendment_type": _maybe_edge_case(
                    rng, "correct", "void", "VOID", "comment", share=0.3
                ),
                "new_ahi": rng.choice([None, 0.0, 12.5, -1.0, NAN, INFINITY]),
                "new_duration_minutes": rng.choice([None, 0, 1, 1440, 1441]),
                "requested_at_utc": _random_timestamp(rng, 14 * DAY),
            }
            for amendment_id in ids
        ],
    }
