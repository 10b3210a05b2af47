"""A made-up cohort whose patients each keep to their own AHI level and habits, with odd uploads mixed in."""

from datetime import date, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from somnolake.schema import BRONZE_SCHEMA
from tests.builders import upload

EDGE_CASE_OVERRIDES = [
    {"ahi": float("nan")},
    {"ahi": float("inf")},
    {"ahi": None},
    {"ahi": 0.0},
    {"leak_rate_avg_lpm": float("nan")},
    {"patient_id": "PLACEHOLDER"},
    {"patient_id": None},
    {"patient_timezone": "Mars/Base"},
]


def write_cohort(output_dir: Path) -> None:
    """Write the cohort's uploads as a snapshot's ``device_sessions`` table."""
    rng, uploads = Random(8), []
    for patient in range(300):
        first_night = date(2025, 11, 15) + timedelta(days=rng.randrange(120))
        base_ahi, base_leak, usage_rate = (
            rng.uniform(1, 18),
            rng.uniform(2, 30),
            rng.choice([0.4, 0.6, 0.9, 0.97]),
        )
        for night in (
            first_night + timedelta(days=day)
            for day in range(45)
            if rng.random() < usage_rate
        ):
            fields = {
                "patient_id": f"P{patient}",
                "device_id": f"D{patient}",
                "ahi": base_ahi * rng.lognormvariate(0, 0.3),
                "leak_rate_avg_lpm": base_leak + rng.random(),
            }
            overrides = rng.choice(EDGE_CASE_OVERRIDES) if rng.random() < 0.04 else {}
            uploads.append(
                upload(
                    f"{night} 22:00",
                    round(rng.gauss(150 + 300 * usage_rate, 40)),
                    **fields | overrides,
                )
            )
    table = pa.Table.from_pylist(
        uploads + rng.choices(uploads, k=200), to_arrow_schema(BRONZE_SCHEMA)
    )
    pq.write_table(table, output_dir / "device_sessions.parquet")
