"""Tests for reading and writing export files."""

import gzip
import re

import pytest

from somnolake.plans.extracts import (
    ExportVerificationError,
    verify_export,
    write_verified_export,
)
from somnolake.queries.common import load_bronze
from somnolake.schema import EXPORT_SCHEMA
from somnolake.sources.exports import (
    land_files,
    read_files,
    read_lines,
    read_bucketed_export,
    write_by_device,
)
from somnolake.sources.folders import get_size_bytes
from somnolake.transforms.exports import (
    LARGE_FILE_BYTES,
    find_invalid_lines,
    split_lines,
)
from tests.builders import bronze, make_df, write_landing_file, line, upload, values
from tests.compare import assert_same_rows


def test_export_round_trips_and_prunes_partitions_by_device(
    spark, snapshot, tmp_path, capsys
):
    bronze_df = load_bronze(spark, snapshot).select(EXPORT_SCHEMA.names)
    export_dir = str(tmp_path / "export")
    assert_same_rows(write_verified_export(bronze_df, export_dir, buckets=5), bronze_df)
    assert_same_rows(
        read_bucketed_export(spark, export_dir, "Ü3"),
        bronze_df.filter("device_id = 'Ü3'"),
    )

    read_bucketed_export(spark, export_dir, "Ü3").explain("formatted")
    assert re.search("PartitionFilters: .*device_bucket", capsys.readouterr().out)


@pytest.mark.parametrize(
    "change", [{"ahi": 3.51}, {"events": None}, {"patient_id": "anna"}]
)
def test_verify_export_detects_single_value_mismatch(spark, tmp_path, change):
    original = upload()
    export_dir = str(tmp_path / "export")
    write_by_device(bronze(spark, original | change), export_dir)
    with pytest.raises(ExportVerificationError):
        verify_export(bronze(spark, original), export_dir)


def test_invalid_lines_are_reported_by_line_number(spark, landing):
    # Synthetic lines, deliberately corrupted.
    valid_record = upload()
    write_landing_file(
        landing,
        valid_record,
        "",
        line(valid_record)[:-5],
        line(valid_record, ahi="high"),
        line(valid_record, device_id=None),
        line(valid_record, new=1),
    )
    invalid_df = find_invalid_lines(split_lines(read_files(spark.read, str(landing))))
    assert values(invalid_df, "line_no", "fault") == [
        (3, "unparseable"),
        (4, "mistyped"),
        (5, "missing_required"),
    ]


def test_split_lines_repartitions_large_file_and_preserves_line_numbers(spark, landing):
    write_landing_file(
        landing,
        *(str(line_no).ljust(LARGE_FILE_BYTES // 1000) for line_no in range(1, 2001))
    )
    lines = (
        split_lines(read_files(spark.read, str(landing)))
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )
    assert sorted((row.line_no, int(row.line)) for row in lines) == [
        (line_no, line_no) for line_no in range(1, 2001)
    ]
    assert len({row.task for row in lines}) == spark.sparkContext.defaultParallelism


def test_landed_files_are_compressed(spark, landing):
    lines = sorted(line(upload()) for _ in range(500))
    land_files(make_df(spark, "file_text string", list(zip(lines))), str(landing))
    assert values(read_lines(spark.read, str(landing)), "line") == lines
    assert get_size_bytes(spark, str(landing)) < sum(map(len, lines)) / 5


def test_compressed_export_is_smaller_with_identical_json_lines(spark, tmp_path):
    bronze_df = bronze(spark, *(upload() for _ in range(500)))
    compressed_dir = tmp_path / "packed"
    uncompressed_dir = tmp_path / "plain"
    write_verified_export(bronze_df, str(compressed_dir), buckets=2)
    write_verified_export(
        bronze_df, str(uncompressed_dir), buckets=2, compression="none"
    )
    decompressed = b"".join(
        gzip.decompress(path.read_bytes()) for path in compressed_dir.rglob("*.json.gz")
    )
    expected = b"".join(path.read_bytes() for path in uncompressed_dir.rglob("*.json"))
    assert sorted(decompressed.splitlines()) == sorted(expected.splitlines())
    assert get_size_bytes(spark, str(compressed_dir)) < len(expected) / 5
