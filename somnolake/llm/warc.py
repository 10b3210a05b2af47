"""Read web archives (WARC, ISO 28500) into a DataFrame with one row per record."""

from collections.abc import Iterator
from io import BufferedReader
from typing import BinaryIO

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from somnolake.llm.tasks import CHUNK_BYTES, ship_package

BLANK_LINE = "\r\n\r\n"


def read_warc(spark: SparkSession, location: str) -> DataFrame:
    """Read all plain or gzipped archives at ``location`` via ``parse_records``. Files are streamed, not loaded whole."""

    def read_partition(
        path_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for uri in (uri for batch in path_batches for uri in batch["path"].to_pylist()):
            file_system, path = pyarrow.fs.FileSystem.from_uri(uri)
            with file_system.open_input_stream(path) as stream:
                yield from _record_batches(BufferedReader(stream), uri)

    ship_package(spark)
    files_df = (
        spark.read.format("binaryFile")
        .load(location)
        .select(F.col("_metadata.file_path").alias("path"))
    )
    return parse_records(files_df.mapInArrow(read_partition, "record binary"))


def parse_records(raw_df: DataFrame) -> DataFrame:
    """Parse the binary ``record`` column into WARC and HTTP fields. Missing or malformed fields are null.

    The WARC columns are ``record_id``, ``warc_type``, ``target_uri``, ``captured_at``, ``profile``, ``payload_digest``
    and ``is_truncated``. The HTTP response columns are ``status``, ``headers`` (an array of structs with a lowercase
    ``name`` and a ``value``) and ``payload``. A record shorter than its declared length is marked as truncated.
    """
    # ISO-8859-1 maps each byte to one character, so string lengths can be used as byte offsets.
    header_blocks = F.slice(
        F.split(F.decode("record", "ISO-8859-1"), BLANK_LINE, 3), 1, 2
    )
    split_df = raw_df.select("record", F.explode(F.array(header_blocks)).alias("heads"))
    warc_headers = F.get("heads", 0)
    http_headers = F.get("heads", 1)

    def get_field(name: str) -> Column:
        value = F.regexp_extract(warc_headers, rf"(?i)\r\n{name}:[ \t]*([^\r]*)", 1)
        return F.nullif(F.rtrim(_as_utf8(value)), F.lit(""))

    def parse_header(line: Column) -> Column:
        name, value = (F.trim(F.get(F.split(line, ":", 2), i)) for i in range(2))
        return F.struct(F.lower(name).alias("name"), value.alias("value"))

    status = F.regexp_extract(http_headers, r"^HTTP/[\d.]+ (\d{3})", 1).try_cast("int")
    unfolded_headers = F.regexp_replace(_as_utf8(http_headers), r"\r\n[ \t]+", " ")
    header_lines = F.regexp_extract_all(
        unfolded_headers, F.lit(r"\r\n([^\r:]+:[^\r]*)")
    )
    block_start = F.length(warc_headers) + len(BLANK_LINE)
    content_length = get_field("Content-Length").try_cast("int")
    http_header_length = F.when(
        status.isNotNull(), F.length(http_headers) + len(BLANK_LINE)
    ).otherwise(0)
    is_complete = F.coalesce(
        F.length("record") - block_start >= content_length, F.lit(False)
    )
    return split_df.select(
        get_field("WARC-Record-ID").alias("record_id"),
        F.lower(get_field("WARC-Type")).alias("warc_type"),
        get_field("WARC-Target-URI").alias("target_uri"),
        F.try_to_timestamp(get_field("WARC-Date")).alias("captured_at"),
        get_field("WARC-Profile").alias("profile"),
        get_field("WARC-Payload-Digest").alias("payload_digest"),
        (get_field("WARC-Truncated").isNotNull() | ~is_complete).alias("is_truncated"),
        status.alias("status"),
        F.when(status.isNotNull(), F.transform(header_lines, parse_header)).alias(
            "headers"
        ),
        F.substring(
            "record",
            block_start + http_header_length + 1,
            content_length - http_header_length,
        ).alias("payload"),
    )


def _as_utf8(latin1_text: Column) -> Column:
    return F.make_valid_utf8(F.encode(latin1_text, "ISO-8859-1").cast("string"))


def _record_batches(stream: BinaryIO, uri: str) -> Iterator[pa.RecordBatch]:
    records, batch_bytes = [], 0
    for first_line in filter(bytes.strip, stream):
        if not first_line.startswith(b"WARC/"):
            raise ValueError(
                f"{uri} has something other than a WARC record where one should start"
            )
        header_lines, content_length = [first_line], 0
        while header_lines[-1].strip():
            header_lines.append(stream.readline())
            key, _, value = header_lines[-1].partition(b":")
            content_length = (
                int(value) if key.lower() == b"content-length" else content_length
            )
        records.append(b"".join([*header_lines, stream.read(content_length)]))
        batch_bytes += len(records[-1])
        if batch_bytes >= CHUNK_BYTES:
            yield pa.record_batch({"record": records})
            records, batch_bytes = [], 0
    yield pa.record_batch({"record": pa.array(records, pa.binary())})
