"""Read JSON Lines export files from a landing folder and write records in the same format."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameReader, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from somnolake.functions.json_text import is_blank
from somnolake.functions.times import utc_date
from somnolake.schema import EXPORT_SCHEMA
from somnolake.sources.folders import qualify_path, resolve_hadoop_path
from somnolake.sources.settings import default_setting

BUCKET_BYTES = 64 * 2**20
MIN_BUCKETS, MAX_BUCKETS = 16, 65_536
# Gzip files are not splittable and are read by a single task, so cap the number of exports per file.
TEXTS_PER_FILE = 4_096
# Estimated cost of opening a small file, expressed as the equivalent number of bytes read.
FILE_OPEN_COST_BYTES = 64 * 2**10

Reader = DataFrameReader | DataStreamReader


@contextmanager
def many_small_files(spark: SparkSession) -> Iterator[None]:
    """Temporarily let each task list or read thousands of files. By default, a task lists one or reads 32."""
    parallelism = spark.sparkContext.defaultParallelism
    with (
        default_setting(
            spark,
            "spark.sql.sources.parallelPartitionDiscovery.parallelism",
            parallelism,
        ),
        default_setting(spark, "spark.sql.files.openCostInBytes", FILE_OPEN_COST_BYTES),
    ):
        yield


def read_lines(reader: Reader, folder: str) -> DataFrame:
    """Read each non-blank ``line`` in a folder with its ``_source_file``. Pass ``spark.read`` or ``readStream``."""
    lines = reader.text(folder, lineSep="\n", recursiveFileLookup=True)
    return lines.filter(~is_blank(F.col("value"))).select(
        F.col("value").alias("line"), F.col("_metadata.file_path").alias("_source_file")
    )


def read_files(reader: Reader, folder: str) -> DataFrame:
    """Read each file as one ``schema.EXPORT_FILE_SCHEMA`` row, with ``file_name`` relative to ``folder``.

    Spark skips zero-byte files.
    """
    files = reader.text(folder, wholetext=True, recursiveFileLookup=True)
    depth = resolve_hadoop_path(
        files.sparkSession, qualify_path(files.sparkSession, folder)
    )[1].depth()
    relative_path = F.regexp_replace(
        "_metadata.file_path", f"^[^/]*(//[^/]*)?(/[^/]+){{0,{depth}}}/", ""
    )
    return files.select(
        F.url_decode(F.replace(relative_path, F.lit("+"), F.lit("%2B"))).alias(
            "file_name"
        ),
        F.col("_metadata.file_modification_time").alias("landed_at_utc"),
        F.col("value").alias("file_text"),
    )


def land_files(files: DataFrame, folder: str) -> None:
    """Append archived exports to a landing folder, combining them into newline-delimited gzip files."""
    writer = (
        files.select("file_text")
        .write.mode("append")
        .option("maxRecordsPerFile", TEXTS_PER_FILE)
    )
    writer.text(folder, compression="gzip")


def land_files_by_date(files: DataFrame, folder: str) -> None:
    """Write each archived export to its own file, partitioned by landing date and hex-encoded file name."""
    output_df = files.select(
        utc_date("landed_at_utc").alias("date"),
        F.expr("'x' || hex(file_name) AS name"),
        "file_text",
    )
    uri = resolve_hadoop_path(
        files.sparkSession, qualify_path(files.sparkSession, folder)
    )[1].toUri()
    if uri.getScheme() == "file":
        _land_on_mount(output_df, uri.getPath())
    else:
        output_df.write.mode("append").partitionBy("date", "name").text(folder)


def _land_on_mount(df: DataFrame, folder: str) -> None:
    """Write files directly from tasks. Spark's writer needs a folder per file name and commits them serially."""
    delivery_id = uuid4().hex

    def write_partition(rows: Iterable[Row]) -> None:
        temp_name = f".{uuid4().hex}"
        for landing_date, name, content in rows:
            parent = Path(folder, f"date={landing_date}", delivery_id)
            parent.mkdir(parents=True, exist_ok=True)
            (parent / temp_name).write_bytes(content + b"\n")
            (parent / temp_name).replace(parent / f"name={name}")

    content = F.concat_ws("\n", F.collect_list("file_text")).cast("binary")
    df.groupBy(F.col("date").cast("string"), "name").agg(content).foreachPartition(
        write_partition
    )


def parse_landing_path(path_column: str) -> list[Column]:
    """Extract ``file_name`` and ``landing_date`` from a column of paths written by ``land_files_by_date``."""
    day, hex_name = (
        F.regexp_extract(
            path_column, r".*/date=([^/]+)/(?:.*/)?name=x(\w*)(?:/|$)", group
        )
        for group in (1, 2)
    )
    return [
        F.unhex(hex_name).cast("string").alias("file_name"),
        day.cast("date").alias("landing_date"),
    ]


def compute_export_bucket_count(size_bytes: int) -> int:
    """Scale the export bucket count with table size, so that the cost of a single-device lookup stays constant."""
    return min(max(size_bytes // BUCKET_BYTES, MIN_BUCKETS), MAX_BUCKETS)


def write_by_device(
    records: DataFrame,
    folder: str,
    num_buckets: int = MIN_BUCKETS,
    compression: str = "gzip",
) -> None:
    """Write records to a new folder in the export format, hash-partitioned by device into ``num_buckets`` buckets.

    One partition per device would create millions of small files. Very large buckets are split across several files.
    JSON repeats the field names in every event, so the files are compressed unless ``compression`` is ``none``.
    """
    (
        records.selectExpr(*EXPORT_SCHEMA.names, f"{num_buckets} AS buckets")
        .withColumn("device_bucket", _device_bucket(F.col("device_id")))
        .hint("rebalance", "device_bucket")
        .write.partitionBy("buckets", "device_bucket")
        .json(folder, compression=compression, ignoreNullFields=False)
    )


def read_bucketed_export(
    spark: SparkSession, folder: str, device_id: str | None = None
) -> DataFrame:
    """Read an export written by ``write_by_device``. Filtering by ``device_id`` prunes the scan to one bucket."""
    records = spark.read.schema(
        f"{EXPORT_SCHEMA.toDDL()}, buckets int, device_bucket bigint"
    ).json(folder)
    if device_id is not None:
        in_bucket = F.col("device_bucket") == _device_bucket(F.lit(device_id))
        records = records.filter(in_bucket & (F.col("device_id") == device_id))
    return records.drop("buckets", "device_bucket")


def _device_bucket(device_id: Column) -> Column:
    return F.pmod(F.xxhash64(device_id), "buckets")
