"""Streaming ingestion of export files from the landing folder."""

import logging
import re
from datetime import date, datetime, timedelta
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from somnolake.operators.rules import PASSED_COLUMN
from somnolake.plans.parallel import run_in_parallel
from somnolake.plans.standing_orders import admit_load, without_erased
from somnolake.schema import BRONZE_SCHEMA
from somnolake.sources.exports import many_small_files, read_lines
from somnolake.sources.folders import (
    count_files,
    path_exists,
    move_folder,
    list_subfolders,
)
from somnolake.sources.lake import Lake
from somnolake.sources.scratch import materialize, temporary_folder
from somnolake.streaming.runner import start_stream
from somnolake.transforms import exports, quality

log = logging.getLogger(__name__)

# Checkpoint locations for active and archived dated landing folders.
OPEN_FOLDERS = "ingest_by_date"
ARCHIVED_FOLDERS = "ingest_archived"


def start_ingest(
    lake: Lake,
    landing_dir: str,
    ingested_at: datetime | None = None,
    every: timedelta | None = None,
    files_per_batch: int | None = None,
    checkpoint_name: str = "ingest",
) -> StreamingQuery:
    """Append each file in the landing folder to bronze exactly once, with lineage columns and no validation.

    Files are left in place and must arrive atomically, by a rename or an atomic upload. The stream tracks every
    file name indefinitely, so prefer ``ingest_dated_folders`` for a folder that grows without bound.
    """
    lake.bronze.create(BRONZE_SCHEMA)
    # By default Spark ignores files a week older than the newest, and transfers often preserve modification times.
    reader = lake.spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    bronze_df = exports.build_bronze_rows(
        read_lines(reader, landing_dir), ingested_at, lake.bronze.read().schema
    )
    return start_stream(
        bronze_df, lake.checkpoint(checkpoint_name), partial(admit_load, lake), every
    )


def ingest_available(
    lake: Lake, landing_dir: str, ingested_at: datetime | None = None
) -> int:
    """Ingest the currently available files, then stop and return the bronze row count."""
    start_ingest(lake, landing_dir, ingested_at).awaitTermination()
    row_count = lake.bronze.count()
    log.info("bronze holds %d rows", row_count)
    return row_count


def ingest_dated_folders(
    lake: Lake,
    landing_dir: str,
    files_per_batch: int,
    ingested_at: datetime | None = None,
    archive: str | None = None,
    closed_before: date = date.min,
) -> None:
    """Ingest each date-suffixed subfolder with a separate stream, in batches of bounded size.

    This way only one day's file names are tracked at a time. If ``archive`` is set, a folder dated before
    ``closed_before`` is moved there once all its files are ingested, and its checkpoint is archived too. If the
    folder reappears, its files are treated as new.
    """
    spark = lake.spark
    lake.bronze.create(BRONZE_SCHEMA)
    folder_dates = {
        name: day[0]
        for name in list_subfolders(spark, landing_dir)
        if (day := re.search(r"\d{4}-\d\d-\d\d$", name))
    }
    # Archive checkpoints orphaned by a run that stopped right after archiving a folder.
    for name in set(list_subfolders(spark, lake.checkpoint(OPEN_FOLDERS))) - set(
        folder_dates
    ):
        if archive and path_exists(spark, f"{archive}/{name}"):
            _archive_checkpoint(lake, name)

    for name, day in folder_dates.items():
        folder = f"{landing_dir}/{name}"
        is_closed = archive and day < closed_before.isoformat()
        initial_file_count = is_closed and count_files(spark, folder)
        with many_small_files(spark):
            start_ingest(
                lake,
                folder,
                ingested_at,
                None,
                files_per_batch,
                f"{OPEN_FOLDERS}/{name}",
            ).awaitTermination()
        # Files that arrived mid-run may not have been ingested, so defer archiving if the file count changed.
        if is_closed and count_files(spark, folder) == initial_file_count:
            move_folder(spark, folder, f"{archive}/{name}/{uuid4().hex}")
            _archive_checkpoint(lake, name)


def _archive_checkpoint(lake: Lake, folder_name: str) -> None:
    archive_path = lake.checkpoint(f"{ARCHIVED_FOLDERS}/{folder_name}/{uuid4().hex}")
    move_folder(
        lake.spark, lake.checkpoint(f"{OPEN_FOLDERS}/{folder_name}"), archive_path
    )


def start_quality_split(
    lake: Lake,
    files: DataFrame,
    threshold: float = quality.MAX_REJECT_RATE,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Route each line of a file stream to the clean, rejected or malformed table, and record counts per file.

    A file whose reject rate exceeds the threshold is flagged for its sender to review and does not stop the stream.
    """
    is_object = F.col("is_object")
    passed = F.col(PASSED_COLUMN)
    flag_columns = [PASSED_COLUMN, *(rule.flag for rule in quality.SESSION_RULES)]

    def validate_and_route(batch_df: DataFrame, load_id: str) -> None:
        flagged_df = quality.flag_records(
            exports.parse_fields(exports.split_lines(batch_df))
        )
        with temporary_folder(lake.spark) as temp_dir:
            lines = materialize(
                flagged_df.withColumn("line", F.when(~is_object, F.col("line"))),
                temp_dir,
            )
            records = (
                lines.filter(is_object)
                .drop("is_object", "line")
                .withColumnRenamed("file_name", "_source_file")
            )
            malformed_df = exports.build_quarantine_rows(
                lines.filter(~is_object).withColumn("fault", F.lit(exports.UNPARSEABLE))
            )
            records, malformed_df = without_erased(lake, records), without_erased(
                lake, malformed_df
            )
            run_in_parallel(
                lake.spark,
                lambda: lake.screened_clean.write_load(
                    records.filter(passed).drop(*flag_columns), load_id
                ),
                lambda: lake.screened_rejects.write_load(
                    records.filter(~passed), load_id
                ),
                lambda: lake.screened_malformed.write_load(malformed_df, load_id),
                lambda: lake.file_tally.write_load(
                    _count_outcomes_per_file(batch_df, lines, threshold), load_id
                ),
            )

    return start_stream(files, lake.checkpoint("screening"), validate_and_route, every)


def _count_outcomes_per_file(
    files: DataFrame, lines: DataFrame, threshold: float
) -> DataFrame:
    # Add an uncounted placeholder row per file, so that empty files also appear in the result.
    padded_lines = lines.unionByName(
        files.select("file_name"), allowMissingColumns=True
    )
    is_object = F.col("is_object")
    passed = F.col(PASSED_COLUMN)
    reject_rate = F.try_divide(F.count_if(~passed), F.count(passed))
    return padded_lines.groupBy("file_name").agg(
        F.count_if(passed).alias("clean_rows"),
        F.count_if(is_object & ~passed).alias("quarantined_rows"),
        F.count_if(~is_object).alias("malformed_rows"),
        F.coalesce(reject_rate > threshold, F.lit(False)).alias("over_threshold"),
    )
