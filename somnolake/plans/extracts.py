"""Exports from the lake. Each is written to a new folder; existing folders are never overwritten."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from somnolake.operators.skew import LookupTable
from somnolake.plans.parallel import run_in_parallel
from somnolake.schema import EXPORT_SCHEMA, SESSION_KEY
from somnolake.sources.exports import read_bucketed_export, write_by_device
from somnolake.sources.lake import Lake
from somnolake.sources.literals import create_literal_df
from somnolake.sources.scratch import materialize, temporary_folder
from somnolake.transforms import fhir, privacy

STUDY_INPUT_COLUMNS = (*SESSION_KEY, "patient_key", *privacy.STUDY_MEASURES)


class ExportVerificationError(RuntimeError):
    """Raised when the exported files do not match the source records."""


def write_verified_export(
    records: DataFrame, folder: str, buckets: int, compression: str = "gzip"
) -> DataFrame:
    """Write records to export files bucketed by device, then read them back, verify them and return them."""
    write_by_device(records, folder, buckets, compression)
    return verify_export(records, folder)


def verify_export(records: DataFrame, folder: str) -> DataFrame:
    """Return the records in an export folder after verifying their row count and checksum against the source."""
    spark = records.sparkSession
    written = read_bucketed_export(spark, folder)
    # Summing row hashes is order-independent and needs no shuffle. array_size distinguishes an empty array from null.
    checksum = f"sum(cast(xxhash64({', '.join(EXPORT_SCHEMA.names)}, array_size(events)) AS decimal(28, 0)))"
    expected, actual = run_in_parallel(
        spark, *(df.selectExpr("count(*)", checksum).first for df in (records, written))
    )
    if expected != actual:
        raise ExportVerificationError(
            f"the {actual[0]} records in {folder} differ from the {expected[0]} that were exported"
        )
    return written


def write_research_extract(
    lake: Lake,
    folder: str,
    *,
    sessions: DataFrame,
    consents: DataFrame,
    erasure_requests: DataFrame,
    registry: DataFrame,
    salt: str,
    study_salt: str,
    as_of: date,
) -> DataFrame:
    """Write the sessions eligible for research, log the withheld counts, and return the written extract.

    A session without consent is counted as withheld for consent, even if its patient also requested erasure.
    """
    spark = lake.spark
    with temporary_folder(spark) as temp_folder:
        consented = privacy.filter_consented_sessions(
            sessions.select(*STUDY_INPUT_COLUMNS), consents, "research", salt
        )
        consented = materialize(consented, temp_folder)
        eligible = LookupTable(
            privacy.get_patients_to_erase(erasure_requests, salt), "patient_key"
        ).join(consented, "left_anti")
        study_dataset = privacy.build_study_dataset(
            eligible, registry, salt, study_salt, as_of
        )
        study_dataset.write.parquet(folder)
        extract = spark.read.schema(study_dataset.schema).parquet(folder)
        total_count, consented_count, extracted_count = run_in_parallel(
            spark, sessions.count, consented.count, extract.count
        )

    lake.extract_audit.append(
        create_literal_df(
            spark,
            [
                (
                    folder,
                    as_of,
                    extracted_count,
                    total_count - consented_count,
                    consented_count - extracted_count,
                )
            ],
            "folder string, as_of date, extracted bigint, withheld_for_consent bigint, withheld_for_erasure bigint",
        )
    )
    return extract


def write_fhir_export(
    nights: DataFrame,
    folder: str,
    measures: Sequence[fhir.Measure] = fhir.NIGHTLY_MEASURES,
) -> DataFrame:
    """Write Observation and Patient resources as NDJSON (the FHIR bulk data format) and return the written Observations."""
    observations = fhir.build_observations(nights, measures)
    observations.write.json(f"{folder}/Observation")
    written = nights.sparkSession.read.schema(observations.schema).json(
        f"{folder}/Observation"
    )
    fhir.build_patients(written).write.json(f"{folder}/Patient")
    return written
