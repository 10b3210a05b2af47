"""Command-line interface with one subcommand per scheduled or manually triggered job.

Cluster settings come from ``spark-submit`` or ``spark-defaults.conf``. Salts are read from files, such as
mounted secrets, to keep them out of process listings.
"""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from somnolake.plans import (
    amendments,
    compaction,
    daily,
    extracts,
    handovers,
    identity,
    intake,
    repairs,
    retention,
)
from somnolake.queries.common import LAYOUT_CONFIG_KEY
from somnolake.queries.index import all_queries
from somnolake.schema import TELEMETRY_SCHEMA
from somnolake.sources.exports import compute_export_bucket_count, read_files
from somnolake.sources.folders import get_size_bytes
from somnolake.sources.lake import Lake
from somnolake.sources.layout import DEFAULT_LAYOUT, LAYOUTS
from somnolake.sources.snapshots import INPUT_SCHEMAS
from somnolake.streaming.exports import ingest_dated_folders, start_ingest
from somnolake.streaming.telemetry import VIEW_UPDATERS, start_telemetry
from somnolake.transforms.exports import split_lines
from somnolake.transforms.nights import patient_nights
from somnolake.transforms.quality import MAX_REJECT_RATE

log = logging.getLogger(__name__)

Options = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand. Return 1 if a stage of the daily job or a strict schema check fails."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("somnolake").setLevel(logging.INFO)
    try:
        options.run(options)
    except (daily.StageFailedError, intake.SchemaDriftError):
        log.exception("%s failed", options.command)
        return 1
    return 0


def _run_daily(options: Options) -> None:
    """Ingest new files and fully refresh every layer from bronze."""
    lake = _build_lake(options)
    daily.run_daily(
        lake, *_get_daily_settings(options), options.stages, options.files_per_batch
    )
    log.info("table sizes: %s", daily.get_row_counts(lake))


def _run_incremental(options: Options) -> None:
    """Ingest new files and process them incrementally through every layer."""
    loads = daily.run_increment(
        _build_lake(options), *_get_daily_settings(options), options.files_per_batch
    )
    log.info("finished %d loads", len(loads))


def _run_ingest(options: Options) -> None:
    """Stream landed files into bronze."""
    start_ingest(
        _build_lake(options),
        options.landing,
        None,
        options.every,
        options.files_per_batch,
    ).awaitTermination()


def _run_drain(options: Options) -> None:
    """Ingest dated landing folders in bounded batches and archive the closed folders."""
    closed_before = options.closed_before or date.min
    ingest_dated_folders(
        _build_lake(options),
        options.landing,
        options.files_per_batch,
        None,
        options.archive,
        closed_before,
    )


def _run_backfill(options: Options) -> None:
    """Load a folder of exports into bronze in one batch."""
    intake.backfill(_build_lake(options), options.landing, options.name, options.clock)


def _run_check_exports(options: Options) -> None:
    """Quarantine malformed lines from landed files and report schema drift."""
    lake = _build_lake(options)
    lines_df = split_lines(read_files(lake.spark.read, options.landing))
    intake.quarantine_malformed_lines(lake, lines_df)
    _write_or_show(intake.check_schema(lines_df, options.strict), options)


def _run_adopt_fields(options: Options) -> None:
    """Add new export fields to the bronze schema and preserve all other unknown fields in future loads."""
    lake = _build_lake(options)
    intake.evolve_schema(lake, StructType.fromDDL(options.fields))


def _run_telemetry(options: Options) -> None:
    """Stream telemetry messages from a folder of Parquet files and update the selected views."""
    lake = _build_lake(options)
    messages_df = lake.spark.readStream.schema(TELEMETRY_SCHEMA).parquet(options.input)
    start_telemetry(
        lake,
        messages_df,
        [VIEW_UPDATERS[name] for name in options.views],
        options.every,
    ).awaitTermination()


def _run_handovers(options: Options) -> None:
    """Merge the supplier's handover log into the device assignment history."""
    handovers.merge_handovers(
        _build_lake(options), _read_input(options, "device_handovers"), options.salt
    )


def _run_amend(options: Options) -> None:
    """Apply correction and void requests to silver and gold, and persist them for future runs."""
    amendments.apply_amendments(
        _build_lake(options), _read_input(options, "session_amendments"), options.clock
    )


def _run_withdraw(options: Options) -> None:
    """Permanently remove records with the given ingest dates from clean, silver and gold."""
    repairs.withdraw_ingest_dates(_build_lake(options), options.dates, options.salt)


def _run_release(options: Options) -> None:
    """Release quarantined records that are only missing a patient, using the device's assigned patient."""
    repairs.release_repairable(_build_lake(options), options.salt, options.clock)


def _run_compact(options: Options) -> None:
    """Compact small loads from past months into large files."""
    compaction.compact_loads(_build_lake(options), options.as_of)


def _run_erase(options: Options) -> None:
    """Delete patients with an approved erasure request from every table."""
    requests_df = _read_input(options, "erasure_requests")
    _write_or_show(
        identity.erase_patients(
            _build_lake(options), requests_df, options.salt, options.clock
        ),
        options,
    )


def _run_reidentify(options: Options) -> None:
    """Log re-identification requests and resolve pseudonyms for the authorised ones."""
    _write_or_show(
        identity.reidentify(
            _build_lake(options), _read_input(options, "reidentify_requests")
        ),
        options,
    )


def _run_rotate_salt(options: Options) -> None:
    """Re-key every table with the new salt."""
    identity.rotate_pseudonyms(_build_lake(options), options.salt)


def _run_retention(options: Options) -> None:
    """Assign bronze records to storage tiers by age."""
    lake = _build_lake(options)
    _write_or_show(
        retention.apply_retention(lake, lake.bronze.read(), options.as_of), options
    )


def _run_purge(options: Options) -> None:
    """Delete expired records and their derived data from every table."""
    _write_or_show(
        retention.purge_expired(
            _build_lake(options), options.as_of, options.years, options.clock
        ),
        options,
    )


def _run_export_jsonl(options: Options) -> None:
    """Export bronze as JSON Lines files bucketed by device and verify the round trip."""
    lake = _build_lake(options)
    num_buckets = compute_export_bucket_count(
        get_size_bytes(lake.spark, lake.bronze.location)
    )
    extracts.write_verified_export(
        lake.bronze.read(), options.output, num_buckets, options.compression
    )


def _run_export_fhir(options: Options) -> None:
    """Export AHI and usage for every patient night as FHIR Observations."""
    extracts.write_fhir_export(
        patient_nights(_build_lake(options).sessions.read()), options.output
    )


def _run_query(options: Options) -> None:
    """Run a predefined query against a snapshot."""
    spark = _get_spark_session(options)
    spark.conf.set(LAYOUT_CONFIG_KEY, options.layout)
    _write_or_show(all_queries()[options.query](spark, options.snapshot), options)


def _list_queries(_options: Options) -> None:
    """List the predefined queries and their descriptions."""
    for name, query in all_queries().items():
        print(f"{name:28} {query.__doc__}")


def _get_spark_session(options: Options) -> SparkSession:
    return SparkSession.builder.appName(f"somnolake {options.command}").getOrCreate()


def _build_lake(options: Options) -> Lake:
    return Lake(
        _get_spark_session(options),
        options.root,
        options.prefix,
        LAYOUTS[options.layout],
    )


def _get_daily_settings(options: Options) -> tuple:
    return options.landing, options.salt, options.clock, options.threshold


def _read_input(options: Options, input_name: str) -> DataFrame:
    return (
        _get_spark_session(options)
        .read.schema(INPUT_SCHEMAS[input_name])
        .parquet(options.input)
    )


def _write_or_show(df: DataFrame, options: Options) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(truncate=40)


def _read_salt(path: str) -> str:
    return Path(path).read_text(encoding="utf-8").rstrip("\r\n")


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


_OPTIONS = {
    "--root": {"help": "the lake's folder"},
    "--prefix": {
        "default": "",
        "help": "goes before each schema name, to keep environments apart",
    },
    "--layout": {
        "choices": LAYOUTS,
        "default": DEFAULT_LAYOUT,
        "help": "how finely the lake is partitioned",
    },
    "--landing": {"help": "a folder of JSON-lines exports"},
    "--salt-file": {
        "dest": "salt",
        "type": _read_salt,
        "metavar": "FILE",
        "help": "a local file that holds the salt",
    },
    "--clock": {
        "type": _parse_timestamp,
        "help": "the ISO-8601 time to stamp rows with (default: now)",
    },
    "--threshold": {
        "type": float,
        "default": MAX_REJECT_RATE,
        "help": "the share of rejects that the gate allows",
    },
    "--stages": {
        "nargs": "+",
        "choices": daily.STAGES,
        "default": daily.STAGES,
        "help": "run only these stages",
    },
    "--every": {
        "type": _parse_seconds,
        "metavar": "SECONDS",
        "help": "keep running and look for input at this interval",
    },
    "--files-per-batch": {
        "type": int,
        "help": "take at most this many files in one micro-batch",
    },
    "--name": {"help": "names the load; using the name again replaces it"},
    "--strict": {"action": "store_true", "help": "fail on any drift"},
    "--fields": {"help": "names and types, such as 'firmware_version string'"},
    "--views": {
        "nargs": "*",
        "choices": VIEW_UPDATERS,
        "default": [],
        "help": "the tables to keep current",
    },
    "--as-of": {
        "type": date.fromisoformat,
        "metavar": "DATE",
        "help": "the date on which ages are judged",
    },
    "--years": {
        "type": int,
        "default": retention.MIN_RETENTION_YEARS,
        "help": "how long records are kept",
    },
    "--dates": {
        "nargs": "+",
        "type": date.fromisoformat,
        "metavar": "DATE",
        "help": "ingest days, in UTC",
    },
    "--archive": {"help": "the folder to which closed landing folders are moved"},
    "--closed-before": {
        "type": date.fromisoformat,
        "metavar": "DATE",
        "help": "earlier folders get no more files",
    },
    "--input": {"help": "a Parquet file or folder"},
    "--output": {
        "help": "a new folder for the whole result; without one, a report shows its first rows"
    },
    "--compression": {
        "choices": ("gzip", "none"),
        "default": "gzip",
        "help": "how exported files are packed",
    },
    "--snapshot": {"help": "a folder with one Parquet table per input"},
    "--query": {
        "choices": all_queries(),
        "metavar": "QUERY",
        "help": "see the list command",
    },
}


class _Command(NamedTuple):
    run: Callable[[Options], None]
    required: Sequence[str] = ()
    optional: Sequence[str] = ()


def _lake_command(
    handler: Callable[[Options], None],
    required: Sequence[str],
    optional: Sequence[str] = (),
) -> _Command:
    return _Command(handler, ["--root", *required], [*optional, "--prefix", "--layout"])


_DAILY_OPTIONS = ("--landing", "--clock", "--threshold", "--files-per-batch")
_COMMANDS = {
    "daily": _lake_command(_run_daily, ["--salt-file"], [*_DAILY_OPTIONS, "--stages"]),
    "increment": _lake_command(_run_incremental, ["--salt-file"], _DAILY_OPTIONS),
    "ingest": _lake_command(
        _run_ingest, ["--landing"], ["--every", "--files-per-batch"]
    ),
    "drain": _lake_command(
        _run_drain, ["--landing", "--files-per-batch"], ["--archive", "--closed-before"]
    ),
    "backfill": _lake_command(_run_backfill, ["--landing", "--name"], ["--clock"]),
    "check-exports": _lake_command(
        _run_check_exports, ["--landing"], ["--strict", "--output"]
    ),
    "adopt-fields": _lake_command(_run_adopt_fields, ["--fields"]),
    "telemetry": _lake_command(_run_telemetry, ["--input"], ["--views", "--every"]),
    "handovers": _lake_command(_run_handovers, ["--input", "--salt-file"]),
    "amend": _lake_command(_run_amend, ["--input"], ["--clock"]),
    "withdraw": _lake_command(_run_withdraw, ["--dates", "--salt-file"]),
    "release": _lake_command(_run_release, ["--salt-file"], ["--clock"]),
    "compact": _lake_command(_run_compact, ["--as-of"]),
    "erase": _lake_command(
        _run_erase, ["--input", "--salt-file"], ["--clock", "--output"]
    ),
    "reidentify": _lake_command(_run_reidentify, ["--input"], ["--output"]),
    "rotate-salt": _lake_command(_run_rotate_salt, ["--salt-file"]),
    "retention": _lake_command(_run_retention, ["--as-of"], ["--output"]),
    "purge": _lake_command(_run_purge, ["--as-of"], ["--years", "--clock", "--output"]),
    "export-jsonl": _lake_command(_run_export_jsonl, ["--output"], ["--compression"]),
    "export-fhir": _lake_command(_run_export_fhir, ["--output"]),
    "run": _Command(_run_query, ["--query", "--snapshot"], ["--output", "--layout"]),
    "list": _Command(_list_queries),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="somnolake",
        description="Jobs of the sleep-therapy lakehouse. @FILE reads options from a file, one per line.",
        fromfile_prefix_chars="@",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, required, optional) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in (*required, *optional):
            subparser.add_argument(
                option, required=option in required, **_OPTIONS[option]
            )
    return parser
