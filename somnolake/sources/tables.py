"""Parquet-backed tables and their read and write operations.

Parquet tables do not support ``MERGE`` or ``DELETE``, so a change rewrites the affected partitions. For that
reason every table is partitioned, even if it has only one partition: Spark stages a dynamic partition overwrite
and swaps it in when the job commits. A job can therefore read the table it is overwriting, and a job that
fails before committing leaves the table unchanged. Each table supports only one writer at a time.
"""

from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from somnolake.operators.keys import (
    filter_by_keys,
    possibly_matching,
    surely_unmatched,
    align_key_types,
)
from somnolake.operators.skew import LookupTable
from somnolake.sources.catalog import CatalogEntry, SchemaMismatchError
from somnolake.sources.layout import LOAD_COLUMN, MAIN_LOAD, PARQUET_OPTIONS
from somnolake.sources.settings import default_setting

# Maximum open output files per task, one per partition. Beyond this, a task falls back to sorting its remaining rows.
OPEN_FILES_PER_TASK = 16


class BatchStats(NamedTuple):
    """A batch's row count and the table partitions its rows belong to."""

    row_count: int
    partitions: list[str]


class Table(CatalogEntry):
    """Read and write access to a stored table. The first write creates the table."""

    def read(
        self,
        partitions: Collection[str] | None = None,
        or_like: DataFrame | None = None,
    ) -> DataFrame:
        """Read all or the given partitions. With ``or_like``, a missing table reads as empty with that schema."""
        if or_like is not None and not self.exists():
            return or_like.limit(0)
        return self._stored(partitions).drop(self.partitioning.column)

    def read_loads(self, load_ids: Collection[str] | None = None) -> DataFrame:
        """Like ``read``, but include ``_load`` so that rows keep their load ID when written to another table."""
        return self._stored(load_ids)

    def count(self) -> int:
        """Return the row count, or 0 if the table does not exist."""
        return self._stored().count() if self.exists() else 0

    def files(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Return the ``partition``, ``file_path`` and ``file_size`` of each non-empty data file."""
        file_exprs = (
            f"{self.partitioning.column} AS partition",
            "_metadata.file_path",
            "_metadata.file_size",
        )
        return self._stored(partitions).selectExpr(*file_exprs).distinct()

    def filled_partitions(self) -> list[str]:
        """Return the non-empty partitions."""
        return (
            self._stored().agg(F.collect_set(self.partitioning.column)).first()[0]
            if self.exists()
            else []
        )

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the partitions the rows can belong to: a few periods or buckets, regardless of row count."""
        return (
            self.partitions()
            if self.partitioning.value is None
            else self.footprint(rows).partitions
        )

    def footprint(self, rows: DataFrame) -> BatchStats:
        """Compute a batch's row count and partitions. The table must derive its partition values from the rows."""
        return BatchStats(
            *rows.agg(
                F.count("*"), F.collect_set(self.partitioning.value().cast("string"))
            ).first()
        )

    def append(self, rows: DataFrame) -> None:
        """Append rows to the table."""
        self._insert(self._arranged(self._placed(rows)), overwrite=False)

    def write_load(self, rows: DataFrame, load_id: str) -> None:
        """Write rows under a load ID. Writing the same load again overwrites it, so retries are idempotent."""
        self._overwrite([], rows.withColumn(LOAD_COLUMN, F.lit(load_id)))

    def insert_missing(
        self,
        rows: DataFrame,
        key_columns: Sequence[str],
        source: DataFrame | None = None,
    ) -> list[str]:
        """Insert-only merge: append the rows whose key is not in the table, and return the partitions searched.

        ``rows`` must have unique keys, and the key must determine the partition. If ``rows`` is expensive to
        compute, pass a cheaper ``source`` containing all of its keys to use for partition pruning.
        """
        if self.partitioning.value is None:
            partitions = self.partitions()
            existing_df = self.read(or_like=rows)
        else:
            keys = (rows if source is None else source).select(*key_columns)
            key_count, partitions = self.footprint(keys)
            existing_df = possibly_matching(
                self.read(partitions, or_like=rows), keys, key_count
            )
        self.append(filter_by_keys(rows, existing_df.select(*key_columns), "left_anti"))
        return partitions

    def replace(
        self, rows: DataFrame, new_schema: bool = False, measure: bool = False
    ) -> None:
        """Overwrite the whole table. Schema changes are rejected unless ``new_schema`` is set.

        With ``measure``, the input is scanned up to three times, but the largest partitions are not shuffled.
        """
        partitioned_df = self._placed_by_size(rows) if measure else self._placed(rows)
        if not (
            new_schema
            and self.exists()
            and self.read().dtypes != rows.drop(LOAD_COLUMN).dtypes
        ):
            self._overwrite(self.partitions(), partitioned_df)
            return

        # Replace the files before updating the schema, so that the old rows stay readable if the write fails.
        column = self.partitioning.column
        observation = Observation()
        writer = partitioned_df.observe(
            observation, F.collect_set(column).alias(column)
        ).write.partitionBy(column)
        with _write_settings(rows):
            writer.options(partitionOverwriteMode="dynamic", **PARQUET_OPTIONS).parquet(
                self.location, mode="overwrite"
            )
        self.redefine(rows.schema)
        self.clear(set(self.partitions()).difference(observation.get[column]))

    def replace_aligned(self, rows: DataFrame) -> None:
        """Overwrite the table without a shuffle, using rows read from a table with the same partitioning."""
        self._overwrite(self.partitions(), self._labelled(rows))

    def replace_partitions(self, partitions: Collection[str], rows: DataFrame) -> None:
        """Overwrite the partitions the rows belong to, and clear any other listed partitions."""
        self._overwrite(partitions, self._placed(rows))

    def replace_keys(
        self, keys: DataFrame, rows: DataFrame, partitions: list[str] | None = None
    ) -> None:
        """Upsert and delete in one operation: remove the existing rows that match ``keys``, and insert ``rows``.

        ``keys`` must cover the new rows and determine the partition. Other partitions are not read. If ``partitions``
        is omitted, it is computed from the keys, and a small key set avoids shuffling the unchanged rows.
        """
        if partitions is None and self.partitioning.value is not None:
            self._replace_measured_keys(keys, rows)
            return

        if partitions is None:
            partitions = self.partitions()
        unchanged_df = filter_by_keys(
            self.read(partitions, or_like=rows), keys, "left_anti"
        )
        self.replace_partitions(partitions, unchanged_df.unionByName(rows))

    def delete(self, keys: LookupTable) -> int:
        """Delete the rows that match ``keys`` and return their count. Only affected partitions are rewritten."""

        def drop_matches(rows: DataFrame) -> DataFrame:
            remaining_df = keys.join(rows, "left_anti")
            return remaining_df if keys.is_small else self._gathered(remaining_df)

        return self._remove(keys.join(self._stored(), "left_semi"), drop_matches)

    def delete_where(self, condition: Column) -> int:
        """Like ``delete``, but for the rows where ``condition`` is true."""
        return self._remove(
            self._stored().filter(condition),
            lambda rows: rows.filter(~condition.eqNullSafe(True)),
        )

    def clear(self, partitions: Collection[str]) -> None:
        """Truncate and drop the given partitions, skipping any that do not exist."""
        column = self.partitioning.column
        for partition in sorted(
            set(partitions).intersection(self.partitions()) if partitions else ()
        ):
            spec = f"PARTITION ({column} = {{emptied}})"
            empty_df = self.spark.createDataFrame([], self.read().schema)
            overwrite_sql = (
                f"INSERT OVERWRITE {self.catalog_name} {spec} SELECT * FROM {{no_rows}}"
            )
            self.spark.sql(overwrite_sql, emptied=partition, no_rows=empty_df.limit(0))
            self.spark.sql(
                f"ALTER TABLE {self.catalog_name} DROP IF EXISTS {spec}",
                emptied=partition,
            )

    def update(self, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Rewrite every row with ``transform``, which must preserve all columns and each row's partition."""
        self._overwrite(self.partitions(), self._gathered(transform(self._stored())))

    def _replace_measured_keys(self, keys: DataFrame, rows: DataFrame) -> None:
        key_count, partitions = self.footprint(keys)
        existing_df = self.read(partitions, or_like=rows)
        typed_keys = align_key_types(existing_df, keys)
        merged_df = filter_by_keys(
            possibly_matching(existing_df, typed_keys, key_count, bloom=True),
            keys,
            "left_anti",
        ).unionByName(rows)
        unchanged_df = self._labelled(
            surely_unmatched(existing_df, typed_keys, key_count, bloom=True)
        )
        self._overwrite(partitions, unchanged_df.unionByName(self._placed(merged_df)))

    def _remove(
        self, matched_df: DataFrame, drop_matches: Callable[[DataFrame], DataFrame]
    ) -> int:
        counts_by_partition = dict(
            matched_df.groupBy(self.partitioning.column).count().collect()
        )
        if counts_by_partition:
            self._overwrite(
                counts_by_partition, drop_matches(self._stored(counts_by_partition))
            )
        return sum(counts_by_partition.values())

    def _stored(self, partitions: Collection[str] | None = None) -> DataFrame:
        if not self.exists():
            raise LookupError(f"{self.name} has not been written yet")
        # Streams write through a separate SparkSession, which leaves this session's cached file listing stale.
        self.spark.catalog.refreshTable(self.catalog_name)
        df = self.spark.table(self.catalog_name)
        return (
            df
            if partitions is None
            else df.filter(F.col(self.partitioning.column).isin(*partitions))
        )

    def _placed(self, rows: DataFrame) -> DataFrame:
        return self._gathered(self._labelled(rows))

    def _placed_by_size(self, rows: DataFrame) -> DataFrame:
        """Rebalance only the small partitions. The large ones are few enough for a task to keep a file open for each."""
        partitioned_df = self._labelled(rows)
        column = self.partitioning.column
        row_counts = (
            dict(partitioned_df.groupBy(column).count().collect())
            if self.partitioning.gather
            else {}
        )
        threshold = sum(row_counts.values()) / OPEN_FILES_PER_TASK
        large_partitions = [
            partition
            for partition, row_count in row_counts.items()
            if row_count > threshold
        ]
        if not large_partitions:
            return self._gathered(partitioned_df)
        is_large = F.col(column).isin(large_partitions).eqNullSafe(True)
        return partitioned_df.filter(is_large).unionByName(
            self._gathered(partitioned_df.filter(~is_large))
        )

    def _labelled(self, rows: DataFrame) -> DataFrame:
        if self.partitioning.value is not None:
            return rows.withColumn(
                self.partitioning.column, self.partitioning.value().cast("string")
            )
        return (
            rows
            if LOAD_COLUMN in rows.columns
            else rows.withColumn(LOAD_COLUMN, F.lit(MAIN_LOAD))
        )

    def _gathered(self, df: DataFrame) -> DataFrame:
        # Unlike a repartition, a rebalance splits a partition that is too large for one task.
        return (
            df.hint("rebalance", self.partitioning.column)
            if self.partitioning.gather
            else df
        )

    def _arranged(self, partitioned_df: DataFrame) -> DataFrame:
        """Validate the schema, including the partition column, and reorder the columns to match the table."""
        self.create(partitioned_df.schema)
        target_df = self.spark.table(self.catalog_name)
        if schema_diff := set(target_df.dtypes) ^ set(partitioned_df.dtypes):
            raise SchemaMismatchError(
                f"{self.name} and the new rows differ in {sorted(schema_diff)}"
            )
        return partitioned_df.selectExpr(*target_df.columns)

    def _overwrite(
        self, partitions: Collection[str], partitioned_df: DataFrame
    ) -> None:
        """Overwrite the partitions present in ``partitioned_df``, and clear any other listed partitions."""
        column = self.partitioning.column
        stale_partitions = (
            set(partitions).intersection(self.partitions()) if partitions else set()
        )
        output_df = self._arranged(partitioned_df)
        observation = Observation()
        if not stale_partitions:
            self._insert(output_df, overwrite=True)
            return

        self._insert(
            output_df.observe(observation, F.collect_set(column).alias(column)),
            overwrite=True,
        )
        self.clear(stale_partitions.difference(observation.get[column]))

    def _insert(self, rows: DataFrame, overwrite: bool) -> None:
        with _write_settings(rows):
            rows.write.insertInto(self.catalog_name, overwrite)


@contextmanager
def _write_settings(rows: DataFrame) -> Iterator[None]:
    """Override Spark's defaults, which sort and spill each task's rows by partition and write INT96 timestamps."""
    with (
        default_setting(
            rows.sparkSession,
            "spark.sql.maxConcurrentOutputFileWriters",
            OPEN_FILES_PER_TASK,
        ),
        default_setting(
            rows.sparkSession,
            "spark.sql.parquet.outputTimestampType",
            "TIMESTAMP_MICROS",
        ),
    ):
        yield
