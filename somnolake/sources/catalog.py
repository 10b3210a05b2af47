"""Register Parquet folders as external, partitioned tables in the Spark catalog."""

import json
from dataclasses import dataclass
from threading import RLock
from urllib.parse import unquote

from pyspark.sql import SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from somnolake.sources.folders import (
    path_exists,
    make_folder,
    read_text_file,
    write_text_file,
)
from somnolake.sources.layout import BY_LOAD, PARQUET_OPTIONS, Partitioning

# Job steps run concurrently and must not see a table whose partitions are still being registered.
_REGISTRATION_LOCK = RLock()


class SchemaMismatchError(ValueError):
    """Raised when a stored table's schema or partition layout differs from what the job expects."""


def create_schema(spark: SparkSession, root: str, prefix: str, schema: str) -> None:
    """Create a catalog schema located under ``root`` if it does not exist."""
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {prefix}{schema} LOCATION {{folder}}",
        folder=f"{root}/{schema}",
    )


@dataclass(frozen=True)
class CatalogEntry:
    """Definition of an external table named ``schema.table`` under a root folder.

    ``prefix`` is prepended to the catalog name to isolate environments. The table schema is also saved to a
    sidecar file next to the table folder, because a catalog without a metastore is lost when the application exits.
    """

    spark: SparkSession
    name: str
    root: str
    prefix: str = ""
    partitioning: Partitioning = BY_LOAD

    @property
    def catalog_name(self) -> str:
        """The qualified table name to use in SQL."""
        return self.prefix + self.name

    @property
    def location(self) -> str:
        """The folder containing the table's data files."""
        return f"{self.root}/{self.name.replace('.', '/')}"

    def exists(self) -> bool:
        """Return whether the table has been created, re-registering it if it is missing from the catalog."""
        with _REGISTRATION_LOCK:
            return self._is_registered() or self._register_from_note()

    def check_entry(self) -> None:
        """Raise ``ValueError`` if the table name is registered with a different location or partitioning."""
        if self._is_registered():
            metadata = json.loads(
                self.spark.sql(
                    f"DESCRIBE TABLE EXTENDED {self.catalog_name} AS JSON"
                ).first()[0]
            )
            location = unquote(metadata["location"])
            partition_columns = metadata.get("partition_columns")
            if (location, partition_columns) != (
                self.location,
                [self.partitioning.column],
            ):
                raise ValueError(
                    f"{self.catalog_name} already names {location}, partitioned by {partition_columns}"
                )

    def partitions(self) -> list[str]:
        """Return the table's partition values in sorted order."""
        if not self.exists():
            return []
        partition_rows = self.spark.sql(
            f"SHOW PARTITIONS {self.catalog_name}"
        ).collect()
        return sorted(unquote(row.partition.split("=", 1)[1]) for row in partition_rows)

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        with _REGISTRATION_LOCK:
            if not self.exists():
                self._register(self._note_columns(schema))

    def add_columns(self, fields: StructType) -> None:
        """Add missing columns if the table exists. No data is rewritten; new columns are null in existing rows."""
        if not self.exists():
            return
        current_schema = self.spark.table(self.catalog_name).schema
        new_columns = StructType(
            [field for field in fields if field.name not in current_schema.names]
        )
        if new_columns.fields:
            self._note_columns(StructType([*current_schema, *new_columns]))
            self.spark.sql(
                f"ALTER TABLE {self.catalog_name} ADD COLUMNS ({new_columns.toDDL()})"
            )

    def redefine(self, schema: StructType) -> None:
        """Re-register the table with a new schema. The table is external, so dropping it leaves its files intact."""
        with _REGISTRATION_LOCK:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.catalog_name}")
            self._register(self._note_columns(schema))

    def _is_registered(self) -> bool:
        return self.spark.catalog.tableExists(self.catalog_name)

    @property
    def _note(self) -> str:
        return f"{self.location}.schema.json"

    def _note_columns(self, schema: StructType) -> StructType:
        partition_field = StructField(self.partitioning.column, StringType())
        table_schema = StructType(
            [
                *(field for field in schema if field.name != partition_field.name),
                partition_field,
            ]
        )
        write_text_file(self.spark, self._note, table_schema.json())
        return table_schema

    def _register_from_note(self) -> bool:
        if not path_exists(self.spark, self._note):
            return False
        schema = StructType.fromJson(json.loads(read_text_file(self.spark, self._note)))
        if schema.names[-1] != self.partitioning.column:
            raise SchemaMismatchError(
                f"{self.name} was stored under another layout, partitioned by {schema.names[-1]}"
            )
        self._register(schema)
        return True

    def _register(self, schema: StructType) -> None:
        location_exists = path_exists(self.spark, self.location)
        make_folder(self.spark, self.location)
        create_schema(self.spark, self.root, self.prefix, self.name.partition(".")[0])
        nullable_columns = ", ".join(
            f"`{field.name}` {field.dataType.simpleString()}" for field in schema
        )
        options = ", ".join(
            f"'{name}' '{value}'" for name, value in PARQUET_OPTIONS.items()
        )
        self.spark.sql(
            f"CREATE TABLE {self.catalog_name} ({nullable_columns}) USING parquet "
            f"OPTIONS (partitionOverwriteMode 'dynamic', {options}) PARTITIONED BY ({self.partitioning.column}) "
            "LOCATION {folder}",
            folder=self.location,
        )
        if location_exists:
            self.spark.catalog.recoverPartitions(self.catalog_name)
