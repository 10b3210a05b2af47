"""Corpus table schemas, loaders and helpers shared by the operators."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from somnolake.sources.scratch import materialize
from somnolake.sources.snapshots import MIN_SPLIT_BYTES, get_input_bytes

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning if the table is too small for one input split per core."""
    docs = load(spark, data_dir, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    is_small = (
        get_input_bytes(spark, data_dir, "documents") < parallelism * MIN_SPLIT_BYTES
    )
    return docs.repartition(parallelism, "doc_id") if is_small else docs


def row_key() -> Column:
    """Hash ``doc_id`` and ``text`` to distinguish rows with null or duplicate ids. Rows equal in both share a key."""
    return F.xxhash64("doc_id", "text")


def total_text_bytes(docs: DataFrame) -> int:
    """Return the total size of the ``text`` column in UTF-8 bytes."""
    return docs.select(F.sum(F.octet_length("text"))).first()[0] or 0


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Flatten a struct into top-level columns, replacing existing columns of the same name."""
    temp_col = f"fields_{uuid4().hex}"
    struct_df = df.withColumn(temp_col, struct)
    field_names = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {name: F.col(temp_col)[name] for name in field_names}
    ).drop(temp_col)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)`` with ``value`` evaluated once. Spark would otherwise re-evaluate it at every reference."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def store(df: DataFrame, scratch_dir: str | None = None) -> DataFrame:
    """Materialize a DataFrame in shared scratch storage and clean up its shuffle files, which are no longer needed."""
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_CONF)
    conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, scratch_dir)
    finally:
        conf.set(SHUFFLE_CLEANUP_CONF, previous_value)
