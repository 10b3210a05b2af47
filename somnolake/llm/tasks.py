"""Helpers for running vectorised text processing inside Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterator, Mapping
from functools import cache
from importlib.resources import files
from importlib.resources.abc import Traversable
from itertools import pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from somnolake.llm.corpus import row_key, with_struct_fields
from somnolake.sources.folders import qualify_path, write_bytes
from somnolake.sources.scratch import get_scratch_root

CHUNK_BYTES = 2**21


def sanitised_text() -> Column:
    """Return ``text`` in the form tasks expect, with nulls as empty strings and invalid UTF-8 replaced."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``doc_id``, ``row_key`` and sanitised ``text`` of each document."""
    return docs.select(
        F.col("doc_id").cast("long"),
        row_key().alias("row_key"),
        sanitised_text().alias("text"),
    )


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split a sequence into contiguous slices whose total size exceeds ``limit`` by at most one item."""
    starts = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // limit, prepend=-1))
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)]))


def chunk_slices(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of about ``limit`` bytes, without splitting any text, to bound task memory usage."""
    yield from slice_by_size(pc.binary_length(texts).to_numpy() + 1, limit)
    release_memory()


def release_memory() -> None:
    """Release unused memory to the OS. Workers are reused across tasks and would otherwise retain peak allocations."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def parse_arrow_schema(schema_ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema_ddl))


def annotate(
    docs: DataFrame,
    schema_ddl: str,
    compute: Callable[[pa.Array], Mapping[str, object]],
) -> DataFrame:
    """Add the columns that ``compute`` returns for each chunk of texts. Only the text column leaves the JVM."""
    ship_package(docs.sparkSession)
    schema = parse_arrow_schema(schema_ddl)

    @F.arrow_udf(schema_ddl)
    def compute_annotations(texts: pa.Array) -> pa.Array:
        batches = [
            pa.RecordBatch.from_pydict(compute(texts[chunk]), schema)
            for chunk in chunk_slices(texts)
        ]
        return pa.Table.from_batches(batches, schema).to_struct_array().combine_chunks()

    # Mark the UDF as nondeterministic so that a filter on an output column does not evaluate it twice.
    return with_struct_fields(
        docs, compute_annotations.asNondeterministic()(sanitised_text())
    )


def map_chunks(
    texts: DataFrame,
    compute: Callable[[pa.RecordBatch], Iterator[Mapping[str, object]]],
    schema_ddl: str,
) -> DataFrame:
    """Apply ``compute`` to each chunk of rows and return the columnar batches it yields. ``text`` must be non-null."""
    ship_package(texts.sparkSession)
    schema = parse_arrow_schema(schema_ddl)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_slices(batch["text"]):
                yield from (
                    pa.RecordBatch.from_pydict(columns, schema)
                    for columns in compute(batch[chunk])
                )

    return texts.mapInArrow(process_partition, schema_ddl)


@cache
def ship_package(spark: SparkSession) -> None:
    """Distribute the package source to the executors so that it does not need to be installed there."""
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for name, source in _iter_source_files(files("somnolake"), "somnolake"):
            zip_file.writestr(name, source)
    location = qualify_path(
        spark, f"{get_scratch_root(spark)}/somnolake-{uuid4().hex}.zip"
    )
    write_bytes(spark, location, archive.getvalue())
    spark.sparkContext.addPyFile(location)


def _iter_source_files(folder: Traversable, path: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()
