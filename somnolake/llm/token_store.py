"""Binary storage for token ids that supports reading any document with a single seek.

A store is a folder containing:

- ``shards/*.zst``: one Zstandard frame per document, in ascending ``doc_id`` order. Each frame holds the document's
  little-endian token ids and a checksum;
- ``dictionary.zdict``: the dictionary shared by all frames, without which short documents would compress poorly;
- ``index/``: a Parquet table with each frame's ``doc_id``, ``shard``, ``offset``, ``n_bytes`` and ``n_tokens``,
  its global token offset as ``start``, and the ``dictionary_sha256`` it was written with;
- ``manifest.json``: the token dtype, the EOS token id, and the dictionary and tokenizer hashes. It is written last.

Each task attempt writes its own file, and only files referenced by the index, which Spark commits, belong to the
store. A lost executor therefore leaves at most an orphaned file.
"""

import hashlib
import json
from collections.abc import Iterator
from contextlib import ExitStack
from itertools import groupby
from math import ceil
from operator import itemgetter
from pathlib import Path
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from somnolake.llm.corpus import store, total_text_bytes
from somnolake.llm.encoder import Encoder
from somnolake.llm.tasks import (
    CHUNK_BYTES,
    chunk_slices,
    map_chunks,
    slice_by_size,
    ship_package,
    sanitised_text,
)
from somnolake.llm.words import lengths_to_offsets
from somnolake.operators.skew import LookupTable
from somnolake.sources.folders import (
    path_exists,
    make_folder,
    qualify_path,
    read_bytes,
    read_text_file,
    write_bytes,
    write_text_file,
)
from somnolake.sources.scratch import temporary_folder

SHARD_TEXT_BYTES = 2**26
DICTIONARY_BYTES = 2**16
SAMPLE_BYTES = 2**21
PIECE_BYTES = 2**12
# Size of the sampling pool: bytes of text per sample byte, and the approximate minimum number of documents.
TEXT_PER_SAMPLE_BYTE = 4
MIN_DOCUMENTS = 1_000
COMPRESSION_LEVEL = 3

FRAMES_SCHEMA = (
    "doc_id long, shard string, offset long, n_bytes long, start long, n_tokens long"
)


def write_token_store(
    docs: DataFrame,
    location: str,
    tokenizer_file: str,
    eos_token_id: int,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
) -> None:
    """Tokenize each full text without special tokens, append ``eos_token_id``, and write a new store.

    ``location`` must be accessible to both Spark and pyarrow on every executor. Each row produces one frame. Null
    or empty texts contain only the EOS token, duplicate rows are kept, rows with the same id are ordered by text
    hash, and null ids sort last. Other columns are ignored. Empty input produces an empty store.
    """
    spark = docs.sparkSession
    location = qualify_path(spark, location)
    if path_exists(spark, f"{location}/index"):
        raise FileExistsError(f"there is a token store at {location} already")
    ship_package(spark)
    make_folder(spark, f"{location}/shards")

    texts = docs.select(F.col("doc_id").cast("long"), sanitised_text().alias("text"))
    encoder = Encoder(Path(tokenizer_file).read_text(encoding="utf-8"), eos_token_id)
    dictionary = train_dictionary(texts, encoder)
    write_bytes(spark, f"{location}/dictionary.zdict", dictionary)
    manifest = {
        "dtype": encoder.dtype.str,
        "end_id": eos_token_id,
        "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
        "tokenizer_sha256": hashlib.sha256(encoder.tokenizer_json.encode()).hexdigest(),
    }

    parallelism = spark.sparkContext.defaultParallelism
    num_shards = parallelism * max(
        ceil(total_text_bytes(docs) / shard_text_bytes / parallelism), 1
    )
    sort_keys = F.asc_nulls_last("doc_id"), F.xxhash64("text")
    sorted_texts = texts.repartitionByRange(
        num_shards, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    broadcast_args = spark.sparkContext.broadcast((encoder, dictionary))
    with temporary_folder(spark) as folder:
        frames = store(
            sorted_texts.mapInArrow(
                lambda batches: _write_shard(batches, location, *broadcast_args.value),
                FRAMES_SCHEMA,
            ),
            folder,
        )
        shard_totals = frames.groupBy("shard").agg(F.sum("n_tokens").alias("tokens"))
        preceding_tokens = F.sum("tokens").over(Window.orderBy("shard")) - F.col(
            "tokens"
        )
        shard_offsets = LookupTable(
            store(shard_totals.select("shard", preceding_tokens.alias("base")), folder),
            "shard",
        )
        index = (
            shard_offsets.join(frames)
            .withColumn("start", F.col("start") + F.col("base"))
            .select(frames.columns)
        )
        index.withColumn(
            "dictionary_sha256", F.lit(manifest["dictionary_sha256"])
        ).write.parquet(f"{location}/index")
    write_text_file(spark, f"{location}/manifest.json", json.dumps(manifest, indent=2))


def train_dictionary(
    texts: DataFrame, encoder: Encoder, sample_bytes: int = SAMPLE_BYTES
) -> bytes:
    """Train a compression dictionary on up to ``sample_bytes`` of serialised token ids from hash-sampled documents.

    Documents are encoded in full and split into pieces that are sampled uniformly, so the end of a long document is
    as likely to be used as its start, even if it exceeds the sample size. Too little text gives an empty dictionary.
    """

    def encode_and_split(chunk: pa.RecordBatch) -> Iterator[dict]:
        encoded = zip(chunk["draw"].to_pylist(), encoder.serialise(chunk["text"]))
        rows = [
            (doc_hash, offset, ids[offset : offset + PIECE_BYTES])
            for doc_hash, ids in encoded
            for offset in range(0, len(ids), PIECE_BYTES)
        ]
        yield dict(zip(("draw", "place", "ids"), zip(*rows)))

    num_docs, total_bytes = texts.select(
        F.count("*"), F.sum(F.octet_length("text") + 1)
    ).first()
    fraction = max(
        TEXT_PER_SAMPLE_BYTE * sample_bytes / (total_bytes or 1),
        MIN_DOCUMENTS / (num_docs or 1),
    )
    hashed_texts = texts.select(F.xxhash64("doc_id", "text").alias("draw"), "text")
    sampled_texts = hashed_texts.filter(
        F.col("draw") / 2.0**64 + 0.5 <= fraction
    ).distinct()
    pieces = map_chunks(
        sampled_texts, encode_and_split, "draw long, place long, ids binary"
    )
    cumulative_bytes = F.sum(F.octet_length("ids")).over(
        Window.orderBy(F.xxhash64("draw", "place"))
    )
    sample = pieces.select(cumulative_bytes.alias("filled"), "ids").filter(
        F.col("filled") <= sample_bytes
    )
    serialised = [bytes(ids) for _, ids in sorted(sample.collect())]
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, serialised, k=256, d=6, level=COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def read_index(spark: SparkSession, location: str) -> DataFrame:
    """Read the index of a token store."""
    return spark.read.schema(f"{FRAMES_SCHEMA}, dictionary_sha256 string").parquet(
        f"{location}/index"
    )


def read_token_store(
    spark: SparkSession, location: str, entries: DataFrame | None = None
) -> DataFrame:
    """Read ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for all documents, or for the given index entries.

    ``ids`` is a binary column of little-endian unsigned 32-bit integers. Only the requested frames are read. A
    corrupt frame, or a dictionary that differs from the one a frame was written with, raises an error.
    """
    ship_package(spark)
    location = qualify_path(spark, location)
    dtype = json.loads(read_text_file(spark, f"{location}/manifest.json"))["dtype"]
    dictionary = read_bytes(spark, f"{location}/dictionary.zdict")
    entries = read_index(spark, location) if entries is None else entries
    return entries.mapInArrow(
        lambda batches: _read_frames(batches, location, dictionary, dtype),
        "doc_id long, start long, n_tokens long, ids binary",
    )


def _write_shard(
    batches: Iterator[pa.RecordBatch],
    location: str,
    encoder: Encoder,
    dictionary: bytes,
) -> Iterator[pa.RecordBatch]:
    file_system, root = pyarrow.fs.FileSystem.from_uri(quote(location, "/:@"))
    shard = f"{TaskContext.get().partitionId():09d}-{uuid4().hex}.zst"
    compressor = zstandard.ZstdCompressor(
        COMPRESSION_LEVEL,
        zstandard.ZstdCompressionDict(dictionary),
        write_checksum=True,
    )
    file, written_tokens = None, 0
    with ExitStack() as stack:
        for rows in (
            batch[chunk] for batch in batches for chunk in chunk_slices(batch["text"])
        ):
            file = file or stack.enter_context(
                file_system.open_output_stream(f"{root}/shards/{shard}", None)
            )
            serialised = encoder.serialise(rows["text"])
            frames = [compressor.compress(ids) for ids in serialised]
            byte_offsets = file.tell() + lengths_to_offsets(
                [len(frame) for frame in frames]
            )
            token_offsets = written_tokens + lengths_to_offsets(
                [len(ids) // encoder.dtype.itemsize for ids in serialised]
            )
            file.write(b"".join(frames))
            written_tokens = token_offsets[-1]
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "shard": pa.repeat(shard, len(frames)),
                    "offset": byte_offsets[:-1],
                    "n_bytes": np.diff(byte_offsets),
                    "start": token_offsets[:-1],
                    "n_tokens": np.diff(token_offsets),
                }
            )


def _read_frames(
    batches: Iterator[pa.RecordBatch], location: str, dictionary: bytes, dtype: str
) -> Iterator[pa.RecordBatch]:
    file_system, root = pyarrow.fs.FileSystem.from_uri(quote(location, "/:@"))
    decompress = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(dictionary)
    ).decompress
    expected_hashes = [hashlib.sha256(dictionary).hexdigest()]
    for rows in (
        batch[chunk]
        for batch in batches
        for chunk in slice_by_size(batch["n_tokens"].to_numpy(), CHUNK_BYTES)
    ):
        if rows["dictionary_sha256"].unique().to_pylist() != expected_hashes:
            raise ValueError(
                f"the dictionary at {location} is not the one that its frames were written with"
            )
        ids = []
        frame_locations = zip(
            *(rows[name].to_pylist() for name in ("shard", "offset", "n_bytes"))
        )
        for shard, frames in groupby(frame_locations, itemgetter(0)):
            with file_system.open_input_file(f"{root}/shards/{shard}") as file:
                ids += [
                    np.frombuffer(decompress(file.read_at(size, offset)), dtype)
                    for _, offset, size in frames
                ]
        yield pa.record_batch(
            {
                "doc_id": rows["doc_id"],
                "start": rows["start"],
                "n_tokens": [len(token_ids) for token_ids in ids],
                "ids": [token_ids.astype("<u4").tobytes() for token_ids in ids],
            }
        )
