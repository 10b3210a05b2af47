"""Corpus pipeline: language identification, deduplication, decontamination, source mixing and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory, and processes all rows of
``docs``. Every stage but the last returns only the ``documents`` columns. Texts are never truncated, and empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from somnolake.llm.corpus import DOCUMENT_COLUMNS, load, load_documents, store
from somnolake.llm.decontamination import decontaminate
from somnolake.llm.jaccard import remove_near_duplicates
from somnolake.llm.language import fit_dictionaries, identify_language
from somnolake.llm.mixing import mix
from somnolake.llm.queries import standard_recipe, stored_token_digests
from somnolake.sources.scratch import temporary_folder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language cannot be identified, and set ``lang`` to the predicted language.

    The dictionaries are fitted on rows with a language label. Texts that are null, empty or contain no letters are
    dropped; duplicate rows are kept.
    """
    identified_df = identify_language(docs, fit_dictionaries(docs)).filter(
        ~F.col("rejected")
    )
    return identified_df.withColumn("lang", F.col("lang_pred")).select(
        *DOCUMENT_COLUMNS
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per group. Blank texts are kept."""
    return remove_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null texts, empty texts and duplicate rows are kept."""
    return decontaminate(
        docs.select(*DOCUMENT_COLUMNS), load(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Apply the standard mixing recipe, returning one row per sampled document and epoch. Blank texts are dropped.

    A null language or source forms its own group, and duplicate rows share the same sampling decision.
    """
    return mix(docs.select(*DOCUMENT_COLUMNS), standard_recipe()).select(
        *DOCUMENT_COLUMNS
    )


def store_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write one token frame per row and return its location, length and checksum. Null text is treated as empty."""
    return stored_token_digests(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("ngram_jaccard_join", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("token_output", store_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = load_documents(spark, sf_dir)
    *upstream_stages, (_, final_stage) = STAGES
    with temporary_folder(spark) as temp_dir:
        for _, stage in upstream_stages:
            docs = store(stage(spark, docs, sf_dir), temp_dir)
        return store(final_stage(spark, docs, sf_dir))
