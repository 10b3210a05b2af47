"""Predefined queries that run the operators on a corpus directory with production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from somnolake.llm.corpus import load, load_documents
from somnolake.llm.decontamination import find_leaks, flag_contamination
from somnolake.llm.jaccard import cluster_by_jaccard
from somnolake.llm.language import fit_dictionaries, identify_language
from somnolake.llm.licenses import scan_licenses
from somnolake.llm.mixing import Level, Recipe, mix
from somnolake.llm.pii import pseudonymise
from somnolake.llm.token_store import read_token_store, write_token_store
from somnolake.llm.toxicity import fit_toxicity, score_toxicity
from somnolake.sources.scratch import create_scratch_folder

TOKENIZER = "word_bpe_49k.json"
END_ID = 2
# For demonstration only. Real data requires a secret key.
DEMO_PII_KEY = "rehearsal-key"

# Sources for each curated domain (all other sources are "web"), followed by the domain and language weights.
CURATED_SOURCES = {
    "encyclopedias": ("src1", "src2"),
    "books": ("src3", "src4", "src5", "src6"),
}
DOMAIN_WEIGHTS = {"web": 0.55, "books": 0.25, "encyclopedias": 0.2}
LANGUAGE_WEIGHTS = {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}
OTHER_LANGUAGE_WEIGHT = 0.02


def standard_recipe() -> Recipe:
    """Build a recipe for 80% of corpus tokens, weighted by domain, language and sqrt(source size), up to two epochs."""
    domain_cases = (
        F.when(F.col("source").isin(*sources), domain)
        for domain, sources in CURATED_SOURCES.items()
    )
    levels = (
        Level(F.coalesce(*domain_cases, F.lit("web")), DOMAIN_WEIGHTS),
        Level("lang", LANGUAGE_WEIGHTS, default=OTHER_LANGUAGE_WEIGHT),
        Level("source", size_exponent=0.5),
    )
    return Recipe(levels, share=0.8, max_epochs=2)


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample documents with the standard recipe, returning one row for each epoch that includes them."""
    mixed = mix(load_documents(spark, sf_dir), standard_recipe())
    return mixed.selectExpr(
        "doc_id",
        "epoch",
        "leaf[0] AS domain",
        "lang",
        "source",
        "n_tokens",
        "leaf_budget",
    )


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, training on 80% of the documents and holding out the rest for evaluation."""
    held_out = _in_fold(0, of=5)
    dictionaries = fit_dictionaries(load(spark, sf_dir, "documents").filter(~held_out))
    predictions = identify_language(load_documents(spark, sf_dir), dictionaries)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def license_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scan each document for licence phrases and notices."""
    findings = scan_licenses(load_documents(spark, sf_dir).select("doc_id", "text"))
    return findings.withColumn("n_blocks", F.size("blocks")).drop("text", "blocks")


def pseudonymised_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's pseudonymised text, with the count and kinds of PII values replaced."""
    return pseudonymise(load_documents(spark, sf_dir), DEMO_PII_KEY).selectExpr(
        "doc_id",
        "text",
        "size(pii) AS n_pii",
        "array_join(array_sort(array_distinct(pii.kind)), ',') AS pii_kinds",
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item, verbatim or with different numbers, names or units."""
    leaks = find_leaks(load_documents(spark, sf_dir), load(spark, sf_dir, "benchmark"))
    return flag_contamination(
        load(spark, sf_dir, "documents").select("doc_id", "text"), leaks
    ).drop("text")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity, training on 75% of the labels and holding out the rest for evaluation."""
    held_out = _in_fold(2, of=4)
    model = fit_toxicity(
        load(spark, sf_dir, "documents"),
        load(spark, sf_dir, "labels").filter(~held_out),
    )
    scored = score_toxicity(load_documents(spark, sf_dir), model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "window_start"
    )


def stored_token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``stored_token_digests`` on all documents."""
    return stored_token_digests(load(spark, sf_dir, "documents"))


def stored_token_digests(
    docs: DataFrame, location: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write a token store, by default in scratch space, and read back each document's offset, length and checksum."""
    spark = docs.sparkSession
    location = location or create_scratch_folder(spark, "tokens")
    write_token_store(
        docs,
        location,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER),
        END_ID,
    )
    return read_token_store(spark, location).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def near_duplicate_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's cluster and link count, using five-word shingles and a Jaccard threshold of 0.8."""
    clusters = cluster_by_jaccard(load(spark, sf_dir, "documents"))
    return clusters.select("doc_id", "n_shingles", "component_id", "n_links")


def _in_fold(fold: int, of: int) -> Column:
    """Check whether a document is in ``fold``. A null id yields null, which excludes the document from training."""
    return F.crc32(F.col("doc_id").cast("string")) % of == fold
