"""Toxicity scoring with a recurrent network that is trained on a bounded sample and applied to every full text."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from somnolake.llm.corpus import store
from somnolake.llm.tasks import annotate, sanitised_text
from somnolake.llm.window_classifier import WindowClassifier, train
from somnolake.sources.scratch import temporary_folder

EXAMPLES_PER_CLASS = 4_000
BYTES_PER_CLASS = 8_000_000
THRESHOLD = 0.3


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    examples_per_class: int = EXAMPLES_PER_CLASS,
    bytes_per_class: int = BYTES_PER_CLASS,
    seed: int = 0,
) -> WindowClassifier:
    """Train a classifier on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    For each class, the distinct full texts with the lowest hashes are collected, up to ``examples_per_class`` and
    ``bytes_per_class``, so the sample is independent of row order. Any text that alone exceeds the byte limit is
    skipped. Null ids and labels are ignored, and a text with conflicting labels counts as toxic. If either class has
    no examples, the model predicts the smoothed fraction of toxic labels for every text.
    """
    texts = docs.select("doc_id", sanitised_text().alias("text")).withColumn(
        "draw", F.xxhash64(F.lit(seed), "text")
    )
    doc_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("boolean"))
    )
    text_sizes = texts.select("doc_id", "draw", F.octet_length("text").alias("size"))
    labelled = text_sizes.join(doc_labels.toDF("doc_id", "toxic"), "doc_id").groupBy(
        "draw", "size"
    )

    with temporary_folder(docs.sparkSession) as folder:
        candidates = store(labelled.agg(F.max("toxic").alias("toxic")), folder)
        toxic_count, total_count = candidates.select(
            F.count_if("toxic"), F.count("*")
        ).first()
        eligible = candidates.filter(F.col("size") <= bytes_per_class)
        class_samples = (
            eligible.filter(condition).orderBy("draw").limit(examples_per_class)
            for condition in ("toxic", "NOT toxic")
        )
        cumulative_bytes = F.sum("size").over(
            Window.partitionBy("toxic").orderBy("draw")
        )
        sampled_keys = (
            DataFrame.union(*class_samples)
            .withColumn("so_far", cumulative_bytes)
            .filter(F.col("so_far") <= bytes_per_class)
        )
        sample = (
            texts.join(F.broadcast(sampled_keys), "draw")
            .select("draw", "text", "toxic")
            .distinct()
            .toArrow()
        )

    sample = sample.sort_by("draw")
    is_toxic = np.array(sample["toxic"].to_pylist(), bool)
    return train(
        sample["text"].combine_chunks(),
        is_toxic,
        (toxic_count + 0.1) / (total_count + 1),
        seed,
    )


def score_toxicity(
    docs: DataFrame, model: WindowClassifier, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score``, ``predicted`` and ``window_start`` to each row based only on its text, without a shuffle.

    All overlapping windows are scored, regardless of text length. ``score`` is the highest window probability,
    ``window_start`` is the index of that window's first word (the earliest on a tie), and ``predicted`` is 1 when
    ``score >= threshold``. A text that is null or has no words gets score 0 and a null ``window_start``. Duplicate
    rows and other columns are preserved, but existing columns with these three names are replaced.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> dict[str, object]:
        scores, starts = broadcast_model.value.score(texts)
        predicted = (scores >= threshold).astype(np.int32)
        return {
            "score": scores,
            "predicted": predicted,
            "window_start": pa.array(starts, mask=starts < 0),
        }

    return annotate(docs, "score double, predicted int, window_start long", predict)
