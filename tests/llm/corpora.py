"""Helpers for building small test corpora. All texts, names, numbers and addresses are synthetic."""

import re
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from somnolake.llm.corpus import SCHEMAS
from tests.builders import make_df

SYLLABLES = {
    "aa": ["ka", "mo", "ru", "ti", "sen", "no", "ya", "shi"],
    "bb": ["bré", "eau", "que", "on", "lè", "ment", "oi", "ch"],
    "cc": ["sch", "ung", "ver", "ei", "keit", "ö", "pf", "zu"],
}


def generate_text(rng: Random, n_words: int, lang: str = "aa") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def apply_random_edits(rng: Random, text: str, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = generate_text(
            rng, rng.randint(0, 1), "cc"
        ).split()
    return " ".join(words)


LONG_TEXT = generate_text(Random(0), 60_000)

# Covers null ids and texts, blank text, special characters, long text, a duplicate row and a duplicate id.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n"),
    (9004, "123 !!! ..."),
    (9005, "İstanbul STRAẞE 日本語 é \U0001f600 a b\x00c\x1cd"),
    (9006, "x" * 20_000),
    (9007, LONG_TEXT),
    (9008, "kamo ruti senno"),
    (9008, "kamo ruti senno"),
    (9008, "yashi noka"),
    (None, "tika moru yasen shino kaka"),
    (None, None),
]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a documents DataFrame from tuples of id, text, and optionally language and source."""
    return make_df(
        spark, SCHEMAS["documents"], [(*row, None, None, None)[:5] for row in rows]
    ).repartition(3)


def with_conflicting_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add constant columns with the given names, the operators' internal names, and a name that needs quoting."""
    conflicting_names = (
        "key",
        "id",
        "row",
        "row_key",
        "batch",
        "draw",
        "size",
        "count",
        "odd. name",
    )
    return docs.withColumns(dict.fromkeys((*names, *conflicting_names), F.lit("mine")))


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def uses_python_udf(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|InPandas|InArrow",
            df._jdf.queryExecution().executedPlan().toString(),
        )
    )


def compute_component_ids(
    ids: list[int | None], neighbours: list[list[int]]
) -> list[int | None]:
    """Return the smallest id in each row's connected component."""
    labels = {}
    for start in range(len(ids)):
        if start not in labels:
            members, stack = {start}, [start]
            while stack:
                unvisited = set(neighbours[stack.pop()]) - members
                members |= unvisited
                stack += unvisited
            labels |= dict.fromkeys(
                members,
                min((ids[m] for m in members if ids[m] is not None), default=None),
            )
    return [labels[row] for row in range(len(ids))]
