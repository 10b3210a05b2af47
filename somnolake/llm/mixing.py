"""Mix a corpus to target weights by allocating a token budget down a tree and sampling each leaf to its budget.

Only DataFrame functions are used. Budgets are computed on one row per node, and sampling is reduced to one cutoff
per leaf, so the texts are filtered without a shuffle and no task sorts a whole leaf.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from somnolake.llm.corpus import row_key, store
from somnolake.operators.skew import LookupTable
from somnolake.sources.scratch import temporary_folder


@dataclass(frozen=True)
class Level:
    """One level of the tree: a grouping column or expression, and the relative weights of its values among siblings.

    Unlisted and null values get the ``default`` weight. Each weight is multiplied by the node's token count
    to the power ``size_exponent``: 0 ignores size, and 1 preserves the corpus's proportions.
    """

    key: str | Column
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0
    size_exponent: float = 0.0

    def __post_init__(self) -> None:
        if not all(
            0 <= weight < float("inf")
            for weight in (self.default, *self.weights.values())
        ):
            raise ValueError("weights must be finite and not negative")

    def name(self) -> Column:
        """Return a document's grouping key at this level, cast to string."""
        return (F.col(self.key) if isinstance(self.key, str) else self.key).cast(
            "string"
        )

    def weight(self, name: Column, tokens: Column) -> Column:
        """Return the size-adjusted weight of a node at this level."""
        weight_cases = (
            F.when(name == value, float(weight))
            for value, weight in self.weights.items()
        )
        return F.coalesce(*weight_cases, F.lit(float(self.default))) * F.pow(
            tokens, self.size_exponent
        )


@dataclass(frozen=True)
class Recipe:
    """Mixture configuration: the tree levels and a budget of ``tokens`` or, if unset, a ``share`` of corpus tokens.

    No leaf is read more than ``max_epochs`` times. ``seed`` determines the sampling order of each epoch.
    """

    levels: Sequence[Level]
    tokens: int | None = None
    share: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        if not self.levels or min(self.tokens or 0, self.share, self.max_epochs) < 0:
            raise ValueError("a recipe needs a level, and no negative amount")


def word_count() -> Column:
    """Count whitespace-separated words, the default measure of a document's token count."""
    return F.regexp_count("text", F.lit(r"\S+"))


def mix(docs: DataFrame, recipe: Recipe, tokens: Column | None = None) -> DataFrame:
    """Return the sampled documents, with one row for each ``epoch`` (zero-based) that includes them.

    Each leaf is repeated for as many full epochs as its budget allows. The final partial epoch takes the shortest
    prefix, in seeded order, that reaches the budget. ``n_tokens`` is the value of ``tokens``, ``leaf`` the document's
    path in the tree and ``leaf_budget`` that leaf's token budget. These four overwrite columns of the same name.

    The result is independent of row order and partitioning. Null is a regular grouping value at every level. Rows
    without tokens, such as null and blank texts, are never sampled. Documents are never truncated. Rows with the same
    id and text all count and share a sort key, so they are sampled together. Empty input produces no rows.
    """
    counted_docs = docs.select(
        F.array(*(level.name() for level in recipe.levels)).alias("leaf"),
        F.coalesce(word_count() if tokens is None else tokens, F.lit(0))
        .cast("long")
        .alias("n_tokens"),
        row_key().alias("key"),
        F.struct("*").alias("row"),
    )
    sample_hash = F.xxhash64(F.lit(recipe.seed), "whole_epochs", "key")
    with temporary_folder(docs.sparkSession) as temp_dir:
        doc_sizes = store(counted_docs.drop("row"), temp_dir).filter("n_tokens > 0")
        leaves = doc_sizes.groupBy("leaf").agg(
            F.sum("n_tokens").alias("tokens"), F.count("*").alias("documents")
        )
        budgets = leaf_budgets(store(leaves, temp_dir), recipe).selectExpr(
            "leaf",
            "budget AS leaf_budget",
            "budget div tokens AS whole_epochs",
            "budget % tokens AS remainder",
            "ceil(sqrt(documents)) AS slices",
        )
        budgets = store(budgets, temp_dir)
        cutoffs = _compute_cutoffs(
            LookupTable(budgets, "leaf")
            .join(doc_sizes, "inner")
            .withColumn("draw", sample_hash),
            temp_dir,
        )
        sampling_plan = LookupTable(
            store(budgets.join(cutoffs, "leaf", "left")), "leaf"
        )

    n_epochs = F.col("whole_epochs") + F.when(
        sample_hash <= F.col("cutoff"), 1
    ).otherwise(0)
    epochs = F.when(
        (n_epochs > 0) & (F.col("n_tokens") > 0),
        F.sequence(F.lit(0), (n_epochs - 1).cast("int")),
    )
    sampled = sampling_plan.join(counted_docs, "inner").withColumn(
        "epoch", F.explode(epochs)
    )
    row = F.col("row")
    for name in ("epoch", "n_tokens", "leaf", "leaf_budget"):
        row = row.withField(name, F.col(name))
    return sampled.select(row.alias("row")).select("row.*")


def leaf_budgets(leaves: DataFrame, recipe: Recipe) -> DataFrame:
    """Add a ``budget`` column to a DataFrame of ``leaf`` paths and their ``tokens``.

    Capacities are aggregated bottom-up, then the budget is allocated top-down. Each node is capped at its capacity.
    A child's excess is redistributed to its siblings by weight, and only the excess over their combined capacity
    goes to the siblings of an ancestor. Zero-weight nodes get nothing, even during redistribution.
    """
    nodes = leaves.withColumnRenamed("leaf", "path").withColumn(
        "room", F.col("tokens") * float(recipe.max_epochs)
    )
    nodes_by_level = []
    for depth, level in reversed(list(enumerate(recipe.levels))):
        weight = level.weight(F.col("path")[depth], F.col("tokens"))
        capacity = F.when(weight > 0, F.col("room")).otherwise(0.0)
        nodes_by_level.append(
            nodes.withColumns(
                {
                    "parent": F.slice("path", 1, depth),
                    "weight": weight,
                    "room": capacity,
                }
            )
        )
        totals = (F.sum(name).alias(name) for name in ("tokens", "room"))
        nodes = nodes_by_level[-1].groupBy(F.col("parent").alias("path")).agg(*totals)

    target_tokens = (
        F.col("tokens") * float(recipe.share)
        if recipe.tokens is None
        else F.lit(float(recipe.tokens))
    )
    nodes = nodes.withColumn("budget", F.least(target_tokens, "room"))
    for children in reversed(nodes_by_level):
        nodes = _allocate_budget(
            children.join(
                nodes.selectExpr("path AS parent", "budget AS available"), "parent"
            )
        )
    rounded = nodes.withColumn("budget", F.round("budget").cast("long"))
    return rounded.withColumnRenamed("path", "leaf").select(*leaves.columns, "budget")


def _allocate_budget(children: DataFrame) -> DataFrame:
    """Allocate by water-filling: each child gets ``rate`` times its weight, capped at its capacity (``room``).

    Children saturate in order of capacity per unit weight. Assuming the first k are saturated gives a candidate
    rate for the rest, and the actual rate is the maximum of these candidates.
    """
    sibling_window = Window.partitionBy("parent")
    asc_window = sibling_window.orderBy(F.try_divide("room", "weight"), "path")
    prior_capacity = F.coalesce(
        F.sum("room").over(asc_window.rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0.0),
    )
    desc_window = sibling_window.orderBy(
        F.try_divide("room", "weight").desc(), F.desc("path")
    )
    remaining_weight = F.sum("weight").over(
        desc_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    candidates = children.withColumn(
        "rate", F.try_divide(F.col("available") - prior_capacity, remaining_weight)
    )
    return candidates.withColumn(
        "budget", F.least("room", F.max("rate").over(sibling_window) * F.col("weight"))
    )


def _compute_cutoffs(hashed_docs: DataFrame, temp_dir: str) -> DataFrame:
    """For each leaf with a ``remainder``, find the hash (``draw``) at which the cumulative token count reaches it.

    Hashes are uniform, so equal-width ranges give evenly sized buckets. Bucket totals locate the one containing the
    cutoff, and only that bucket is sorted. Each step handles about sqrt(n) rows for a leaf of n documents.
    """
    normalised_hash = F.col("draw") / 2.0**64 + 0.5
    bucketed = hashed_docs.filter("remainder > 0").withColumn(
        "slice", F.floor(normalised_hash * F.col("slices"))
    )
    cutoff_buckets = LookupTable(
        store(_find_cumulative_cutoff(bucketed, "slice"), temp_dir), "leaf", "slice"
    )
    cutoff_hashes = _find_cumulative_cutoff(
        cutoff_buckets.join(bucketed.drop("remainder"), "inner"), "draw"
    )
    return cutoff_hashes.selectExpr("leaf", "draw AS cutoff")


def _find_cumulative_cutoff(df: DataFrame, order_col: str) -> DataFrame:
    """Find the ``order_col`` value where a leaf's cumulative tokens reach its remainder, and the budget left there."""
    totals = df.groupBy("leaf", "remainder", order_col).agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    prior_tokens = F.sum("n_tokens").over(
        Window.partitionBy("leaf").orderBy(order_col)
    ) - F.col("n_tokens")
    remainders = totals.withColumn("remainder", F.col("remainder") - prior_tokens)
    return remainders.filter("remainder BETWEEN 1 AND n_tokens").drop("n_tokens")
