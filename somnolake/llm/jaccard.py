"""An exact self-join of documents on the Jaccard similarity of their word shingles, using prefix trees.

Shingle sets are deduplicated, then partitioned into blocks of bounded size, with similar sets mostly co-located.
Two similar sets must share one of their rarest tokens (prefix filtering), so a set is only compared against blocks
that contain such a token. For each block pair, a task builds a prefix tree from one block and probes it with the
other. It returns link counts and a spanning forest rather than pairs, so the output stays linear regardless of
the size of a near-duplicate cluster.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somnolake.llm.corpus import row_key, store
from somnolake.llm.prefix_tree import PrefixTree
from somnolake.llm.shingle_sets import build_ordered_sets
from somnolake.llm.tasks import select_keyed_texts
from somnolake.operators.components import connected_components
from somnolake.operators.skew import LookupTable, materialize_hot_keys, split_by_keys
from somnolake.sources.scratch import temporary_folder

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
SETS_PER_BLOCK = 1_000
# A set with more tokens than this counts as several sets towards the block size.
TOKENS_PER_SLOT = 512


def cluster_by_jaccard(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
    block_size: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Cluster documents by linking those whose ``width``-word shingle sets have Jaccard similarity >= ``percent``.

    Words are split on ASCII whitespace, A-Z is lowercased, and shingles are compared by hash. The result has
    one row per input row:

    - ``doc_id``, and ``row_key``, which distinguishes rows with the same id;
    - ``n_shingles``, the size of its shingle set;
    - ``component_id``, the smallest id in its connected component;
    - ``n_links``, the number of other rows directly linked to it;
    - ``is_first``, whether it is the representative row that supplies ``component_id``, or a duplicate of that row.

    A null or blank text has no shingles or links; a text with fewer than ``width`` words has one shingle. Texts are
    never truncated. Duplicate rows are treated like any other copies, and a shared id alone does not link rows.
    Null ids sort last. Other columns are ignored, and empty input returns no rows.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be above 0 and at most 100")
    # Rows with the same id and text would all land in one batch, so process each hot key only once to avoid skew.
    texts = select_keyed_texts(docs)
    hot_keys = materialize_hot_keys(texts, ["row_key"])
    cold_rows, hot_rows = split_by_keys(texts, hot_keys, ["row_key"])
    hot_weighted = (
        hot_rows.distinct()
        .join(hot_keys, "row_key")
        .withColumnRenamed("_key_rows", "weight")
    )
    weighted = cold_rows.withColumn("weight", F.lit(1)).unionByName(hot_weighted)
    with temporary_folder(docs.sparkSession) as folder:
        doc_sets = store(build_ordered_sets(weighted, width, percent), folder)
        sort_key = F.struct(F.isnull("doc_id").alias("lacks_id"), "doc_id", "row_key")
        copies = F.sum(F.coalesce("_key_rows", F.lit(1))).alias("copies")
        set_cols = (
            F.first(name).alias(name) for name in ("n_shingles", "tokens", "anchor")
        )
        by_set = (
            doc_sets.dropna(subset="set_id")
            .join(hot_keys, "row_key", "left")
            .groupBy("set_id")
        )
        sets = store(
            by_set.agg(copies, F.min(sort_key).alias("first"), *set_cols), folder
        )

        block_pairs = _assign_block_pairs(sets, percent, block_size, folder).groupBy(
            "low", "high"
        )
        matches = block_pairs.applyInArrow(
            lambda pair: _join_block_pair(pair, percent),
            "set_id binary, root binary, links long",
        )
        clusters = LookupTable(
            _resolve_clusters(sets, store(matches, folder), folder), "set_id"
        )

        representative = F.coalesce("first", sort_key)
        labelled = clusters.join(doc_sets.drop("tokens", "anchor")).select(
            "row_key",
            "doc_id",
            "n_shingles",
            representative["doc_id"].alias("component_id"),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            (representative == sort_key).alias("is_first"),
        )
        cold_labelled, hot_labelled = split_by_keys(
            store(labelled), hot_keys, ["row_key"]
        )
    return cold_labelled.unionByName(
        hot_rows.select("row_key").join(F.broadcast(hot_labelled), "row_key")
    )


def remove_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT
) -> DataFrame:
    """Keep the document with the smallest id in each ``cluster_by_jaccard`` cluster, with all its columns.

    Among rows with the same id and text, an arbitrary one is kept. Null and blank texts match nothing and are kept.
    """
    join_keys = ["id", "key"]
    id_col = F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("id")
    clusters = cluster_by_jaccard(docs, width, percent)
    representatives = clusters.filter("is_first").select(
        id_col, F.col("row_key").alias("key")
    )
    rows = docs.select(
        id_col, row_key().alias("key"), F.struct("*").alias("row")
    ).dropDuplicates(join_keys)
    return rows.join(representatives.distinct(), join_keys, "left_semi").select("row.*")


def _assign_block_pairs(
    sets: DataFrame, percent: int, block_size: int, folder: str
) -> DataFrame:
    """Replicate each set to every block pair (``low``, ``high``) in which it may have a match."""
    n_slots = F.ceil(F.size("tokens") / TOKENS_PER_SLOT)
    hot_anchors = (
        sets.groupBy("anchor")
        .agg(F.ceil(F.sum(n_slots) / block_size).alias("parts"))
        .filter("parts > 1")
    )
    block_id = F.xxhash64(
        "anchor", F.pmod(F.xxhash64("set_id"), F.coalesce("parts", F.lit(1)))
    )
    blocked_sets = (
        LookupTable(store(hot_anchors, folder), "anchor")
        .join(sets)
        .withColumn("block", block_id)
    )

    prefix = F.expr(
        f"slice(tokens, 1, int(size(tokens) - (n_shingles * {percent} + 99) div 100 + 1))"
    )
    postings = blocked_sets.select("set_id", "block", F.explode(prefix).alias("token"))
    token_blocks = postings.groupBy("token").agg(
        F.sort_array(F.collect_set("block")).alias("blocks")
    )
    cross_block_tokens = LookupTable(
        store(token_blocks.filter(F.size("blocks") > 1), folder), "token"
    )
    block_union = F.array_distinct(F.flatten(F.collect_set("blocks"))).alias("blocks")
    candidate_blocks = (
        cross_block_tokens.join(postings, "inner").groupBy("set_id").agg(block_union)
    )

    target_block = F.explode(F.coalesce("blocks", F.array("block")))
    return (
        blocked_sets.join(candidate_blocks, "set_id", "left")
        .withColumn("visited", target_block)
        .withColumns(
            {"low": F.least("block", "visited"), "high": F.greatest("block", "visited")}
        )
        .select("low", "high", "block", "set_id", "n_shingles", "copies", "tokens")
    )


def _join_block_pair(pair: pa.Table, percent: int) -> pa.Table:
    """Return the matching sets of a block pair, each with its linked document count and local component root."""
    token_lists, sizes, copies, block = (
        pair[name].to_numpy() for name in ("tokens", "n_shingles", "copies", "block")
    )
    build_rows, probe_rows = (
        np.flatnonzero(block == pair[side][0].as_py()) for side in ("low", "high")
    )
    is_self_join = len(build_rows) == pair.num_rows
    links = np.zeros(pair.num_rows, np.int64)
    roots = np.arange(pair.num_rows)
    if pair.num_rows > 1:
        tree = PrefixTree(token_lists[build_rows], sizes[build_rows])
        for leaf, hits in tree.similar(
            token_lists[probe_rows], sizes[probe_rows], percent
        ):
            build_row = build_rows[leaf]
            matched_rows = probe_rows[hits[hits < leaf] if is_self_join else hits]
            links[build_row] += copies[matched_rows].sum()
            links[matched_rows] += copies[build_row]
            merge_mask = np.zeros(pair.num_rows, bool)
            merge_mask[roots[matched_rows]] = True
            roots[merge_mask[roots]] = roots[build_row]
    return pa.table(
        {"set_id": pair["set_id"], "root": pair["set_id"].take(roots), "links": links}
    ).filter(links > 0)


def _resolve_clusters(sets: DataFrame, matches: DataFrame, folder: str) -> DataFrame:
    """Return each set's component representative (``first``) and per-document link count (``n_links``)."""
    forest = matches.filter("set_id != root").selectExpr("set_id AS a", "root AS b")
    components = connected_components(forest, folder=folder).withColumnRenamed(
        "node", "set_id"
    )
    links = (
        matches.groupBy("set_id")
        .agg(F.sum("links").alias("links"))
        .join(components, "set_id")
    )
    members = sets.join(links, "set_id", "left").selectExpr(
        "set_id",
        "first",
        "coalesce(component, set_id) AS component",
        "copies - 1 + coalesce(links, 0) AS n_links",
    )
    members = store(members, folder)
    representatives = LookupTable(
        members.groupBy("component").agg(F.min("first").alias("first")), "component"
    )
    return store(representatives.join(members.drop("first")).drop("component"), folder)
