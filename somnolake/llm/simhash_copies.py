"""Cluster near-duplicates with a Jaccard similarity of at least 0.8, using only built-in DataFrame functions.

Such duplicates differ in up to about 15% of their SimHash bits (10 of 64). Block tables for that radius need keys
so short that many unrelated texts collide. The search therefore has three stages, each on fewer texts than the last:

1. Candidates share one of ``NUM_LSH_KEYS`` MinHash keys. Each key matches for 40% of pairs at the threshold.
2. Candidates whose seeded fingerprints are within ``MAX_TOTAL_HAMMING_DISTANCE`` are grouped. Shared boilerplate
   alone rarely passes this filter.
3. All pairs in a group are verified on their full shingle sets, which eliminates false positives.

In theory, the first two stages miss about one in a million pairs at the threshold, and up to one in 200 for texts
under ten words.
"""

from collections.abc import Callable
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from somnolake.llm.corpus import let, store
from somnolake.llm.simhash import hamming_distance, seeded_fingerprints, shingle_hashes
from somnolake.operators.components import connected_components
from somnolake.operators.skew import LookupTable
from somnolake.sources.scratch import temporary_folder

SIMILARITY_PERCENT = 80
NUM_LSH_KEYS = 32
TERMS_PER_KEY = 4
# Summed over eight fingerprints, the distance is 78 +/- 8 bits at the threshold and about 256 for unrelated texts.
NUM_SEEDS = 8
MAX_TOTAL_HAMMING_DISTANCE = 120
SLOTS_PER_TILE = 256
# A set with more values than this occupies multiple slots in its tile.
VALUES_PER_SLOT = 512


def text_key() -> Column:
    """Return the text hash used as the join key for the output of ``cluster_duplicates``."""
    return F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key")


def cluster_duplicates(
    docs: DataFrame, slots_per_tile: int = SLOTS_PER_TILE
) -> DataFrame:
    """Return ``text_key``, ``class_id`` and ``n_near`` for each distinct text that has an exact or near duplicate.

    ``n_near`` counts the other rows that meet the similarity threshold, and ``class_id`` is the smallest id in the
    connected component. Texts are not truncated. Null or blank texts match nothing, repeated rows count as
    duplicates, and null ids are ignored when choosing ``class_id``. Other columns are ignored.
    """
    terms = F.sort_array(F.array_distinct(shingle_hashes("text")))
    with temporary_folder(docs.sparkSession) as folder:
        sketches = store(
            docs.select(
                "doc_id",
                text_key(),
                F.inline(F.transform(F.array(terms), _build_sketch)),
            ),
            folder,
        )
        sketches = sketches.filter("n_terms > 0")
        aggregations = (
            F.count("*").alias("copies"),
            F.min("doc_id").alias("first_id"),
            F.min("text_key").alias("text_key"),
        )
        sets = store(sketches.groupBy("set_id").agg(*aggregations), folder)

        entries = (
            sketches.select("set_id", "keys")
            .distinct()
            .select("set_id", F.explode("keys").alias("group"))
        )
        shared_keys = store(
            entries.groupBy("group").count().filter("count > 1").select("group"), folder
        )
        entries = store(
            LookupTable(shared_keys, "group").join(entries, "left_semi"), folder
        )
        candidate_lookup = LookupTable(
            store(sets.join(entries, "set_id", "left_semi").drop("first_id"), folder),
            "text_key",
        )
        texts = candidate_lookup.join(
            docs.select(text_key(), "text"), "inner"
        ).distinct()
        fingerprints = let(
            F.col("terms"), lambda hashes: seeded_fingerprints(hashes, NUM_SEEDS)
        )
        fingerprinted = store(
            texts.select("set_id", "copies", terms.alias("terms")).withColumn(
                "prints", fingerprints
            ),
            folder,
        )

        candidates = entries.join(
            fingerprinted.select("set_id", "copies", F.col("prints").alias("values")),
            "set_id",
        )
        groups = _find_components(
            _find_similarity_links(
                candidates, _is_within_radius, slots_per_tile, folder
            ),
            folder,
        ).toDF("set_id", "group")
        grouped_sets = groups.join(
            fingerprinted.select("set_id", "copies", F.col("terms").alias("values")),
            "set_id",
        )
        links = store(
            _find_similarity_links(grouped_sets, _is_similar, slots_per_tile, folder),
            folder,
        )

        neighbour_counts = (
            links.groupBy("set_id")
            .agg(F.sum("others").alias("others"))
            .join(_find_components(links, folder), "set_id")
        )
        members = sets.join(neighbour_counts, "set_id", "left").selectExpr(
            "set_id",
            "first_id",
            "coalesce(component, set_id) AS component",
            "copies - 1 + nvl(others, 0) AS n_near",
        )
        members = store(members.filter("n_near > 0"), folder)
        cluster_ids = LookupTable(
            members.groupBy("component").agg(F.min("first_id").alias("class_id")),
            "component",
        )
        clusters = cluster_ids.join(members).join(
            sketches.select("set_id", "text_key").distinct(), "set_id"
        )
        return store(clusters.select("text_key", "class_id", "n_near"))


def _build_sketch(terms: Column) -> Column:
    """Return the size, hash and LSH keys of a sorted set. Each key hashes the first terms in its seed's ordering."""

    def build_lsh_key(seed: Column) -> Column:
        def pad_terms(bucket_terms: Column) -> Column:
            fallback_terms = F.sort_array(
                F.transform(terms, lambda term: F.xxhash64(seed, term))
            )
            return F.when(
                F.size(bucket_terms) >= TERMS_PER_KEY, bucket_terms
            ).otherwise(F.concat(bucket_terms, fallback_terms))

        # Each seed takes the terms in its own hash bucket first, so only short texts need rehashing and re-sorting.
        ordered_terms = let(
            F.filter(terms, lambda term: term.bitwiseAND(NUM_LSH_KEYS - 1) == seed),
            pad_terms,
        )
        return F.xxhash64(seed, F.slice(ordered_terms, 1, TERMS_PER_KEY))

    keys = F.transform(
        F.sequence(F.lit(0).cast("long"), F.lit(NUM_LSH_KEYS - 1)), build_lsh_key
    )
    return F.struct(
        F.size(terms).alias("n_terms"),
        F.xxhash64(terms).alias("set_id"),
        keys.alias("keys"),
    )


def _is_within_radius(one: Column, other: Column) -> Column:
    return (
        reduce(
            add, (hamming_distance(one[seed], other[seed]) for seed in range(NUM_SEEDS))
        )
        <= MAX_TOTAL_HAMMING_DISTANCE
    )


def _is_similar(one: Column, other: Column) -> Column:
    intersection_size = F.size(F.array_intersect(one, other)).cast("long")
    total_size = F.size(one).cast("long") + F.size(other)
    return (
        100 + SIMILARITY_PERCENT
    ) * intersection_size >= SIMILARITY_PERCENT * total_size


def _find_similarity_links(
    sets: DataFrame,
    is_match: Callable[[Column, Column], Column],
    slots_per_tile: int,
    folder: str,
) -> DataFrame:
    """Compare ``values`` pairwise within each ``group``, splitting groups into tiles to spread the work across tasks.

    Each tile pair emits, for each matched ``set_id``, the total ``copies`` of its matches as ``others`` and a reduced
    edge list with the same connectivity as ``ties``. This avoids one row per pair in a large near-duplicate cluster.
    """
    num_slots = F.sum(F.ceil(F.size("values") / VALUES_PER_SLOT))
    large_groups = (
        sets.groupBy("group")
        .agg(F.ceil(num_slots / slots_per_tile).alias("tiles"))
        .filter("tiles > 1")
    )
    with_tile_counts = (
        LookupTable(store(large_groups, folder), "group").join(sets).fillna(1, "tiles")
    )
    by_tile = with_tile_counts.groupBy(
        "group", "tiles", F.pmod("set_id", "tiles").alias("tile")
    )
    tiles = by_tile.agg(
        F.sort_array(F.collect_list(F.struct("set_id", "copies", "values"))).alias(
            "members"
        )
    )
    replicated_tiles = tiles.withColumn(
        "visited", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    )
    replicated_tiles = replicated_tiles.withColumns(
        {"low": F.least("tile", "visited"), "high": F.greatest("tile", "visited")}
    )
    # Tile pairs are small but CPU-heavy, so fix the partition count to stop AQE from coalescing them by size.
    num_partitions = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tile_pairs = (
        replicated_tiles.repartition(num_partitions, "group", "low", "high")
        .groupBy("group", "low", "high")
        .agg(F.collect_list("members").alias("sides"))
        .selectExpr(
            "sides[0] AS hosts",
            "element_at(sides, -1) AS guests",
            "low = high AS is_one_tile",
        )
    )

    def compute_match_flags(left: Column) -> Column:
        return F.transform(
            "guests",
            lambda right: (left.set_id != right.set_id)
            & is_match(left.values, right.values),
        )

    # A right-side set (`guests`) links to the first match of every left-side set (`hosts`) that it matches. A left-side
    # set links to its first match's own first match, or to its first match if that would be a self-loop. Most edges
    # therefore stay within a tile and are identical across all of its tile pairs.
    left_edge_sql = "coalesce(nullif(get(first_hosts, firsts[h]), host.set_id), get(guests, firsts[h]).set_id)"
    left_links_sql = f"""transform(hosts, (host, h) -> struct(
        host.set_id AS set_id,
        if(is_one_tile, 0L, aggregate(filter(guests, (_, g) -> near[h][g]), 0L, (n, it) -> n + it.copies)) AS others,
        array_compact(array({left_edge_sql})) AS ties))"""
    right_links_sql = """transform(guests, (guest, g) -> struct(
        guest.set_id AS set_id,
        aggregate(filter(hosts, (_, h) -> near[h][g]), 0L, (n, it) -> n + it.copies) AS others,
        transform(array_distinct(filter(firsts, (_, h) -> near[h][g])), it -> guests[it].set_id) AS ties))"""
    first_right_indices = F.expr(
        "transform(near, flags -> int(array_position(flags, true)) - 1)"
    )
    first_left_ids = F.expr(
        "transform(guests, (guest, g) -> get(filter(hosts, (_, h) -> near[h][g]), 0).set_id)"
    )
    # Exploding a single-element array stops Spark from re-evaluating the expression at every reference.
    return (
        tile_pairs.withColumn(
            "near", F.explode(F.array(F.transform("hosts", compute_match_flags)))
        )
        .withColumn("firsts", F.explode(F.array(first_right_indices)))
        .withColumn("first_hosts", F.explode(F.array(first_left_ids)))
        .selectExpr(
            f"inline(filter(concat({left_links_sql}, {right_links_sql}), found -> size(found.ties) > 0))"
        )
    )


def _find_components(links: DataFrame, folder: str) -> DataFrame:
    edges = (
        links.selectExpr("set_id AS a", "explode(ties) AS b")
        .filter("a != b")
        .distinct()
    )
    return connected_components(store(edges, folder), folder=folder).selectExpr(
        "node AS set_id", "component"
    )
