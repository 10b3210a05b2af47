"""SimHash fingerprinting and Hamming radius search, using only built-in DataFrame functions."""

from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from somnolake.llm.corpus import let, store
from somnolake.operators.components import connected_components
from somnolake.operators.skew import LookupTable
from somnolake.sources.scratch import temporary_folder

BITS = 64
SHINGLE_WORDS = 5
RADIUS = 3
KEY_BLOCKS = 3
TILE_SIZE = 512

# A long packs eight one-byte counters, so one addition counts eight bits. Votes are chunked to avoid overflow.
LOWEST_BIT_OF_EACH_BYTE = 0x0101010101010101
MAX_VOTES_PER_COUNTER = 127


def simhash(text: Column | str, width: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash fingerprint of the full text as a per-row expression.

    The terms are shingles of ``width`` lowercased words (or the whole text if shorter), weighted by term frequency.
    A bit is set if it is set in the majority of term hashes; ties give 0. Null or blank text has no terms, so its
    fingerprint is 0.
    """
    return let(shingle_hashes(text, width), _majority_bits)


def seeded_fingerprints(hashes: Column, num_seeds: int) -> Column:
    """Compute ``num_seeds`` independent fingerprints of the same term hashes, for a more precise distance estimate."""

    def compute_fingerprint(seed: Column) -> Column:
        return let(
            F.transform(hashes, lambda term: F.xxhash64(seed, term)), _majority_bits
        )

    return F.transform(F.sequence(F.lit(1), F.lit(num_seeds)), compute_fingerprint)


def shingle_hashes(text: Column | str, width: int = SHINGLE_WORDS) -> Column:
    """Return the hash of every shingle in the text, in order."""
    words = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"\S+"), 0)

    def hash_windows(hashes: Column) -> Column:
        starts = F.slice(hashes, 1, F.greatest(F.size(hashes) - (width - 1), F.lit(1)))
        return F.transform(
            starts,
            lambda _, i: F.xxhash64(
                *(F.get(hashes, i + offset) for offset in range(width))
            ),
        )

    return let(F.transform(words, lambda word: F.xxhash64(word)), hash_windows)


def hamming_distance(left: Column | str, right: Column | str) -> Column:
    """Return the number of bits that differ between two fingerprints."""
    return F.bit_count(F.call_function("`^`", left, right))


def hamming_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching bits: 1 for identical texts and about 0.5 for unrelated ones."""
    return 1 - hamming_distance(left, right) / BITS


def find_near_fingerprint_pairs(
    fingerprints: DataFrame,
    radius: int = RADIUS,
    key_blocks: int = KEY_BLOCKS,
    tile_size: int = TILE_SIZE,
    folder: str | None = None,
) -> DataFrame:
    """Return each pair ``a < b`` of ``fingerprint`` values within Hamming distance ``radius`` exactly once.

    The bits are split into ``radius + key_blocks`` blocks, so a matching pair agrees on at least ``key_blocks``.
    Each combination of key blocks defines a table (Manku, Jain and Das Sarma, "Detecting near-duplicates for web
    crawling", 2007), and only fingerprints that share a key in a table are compared. Hot keys are split into tiles
    that are compared in separate tasks. Input fingerprints must be distinct and non-null.
    """
    masks = _table_masks(radius, key_blocks)
    entries = fingerprints.select("fingerprint", F.explode(masks).alias("mask"))
    entries = entries.withColumn("key", F.col("fingerprint").bitwiseAND(F.col("mask")))
    shared_keys = entries.groupBy("mask", "key").count().filter("count > 1")
    shared_keys = store(
        shared_keys.select(
            "mask", "key", F.ceil(F.col("count") / tile_size).alias("tiles")
        ),
        folder,
    )

    tile = F.pmod(F.xxhash64("fingerprint"), "tiles").alias("tile")
    by_tile = (
        LookupTable(shared_keys, "mask", "key")
        .join(entries, "inner")
        .groupBy("mask", "key", "tiles", tile)
    )
    tiles = by_tile.agg(F.collect_list("fingerprint").alias("members"))
    replicated_tiles = tiles.withColumn(
        "visited", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    )
    tile_pairs = replicated_tiles.groupBy(
        "mask", "key", F.least("tile", "visited"), F.greatest("tile", "visited")
    ).agg(
        F.min_by("members", "tile").alias("hosts"),
        F.max_by("members", "tile").alias("guests"),
        (F.count("*") == 1).alias("is_one_tile"),
    )

    def should_emit_pair(candidate: Column) -> Column:
        first_matching_mask = F.get(
            F.filter(
                masks,
                lambda mask: candidate.bitwiseXOR(F.col("host")).bitwiseAND(mask) == 0,
            ),
            0,
        )
        is_canonical_order = ~F.col("is_one_tile") | (candidate > F.col("host"))
        return (
            is_canonical_order
            & (hamming_distance(candidate, "host") <= radius)
            & (first_matching_mask == F.col("mask"))
        )

    candidates = tile_pairs.select(
        "mask", "guests", "is_one_tile", F.explode("hosts").alias("host")
    )
    pairs = candidates.select(
        "host", F.explode(F.filter("guests", should_emit_pair)).alias("guest")
    )
    return pairs.selectExpr("least(host, guest) AS a", "greatest(host, guest) AS b")


def cluster_fingerprints(docs: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Cluster rows with ``doc_id`` and ``fingerprint``, adding or replacing ``class_id`` and ``n_near``.

    ``n_near`` counts the other rows within the radius, and ``class_id`` is the smallest id in the row's connected
    component. Fingerprints are deduplicated first, so exact duplicates and repeated rows add no search cost. Null
    ids are ignored when choosing ``class_id``, and a row with a null fingerprint forms its own cluster. The input
    is read twice, so materialise it if it is expensive to compute.

    The default radius finds little beyond exact duplicates. ``simhash_copies.cluster_duplicates`` also finds
    edited copies.
    """
    with temporary_folder(docs.sparkSession) as folder:
        fingerprints = docs.dropna(subset="fingerprint").groupBy("fingerprint")
        fingerprints = store(
            fingerprints.agg(
                F.count("*").alias("copies"), F.min("doc_id").alias("first_id")
            ),
            folder,
        )
        pairs = store(
            find_near_fingerprint_pairs(fingerprints, radius, folder=folder), folder
        )
        components = connected_components(pairs, folder=folder).withColumnRenamed(
            "node", "fingerprint"
        )

        symmetric_pairs = pairs.selectExpr(
            "inline(array(struct(a, b), struct(b AS a, a AS b))) AS (own, fingerprint)"
        )
        neighbour_counts = (
            symmetric_pairs.join(fingerprints, "fingerprint")
            .groupBy("own")
            .agg(F.sum("copies").alias("others"))
        )
        matched = neighbour_counts.withColumnRenamed("own", "fingerprint").join(
            components, "fingerprint"
        )
        members = fingerprints.join(matched, "fingerprint", "left").selectExpr(
            "fingerprint",
            "first_id",
            "coalesce(component, fingerprint) AS component",
            "copies - 1 + coalesce(others, 0) AS n_near",
        )
        members = store(members.filter("n_near > 0"), folder)
        cluster_ids = LookupTable(
            members.groupBy("component").agg(F.min("first_id").alias("class_id")),
            "component",
        )
        clusters = LookupTable(
            store(
                cluster_ids.join(members).select("fingerprint", "class_id", "n_near")
            ),
            "fingerprint",
        )

    row = F.col("row").withField("class_id", F.coalesce("class_id", "row.doc_id"))
    row = row.withField("n_near", F.coalesce("n_near", F.lit(0)))
    return (
        clusters.join(docs.select("fingerprint", F.struct("*").alias("row")))
        .select(row.alias("row"))
        .select("row.*")
    )


def _table_masks(radius: int, key_blocks: int) -> Column:
    """Return each table's key bitmask. Masking gives the same groups as permuting the key blocks to the front."""
    if radius < 0 or key_blocks < 1 or radius + key_blocks > BITS:
        raise ValueError(
            f"the radius and at least one key block must fit into {BITS} bits"
        )
    boundaries = [
        BITS * block // (radius + key_blocks)
        for block in range(radius + key_blocks + 1)
    ]
    block_masks = [2**end - 2**start for start, end in pairwise(boundaries)]
    masks = (sum(combination) for combination in combinations(block_masks, key_blocks))
    return F.array(
        *(
            F.lit(mask - 2**BITS if mask >> BITS - 1 else mask).cast("long")
            for mask in masks
        )
    )


def _majority_bits(hashes: Column) -> Column:
    """Return a long with the bits that are set in more than half of the hashes."""
    zero = F.lit(0).cast("long")

    def extract_bits(value: Column, shift: Column, mask: int) -> Column:
        return F.call_function("shiftrightunsigned", value, shift).bitwiseAND(mask)

    def count_bits(chunk: Column) -> Column:
        def count_at_shift(shift: Column) -> Column:
            return F.aggregate(
                chunk,
                zero,
                lambda acc, x: acc + extract_bits(x, shift, LOWEST_BIT_OF_EACH_BYTE),
            )

        return F.transform(F.sequence(F.lit(0), F.lit(7)), count_at_shift)

    def build_fingerprint(chunk_counts: Column) -> Column:
        def add_bit(fingerprint: Column, bit: Column) -> Column:
            num_ones = F.aggregate(
                chunk_counts,
                zero,
                lambda acc, counters: acc
                + extract_bits(counters[bit % 8], bit - bit % 8, 0xFF),
            )
            majority_bit = (2 * num_ones > F.size(hashes)).cast("long")
            return fingerprint.bitwiseOR(
                F.call_function("shiftleft", majority_bit, bit)
            )

        return F.aggregate(F.sequence(F.lit(0), F.lit(BITS - 1)), zero, add_bit)

    starts = F.sequence(
        F.lit(1), F.greatest(F.size(hashes), F.lit(1)), F.lit(MAX_VOTES_PER_COUNTER)
    )
    return let(
        F.transform(
            starts,
            lambda start: let(
                F.slice(hashes, start, MAX_VOTES_PER_COUNTER), count_bits
            ),
        ),
        build_fingerprint,
    )
