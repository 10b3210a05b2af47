"""Resolve a crawl's "304 Not Modified" revisit records to full responses."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from somnolake.llm.corpus import store
from somnolake.llm.urls import canonical_url
from somnolake.operators.skew import salted_join
from somnolake.sources.scratch import temporary_folder

NOT_MODIFIED_PROFILE = "/revisit/server-not-modified"
TIME_BUCKET_SECONDS = 3_600

# Headers that a 304 response may update (RFC 9110, 15.4.5). The others describe the stored body or are hop-by-hop.
UPDATABLE_HEADERS = (
    "age",
    "cache-control",
    "content-location",
    "date",
    "etag",
    "expires",
    "last-modified",
    "vary",
)


def resolve_revisits(
    records: DataFrame, slice_seconds: int = TIME_BUCKET_SECONDS
) -> DataFrame:
    """Return one row per not-modified revisit from ``warc.parse_records``, joined to its source response.

    The source is the latest non-truncated 200 response captured strictly earlier with the same
    ``canonical_url``. Timestamp ties are broken by the highest record id. ``outcome`` is one of:

    - ``resolved``: the validators match. ``payload`` comes from the response, and ``headers`` are its headers merged
      with the revisit's updates.
    - ``validator_mismatch``: the payload digests, the ETags or, as a fallback, the Last-Modified dates differ. The
      page changed in a capture missing from the archive, so older responses are not tried.
    - ``unverifiable``: the revisit has validators but the response has none of the same kind.
    - ``no_earlier_response``: no source response exists, or the revisit has no parseable URL or timestamp.

    Also returns the revisit's ``record_id``, ``target_uri``, ``url`` and ``captured_at``, and the response's
    ``source_id`` and ``source_captured_at``. Duplicate revisits are preserved, while responses are deduplicated.
    Empty and large payloads pass through unchanged. Records of other or null types and extra columns are ignored.
    Payloads are shuffled once; the lookup uses only metadata, bucketed by time to limit skew from hot URLs.
    """
    is_full_response = (
        (F.col("warc_type") == "response")
        & (F.col("status") == 200)
        & ~F.col("is_truncated").eqNullSafe(True)
    )
    is_not_modified = F.coalesce(
        F.col("profile").contains(NOT_MODIFIED_PROFILE), F.col("status") == 304
    )
    is_revisit = (F.col("warc_type") == "revisit") & is_not_modified
    join_key = F.xxhash64(
        "record_id", "target_uri", "captured_at", "headers", "payload_digest", "payload"
    )

    captures = records.select(
        "record_id",
        "target_uri",
        canonical_url("target_uri").alias("url"),
        "captured_at",
        F.when(
            is_full_response,
            F.struct("captured_at", "record_id", join_key.alias("key")),
        ).alias("response"),
        F.when(is_revisit, F.struct("headers", "payload_digest")).alias("revisit"),
    )
    with temporary_folder(records.sparkSession) as temp_dir:
        captures = store(captures, temp_dir)
        latest = _find_latest_prior_response(
            captures.dropna(subset=["url", "captured_at"]), slice_seconds
        )
        revisits = store(
            salted_join(
                captures.dropna(subset="revisit").drop("response"),
                latest,
                ["url", "captured_at"],
            )
        )

    stored = F.struct("record_id", "headers", "payload_digest", "payload")
    responses = (
        records.filter(is_full_response)
        .select(join_key, "captured_at", stored)
        .toDF("key", "source_captured_at", "stored")
    )
    joined = salted_join(
        revisits, responses, ["key", "source_captured_at"], any_entry=True
    )
    validated = joined.withColumn(
        "outcome", _check_validators(F.col("revisit"), F.col("stored"))
    )
    is_resolved = F.col("outcome") == "resolved"
    return validated.select(
        "record_id",
        "target_uri",
        "url",
        "captured_at",
        "outcome",
        F.col("stored.record_id").alias("source_id"),
        "source_captured_at",
        F.when(
            is_resolved,
            _merge_headers(F.col("stored.headers"), F.col("revisit.headers")),
        ).alias("headers"),
        F.when(is_resolved, F.col("stored.payload")).alias("payload"),
    )


def _find_latest_prior_response(captures: DataFrame, slice_seconds: int) -> DataFrame:
    """For each URL and timestamp, return the ``key`` and capture time of the latest earlier response.

    One window runs within each time bucket, and another forward-fills each bucket's last response into later buckets.
    """
    by_timestamp = captures.groupBy("url", "captured_at").agg(
        F.max("response").alias("response")
    )
    by_timestamp = by_timestamp.withColumn(
        "slice", F.floor(F.unix_seconds("captured_at") / slice_seconds)
    )

    def get_prior_response(window: Window) -> Column:
        return F.max("response").over(window.rowsBetween(Window.unboundedPreceding, -1))

    by_bucket = by_timestamp.groupBy("url", "slice").agg(
        F.max("response").alias("response")
    )
    forward_filled = by_bucket.select(
        "url",
        "slice",
        get_prior_response(Window.partitionBy("url").orderBy("slice")).alias(
            "handed_on"
        ),
    )
    latest = F.coalesce(
        get_prior_response(Window.partitionBy("url", "slice").orderBy("captured_at")),
        "handed_on",
    )
    with_latest = by_timestamp.join(forward_filled, ["url", "slice"]).withColumn(
        "latest", latest
    )
    return with_latest.selectExpr(
        "url", "captured_at", "latest.key", "latest.captured_at AS source_captured_at"
    )


def _get_header(headers: Column, name: str) -> Column:
    return F.get(F.filter(headers, lambda header: header["name"] == name), 0)["value"]


def _check_validators(revisit: Column, stored: Column) -> Column:
    """Compare validators as an HTTP cache does (RFC 9111, 4.3.4). If the revisit has none, trust the server's 304."""
    etag, stored_etag = (
        _get_header(record["headers"], "etag") for record in (revisit, stored)
    )
    modified, stored_modified = (
        _get_header(record["headers"], "last-modified") for record in (revisit, stored)
    )
    digest, stored_digest = (
        F.lower(record["payload_digest"]) for record in (revisit, stored)
    )

    # A weak revisit ETag matches a strong stored ETag, but not vice versa.
    etags_match = (etag == stored_etag) | (etag == F.concat(F.lit("W/"), stored_etag))
    same_algorithm = F.substring_index(digest, ":", 1) == F.substring_index(
        stored_digest, ":", 1
    )
    digests_match = F.when(same_algorithm, digest == stored_digest)
    validators_match = F.least(
        digests_match, F.coalesce(etags_match, modified == stored_modified)
    )
    return (
        F.when(stored.isNull(), "no_earlier_response")
        .when(~validators_match, "validator_mismatch")
        .when(
            validators_match | F.coalesce(etag, modified, digest).isNull(), "resolved"
        )
        .otherwise("unverifiable")
    )


def _merge_headers(stored_headers: Column, revisit_headers: Column) -> Column:
    updates = F.filter(
        F.coalesce(revisit_headers, F.array()),
        lambda header: header["name"].isin(*UPDATABLE_HEADERS),
    )
    unchanged = F.filter(
        F.coalesce(stored_headers, F.array()),
        lambda header: ~F.array_contains(updates["name"], header["name"]),
    )
    return F.concat(unchanged, updates)
