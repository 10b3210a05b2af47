"""Tests for WARC parsing and revisit resolution. All sites and records are synthetic."""

import gzip
from collections import Counter
from datetime import timedelta
from random import Random

import pytest

from somnolake.llm.revisits import resolve_revisits
from somnolake.llm.urls import canonical_url
from somnolake.llm.warc import parse_records, read_warc
from tests.builders import parse_utc, make_df
from tests.llm.corpora import collect_records, with_conflicting_columns

START = parse_utc("2026-01-01")
PROFILES = "http://netpreserve.org/warc/1.1/revisit"
BINARY_BODY = b"\xff\x00\r\n\r\nWARC/1.1\r\n" * 50_000


def make_warc_record(
    name: str,
    kind: str,
    url: str | None,
    minute: int | None,
    http_head: str,
    body: bytes = b"",
    **warc_fields,
) -> bytes:
    block = http_head.replace("\n", "\r\n").encode() + b"\r\n\r\n" + body
    date = None if minute is None else f"{START + timedelta(minutes=minute):%FT%TZ}"
    fields = {
        "Type": kind,
        "Record-ID": name,
        "Target-URI": url,
        "Date": date,
        **warc_fields,
    }
    header_lines = "".join(
        f"WARC-{key.replace('_', '-')}: {value}\r\n"
        for key, value in fields.items()
        if value
    )
    return (
        f"WARC/1.1\r\n{header_lines}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def make_response_record(
    name: str,
    url: str | None,
    minute: int,
    headers: str = "",
    body: bytes = b"",
    status: int = 200,
    **warc_fields,
):
    return make_warc_record(
        name,
        "response",
        url,
        minute,
        f"HTTP/1.1 {status} Some\n{headers}".strip(),
        body,
        **warc_fields,
    )


def make_revisit_record(
    name: str, url: str | None, minute: int | None, headers: str = "", **warc_fields
) -> bytes:
    warc_fields.setdefault("Profile", f"{PROFILES}/server-not-modified")
    return make_warc_record(
        name,
        "revisit",
        url,
        minute,
        f"HTTP/1.1 304 Not Modified\n{headers}".strip(),
        **warc_fields,
    )


ARCHIVE = [
    make_response_record("old", "http://a.test/", 0, 'ETag: "1"', b"old"),
    *[
        make_response_record(
            "new",
            "http://a.test/",
            600,
            'ETag: "2"\nContent-Type: a;\n b\nVary: x\nVary: y',
            BINARY_BODY,
        )
    ]
    * 2,
    make_response_record("error", "http://a.test/", 601, status=500),
    make_response_record("cut", "http://a.test/", 602, 'ETag: "2"', Truncated="length"),
    make_revisit_record(
        "updates",
        "HTTPS://www.A.test:443#top",
        603,
        'etag: "2"\nContent-Type: c\nVary: z\nSet-Cookie: d',
    ),
    make_revisit_record("same instant", "http://a.test/", 600, 'ETag: "1"'),
    make_revisit_record("stale", "http://a.test/", 9000, 'ETag: "1"'),
    make_revisit_record("weak", "http://a.test/", 9000, 'ETag: W/"2"'),
    make_revisit_record("no validator", "http://a.test/", 9000),
    make_revisit_record(
        "other validator", "http://a.test/", 9000, "Last-Modified: Monday"
    ),
    make_revisit_record("too early", "http://a.test/", 0),
    make_revisit_record("no time", "http://a.test/", None),
    make_revisit_record("no url", None, 9000),
    make_revisit_record(
        "other profile",
        "http://a.test/",
        9000,
        Profile=f"{PROFILES}/identical-payload-digest",
    ),
    make_response_record("no url either", None, 0),
    make_response_record("tie 1", "http://b.test/é", 0, "Last-Modified: Sunday"),
    make_response_record(
        "tie 2",
        "http://b.test/é",
        0,
        "Last-Modified: Monday",
        Payload_Digest="sha1:AAAA",
    ),
    *[make_revisit_record("by date", "http://b.test/é", 1, "Last-Modified: Monday")]
    * 2,
    make_revisit_record(
        "other digest",
        "http://b.test/é",
        1,
        "Last-Modified: Monday",
        Payload_Digest="sha1:BBBB",
    ),
]


def parse_archive(spark, archive: list[bytes | None]):
    return parse_records(make_df(spark, "record binary", list(zip(archive))))


@pytest.fixture(scope="module")
def resolved(spark) -> list[dict]:
    malformed = [
        None,
        b"",
        b"\xff\xfe no record",
        make_response_record("short", "http://a.test/", 700, body=b"0123456789")[:-9],
    ]
    return collect_records(
        resolve_revisits(
            with_conflicting_columns(
                parse_archive(spark, ARCHIVE + malformed), "url", "outcome", "response"
            )
        )
    )


def test_assigns_outcome_and_source_to_each_revisit(resolved):
    assert sorted(
        (row["record_id"], row["outcome"], row["source_id"]) for row in resolved
    ) == [
        ("by date", "resolved", "tie 2"),
        ("by date", "resolved", "tie 2"),
        ("no time", "no_earlier_response", None),
        ("no url", "no_earlier_response", None),
        ("no validator", "resolved", "new"),
        ("other digest", "validator_mismatch", "tie 2"),
        ("other validator", "unverifiable", "new"),
        ("same instant", "resolved", "old"),
        ("stale", "validator_mismatch", "new"),
        ("too early", "no_earlier_response", None),
        ("updates", "resolved", "new"),
        ("weak", "resolved", "new"),
    ]


def test_updates_only_allowed_headers_and_sets_payload_only_when_resolved(resolved):
    rows_by_id = {row["record_id"]: row for row in resolved}
    headers = [tuple(header.values()) for header in rows_by_id["updates"]["headers"]]
    assert headers == [("content-type", "a; b"), ("etag", '"2"'), ("vary", "z")]
    assert [
        rows_by_id[name]["payload"] for name in ("updates", "by date", "stale")
    ] == [BINARY_BODY, b"", None]


def test_time_bucketed_lookup_finds_latest_prior_response_for_skewed_urls(spark):
    rng = Random(11)
    visits = [
        (rng.randrange(300), f"{n:04}", f"http://{max(rng.randint(-9, 9), 0)}.test/")
        for n in range(600)
    ]
    responses, revisits = visits[:80], visits[80:]
    archive = [
        make_response_record(name, url, minute) for minute, name, url in responses
    ]
    archive += [
        make_revisit_record(name, url, minute) for minute, name, url in revisits
    ]
    expected = {
        name: max(
            (
                response
                for response in responses
                if response[2] == url and response[0] < minute
            ),
            default=(0, None),
        )[1]
        for minute, name, url in revisits
    }
    result = resolve_revisits(parse_archive(spark, archive), slice_seconds=600)
    assert dict(result.select("record_id", "source_id").collect()) == expected
    assert resolve_revisits(parse_archive(spark, [])).collect() == []


def test_reads_plain_and_gzipped_warc_files(spark, tmp_path):
    (tmp_path / "crawl 1.warc").write_bytes(b"".join(ARCHIVE[:8]))
    (tmp_path / "crawl-2.warc.gz").write_bytes(
        b"".join(map(gzip.compress, ARCHIVE[8:]))
    )
    from_files = read_warc(spark, str(tmp_path))
    from_rows = parse_archive(spark, ARCHIVE)
    assert Counter(map(str, collect_records(from_files))) == Counter(
        map(str, collect_records(from_rows))
    )


def test_canonicalises_url_variants(spark):
    expected = {
        "HTTP://user@WWW.Shop.test.:80": "shop.test/",
        "<https://shop.test:8443/A/./b/../c/..>": "shop.test:8443/A/",
        "https://shop.test/%7ejo%2f%c3%a9%zz?b=2&utm_source=x&&a=1#top": "shop.test/~jo%2F%C3%A9%zz?a=1&b=2",
        "ftp://shop.test/a//b/": "ftp://shop.test/a//b/",
        "http://shop.test/?gclid=1": "shop.test/",
        "/no/host": None,
        "": None,
        None: None,
    }
    urls = make_df(spark, "url string", list(zip(expected)))
    assert dict(urls.select("url", canonical_url("url")).collect()) == expected
