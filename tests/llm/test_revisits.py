"""Tests for WARC revisit resolution on synthetic crawl records."""

import random

from pyspark.sql import functions as F

from hitscope.llm.revisits import resolve_revisits
from hitscope.llm.warc import canonical_url, parse_records
from hitscope.operators.materialize import create_local_df
from tests.helpers import sort_rows, collect_sorted_tuples
from tests.llm.corpora import with_clashing_columns

PROFILE = "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/"


def make_warc_record(
    record_id, url, offset_seconds, status=200, headers=(), payload=b"", fields=None
) -> bytes:
    http_block = (
        "\r\n".join([f"HTTP/1.1 {status} Fine", *headers, "", ""]).encode() + payload
    )
    header_lines = [
        "WARC/1.1",
        f"warc-type: {'revisit' if status == 304 else 'response'}",
        f"WARC-Record-ID: {record_id}",
        f"WARC-Target-URI: {url}",
        "WARC-Date: "
        + (
            "unknown"
            if offset_seconds is None
            else f"2025-01-01T00:{offset_seconds // 60:02}:{offset_seconds % 60:02}Z"
        ),
        *(fields or [f"{PROFILE}server-not-modified"] * (status == 304)),
        f"Content-Length: {len(http_block)}",
    ]
    return "\r\n".join([*header_lines, "", ""]).encode() + http_block + b"\r\n\r\n"


def parse_and_resolve_revisits(spark, records):
    raw_df = create_local_df(
        spark, [[record] for record in records], "record binary"
    ).repartition(3)
    return resolve_revisits(
        with_clashing_columns(parse_records(with_clashing_columns(raw_df))).withColumn(
            "url", F.lit("clash")
        )
    )


def test_canonicalizes_urls(spark):
    expected = {
        "<HTTP://Www.A.Example.:80>": "http://www.a.example/",
        "https://a.example:443/%7eMe/%c3%a9%2f%zz%": "https://a.example/~Me/%C3%A9%2F%zz%",
        "https://a.example/?b=2&utm_source=x&a=%41#top": "https://a.example/?a=A&b=2",
        "https://a.example:80/A?": "https://a.example:80/A",
        "a.example/path": None,
        "": None,
        None: None,
    }
    urls_df = create_local_df(spark, [[url] for url in expected], "url string")
    assert (
        dict(urls_df.select("url", canonical_url(F.col("url"))).collect()) == expected
    )


def test_revisit_inherits_payload_and_updates_only_allowed_headers(spark):
    payload = b"\xff\x00\r\n\r\n" * 300_000
    original_headers = [
        'ETag: W/"1"',
        "Content-Type: image/png",
        "Vary: a",
        "Vary: b",
        "X-Hop: old",
        "X-Note: café,\r\n  folded",
    ]
    revisit_headers = [
        'etag: "1"',
        "Content-Type: text/plain",
        "Content-Length: 0",
        "VARY: c",
        "Connection: x-hop",
        "X-Hop: new",
    ]
    records = [
        make_warc_record(
            "full", "http://a.example/é", 1, 200, original_headers, payload
        ),
        make_warc_record("again", "HTTP://a.example/é#x", 2, 304, revisit_headers),
    ]
    (row,) = parse_and_resolve_revisits(spark, records).collect()
    assert (row.outcome, row.original_id, row.payload) == ("resolved", "full", payload)
    assert list(map(": ".join, row.headers)) == [
        "Content-Type: image/png",
        "X-Hop: old",
        "X-Note: café, folded",
        'etag: "1"',
        "VARY: c",
    ]


def test_resolution_outcomes_for_edge_cases(spark):
    etag = ['ETag: "1"']
    other_etag = ['ETag: "2"']
    last_modified = ["Last-Modified: Wed, 01 Jan 2025 00:00:00 GMT"]
    cases = {
        "tags-differ": (etag + last_modified, other_etag + last_modified, "mismatch"),
        "dates-agree": (etag + last_modified, last_modified, "resolved"),
        "nothing-shared": (etag, last_modified, "unverified"),
        "no-validators": ([], [], "resolved"),
    }
    records, expected = [None, b"", b"\xff junk"], []
    for name, (original_headers, revisit_headers, outcome) in cases.items():
        url = f"http://{name}.example"
        records += [
            make_warc_record(f"{name}-full", url, 1, 200, original_headers),
            make_warc_record(name, url, 2, 304, revisit_headers),
        ] * 2
        expected.append(
            (name, outcome, f"{name}-full", b"" if outcome == "resolved" else None)
        )
    url = "http://a.example/"
    records += [
        make_warc_record("undated-full", url, None),
        make_warc_record("tie-1", url, 5, payload=b"one"),
        make_warc_record("tie-2", url, 5, payload=b"two"),
        make_warc_record("error", url, 6, 503),
        make_warc_record("cut", url, 7, fields=["WARC-Truncated: length"]),
        make_warc_record("short", url, 7, payload=b"more than is there")[:-12],
        make_warc_record("", url, 8),
        make_warc_record(
            "same-digest", url, 9, 304, fields=[f"{PROFILE}identical-payload-digest"]
        ),
        *(
            make_warc_record(record_id, url, offset_seconds, 304)
            for record_id, offset_seconds in {
                "at-once": 5,
                "undated": None,
                "later": 9,
            }.items()
        ),
        make_warc_record("", url, 9, 304),
        make_warc_record("nowhere-full", "", 1),
        make_warc_record("nowhere", "", 9, 304),
    ]
    expected += [
        (record_id, "no_original", None, None)
        for record_id in ("at-once", "undated", "nowhere")
    ]
    expected.append(("later", "resolved", "tie-2", b"two"))
    assert collect_sorted_tuples(
        parse_and_resolve_revisits(spark, records),
        "record_id",
        "outcome",
        "original_id",
        "payload",
    ) == sort_rows(expected)


def test_resolves_skewed_url_across_partitions(spark, settings, nothing_is_small):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(3)
    latest_id_by_url = {}
    records = []
    expected = []
    for offset_seconds in range(1500):
        url = f"http://{max(rng.randrange(-60, 30), 0)}.example/"
        record_id = f"r{offset_seconds}"
        if rng.random() < (0.003 if url == "http://0.example/" else 0.3):
            records.append(
                make_warc_record(
                    record_id, url, offset_seconds, payload=record_id.encode()
                )
            )
            latest_id_by_url[url] = record_id
        else:
            records.append(make_warc_record(record_id, url, offset_seconds, 304))
            expected.append(
                (
                    record_id,
                    latest_id_by_url.get(url),
                    latest_id_by_url[url].encode() if url in latest_id_by_url else None,
                )
            )
    assert collect_sorted_tuples(
        parse_and_resolve_revisits(spark, records),
        "record_id",
        "original_id",
        "payload",
    ) == sort_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert parse_and_resolve_revisits(spark, []).collect() == []
