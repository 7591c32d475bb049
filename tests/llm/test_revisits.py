"""Tests for WARC parsing and revisit resolution. All captures and URLs are synthetic."""

import gzip
from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col

from billwright.llm.revisits import resolve_revisits
from billwright.llm.urls import canonical_url
from billwright.llm.warc import parse_records, read_warc
from tests.llm.corpora import by_id, collect_as_dicts, with_clashing_columns


def timestamp_at_minute(minute):
    return datetime(2026, 1, 1, tzinfo=timezone.utc) + timedelta(minutes=minute)


def make_warc_record(record_id, path, minute, status, *headers, body=b"", warc=()):
    block = (
        "\r\n".join([f"HTTP/1.1 {status} Text", *headers, "", ""]).encode("latin-1")
        + body
    )
    fields = [
        f"WARC-Type: {'revisit' if status == 304 else 'response'}",
        *([f"WARC-Record-ID: <{record_id}>"] if record_id else []),
        *([f"WARC-Target-URI: http://site.example/{path}"] if path else []),
        *(
            [f"WARC-Date: {timestamp_at_minute(minute):%FT%TZ}"]
            if minute is not None
            else []
        ),
        f"content-length: {len(block)}",
    ]
    return "\r\n".join(["WARC/1.1", *fields, *warc, "", ""]).encode() + block


def parse_warc_records(spark, records):
    return parse_records(
        spark.createDataFrame([(raw,) for raw in records], "record binary")
    )


def test_resolves_revisits_to_latest_prior_full_response_with_skewed_urls(spark, prose):
    choice = prose.random.choice
    statuses = [200, 304, 304, 206, 404]
    captures = [
        (
            f"{n:04}",
            choice(["hot", f"page{n % 90}"]),
            choice(range(200)),
            choice(statuses),
        )
        for n in range(900)
    ]
    records = [
        make_warc_record(*capture, body=capture[0].encode()) for capture in captures
    ]

    resolved = by_id(resolve_revisits(parse_warc_records(spark, records)), "record_id")

    for record_id, path, minute, status in captures:
        if status == 304:
            prior_responses = [
                (m, n)
                for n, p, m, s in captures
                if (p, s) == (path, 200) and m < minute
            ]
            original_id = max(prior_responses)[1] if prior_responses else None
            row = resolved.pop(record_id)
            assert row["original_id"] == original_id
            assert row["payload"] == (original_id and original_id.encode())
    assert not resolved


def test_cache_validators_determine_outcome(spark):
    monday = "Last-Modified: Monday"
    friday = "Last-Modified: Friday"
    cases = [
        (['ETag: "a"', monday], ['etag: "a"', friday], None, "resolved"),
        (['ETag: "a"'], ['ETag: W/"a"'], None, "resolved"),
        (['ETag: W/"a"'], ['ETag: "a"'], None, "etag_mismatch"),
        (['ETag: "a"', monday], ['ETag: "b"', monday], None, "etag_mismatch"),
        (['ETag: "a"', monday], [monday], None, "resolved"),
        ([monday], [friday], None, "last_modified_mismatch"),
        ([monday], ['ETag: "a"'], None, "unvalidated"),
        ([monday], [], 1, "resolved"),
        ([monday], [monday], 0, "other_original"),
        ([], [], None, "resolved"),
    ]
    records = []
    for n, (original_headers, revisit_headers, refers_to, _) in enumerate(cases):
        warc = (
            []
            if refers_to is None
            else [f"WARC-Refers-To-Date: {timestamp_at_minute(refers_to):%FT%TZ}"]
        )
        records.append(
            make_warc_record(
                f"full{n}", f"p{n}", 1, 200, *original_headers, body=b"content"
            )
        )
        records.append(
            make_warc_record(
                f"again{n}", f"p{n}/#top", 2, 304, *revisit_headers, warc=warc
            )
        )

    resolved = by_id(resolve_revisits(parse_warc_records(spark, records)), "record_id")

    for n, (*_, outcome) in enumerate(cases):
        row = resolved[f"again{n}"]
        expected_response = (200, b"content") if outcome == "resolved" else (304, None)
        assert (row["outcome"], row["status"], row["payload"]) == (
            outcome,
            *expected_response,
        )


def test_only_permitted_headers_are_updated(spark):
    original_headers = [
        "Content-Length: 4",
        "Set-Cookie: a",
        "Set-Cookie: b",
        "Server: old",
        "Vary: x",
    ]
    revisit_headers = ["Content-Length: 0", "set-cookie: c", "Server: new", "Age: 3"]
    revisit_headers += ["Connection: close, X-Hop", "X-Hop: 1"]
    records = [
        make_warc_record("a", "p", 1, 200, *original_headers),
        make_warc_record("b", "p", 2, 304, *revisit_headers),
    ]

    (row,) = collect_as_dicts(resolve_revisits(parse_warc_records(spark, records)))

    assert [f"{header['name']}: {header['value']}" for header in row["headers"]] == [
        "Content-Length: 4",
        "Vary: x",
        "set-cookie: c",
        "Server: new",
        "Age: 3",
    ]


def test_handles_edge_case_rows(spark):
    large_payload = bytes(range(256)) * 8000
    records = [
        None,
        b"",
        b"\xff not a record",
        *[make_warc_record("full", "p", 1, 200, body=large_payload)] * 2,
    ]
    records += [make_warc_record("cut", "p", 2, 200, body=b"cut short")[:-3]]
    records += [make_warc_record("timeless", "p", None, 200)]
    records += [
        make_warc_record("flagged", "p", 2, 200, warc=["WARC-Truncated: length"])
    ]
    records += [make_warc_record("twice", "p", 3, 304)] * 2
    records += [
        make_warc_record(None, "p", 3, 304),
        make_warc_record("tie", "p", 1, 304),
    ]
    records += [
        make_warc_record("when", "p", None, 304),
        make_warc_record("where", "", 3, 304),
    ]

    rows = collect_as_dicts(
        resolve_revisits(
            with_clashing_columns(parse_warc_records(spark, records), "outcome")
        )
    )

    assert Counter(
        (row["record_id"], row["outcome"], row["payload"] == large_payload)
        for row in rows
    ) == {
        ("twice", "resolved", True): 2,
        (None, "resolved", True): 1,
        **{
            (record_id, "no_original", False): 1
            for record_id in ("tie", "when", "where")
        },
    }


def test_handles_empty_input(spark):
    assert collect_as_dicts(resolve_revisits(parse_warc_records(spark, []))) == []


def test_reads_plain_and_gzipped_warc_files(spark, tmp_path):
    bodies = {
        "a": b"\x00\xff\r\n\r\n" + make_warc_record("inner", "p", 0, 200),
        "b": b"",
        "c": "é".encode(),
    }
    folded_header = "X-Note: caf\xe9\r\n  au lait"
    raw = [
        make_warc_record(record_id, "é", 5, 200, folded_header, body=bodies[record_id])
        + b"\r\n\r\n"
        for record_id in bodies
    ]
    (tmp_path / "one.warc").write_bytes(raw[0])
    (tmp_path / "two.warc.gz").write_bytes(b"".join(map(gzip.compress, raw[1:])))

    records = by_id(read_warc(spark, str(tmp_path)), "record_id")

    assert {record_id: row["payload"] for record_id, row in records.items()} == bodies
    for row in records.values():
        assert row["url"] == "http://site.example/é"
        assert (row["date"], row["status"]) == (timestamp_at_minute(5), 200)
        assert row["headers"] == [{"name": "X-Note", "value": "café au lait"}]

    (tmp_path / "three.warc").write_bytes(b"something else")
    with pytest.raises(PythonException, match="three.warc"):
        read_warc(spark, str(tmp_path)).count()


def test_canonicalizes_url_variants(spark):
    expected = {
        "HTTPS://user@WWW.Site.example:443/a/./B//#top": "site.example/a/B",
        "http://site.example/a/?z=1&utm_source=x&a=2": "site.example/a?a=2&z=1",
        "<http://site.example>": "site.example",
        "http://site.example.:80/?": "site.example",
        "http://site.example:8080/a.html": "site.example:8080/a.html",
        "site.example/a": None,
        None: None,
    }
    urls = spark.createDataFrame([(url,) for url in expected], "url string")

    assert dict(urls.select("url", canonical_url(col("url"))).collect()) == expected
