"""Tests for reading WARC files and resolving revisit records. All records and URLs are synthetic."""

import gzip
import random

import pytest
from pyspark.sql import functions as F

from starmart.llm.as_of import as_of_join
from starmart.llm.revisits import resolve_revisits
from starmart.llm.urls import canonical_url
from starmart.llm.warc import parse_records, read_records
from tests.support import assert_same_rows, evaluate_expression, create_df, setting

NOT_MODIFIED_HEADER = (
    "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/server-not-modified"
)


def build_warc_record(record_type, record_id, path, day, block, *fields):
    header_lines = [
        "WARC/1.1",
        f"WARC-Type: {record_type}",
        f"WARC-Record-ID: {record_id}",
        f"warc-target-uri: {f'http://example.com/{path}' if path else 'nowhere'}",
        f"WARC-Date: 2024-01-{day:02d}T00:00:00Z",
        *fields,
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join([*header_lines, "", ""]).encode() + block


def build_http_response(status, headers, payload=b""):
    return (
        "\r\n".join([f"HTTP/1.1 {status} Reason", *headers, "", ""]).encode() + payload
    )


def response(record_id, path, day, *headers, status=200, fields=()):
    return build_warc_record(
        "response",
        record_id,
        path,
        day,
        build_http_response(status, headers, record_id.encode()),
        *fields,
    )


def build_revisit_record(record_id, path, day, *headers, fields=()):
    return build_warc_record(
        "revisit",
        record_id,
        path,
        day,
        build_http_response(304, headers),
        NOT_MODIFIED_HEADER,
        *fields,
    )


def create_records_df(spark, rows):
    return create_df(
        spark, [(row, "own") for row in rows], "record binary, payload string"
    )


def test_canonicalizes_urls(spark):
    cases = {
        "HTTP://Example.COM:80": "http://example.com/",
        "<https://example.com.:443/a/./b/../C/#top>": "https://example.com/a/C/",
        "https://example.com:80/../a//b/..": "https://example.com:80/a//",
        " http://User@example.com/%7euser/%c3%a9%2F100%?utm_source=x ": "http://User@example.com/~user/%C3%A9%2F100%",
        "http://example.com?b=2&gclid=1&a=9&a=1&": "http://example.com/?a=9&a=1&b=2",
        "http://[::1]:8080/x": "http://[::1]:8080/x",
        "dns:example.com": None,
        "": None,
        None: None,
    }
    assert evaluate_expression(spark, canonical_url(F.col("value")), cases) == list(
        cases.values()
    )


def test_revisit_resolves_to_latest_prior_full_response_when_validators_match(spark):
    last_modified = "Last-Modified: Mon, 01 Jan 2024 00:00:00 GMT"
    newer_last_modified = "Last-Modified: Tue, 02 Jan 2024 00:00:00 GMT"
    responses = [
        response("first", "a", 2, 'ETag: "1"'),
        response("second", "a", 5, 'ETag: "2"', last_modified),
        response("second", "a", 5, 'ETag: "2"', last_modified),
        response("error", "a", 6, status=503),
        response("truncated", "a", 6, fields=["WARC-Truncated: length"]),
        response("cut", "a", 6)[:-1],
        response("tie-1", "b", 1, 'ETag: W/"b"'),
        response(
            "tie-2", "b", 1, 'ETag: W/"b"', fields=["WARC-Payload-Digest: sha1:AAAA"]
        ),
    ]
    cases = [
        (
            build_revisit_record("too early", "a", 1, 'ETag: "1"'),
            "no_earlier_response",
            None,
        ),
        (
            build_revisit_record("same instant", "a", 5, 'ETag: "1"'),
            "resolved",
            "first",
        ),
        (
            build_revisit_record(
                "respelled", "x/../a#part", 7, 'ETag: "2"', newer_last_modified
            ),
            "resolved",
            "second",
        ),
        (
            build_revisit_record("outdated tag", "a", 7, 'ETag: "1"', last_modified),
            "validator_mismatch",
            "second",
        ),
        (build_revisit_record("weak tag", "a", 7, 'ETag: W/"2"'), "resolved", "second"),
        (
            build_revisit_record("same date", "a", 7, last_modified),
            "resolved",
            "second",
        ),
        (
            build_revisit_record("other date", "a", 7, newer_last_modified),
            "validator_mismatch",
            "second",
        ),
        (
            build_revisit_record("strong tag", "b", 2, 'ETag: "b"'),
            "validator_mismatch",
            "tie-2",
        ),
        (
            build_revisit_record(
                "same digest", "b", 2, fields=["WARC-Payload-Digest: sha1:aaaa"]
            ),
            "resolved",
            "tie-2",
        ),
        (
            build_revisit_record(
                "other digest", "b", 2, fields=["WARC-Payload-Digest: sha1:BBBB"]
            ),
            "validator_mismatch",
            "tie-2",
        ),
        (
            build_warc_record("revisit", "no block", "b", 2, b"", NOT_MODIFIED_HEADER),
            "unverified",
            "tie-2",
        ),
        (response("plain 304", "b", 2, 'ETag: W/"b"', status=304), "resolved", "tie-2"),
        (build_revisit_record("unknown page", "c", 9), "no_earlier_response", None),
        (build_revisit_record("no address", "", 9), "unusable", None),
        (build_revisit_record("no date", "a", 99), "unusable", None),
    ]
    cases.append(cases[1])
    ignored = [
        build_warc_record("revisit", "by digest", "a", 9, build_http_response(200, [])),
        build_warc_record("request", "asking", "a", 9, b""),
    ]
    ignored += [None, b"", b"\xff junk"]
    resolved = resolve_revisits(
        create_records_df(spark, responses + [case[0] for case in cases] + ignored)
    ).collect()

    record_ids = [
        row.record_id
        for row in parse_records(
            create_records_df(spark, [case[0] for case in cases])
        ).collect()
    ]
    expected = [
        (record_id, outcome, response_id)
        for record_id, (_, outcome, response_id) in zip(record_ids, cases)
    ]
    assert_same_rows(
        [(row.record_id, row.outcome, row.response_id) for row in resolved], expected
    )
    for row in resolved:
        assert row.payload == (
            row.response_id.encode()
            if row.outcome in ("resolved", "unverified")
            else None
        )


def test_revisit_updates_only_allowed_headers(spark):
    payload = b"\xff\x00\r\n\r\n" * 500_000
    stored_headers = [
        "Content-Length: 3000000",
        "Link: <a>",
        "Link: <b>",
        "X-Trace: old",
        "Server: one,\r\n\ttwo",
    ]
    revisit_headers = [
        "content-length: 0",
        "LINK: <c>",
        "Connection: close, X-Trace",
        "X-Trace: new",
        "Age: 5",
        "Age: 6",
    ]
    rows = [
        build_warc_record(
            "response",
            "full",
            "a",
            1,
            build_http_response(200, stored_headers, payload),
        ),
        build_revisit_record("again", "a", 2, *revisit_headers),
    ]
    (resolved,) = resolve_revisits(create_records_df(spark, rows)).collect()
    assert (resolved.status, resolved.payload) == (200, payload)
    assert [": ".join(header) for header in resolved.headers] == [
        "content-length: 3000000",
        "x-trace: old",
        "server: one, two",
        "link: <c>",
        "age: 5",
        "age: 6",
    ]


def test_empty_input_returns_no_revisits(spark):
    assert resolve_revisits(create_records_df(spark, [])).collect() == []


def test_as_of_join_handles_skewed_key_across_range_partitions(spark):
    rng = random.Random(1)
    keys = ["hot"] * 5 + ["a", "z", None]
    rows = [(rng.choice(keys), rng.choice([None, *range(300)])) for _ in range(2000)]
    events = [
        (rng.choice(keys), rng.randrange(0, 300, 75), event_id)
        for event_id in range(20)
    ]
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        join_inputs = create_df(spark, rows, "key string, time int"), create_df(
            spark, events, "key string, time int, id bigint"
        )
        joined = as_of_join(*join_inputs, "key", "time", "id", "id").collect()

    def get_latest_prior_event_id(key, time):
        prior_events = [
            event[1:]
            for event in events
            if key and time and event[0] == key and event[1] < time
        ]
        return max(prior_events, default=(None, None))[1]

    assert_same_rows(joined, [(*row, get_latest_prior_event_id(*row)) for row in rows])


@pytest.mark.parametrize(
    "whole_file_bytes", [0, 400, 1 << 20], ids=["streamed", "mixed", "whole"]
)
def test_splits_files_into_records_and_reports_read_errors(
    spark, tmp_path, whole_file_bytes
):
    crawl_dir = tmp_path / "crawl #1, 100%"
    crawl_dir.mkdir()
    false_boundary_record = build_warc_record(
        "resource", "two", "b", 1, b"\r\n\r\nWARC/1.1\r\n"
    )
    records = [
        response("one", "a", 1),
        false_boundary_record,
        build_revisit_record("three", "a", 2),
    ]
    (crawl_dir / "plain.warc").write_bytes(b"\r\n\r\n".join(records))
    (crawl_dir / "packed.warc.gz").write_bytes(
        b"".join(gzip.compress(record + b"\r\n\r\n") for record in records)
    )
    (crawl_dir / "cut.warc").write_bytes(records[0] + b"\r\n\r\n" + records[1][:-3])
    records_df = read_records(spark, str(tmp_path), whole_file_bytes)
    assert_same_rows(
        records_df.select(
            F.substring_index("file", "/", -1), "record", F.isnotnull("read_error")
        ),
        [
            (name, record, False)
            for name in ("plain.warc", "packed.warc.gz")
            for record in records
        ]
        + [("cut.warc", records[0], False), ("cut.warc", None, True)],
    )
    assert [row.payload for row in resolve_revisits(records_df).collect()] == [
        b"one",
        b"one",
    ]
