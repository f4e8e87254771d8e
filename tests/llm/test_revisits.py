"""Test WARC archive I/O and revisit resolution. All URLs and records are synthetic."""

import gzip
import io
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from offerloom import cli
from offerloom.llm import jobs
from offerloom.llm.revisits import resolve_revisits
from offerloom.llm.urls import canonical_url
from offerloom.llm.warc import (
    iter_archive_records,
    parse_records,
    read_warc,
    write_warc,
)
from tests.llm.corpora import sha256_hex
from tests.support import assert_rows_equal, table

MONDAY = "Mon, 01 Jan 2024 00:00:00 GMT"
TUESDAY = "Tue, 02 Jan 2024 00:00:00 GMT"


def make_warc_record(
    record_id, url, offset_seconds, status=200, headers=(), body=b"", extra=()
) -> bytes:
    block = "\r\n".join([f"HTTP/1.1 {status} Any", *headers, "", ""]).encode() + body
    date = (
        "unknown"
        if offset_seconds is None
        else datetime(2024, 1, 1) + timedelta(seconds=offset_seconds)
    )
    warc_headers = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if status == 304 else 'response'}",
        f"WARC-Date: {str(date).replace(' ', 'T')}Z",
        f"Content-Length: {len(block)}",
        *([f"WARC-Record-ID: {record_id}"] if record_id else []),
        *([f"WARC-Target-URI: {url}"] if url else []),
        *extra,
    ]
    return "\r\n".join([*warc_headers, "", ""]).encode() + block + b"\r\n\r\n"


def parse_and_resolve_revisits(spark, records):
    parsed_df = parse_records(table(spark, zip(records), "record binary"))
    conflicting_columns = {name: F.lit(1) for name in ("url", "status", "row")}
    return resolve_revisits(parsed_df.withColumns(conflicting_columns))


def test_canonicalizes_urls(spark):
    cases = [
        ("HTTP://User@Example.COM.:80", "http://example.com/"),
        ("<https://example.com:443/a/./b/../C/#top>", "https://example.com/a/C/"),
        ("https://example.com:80/../a/b/..", "https://example.com:80/a/"),
        ("http://example.com/%7e%41%2f%zz%", "http://example.com/~A%2F%zz%"),
        ("http://example.com?b=2&utm_source=x&&a=%3d", "http://example.com/?a=%3D&b=2"),
        (" http://www.example.com//a?gclid=1 ", "http://www.example.com//a"),
        ("/relative", None),
        ("", None),
        (None, None),
    ]
    urls = table(spark, [case[:1] for case in cases], "url string")
    assert_rows_equal(urls.select("url", canonical_url(F.col("url"))), cases)


def test_reads_plain_and_gzip_files_and_flags_incomplete_records(spark, tmp_path):
    adversarial_body = b"\x00\xff\r\n\r\nWARC/1.1\r\n" + b"x" * 5_000_000
    first = make_warc_record(
        "a",
        "http://example.com/",
        0,
        headers=["X-Long: one", "\ttwo"],
        body=adversarial_body,
    )
    second = make_warc_record("b", "http://example.com/", 1, body=b"whole")
    (tmp_path / "1.warc.gz").write_bytes(gzip.compress(first) + gzip.compress(second))
    truncated = make_warc_record("c", None, 2, body=b"cut off")[:-8]
    (tmp_path / "2 cut.warc").write_bytes(b"stray line\n" + truncated)
    records_df = read_warc(spark, str(tmp_path))
    assert_rows_equal(
        records_df.select("record_id", "is_whole", "http_headers.value", "payload"),
        [
            ("a", True, ["one two"], adversarial_body),
            ("b", True, [], b"whole"),
            ("c", False, [], b"cut"),
        ],
    )


def test_corruption_at_any_byte_of_gzip_member_affects_only_that_record():
    # The first body contains the gzip magic bytes, which look like the start of a new member.
    bodies = [
        b"\x1f\x8b\x08" * 9,
        random.Random(0).randbytes(300).hex().encode(),
        b"last",
    ]
    records = [
        make_warc_record(f"r{n}", None, n, body=body) for n, body in enumerate(bodies)
    ]
    first, middle, last = (
        gzip.compress(record, level) for record, level in zip(records, (0, 6, 6))
    )
    intact = [(record[:-4], None) for record in records]

    def read_archive(archive: bytes) -> list[tuple]:
        return [
            record[:2]
            for record in iter_archive_records(io.BytesIO(archive), compressed=True)
        ]

    assert read_archive(first + middle + bytes(50_000) + last) == intact
    for member, expected in (first, intact[0]), (middle, intact[1]):
        for i in range(1, len(member)):
            flipped = member[:i] + bytes([member[i] ^ 0x55]) + member[i + 1 :]
            for corrupt in (member[:i], flipped):
                before, affected, after = read_archive(last + corrupt + last)
                assert before == after == intact[2] and (
                    affected[1] or affected == expected
                )
            assert [damage for _, damage in read_archive(last + member[:i])] == [
                None,
                "cut off",
            ]


def test_truncated_and_corrupt_records_are_flagged_and_not_used_as_originals(
    spark, tmp_path
):
    url = "http://example.com/"
    body = random.Random(1).randbytes(40_000)
    members = [
        gzip.compress(make_warc_record(record_id, url, n, body=body))
        for n, record_id in enumerate("abcd")
    ]
    revisit = gzip.compress(make_warc_record("again", url, 9, 304))
    # The files are deliberately truncated and corrupted.
    corrupt = members[1][:20_000] + b"?" * 9 + members[1][20_009:]
    (tmp_path / "1.warc.gz").write_bytes(
        members[0] + corrupt + revisit + members[2][:-999]
    )
    (tmp_path / "2.warc.gz").write_bytes(b"not gzip at all")
    (tmp_path / "3.warc.gz").write_bytes(b"")
    multi_record_member = gzip.compress(
        make_warc_record("e", None, 0) + make_warc_record("f", url, 5, body=body)
    )
    (tmp_path / "4.warc.gz").write_bytes(multi_record_member[:-999])
    records_df = read_warc(spark, str(tmp_path))
    damage = {"b": "corrupt", "c": "cut off", None: "corrupt", "f": "cut off"}
    record_ids = *damage, "a", "again", "e"
    expected = [
        (record_id, damage.get(record_id), record_id not in damage)
        for record_id in record_ids
    ]
    assert_rows_equal(records_df.select("record_id", "damage", "is_whole"), expected)
    assert records_df.filter("record_id = 'b'").first().member_offset == len(members[0])
    assert_rows_equal(
        resolve_revisits(records_df).select("record_id", "original_id"),
        [("again", "a")],
    )


def test_warc_write_read_round_trip(spark, tmp_path):
    records = [
        make_warc_record(f"r{n % 90}", "http://example.com/", n, body=b"\xff" * n)
        for n in range(99)
    ]
    raw_df = table(spark, zip([*records, None, b""]), "record binary").repartition(2)
    assert (
        write_warc(raw_df.limit(0), str(tmp_path))
        == read_warc(spark, str(tmp_path)).count()
        == 0
    )
    assert write_warc(raw_df, str(tmp_path), file_bytes=2000) == 99
    assert len(list(tmp_path.glob("*.warc.gz"))) > 2
    parsed_df = parse_records(raw_df).filter("is_whole")
    assert_rows_equal(
        read_warc(spark, str(tmp_path)).select(parsed_df.columns), parsed_df.collect()
    )
    with pytest.raises(FileExistsError):
        write_warc(raw_df, str(tmp_path))


def test_http_validators_determine_resolution_status(spark):
    strong = 'ETag: "1"'
    weak = 'etag: W/"1"'
    other = 'ETag: "2"'
    old = f"Last-Modified: {MONDAY}"
    new = f"Last-Modified: {TUESDAY}"
    cases = [
        ([strong, old], [strong, new], "resolved"),
        ([strong], [weak], "resolved"),
        ([weak], [weak], "resolved"),
        ([weak], [strong], "etag differs"),
        ([strong, old], [other, old], "etag differs"),
        ([strong, old], [old], "resolved"),
        ([old], [strong, new], "last-modified differs"),
        ([strong], [old], "no common validator"),
        ([strong], [], "no common validator"),
        ([], [], "resolved"),
    ]
    records, expected = [], []
    for i, (stored_headers, revisit_headers, status) in enumerate(cases):
        records.append(
            make_warc_record(
                "full", f"http://example.com/{i}", 0, 200, stored_headers, b"page"
            )
        )
        records.append(
            make_warc_record(
                f"r{i}", f"HTTP://example.com:80/{i}#x", 9, 304, revisit_headers
            )
        )
        expected.append((f"r{i}", status, b"page" if status == "resolved" else None))
    assert_rows_equal(
        parse_and_resolve_revisits(spark, records).select(
            "record_id", "status", "payload"
        ),
        expected,
    )


def test_only_permitted_headers_are_merged(spark):
    stored_headers = [
        "Content-Length: 4",
        "Set-Cookie: a",
        "Set-Cookie: b",
        "Server: s",
        "X-Hop: kept",
    ]
    revisit_headers = [
        "content-length: 0",
        "set-cookie: c",
        "Connection: te, X-Hop",
        "X-Hop: no",
        "Age: 5",
    ]
    url = "http://example.com/"
    records = [
        make_warc_record("full", url, 0, 200, stored_headers, b"page"),
        make_warc_record("r", url, 1, 304, revisit_headers),
    ]
    (row,) = parse_and_resolve_revisits(spark, records).collect()
    merged = [f"{name}: {value}" for name, value in row.http_headers]
    assert merged == [
        "Content-Length: 4",
        "Server: s",
        "X-Hop: kept",
        "set-cookie: c",
        "Age: 5",
    ]


def test_resolution_handles_invalid_duplicate_and_tied_records(spark):
    url = "http://example.com/"
    large_body = b"x" * 3_000_000
    records = [
        *(None, b"", b"not a record"),
        make_warc_record("same moment", url, 10, 304),
        *(
            make_warc_record("a", url, 10, body=b"loses the tie"),
            make_warc_record("b", url, 10, body=large_body),
        )
        * 2,
        make_warc_record("error", url, 11, 503),
        make_warc_record("partial", url, 12, 206),
        make_warc_record("truncated", url, 13, extra=["WARC-Truncated: length"]),
        make_warc_record("undated", url, None),
        *[make_warc_record("twice", url, 20, 304)] * 2,
        make_warc_record(None, url, 30),
        make_warc_record(None, url, 90_000, 304),
        make_warc_record("no url", None, 40, 304),
        make_warc_record("no date", url, None, 304),
    ]
    assert_rows_equal(
        parse_and_resolve_revisits(spark, records).select(
            "record_id", "status", "original_id", "payload"
        ),
        [
            ("same moment", "no earlier response", None, None),
            *[("twice", "resolved", "b", large_body)] * 2,
            (None, "resolved", None, b""),
            ("no url", "no URL or date", None, None),
            ("no date", "no URL or date", None, None),
        ],
    )
    assert parse_and_resolve_revisits(spark, []).isEmpty()


def test_as_of_join_matches_brute_force_with_skewed_urls(spark):
    rng = random.Random(0)
    visits = [
        (
            f"{n:04d}",
            f"http://example.com/{max(rng.randrange(-20, 30), 0)}",
            600 * rng.randrange(200),
        )
        for n in range(1500)
    ]
    responses, revisits = visits[:200], visits[200:]
    expected = []
    for revisit_id, revisit_url, revisit_ts in revisits:
        earlier = [
            (ts, record_id)
            for record_id, url, ts in responses
            if url == revisit_url and ts < revisit_ts
        ]
        expected.append((revisit_id, max(earlier)[1] if earlier else None))
    records = [make_warc_record(*visit) for visit in responses] + [
        make_warc_record(*visit, 304) for visit in revisits
    ]
    assert_rows_equal(
        parse_and_resolve_revisits(spark, records).select("record_id", "original_id"),
        expected,
    )


def test_cli_resolves_revisits_across_files(spark, tmp_path, capsys):
    (tmp_path / "may.warc").write_bytes(
        make_warc_record("full", "http://example.com/", 0, body=b"page")
    )
    (tmp_path / "june.warc").write_bytes(
        make_warc_record("again", "http://example.com/", 10**7, 304)
    )
    cli.main(["archive_revisits", "--data-dir", str(tmp_path)], modules=[jobs])
    assert sha256_hex("page") in capsys.readouterr().out
