"""WARC write and read round-trip tests. All pages and corrupt records are synthetic."""

import gzip
import zlib
from collections import Counter
from random import Random

import pytest

from seriesprep.llm.jobs import warc_round_trip
from seriesprep.llm.sql import get_job_sql
from seriesprep.llm.warc import (
    WarcWriteSettings,
    read_warc,
    resolve_revisits,
    write_warc,
)
from seriesprep.llm.warc_records import decode_chunks, format_record, parse_records
from seriesprep.session import materialize
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpus import generate_text, table, with_clashing_columns
from tests.support import configured

PAGES_SCHEMA = "page_id long, url string, html string"
CHUNKED_RESPONSE = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n3\r\nabc\r\n2\r\nde\r\n0\r\n\r\n"


def segments(record_id, block=CHUNKED_RESPONSE, total=None):
    first_headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id,
        "WARC-Segment-Number": 1,
    }
    continuation_headers = {
        "WARC-Type": "continuation",
        "WARC-Segment-Origin-ID": record_id,
    }
    last_headers = {
        "WARC-Segment-Number": 3,
        "WARC-Segment-Total-Length": total or len(block),
    }
    return [
        format_record(first_headers, block[:20]),
        format_record(continuation_headers | {"WARC-Segment-Number": 2}, block[20:51]),
        format_record(continuation_headers | last_headers, block[51:]),
    ]


def test_sample_pages_match_reference_sql(spark, medium_dir):
    expected = run_sql(get_job_sql("warc_round_trip"), medium_dir)
    assert_same_rows(warc_round_trip(spark, medium_dir), expected)


def test_edge_case_rows_round_trip_across_multiple_files(spark, tmp_path):
    shared_html = "é" * 500
    short_html = "x" * 999
    long_html = generate_text(Random(19), 100_000)
    nested_record = (
        format_record({"WARC-Type": "response"}, CHUNKED_RESPONSE).decode()
        + "WARWARC/\0"
    )
    rows = [
        (1, "http://a.example/", shared_html),
        (7, None, shared_html),
        (7, None, shared_html),
    ]
    rows += [
        (None, "", shared_html),
        (2, "u", short_html),
        (3, "u", short_html),
        (3, "u", short_html),
        (4, "u", None),
    ]
    rows += [
        (5, "http://a.example/é x\r\nWARC-Type: revisit", nested_record),
        (6, "u", long_html),
    ]
    pages = with_clashing_columns(table(spark, rows, PAGES_SCHEMA), "payload", "digest")
    write_warc(
        pages,
        str(tmp_path / "a"),
        WarcWriteSettings(segment_bytes=700, records_per_file=200),
    )
    result = resolve_revisits(
        materialize(read_warc(spark, str(tmp_path / "a")))
    ).collect()

    assert Counter(
        (row.page_id, row.payload.decode(), row.problem) for row in result
    ) == Counter((page_id, html or "", None) for page_id, _, html in rows)
    revisits = [
        (row.page_id, row.refers_to) for row in result if row.record_type == "revisit"
    ]
    assert Counter(revisits) == Counter([(1, 7), (7, 7), (None, 7)])
    assert max(row.n_segments for row in result) > 900
    assert "http://a.example/%C3%A9%20x%0D%0AWARC-Type:%20revisit" in {
        row.url for row in result
    }
    files = [file.read_bytes() for file in (tmp_path / "a").glob("*.warc.gz")]
    first_member = zlib.decompressobj(31).decompress(max(files, key=len))
    assert len(files) > 4 and len(list(parse_records([first_member]))) == 1
    assert all(gzip.decompress(file).endswith(b"\r\n\r\n") for file in files if file)


def test_duplicate_payloads_with_null_ids_are_spread_across_files(spark, tmp_path):
    rows = [(None, f"http://a.example/{i}", "Not found. " * 100) for i in range(200)]
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_warc(table(spark, rows, PAGES_SCHEMA), str(tmp_path / "a"))
    files = [
        gzip.decompress(file.read_bytes())
        for file in (tmp_path / "a").glob("*.warc.gz")
    ]
    assert max(len(list(parse_records([file]))) for file in files) < 60
    result = read_warc(spark, str(tmp_path / "a")).collect()
    (response,) = (row for row in result if row.record_type == "response")
    assert Counter(row.refers_to_id for row in result) == {
        None: 1,
        response.record_id: 199,
    }
    assert (
        len({row.record_id for row in result})
        == len({row.url for row in result})
        == 200
    )


def test_reports_corruption_per_record(spark, tmp_path):
    records = [*segments("fine"), segments("fine")[1], *segments("gap")[::2]]
    records += [
        *segments("headless")[1:],
        *segments("open")[:2],
        *segments("short", total=99),
    ]
    records += [*segments("clash"), segments("clash", CHUNKED_RESPONSE.upper())[1]]
    records += segments("frame", CHUNKED_RESPONSE.replace(b"3\r\n", b"4\r\n"))
    records += [
        format_record({"WARC-Record-ID": "sum", "WARC-Payload-Digest": "sha1:AA"}, b"x")
    ]
    Random(20).shuffle(records)
    truncated_record = format_record({"WARC-Record-ID": "cut"}, CHUNKED_RESPONSE)[:-9]
    (tmp_path / "one.warc").write_bytes(b"".join(records[::2]) + truncated_record)
    (tmp_path / "two.warc.gz").write_bytes(b"".join(map(gzip.compress, records[1::2])))
    result = read_warc(spark, str(tmp_path)).collect()
    assert sorted((row.record_id, row.problem or row.payload) for row in result) == [
        ("clash", "conflicting_segments"),
        ("cut", "truncated"),
        ("fine", b"abcde"),
        ("frame", "bad_chunking"),
        ("gap", "missing_segment"),
        ("headless", "missing_segment"),
        ("open", "missing_segment"),
        ("short", "wrong_total_length"),
        ("sum", "digest_mismatch"),
    ]


@pytest.mark.parametrize(
    ("body", "payload"),
    [
        (
            b"A;name=value\r\n01234\r\n789\r\n0\r\nExpires: never\r\n\r\n",
            b"01234\r\n789",
        ),
        (b"0\r\n\r\n", b""),
        (b"3\r\nabc\r\n", None),
        (b"-3\r\nabc\r\n0\r\n\r\n", None),
    ],
)
def test_decodes_chunked_transfer_encoding(body, payload):
    assert decode_chunks(body) == payload


def test_handles_empty_input(spark, tmp_path):
    write_warc(table(spark, [], PAGES_SCHEMA), str(tmp_path / "empty"))
    assert read_warc(spark, str(tmp_path / "empty")).collect() == []
