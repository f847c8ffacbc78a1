"""Read and write WARC archives, with long records split into segments.

The writer deduplicates payloads and applies chunked transfer encoding to each response. The reader
streams the files and shuffles only the segments, partitioned by origin record id and sorted by
segment number, so a record may span files. Both use Spark's built-in file sources, so they work on
any file system Spark supports, and a failed task leaves no partial file behind.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import groupby
from operator import itemgetter
from string import punctuation
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    length,
    lit,
    max_by,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from seriesprep.llm.common.rows import join_spread
from seriesprep.llm.common.tasks import map_rows
from seriesprep.llm.warc_records import (
    MAGIC,
    Record,
    decode_chunks,
    format_record,
    format_response,
    parse_records,
    parse_response,
)
from seriesprep.session import materialize
from seriesprep.sources.folders import Folder

DEFAULT_URL = "about:blank"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MAX_SEGMENT_BYTES = 8 << 20
_GZIP_WBITS = 31
_MAX_CONCURRENT_RENAMES = 32
_RECORDS_SCHEMA = (
    "record_id string, record_type string, page_id string, url string, refers_to_id string, "
    "http_status int, payload binary, n_segments int, problem string"
)
_SEGMENTS_SCHEMA = (
    "origin string, number long, fields map<string, string>, block binary, cut boolean"
)


@dataclass(frozen=True)
class WarcWriteSettings:
    """Settings for writing WARC records.

    Payloads of at least ``revisit_from_bytes`` are deduplicated. Blocks over ``segment_bytes`` are
    split into continuation records, which bounds the size of a file of ``records_per_file`` records.
    """

    revisit_from_bytes: int = 1000
    chunk_bytes: int = 4096
    segment_bytes: int = 16_384
    records_per_file: int = 100_000
    gzip_level: int = 3

    def __post_init__(self) -> None:
        if not 0 < self.segment_bytes <= _MAX_SEGMENT_BYTES:
            raise ValueError(f"segment_bytes must be from 1 to {_MAX_SEGMENT_BYTES}")


def write_warc(
    pages: DataFrame, path: str, layout: WarcWriteSettings = WarcWriteSettings()
) -> None:
    """Write a record for each row of ``page_id``, ``url`` and ``html`` to a new folder.

    Files end in ``.warc.gz`` and contain one gzip member per record. When pages share a large
    payload, the one with the highest id is written as the response and the rest, including its
    duplicate rows, as revisits. Ties on id are broken by a hash of the URL. A null id sorts lowest
    and is omitted from its record. Null HTML is written as empty, a null or empty URL becomes
    ``about:blank``, and invalid URI characters are percent-encoded. Other columns are ignored,
    and empty input produces an empty archive.
    """
    timestamp = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    encode = partial(
        _gzip_members, layout=layout, archive=uuid.uuid4(), stamp=timestamp
    )
    members = map_rows(_flag_revisits(pages, layout), encode, "member binary")
    # The text sink appends a separator to every row. A gzip member under 16 MB ends in a zero
    # byte, so that byte is stripped from each row and restored by the NUL separator.
    writer = members.select(col("member").cast("string")).write
    writer.option("maxRecordsPerFile", layout.records_per_file).text(
        path, "none", lineSep="\0"
    )
    folder = Folder(pages.sparkSession, path)
    renames = {
        old: old.removesuffix(".txt") + ".warc.gz"
        for old in folder.file_names("part-*.txt")
    }
    with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
        list(pool.map(folder.rename, renames, renames.values()))


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``.warc.gz`` and ``.warc`` files in a folder as one row per logical record.

    The columns are ``record_id``, ``record_type``, ``page_id``, ``url``, ``refers_to_id``,
    ``http_status``, ``payload`` (transfer encoding removed; null for a revisit), ``n_segments`` and
    ``problem``. A non-null ``problem`` gives the reason the payload is missing: ``truncated``,
    ``missing_segment``, ``conflicting_segments``, ``wrong_total_length``, ``bad_chunking`` or
    ``digest_mismatch``. Duplicate segments are counted once.

    Compressed files are streamed and can be any size, but a corrupt gzip stream fails the read.
    Uncompressed files are loaded fully into memory.
    """
    compressed = spark.read.text(
        path, lineSep=MAGIC.decode(), pathGlobFilter="*.warc.gz"
    )
    uncompressed = spark.read.format("binaryFile").load(path, pathGlobFilter="*.warc")
    pieces = compressed.select("_metadata.file_path", col("value").cast("binary"))
    pieces = pieces.union(uncompressed.select("path", "content"))
    segments = map_rows(pieces, _read_segments, _SEGMENTS_SCHEMA)
    sorted_segments = segments.repartition("origin").sortWithinPartitions(
        "origin", "number"
    )
    records = map_rows(pieces, _read_unsegmented_records, _RECORDS_SCHEMA)
    records = records.union(
        map_rows(sorted_segments, _reassemble_records, _RECORDS_SCHEMA)
    )
    return records.withColumn("page_id", col("page_id").try_cast("long"))


def resolve_revisits(
    records: DataFrame, inherited_cols: Sequence[str] = ("payload",)
) -> DataFrame:
    """Join revisits to their response to get ``inherited_cols`` and its page id as ``refers_to``.

    These columns are null if the response is missing. ``records`` is read several times, so
    materialize it first. The join is salted to avoid skew from heavily revisited responses.
    """
    is_revisit = col("record_type").eqNullSafe("revisit")
    responses = records.where(~is_revisit & isnotnull("record_id")).select(
        col("record_id").alias("refers_to_id"),
        col("page_id").alias("refers_to"),
        *inherited_cols,
    )
    responses = materialize(responses.dropDuplicates(["refers_to_id"]))
    revisits = records.where(is_revisit).drop(*inherited_cols)
    revisits = join_spread(revisits, responses, ["refers_to_id"], "left")
    return records.where(~is_revisit).unionByName(revisits, allowMissingColumns=True)


def _flag_revisits(pages: DataFrame, layout: WarcWriteSettings) -> DataFrame:
    """Number each page's duplicate rows and flag the rows to write as revisits.

    Responses are selected using digests rather than payloads. Payloads are shuffled once, by
    digest, id and URL, so a very common payload does not cause skew even if its pages have no ids.
    """
    payload = coalesce(col("html").cast("binary"), lit(b""))
    hashed = pages.select("page_id", "url", payload.alias("payload")).withColumns(
        {
            "digest": unhex(sha2("payload", 256)),
            "page": xxhash64(xxhash64("page_id"), "url"),
            "is_large": length("payload") >= layout.revisit_from_bytes,
        }
    )
    large_pages = materialize(
        hashed.where("is_large").select("digest", "page", "page_id")
    )
    latest_page = max_by("page", struct("page_id", "page")).alias("newest")
    latest_page = materialize(
        large_pages.groupBy("digest").agg(latest_page, count("*").alias("copies"))
    )
    older_pages = join_spread(
        large_pages, latest_page, ["digest"], sizes="copies"
    ).where("page != newest")
    older_pages = older_pages.select(
        "digest", "page", lit(True).alias("is_older")
    ).distinct()
    row_number = F.row_number().over(
        Window.partitionBy("digest", "page").orderBy("url")
    )
    hashed = hashed.withColumn("repeat", row_number).join(
        older_pages, ["digest", "page"], "left"
    )
    is_revisit = expr("is_large AND (is_older IS NOT NULL OR repeat > 1)").alias(
        "is_revisit"
    )
    return hashed.select(
        "page_id", "url", "payload", "digest", "repeat", "is_large", is_revisit
    )


def _gzip_members(
    pages: Iterable[tuple], layout: WarcWriteSettings, archive: uuid.UUID, stamp: str
) -> Iterator[tuple]:
    def make_record_id(*key_parts: object) -> str:
        return f"<{uuid.uuid5(archive, repr(key_parts)).urn}>"

    for page_id, url, payload, digest, row_number, is_large, is_revisit in pages:
        # Key large responses by digest alone so that a revisit can derive the id it refers to.
        record_key = (
            (digest,)
            if is_large and not is_revisit
            else (digest, page_id, url, row_number)
        )
        fields = {
            "WARC-Type": "revisit" if is_revisit else "response",
            "WARC-Record-ID": make_record_id(*record_key),
            "WARC-Date": stamp,
            "WARC-Target-URI": quote(url or DEFAULT_URL, safe=punctuation),
            "WARC-Page-ID": page_id,
            "WARC-Payload-Digest": f"sha1:{_sha1_encodings(payload)[0]}",
            "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
            "WARC-Refers-To": make_record_id(digest) if is_revisit else None,
            "Content-Type": "application/http;msgtype=response",
        }
        block = format_response(None if is_revisit else payload, layout.chunk_bytes)
        for record in _format_segments(fields, block, layout.segment_bytes):
            member = zlib.compress(record, layout.gzip_level, _GZIP_WBITS)
            if member[-1]:
                raise ValueError(f"the header of page {page_id} is megabytes long")
            yield (member[:-1],)


def _format_segments(
    fields: dict[str, object], block: bytes, segment_bytes: int
) -> Iterator[bytes]:
    """Serialize a block as one record, or as a first segment plus continuation records."""
    first, *rest = (
        block[start : start + segment_bytes]
        for start in range(0, len(block), segment_bytes)
    )
    yield format_record(fields | {"WARC-Segment-Number": 1 if rest else None}, first)
    for number, content in enumerate(rest, 2):
        segment_id = uuid.uuid5(
            uuid.NAMESPACE_URL, f"{fields['WARC-Record-ID']}#{number}"
        )
        continuation = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": f"<{segment_id.urn}>",
            "WARC-Date": fields["WARC-Date"],
            "WARC-Target-URI": fields["WARC-Target-URI"],
            "WARC-Segment-Origin-ID": fields["WARC-Record-ID"],
            "WARC-Segment-Number": number,
            "WARC-Segment-Total-Length": len(block) if number > len(rest) else None,
        }
        yield format_record(continuation, content)


def _parse_physical_records(pieces: Iterable[tuple]) -> Iterator[Record]:
    """Parse each file's records, restoring the ``MAGIC`` delimiter stripped by the text reader.

    Assumes that a file's rows arrive consecutively within one task.
    """
    for _, rows in groupby(pieces, itemgetter(0)):
        yield from parse_records(
            MAGIC * bool(i) + piece for i, (_, piece) in enumerate(rows)
        )


def _segment_origin_id(record: Record) -> str | None:
    """Return the id of a segment's logical record, or None if the record is not segmented."""
    if "warc-segment-number" not in record.fields:
        return None
    return record.fields.get("warc-segment-origin-id") or record.fields.get(
        "warc-record-id"
    )


def _read_unsegmented_records(pieces: Iterable[tuple]) -> Iterator[tuple]:
    for record in _parse_physical_records(pieces):
        if not _segment_origin_id(record):
            yield _decode_record(
                record, 1, "truncated" if record.is_truncated else None
            )


def _read_segments(pieces: Iterable[tuple]) -> Iterator[tuple]:
    for record in _parse_physical_records(pieces):
        if origin_id := _segment_origin_id(record):
            number = record.number("warc-segment-number")
            yield origin_id, number, record.fields, record.block, record.is_truncated


def _reassemble_records(segments: Iterable[tuple]) -> Iterator[tuple]:
    for origin_id, rows in groupby(segments, itemgetter(0)):
        by_number, has_conflict = {}, False
        for _, number, fields, block, is_truncated in rows:
            segment = Record(dict(fields), block, is_truncated)
            has_conflict |= by_number.setdefault(number, segment).block != block
        parts = list(by_number.values())
        block = b"".join(part.block for part in parts)
        expected_length = parts[-1].number("warc-segment-total-length")
        problems = {
            "conflicting_segments": has_conflict,
            "truncated": any(part.is_truncated for part in parts),
            "missing_segment": expected_length is None
            or list(by_number) != list(range(1, len(parts) + 1)),
            "wrong_total_length": expected_length != len(block),
        }
        problem = next((name for name, detected in problems.items() if detected), None)
        fields = parts[0].fields | {"warc-record-id": origin_id}
        yield _decode_record(Record(fields, block), len(parts), problem)


def _decode_record(record: Record, n_segments: int, problem: str | None) -> tuple:
    status, http_headers, payload = parse_response(record.block)
    algorithm, _, expected_digest = (
        record.fields.get("warc-payload-digest", "").upper().partition(":")
    )
    if problem or record.fields.get("warc-type") == "revisit":
        payload = None
    elif http_headers.get("transfer-encoding", "").lower().endswith("chunked"):
        payload = decode_chunks(payload)
        problem = "bad_chunking" if payload is None else None
    if (
        payload is not None
        and algorithm == "SHA1"
        and expected_digest not in _sha1_encodings(payload)
    ):
        payload, problem = None, "digest_mismatch"
    field_names = ("record-id", "type", "page-id", "target-uri", "refers-to")
    metadata = (record.fields.get(f"warc-{name}") for name in field_names)
    return *metadata, status, payload, n_segments, problem


def _sha1_encodings(payload: bytes) -> tuple[str, str]:
    """Return the payload's SHA-1 digest in Base32 (the WARC convention) and in hexadecimal."""
    digest = hashlib.sha1(payload).digest()
    return base64.b32encode(digest).decode(), digest.hex().upper()
