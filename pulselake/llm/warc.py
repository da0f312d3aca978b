"""Read and write web pages as WARC 1.1 archives (ISO 28500) with payload deduplication."""

import base64
import hashlib
import string
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulselake.llm.batches import map_partition_rows
from pulselake.llm.frames import enrich_from_lookup, encode_utf8
from pulselake.llm.member_files import (
    LOCATION_SCHEMA,
    MemberReader,
    MemberLocation,
    write_members,
)
from pulselake.session import get_shuffle_partitions, materialize_as_parquet

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BLANK_LINE = b"\r\n\r\n"
# Archives are split into byte ranges of this size. One task reads all records in a range, in file order.
_MAX_READ_RANGE_BYTES = 4 << 20

_WRITTEN_SCHEMA = f"page_id long, url string, record_type string, payload_digest string, place {LOCATION_SCHEMA}, is_shared boolean"
_RECORD_SCHEMA = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload binary"


def write_archives(
    pages: DataFrame,
    archive_dir: str,
    captured_at: datetime,
    *,
    revisit_min_bytes: int = 0,
    file_bytes: int = 1 << 30,
) -> DataFrame:
    """Write one record per row of `pages` (page_id, url, html) to `.warc.gz` files in `archive_dir`.

    Identical payloads of at least `revisit_min_bytes` are deduplicated: the largest page_id gets the response record
    and the others get revisit records. Returns the captures: page_id, url, record_type, payload_digest, the record's
    location (`place`) and, for revisits, the location of the response (`original`). The captures are the source of
    truth for which files are valid, since a failed task may leave an orphaned file.

    A null html is an empty payload, and a null url is archived as `about:blank`. A null page_id sorts lowest. Rows
    that tie for the largest id are all written as responses. Payloads are never truncated. Other columns are
    ignored, and empty input produces no files.
    """
    payloads = pages.select(
        F.col("page_id").cast("long"), "url", encode_utf8("html").alias("payload")
    )
    payloads = payloads.withColumn("sha1", F.unhex(F.sha1("payload")))
    duplicates = (
        payloads.filter(F.length("payload") >= revisit_min_bytes)
        .groupBy(F.col("sha1").alias("key"))
        .agg(F.max("page_id").alias("owner"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    enriched = enrich_from_lookup(
        payloads,
        F.col("sha1"),
        materialize_as_parquet(duplicates),
        lambda lookup_row: {"owner": lookup_row["owner"]},
    )
    warc_date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def build_records(rows: Iterator[tuple]) -> Iterator[tuple[tuple, bytes]]:
        for page_id, url, payload, sha1, original_id in rows:
            digest = base64.b32encode(sha1).decode()
            headers = _fields(
                page_id,
                url,
                digest,
                warc_date,
                None if original_id == page_id else original_id,
            )
            yield (
                page_id,
                url,
                headers["WARC-Type"],
                digest,
                original_id is not None,
            ), _serialize_record(headers, payload)

    def write_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (*capture, is_shared), location in write_members(
            archive_dir, ".warc.gz", build_records(rows), file_bytes
        ):
            yield *capture, location, is_shared

    return _with_original_locations(
        materialize_as_parquet(
            map_partition_rows(enriched, write_partition, _WRITTEN_SCHEMA)
        )
    )


def read_records(captures: DataFrame, archive_dir: str) -> DataFrame:
    """Fetch the records for `captures` (url, place, original) from the archives in `archive_dir` using range reads.

    Returns page_id, url, record_type, refers_to, payload_digest and payload. Revisits resolve to the payload of the
    original record. The read fails if a payload does not match its record's digest.
    """

    def read_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        with MemberReader(archive_dir) as record_reader, MemberReader(
            archive_dir
        ) as original_reader:
            for url, location, original_location in rows:
                (headers, payload), refers_to = (
                    _parse_record(record_reader.read(MemberLocation(**location))),
                    None,
                )
                if headers["WARC-Type"] == "revisit":
                    original_headers, payload = _parse_record(
                        original_reader.read(MemberLocation(**original_location))
                    )
                    refers_to = _get_page_id(original_headers)
                digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
                if headers["WARC-Payload-Digest"] != f"sha1:{digest}":
                    raise ValueError(
                        f"The payload of the record at {location} does not match its digest."
                    )
                yield _get_page_id(headers), url, headers[
                    "WARC-Type"
                ], refers_to, digest, payload

    range_index = F.floor(F.col("place.offset") / _MAX_READ_RANGE_BYTES)
    sorted_captures = (
        captures.select("url", "place", "original")
        .repartition(
            get_shuffle_partitions(captures.sparkSession), "place.file", range_index
        )
        .sortWithinPartitions("place")
    )
    return map_partition_rows(sorted_captures, read_partition, _RECORD_SCHEMA)


def _with_original_locations(captures: DataFrame) -> DataFrame:
    is_revisit = F.col("record_type") == "revisit"
    originals = (
        captures.filter(F.col("is_shared") & ~is_revisit)
        .groupBy(F.col("payload_digest").alias("key"))
        .agg(F.min("place").alias("place"))
    )
    return enrich_from_lookup(
        captures.drop("is_shared"),
        F.col("payload_digest"),
        materialize_as_parquet(originals),
        lambda lookup_row: {"original": F.when(is_revisit, lookup_row["place"])},
    )


def _fields(
    page_id: int | None,
    url: str | None,
    digest: str,
    warc_date: str,
    refers_to: int | None,
) -> dict[str, str]:
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _build_record_id(page_id, digest),
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(url or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http;msgtype=response",
    }
    if page_id is not None:
        headers["WARC-Page-ID"] = str(page_id)
    if refers_to is not None:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _build_record_id(refers_to, digest),
        }
    return headers


def _build_record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}:{digest}').urn}>"


def _serialize_record(headers: dict[str, str], payload: bytes) -> bytes:
    block = _HTTP_HEADER_TEMPLATE % len(payload) + (
        payload if headers["WARC-Type"] == "response" else b""
    )
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items()),
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE


def _parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    header_bytes, _, body = record.partition(_BLANK_LINE)
    headers = dict(
        line.split(": ", 1) for line in header_bytes.decode().split("\r\n")[1:]
    )
    return headers, body[: int(headers["Content-Length"])].partition(_BLANK_LINE)[2]


def _get_page_id(headers: dict[str, str]) -> int | None:
    return int(headers["WARC-Page-ID"]) if "WARC-Page-ID" in headers else None
