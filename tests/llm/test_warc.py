import base64
import gzip
import hashlib
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from pulselake.llm import urls
from pulselake.llm.capture_index import CaptureIndex
from pulselake.llm.queries import archived_pages
from pulselake.llm.warc import read_records, write_archives
from tests.llm.support import (
    sort_rows,
    random_text,
    read_parquet_rows,
    table,
    collect_sorted_tuples,
    with_conflicting_columns,
)
from tests.support import BASE_TS

PAGES_DDL = "page_id long, url string, html string"
# Synthetic pages. The payload of page 7 mimics a WARC record boundary.
EDGE_CASE_PAGES = [
    (1, "http://www.Example.org/a?b=2&a=1#top", "<p>same</p>"),
    (2, "https://example.org/a?a=1&b=2", "<p>same</p>"),
    (3, None, "<p>same</p>"),
    (3, None, "<p>same</p>"),
    (None, "no scheme", "<p>same</p>"),
    (None, "http://example.org/alone", "alone"),
    (5, "http://news.example.org/line\r\nbreak é", None),
    (6, "http://example.organic/", ""),
    (7, "http://example.com/", "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\n\r\n😀"),
    (8, "http://example.com/long", random_text(8, 200_000)),
]


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


@pytest.fixture(scope="module")
def crawl(spark, tmp_path_factory):
    """Archive and index the edge-case pages plus 300 more (100 sharing a URL), using small files, blocks and shards."""
    host_paths = [
        "hot.example.net/" if n % 3 == 0 else f"site{n % 7}.example.net/{n}"
        for n in range(300)
    ]
    rows = EDGE_CASE_PAGES + [
        (100 + n, f"http://{host_path}", random_text(n, 20))
        for n, host_path in enumerate(host_paths)
    ]
    crawl_dir = tmp_path_factory.mktemp("crawl")
    pages_df = table(spark, PAGES_DDL, rows)
    captures_df = write_archives(
        with_conflicting_columns(pages_df),
        f"{crawl_dir}/warc",
        BASE_TS,
        file_bytes=20_000,
    )
    return (
        rows,
        pages_df,
        crawl_dir,
        CaptureIndex.build(
            captures_df, f"{crawl_dir}/index", block_lines=7, shard_lines=60
        ),
    )


def test_all_pages_round_trip_through_index(crawl):
    rows, pages_df, crawl_dir, index = crawl
    original_id_by_page = {1: 3, 2: 3, 5: 6}
    expected = []
    for page_id, url, html in rows:
        payload = (html or "").encode()
        original_id = 3 if url == "no scheme" else original_id_by_page.get(page_id)
        expected.append(
            (
                page_id,
                url,
                "revisit" if original_id else "response",
                original_id,
                digest(payload),
                payload,
            )
        )
    assert collect_sorted_tuples(
        read_records(index.find_urls(pages_df), f"{crawl_dir}/warc")
    ) == sort_rows(expected)


def test_archives_use_standard_warc_format(crawl):
    rows, _, crawl_dir, _ = crawl
    records = []
    files = list(Path(crawl_dir, "warc").iterdir())
    for file in files:
        with gzip.open(file) as stream:
            while version := stream.readline():
                assert version == b"WARC/1.1\r\n"
                headers = dict(
                    line.decode().rstrip().split(": ", 1)
                    for line in iter(stream.readline, b"\r\n")
                )
                records.append((headers, stream.read(int(headers["Content-Length"]))))
                assert stream.read(4) == b"\r\n\r\n"
    assert len(files) > 3 and len(records) == len(rows)
    response_ids = {
        headers["WARC-Record-ID"]
        for headers, _ in records
        if headers["WARC-Type"] == "response"
    }
    revisits = [
        (headers, block)
        for headers, block in records
        if headers["WARC-Type"] == "revisit"
    ]
    assert len(revisits) == 4
    assert all(
        headers["WARC-Refers-To"] in response_ids and block.endswith(b"\r\n\r\n")
        for headers, block in revisits
    )


def test_url_lookup_handles_hot_key_spanning_shards_and_missing_keys(spark, crawl):
    _, _, crawl_dir, index = crawl
    lookup_urls = [
        ("HTTP://HOT.example.net",),
        ("http://hot.example.net/",),
        ("http://a.aaa/",),
        ("http://z.zzz/",),
    ]
    assert Counter(
        collect_sorted_tuples(
            index.find_urls(table(spark, "url string", lookup_urls)), "url_key"
        )
    ) == {("net,example,hot)/",): 100}
    shards_df = spark.read.parquet(f"{crawl_dir}/index/shards")
    assert (
        shards_df.filter(
            F.lit("net,example,hot)/").between(F.col("first_key"), F.col("last_key"))
        ).count()
        > 1
    )


def test_domain_lookup_matches_only_domain_and_subdomains(spark, crawl):
    matches_df = crawl[3].find_domains(
        table(spark, "domain string", [("example.org",)])
    )
    assert collect_sorted_tuples(matches_df, "page_id") == sort_rows(
        [(1,), (2,), (5,), (None,)]
    )


def test_lookup_skips_unrelated_index_blocks(spark, tmp_path):
    pages_df = table(
        spark, PAGES_DDL, [(n, f"http://example.org/{n:03d}", "x") for n in range(100)]
    )
    captures_df = write_archives(
        pages_df, f"{tmp_path}/warc", BASE_TS, revisit_min_bytes=2
    )
    index = CaptureIndex.build(captures_df, f"{tmp_path}/index", block_lines=10)
    (index_file,) = Path(tmp_path, "index").glob("*.cdxj.gz")
    # Deliberately zero out the first and last thirds of the index so that reading those blocks would fail.
    data = index_file.read_bytes()
    third = index_file.stat().st_size // 3
    index_file.write_bytes(bytes(third) + data[third:-third] + bytes(third))
    matches_df = index.find_urls(
        table(spark, "url string", [("http://example.org/055",)])
    )
    assert collect_sorted_tuples(matches_df, "page_id", "record_type") == [
        (55, "response")
    ]


def test_payload_digest_mismatch_raises(crawl):
    _, pages_df, crawl_dir, index = crawl
    wrong_location_df = (
        index.find_urls(pages_df)
        .filter("page_id = 1")
        .withColumn("original", F.col("place"))
    )
    with pytest.raises(PythonException, match="does not match its digest"):
        read_records(wrong_location_df, f"{crawl_dir}/warc").collect()


def test_empty_archive_returns_no_records(spark, tmp_path):
    pages_df = table(spark, PAGES_DDL, [])
    index = CaptureIndex.build(
        write_archives(pages_df, f"{tmp_path}/warc", BASE_TS), f"{tmp_path}/index"
    )
    assert (
        read_records(
            index.find_urls(table(spark, PAGES_DDL, EDGE_CASE_PAGES[:2])),
            f"{tmp_path}/warc",
        ).count()
        == 0
    )


def test_surt_key_canonicalizes_urls(spark):
    expected_keys = {
        "https://user@WWW.News.Example.org:443/A?z=1&a=2#f": "org,example,news)/A?a=2&z=1",
        "http://example.org?q": "org,example)/?q",
        "http://example.org/a b\n": "org,example)/a%20b%20",
        None: ")/",
    }
    urls_df = table(spark, "url string", [(url,) for url in expected_keys])
    assert dict(urls_df.select("url", urls.surt_key("url")).collect()) == expected_keys


def test_archived_pages_reports_size_and_digest_for_every_page(spark, tiny):
    expected = [
        (page["page_id"], page["html"].encode())
        for page in read_parquet_rows(tiny, "pages")
    ]
    actual = collect_sorted_tuples(
        archived_pages(spark, tiny), "page_id", "payload_bytes", "payload_digest"
    )
    assert actual == sort_rows(
        (page_id, len(payload), digest(payload)) for page_id, payload in expected
    )
