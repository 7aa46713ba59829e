import gzip
import hashlib
import zlib

import pytest

from fizzlake.llm import warc
from fizzlake.llm.queries import archived_pages
from fizzlake.llm.warc_format import (
    IDENTICAL_PAYLOAD,
    compute_labelled_digest,
    read_archive,
)
from fizzlake.specs import build_spec_sql
from tests.llm.corpus import generate_text, add_conflicting_columns
from tests.support import assert_matches_sql, assert_rows_equal, list_data_files

SCHEMA = "page_id long, url string, html string"
LARGE, SMALL = "é" * 500, "x" * 999
# Synthetic test data: a URL and a page body that attempt WARC header injection.
HEADER_INJECTION_URL = "https://a.example/ü\r\nWARC-Type: revisit"
RECORD_INJECTION_PAGE = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" + generate_text(
    "long", 50_000
)
PAGES = [
    *((page_id, "https://a.example/", LARGE) for page_id in (1, 9, 9, None)),
    *((page_id, None, SMALL) for page_id in (2, 3)),
    (4, "", None),
    (5, "https://a.example/empty", ""),
    (6, HEADER_INJECTION_URL, RECORD_INJECTION_PAGE),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write ``PAGES`` to WARC archives, deduplicate them and return the output directory."""
    root = tmp_path_factory.mktemp("web archives")
    pages_df = add_conflicting_columns(spark.createDataFrame(PAGES, SCHEMA)).coalesce(2)
    archives_df = warc.write_pages(pages_df, f"{root}/crawled", archive_bytes=1000)
    assert archives_df.count() > 2
    warc.deduplicate_archives(archives_df, f"{root}/deduplicated")
    return root / "deduplicated"


def test_pages_round_trip_and_large_payloads_are_deduplicated(
    spark, folder, no_broadcast
):
    records_df = warc.resolve_revisits(
        warc.list_archives(spark, str(folder)), payloads=True
    )
    expected_metadata = [
        ("revisit", 9),
        ("revisit", 9),
        ("response", None),
        ("revisit", 9),
    ]
    expected_metadata += [("response", None)] * 5
    payloads = [(html or "").encode() for _, _, html in PAGES]
    assert_rows_equal(
        records_df.select(
            "page_id", "record_type", "refers_to", "payload_digest", "payload"
        ),
        [
            (page[0], *metadata, hashlib.sha1(payload).hexdigest(), payload)
            for page, metadata, payload in zip(PAGES, expected_metadata, payloads)
        ],
    )
    stored_bytes = b"".join(
        gzip.decompress(file.read_bytes()) for file in list_data_files(folder, "*.gz")
    )
    assert stored_bytes.count(LARGE.encode()) == 1


def test_each_record_is_a_gzip_member_with_updated_headers(folder):
    for file in list_data_files(folder, "*.gz"):
        remaining, headers = file.read_bytes(), []
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            raw_header, _, block = decompressor.decompress(remaining)[:-4].partition(
                b"\r\n\r\n"
            )
            fields = dict(
                line.split(": ", 1) for line in raw_header.decode().split("\r\n")[1:]
            )
            assert fields["Content-Length"] == str(len(block))
            assert fields["WARC-Block-Digest"] == compute_labelled_digest(block)
            remaining = decompressor.unused_data
            headers = [*headers, fields]
        assert headers[0]["WARC-Filename"] == file.name
        for fields in headers[1:]:
            assert fields["WARC-Warcinfo-ID"] == headers[0]["WARC-Record-ID"]
            is_revisit = fields["WARC-Type"] == "revisit"
            assert fields.get("WARC-Profile") == (
                IDENTICAL_PAYLOAD if is_revisit else None
            )


def test_external_revisits_resolve_by_digest_or_have_null_payload(spark, tmp_path):
    def make_record(
        record_type: str, name: str, block: str, digest_input: bytes = b""
    ) -> str:
        digest = hashlib.sha1(digest_input).hexdigest()
        return (
            f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Record-ID: <urn:{name}>\r\n"
            f"WARC-Payload-Digest: sha1:{digest}\r\nWARC-Target-URI:\r\n {name}\r\n"
            f"content-length: {len(block)}\r\n\r\n{block}\r\n\r\n"
        )

    records = [
        make_record("response", "a", "body"),
        make_record("request", "b", "GET /"),
    ]
    records += [
        make_record("revisit", "c", "", b"body"),
        make_record("revisit", "d", "", b"lost"),
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "plain.warc").write_bytes("".join(records).encode())
    archives_df = warc.list_archives(spark, f"{tmp_path}/in")
    resolved_df = warc.resolve_revisits(
        warc.deduplicate_archives(archives_df, f"{tmp_path}/out"), True
    )
    assert_rows_equal(
        resolved_df.select("url", "payload"),
        [("a", b"body"), ("b", b"GET /"), ("c", b"body"), ("d", None)],
    )


@pytest.mark.parametrize(
    "content", [b"<html>", b"WARC/1.1\r\nContent-Length: 9\r\n\r\ncut"]
)
def test_corrupt_archive_raises(tmp_path, content):
    # Both archives are corrupted on purpose for the test.
    (tmp_path / "bad.warc").write_bytes(content)
    with pytest.raises(ValueError, match="bad.warc"):
        list(read_archive(f"{tmp_path}/bad.warc"))


def test_empty_input_writes_no_archives_and_reused_output_dir_raises(spark, tmp_path):
    pages_df = spark.createDataFrame([], SCHEMA)
    archives_df = warc.write_pages(pages_df, f"{tmp_path}/a")
    assert warc.resolve_revisits(
        warc.deduplicate_archives(archives_df, f"{tmp_path}/b")
    ).isEmpty()
    with pytest.raises(FileExistsError):
        warc.write_pages(pages_df, str(tmp_path))


def test_sample_pages_match_sql_spec(spark, sample_dir):
    assert_matches_sql(
        archived_pages(spark, sample_dir), sample_dir, build_spec_sql("archived_pages")
    )
