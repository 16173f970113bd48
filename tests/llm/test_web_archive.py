"""Pages written to WARC files and read back. All pages are made up for these tests."""

import base64
import gzip
import hashlib
import io

import pytest

from fleetscope.llm import web_archive

SCHEMA = "page_id long, url string, html string, shard int, mark string"


@pytest.fixture(scope="module")
def pages(spark):
    """Copies, nulls, a URL that tries to add a header line, payloads that look like records, and clashing column names."""
    texts = ["same", None, "", "é" * 9000, "WARC/1.1\r\nWARC-Type: response\r\n\r\n\r\n\r\n", "x" * 300_000]
    rows = [(3 * i + 1, f"http://example.com/{i}", texts[i % 7] if i % 7 < 6 else f"own {i}", 5, "m") for i in range(80)]
    rows += [(2, "http://example.com/a b\r\nWARC-Type: revisit", "forged", 5, "m"), (0, None, "no url", 5, "m")]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def digest(data):
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def files(spark, folder):
    return sorted(map(tuple, spark.read.parquet(f"{folder}/manifest").collect()))


def test_pages_come_back_and_copies_refer_to_the_first(spark, pages, scratch):
    folder = f"{scratch}/archives"
    web_archive.write_archives(pages, folder, shard=16, file_bytes=2000)
    first, want = {}, {}
    for row in sorted(pages.collect(), key=lambda r: r.page_id):
        data = (row.html or "").encode()
        own = first.setdefault(data, row.page_id) == row.page_id
        want[str(row.page_id)] = ("response" if own else "revisit", len(data), digest(data), None if own else str(first[data]), data if own else None)
    got = web_archive.read_archives(spark, folder).collect()
    payload = {row.id: None if row.payload is None else bytes(row.payload) for row in got}
    assert {row.id: (row.record_type, row.payload_bytes, row.payload_digest, row.refers_to, payload[row.id]) for row in got} == want
    assert {row.url for row in got if row.id in ("0", "2")} == {"urn:x-page:0", "http://example.com/a%20b%0D%0AWARC-Type:%20revisit"}

    listed = files(spark, folder)
    assert len(listed) > 82 // 16 and sum(entry[1] for entry in listed) == len(want)
    for name, _, size, sha in listed:
        with open(f"{folder}/{name}", "rb") as file:
            data = file.read()
        assert (len(data), hashlib.sha256(data).hexdigest()) == (size, sha)
        assert gzip.decompress(data).startswith(b"WARC/1.1\r\nWARC-Type: warcinfo")


def test_files_are_the_same_however_the_pages_are_dealt(spark, pages, scratch):
    for i, parts in enumerate((1, 9)):
        web_archive.write_archives(pages.repartition(parts), f"{scratch}/{i}", shard=20, file_bytes=3000)
    assert files(spark, f"{scratch}/0") == files(spark, f"{scratch}/1")
    with pytest.raises(FileExistsError):
        web_archive.write_archives(pages, f"{scratch}/0")


def test_short_payloads_are_written_out(spark, scratch):
    rows = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abcd"), (4, "u", "abcd")], "page_id long, url string, html string")
    web_archive.write_archives(rows, f"{scratch}/short", least_bytes=3)
    got = {row.id: (row.record_type, row.refers_to) for row in web_archive.read_archives(spark, f"{scratch}/short").collect()}
    assert got == {"1": ("response", None), "2": ("response", None), "3": ("response", None), "4": ("revisit", "3")}


def test_repeated_and_null_ids_and_no_pages(spark, scratch):
    rows = [(None, "u", "one"), (5, "u", "one"), (5, "u", "one"), (5, "u", "two"), (5, "v", "three")]
    web_archive.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch}/odd")
    got = sorted((row.id, row.record_type, row.refers_to or "", bytes(row.payload or b"")) for row in web_archive.read_archives(spark, f"{scratch}/odd").collect())
    assert got == [("", "revisit", "5", b""), ("5", "response", "", b"one"), ("5", "response", "", b"three"), ("5", "response", "", b"two"), ("5", "revisit", "5", b"")]
    web_archive.write_archives(spark.createDataFrame([], SCHEMA), f"{scratch}/none")
    assert web_archive.read_archives(spark, f"{scratch}/none").count() == 0


def test_a_damaged_payload_is_noticed():
    data = gzip.decompress(web_archive.page_record("1", "u", b"payload", None, web_archive.DATE)).replace(b"payload", b"pay1oad")
    (fields, block), = web_archive.records_of(io.BufferedReader(io.BytesIO(data)))
    with pytest.raises(ValueError, match="does not match"):
        web_archive._page(fields, block)
