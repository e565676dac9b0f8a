"""Tests for chunked WARC write/read round trips and corruption detection."""

import gzip
import hashlib
import zlib
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from millwatch.llm import warc
from tests.llm.corpus import frame, sorted_rows, generate_text

PAGES_SCHEMA = "page_id bigint, url string, html string"
SHARED_HTML = "<p>" + generate_text(1, 400, "el")
# Synthetic pages. Page 11 attempts header injection and page 16 attempts record injection.
ROWS = [
    *((n, f"https://a.example/{n}", SHARED_HTML) for n in range(1, 6)),
    (5, "https://a.example/5", SHARED_HTML),
    (None, "https://a.example/none", SHARED_HTML),
    (10, None, None),
    (11, "https://a.example/é x\r\nWARC-Type: revisit", ""),
    *((n, "https://b.example/", "x" * 999) for n in (12, 13)),
    *((n, "https://b.example/", "é" * 500) for n in (14, 15)),
    (16, "https://c.example/", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"),
    (17, "https://c.example/long", generate_text(2, 60_000)),
]
# A synthetic archive mimicking third-party output, with a folded header line and a non-HTTP record.
THIRD_PARTY_WARC = (
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <urn:a>\r\nContent-Length: 4\r\n\r\nnote\r\n\r\n"
    b"WARC/1.0\r\nwarc-type: response\r\nWARC-Record-ID: <urn:b>\r\n"
    b"Content-Type: application/http;\r\n msgtype=response\r\n"
    b"WARC-Payload-Digest: sha1:%s\r\nContent-Length: 24\r\n\r\nHTTP/1.1 200 OK\r\n\r\nhello\r\n\r\n"
) % hashlib.sha1(b"hello").hexdigest().encode()


def iter_gzip_members(data):
    while data:
        decompressor = zlib.decompressobj(31)
        yield decompressor.decompress(data)
        data = decompressor.unused_data


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("warc") / "with space"
    chunks = warc.pages_to_chunks(frame(spark, ROWS, PAGES_SCHEMA), chunk_bytes=333)
    return output_dir, warc.write_archives(chunks, str(output_dir), archive_bytes=2000)


def test_round_trip_preserves_records_and_deduplicates_large_payloads(written):
    _, archives = written
    columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to_page_id",
    ]
    actual = (
        warc.describe_records(warc.read_archives(archives)).select(columns).collect()
    )
    refers_to_ids = [
        5,
        5,
        5,
        5,
        None,
        5,
        5,
        None,
        None,
        None,
        None,
        15,
        None,
        None,
        None,
    ]
    payloads = [(html or "").encode() for _, _, html in ROWS]
    expected = [
        (
            row[0],
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            "revisit" if refers_to else "response",
            refers_to,
        )
        for row, payload, refers_to in zip(ROWS, payloads, refers_to_ids, strict=True)
    ]
    assert sorted_rows(actual) == sorted_rows(expected)


def test_chunks_are_bounded_have_running_digests_and_can_be_rewritten(
    written, tmp_path
):
    _, archives = written
    rewritten_archives = warc.write_archives(
        warc.read_archives(archives, chunk_bytes=777), str(tmp_path)
    )
    chunks = (
        warc.read_archives(rewritten_archives, chunk_bytes=4096)
        .filter("page_id = 17")
        .orderBy("chunk_no")
        .collect()
    )
    payload = b""
    for chunk_no, chunk in enumerate(chunks):
        payload += chunk.data
        assert len(chunk.data) <= 4096 and (chunk.chunk_no, chunk.is_last) == (
            chunk_no,
            chunk is chunks[-1],
        )
        assert (chunk.bytes_so_far, chunk.digest_so_far) == (
            len(payload),
            hashlib.sha1(payload).hexdigest(),
        )
    assert payload == ROWS[-1][2].encode()


def test_each_record_is_a_well_formed_gzip_member(written):
    output_dir, archives = written
    files = list(Path(output_dir).iterdir())
    records = [
        record for path in files for record in iter_gzip_members(path.read_bytes())
    ]
    assert len(files) == archives.count() > 1 and len(records) == len(ROWS)
    record_ids = set()
    for record in records:
        header, _, body = record.partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert version == "WARC/1.1" and len(fields) == len(lines)
        assert body[int(fields["Content-Length"]) :] == b"\r\n\r\n"
        assert (
            ("WARC-Profile" in fields)
            == ("WARC-Refers-To" in fields)
            == (fields["WARC-Type"] == "revisit")
        )
        record_ids.add(fields["WARC-Record-ID"])
    assert len(record_ids) == len(ROWS)


def test_reads_third_party_archive(spark, tmp_path):
    (tmp_path / "plain one.warc").write_bytes(THIRD_PARTY_WARC)
    (tmp_path / "packed.warc.gz").write_bytes(gzip.compress(THIRD_PARTY_WARC))
    actual = (
        warc.read_archives(warc.list_archives(spark, f"{tmp_path}/*"))
        .select("record_type", "data")
        .collect()
    )
    assert sorted(actual) == [("response", b"hello")] * 2 + [("warcinfo", b"note")] * 2


# These archives are intentionally corrupted.
@pytest.mark.parametrize(
    "damaged",
    [THIRD_PARTY_WARC.replace(b"hello", b"jello"), THIRD_PARTY_WARC[:-7]],
    ids=["altered", "cut short"],
)
def test_corrupt_payload_raises_error(spark, tmp_path, damaged):
    (tmp_path / "a.warc").write_bytes(damaged)
    with pytest.raises(PythonException, match="<urn:b> is damaged"):
        warc.read_archives(warc.list_archives(spark, str(tmp_path))).collect()


def test_missing_chunk_fails_write_without_committing_file(spark, tmp_path):
    chunks = warc.pages_to_chunks(frame(spark, ROWS[:1], PAGES_SCHEMA), chunk_bytes=100)
    with pytest.raises(PythonException, match="incomplete or out of order"):
        warc.write_archives(chunks.filter("chunk_no != 2"), str(tmp_path))
    assert not list(tmp_path.glob("*.warc.gz"))


def test_empty_input_writes_no_files(spark, tmp_path):
    archives = warc.write_archives(
        warc.pages_to_chunks(frame(spark, [], PAGES_SCHEMA)), str(tmp_path)
    )
    assert (
        warc.describe_records(warc.read_archives(archives)).collect()
        == []
        == list(tmp_path.iterdir())
    )
