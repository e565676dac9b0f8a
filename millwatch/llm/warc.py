"""Read and write web archives (WARC 1.1, ISO 28500) as a DataFrame of chunks.

A record is one or more rows with the same ``record_id``, numbered by ``chunk_no``. Each row holds the record's
header fields, a size-limited slice of its payload in ``data`` and, on read, the running SHA-1 and length of the
payload. The reader and writer both stream these rows, so neither has to hold a whole record in memory.

Tasks access the archives through ``pyarrow.fs``, which supports mounted file systems, HDFS, S3 and GCS.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millwatch.functions.scalars import named_columns
from millwatch.llm.frames import let, skew_safe_join
from millwatch.session import checkpoint

CHUNK_BYTES = 1 << 16
ARCHIVE_BYTES = 1 << 30
MIN_REVISIT_BYTES = 1000
CHUNK_SCHEMA = (
    "record_id string, record_type string, page_id bigint, url string, captured_at string, refers_to string, "
    "payload_digest string, stored_bytes bigint, chunk_no int, is_last boolean, data binary, "
    "bytes_so_far bigint, digest_so_far string"
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_RECORD_END = b"\r\n\r\n"
_UNSAFE_IN_URL = re.compile(r"[\x00-\x20\x7f]")
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_BATCH_BYTES = 8 << 20
_BATCH_ROWS = 4096


def pages_to_chunks(
    pages: DataFrame,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Convert each (``page_id``, ``url``, ``html``) row into the chunks of one WARC record.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest id is stored as
    a response record, and the others become revisit records that refer to it and have no data. ``captured_at``
    defaults to the current time.

    Null HTML becomes an empty payload, a null URL is written as ``about:blank``, and null ids sort lowest. Duplicate
    rows each get a record, but only one can be the response for a deduplicated payload. Other columns are ignored.
    """
    payloads = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "string(url) AS url",
        "binary(nvl(html, '')) AS payload",
    )
    page_key = "named_struct('page_id', page_id, 'url', url, 'content', unhex(sha2(payload, 256)))"
    keyed = payloads.selectExpr(f"{page_key} AS page", "payload")
    eligible = checkpoint(
        keyed.where(f"length(payload) >= {min_revisit_bytes}").select(
            "page", "page.content"
        )
    )
    dupes = (
        eligible.groupBy("content")
        .agg(*named_columns(response="max(page)", n="count(*)"))
        .where("n > 1")
        .drop("n")
    )
    responses = (
        skew_safe_join(eligible, dupes, "content", spread_by="page", how="inner")
        .select("page", "response")
        .distinct()
    )

    copy_number = "row_number() OVER (PARTITION BY page ORDER BY page.page_id) AS copy"
    numbered = keyed.selectExpr("*", copy_number).join(responses, "page", "left")
    is_revisit = "(response IS NOT NULL AND (page != response OR copy > 1))"
    records = numbered.select(
        *named_columns(
            record_id=_record_id_sql("page", "copy"),
            record_type=f"IF({is_revisit}, 'revisit', 'response')",
            page_id="page.page_id",
            url="page.url",
            captured_at=f"'{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}'",
            refers_to=f"IF({is_revisit}, {_record_id_sql('response', '1')}, NULL)",
            payload_digest="sha1(payload)",
            stored=f"IF({is_revisit}, X'', payload)",
        )
    )
    chunk_data = f"substr(bytes, i * {chunk_bytes} + 1, {chunk_bytes})"
    chunks = let(
        f"transform(sequence(0, last), i -> named_struct('chunk_no', i, 'is_last', i = last, 'data', {chunk_data}))",
        bytes="stored",
        last=f"int((length(bytes) - 1) DIV {chunk_bytes})",
    )
    return records.selectExpr(
        "*", "bigint(length(stored)) AS stored_bytes", f"inline({chunks})"
    ).drop("stored")


def _record_id_sql(page_key: str, copy_number: str) -> str:
    """Build SQL for a name-based UUID, so revisits can reference their response and ids are stable across retries."""
    digest = f"md5(to_json(named_struct('page', {page_key}, 'copy', {copy_number})))"
    return f"regexp_replace({digest}, '(.{{8}})(.{{4}}).(.{{3}}).(.{{3}})(.{{12}})', '<urn:uuid:$1-$2-3$3-8$4-$5>')"


def write_archives(
    chunks: DataFrame,
    output_dir: str,
    archive_bytes: int = ARCHIVE_BYTES,
    level: int = 1,
) -> DataFrame:
    """Write chunks to ``.warc.gz`` files of about ``archive_bytes`` and return a manifest of the files.

    A record's chunks must be contiguous and in order, as returned by :func:`pages_to_chunks` and
    :func:`read_archives`. Each record is a separate gzip member. Empty input writes no files.

    The manifest has the columns ``path``, ``n_records`` and ``n_bytes``. Every task attempt uses unique file names,
    and only completed files from the successful attempt are listed. Keep the manifest, because a lost executor may
    leave orphaned files behind.
    """
    output_dir = _qualify_uri(chunks.sparkSession, output_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for i in range(0, len(batch), 64)
            for row in batch.slice(i, 64).to_pylist()
        )
        for first_row in rows:
            uri = f"{output_dir}/part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.gz"
            fs, path = _locate(uri)
            fs.create_dir(path.rpartition("/")[0])
            with fs.open_output_stream(
                f"{path}.open", compression=None, buffer_size=1 << 20
            ) as archive:
                for n_records, first_chunk in enumerate(
                    chain([first_row], rows), start=1
                ):
                    _write_record(archive, first_chunk, rows, level)
                    if (n_bytes := archive.tell()) >= archive_bytes:
                        break
            fs.move(f"{path}.open", path)
            yield pa.record_batch(
                dict(path=[uri], n_records=[n_records], n_bytes=[n_bytes])
            )

    return checkpoint(
        chunks.mapInArrow(
            write_partition, "path string, n_records bigint, n_bytes bigint"
        )
    )


def _write_record(
    archive: pa.NativeFile, first_chunk: dict, rows: Iterator[dict], level: int
) -> None:
    """Write the record that starts with ``first_chunk``, consuming its remaining chunks from ``rows``."""
    compressor = zlib.compressobj(level, wbits=_GZIP_FORMAT)
    archive.write(compressor.compress(_build_warc_header(first_chunk) + _HTTP_HEADER))
    for chunk_no, row in enumerate(chain([first_chunk], rows)):
        if (row["record_id"], row["chunk_no"]) != (first_chunk["record_id"], chunk_no):
            break
        archive.write(compressor.compress(row["data"]))
        if row["is_last"]:
            archive.write(compressor.compress(_RECORD_END) + compressor.flush())
            return
    raise ValueError(
        f"The chunks of the record {first_chunk['record_id']} are incomplete or out of order."
    )


def _build_warc_header(row: dict) -> bytes:
    digest = row["payload_digest"]
    fields = {
        "WARC-Type": row["record_type"],
        "WARC-Record-ID": row["record_id"],
        "WARC-Date": row["captured_at"],
        "WARC-Target-URI": _UNSAFE_IN_URL.sub(
            lambda match: quote(match[0]), row["url"] or "about:blank"
        ),
        "WARC-Payload-Digest": digest
        and f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "WARC-Profile": row["refers_to"] and _REVISIT_PROFILE,
        "WARC-Refers-To": row["refers_to"],
        "Page-ID": row["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(_HTTP_HEADER) + row["stored_bytes"],
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode()


def list_archives(spark: SparkSession, pattern: str) -> DataFrame:
    """Return the ``path`` of each file that matches a glob pattern, without opening the files."""
    return (
        spark.read.format("binaryFile")
        .load(pattern)
        .selectExpr("_metadata.file_path AS path")
    )


def read_archives(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Stream the gzipped or uncompressed WARC files in the ``path`` column into rows of ``CHUNK_SCHEMA``.

    The payload is the content after the HTTP header, or the whole record block if there is no HTTP header. An empty
    payload produces one empty chunk. A truncated file or a SHA-1 checksum mismatch raises an error.
    """
    schema = StructType.fromDDL(CHUNK_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_bytes = [], 0
        for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
            for row in _read_archive(uri, chunk_bytes):
                buffer.append(row)
                n_bytes += len(row["data"])
                if n_bytes >= _BATCH_BYTES or len(buffer) >= _BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                    buffer, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return (
        archives.select("path")
        .repartition(max(archives.count(), 1))
        .mapInArrow(read_partition, schema)
    )


def _read_archive(uri: str, chunk_bytes: int) -> Iterator[dict]:
    fs, path = _locate(uri)
    with io.BufferedReader(fs.open_input_stream(path), buffer_size=1 << 20) as stream:
        while version := stream.readline(16):
            if version.isspace():
                continue
            if not version.startswith(b"WARC/"):
                raise ValueError(f"{uri} has {version!r} where a record should begin.")
            yield from _read_record(stream, chunk_bytes)


def _read_record(stream: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    fields = _read_header_fields(stream)
    stored_bytes = int(fields["content-length"])
    if fields.get("content-type", "").startswith("application/http"):
        while (line := stream.readline(stored_bytes)).strip():
            stored_bytes -= len(line)
        stored_bytes -= len(line)
    header = dict(
        record_id=fields.get("warc-record-id"),
        record_type=fields.get("warc-type"),
        page_id=int(fields["page-id"]) if "page-id" in fields else None,
        url=fields.get("warc-target-uri"),
        captured_at=fields.get("warc-date"),
        refers_to=fields.get("warc-refers-to"),
        payload_digest=_sha1_to_hex(fields.get("warc-payload-digest", "")),
        stored_bytes=stored_bytes,
    )
    should_verify = (
        header["payload_digest"]
        and header["record_type"] != "revisit"
        and "warc-truncated" not in fields
    )
    digest = hashlib.sha1(usedforsecurity=False)
    for chunk_no, start in enumerate(range(0, stored_bytes or 1, chunk_bytes)):
        end = min(start + chunk_bytes, stored_bytes)
        data = stream.read(end - start)
        digest.update(data)
        is_last = end == stored_bytes
        if len(data) < end - start or (
            is_last and should_verify and digest.hexdigest() != header["payload_digest"]
        ):
            raise ValueError(
                f"The payload of the record {header['record_id']} is damaged."
            )
        running_stats = dict(bytes_so_far=end, digest_so_far=digest.hexdigest())
        yield header | running_stats | dict(
            chunk_no=chunk_no, is_last=is_last, data=data
        )


def _read_header_fields(stream: BinaryIO) -> dict[str, str]:
    """Parse header fields into a dict keyed by lowercase name. Lines starting with whitespace are continuations."""
    fields, name = {}, b""
    while (line := stream.readline()).strip():
        if line[:1].isspace() and fields:
            fields[name] += b" " + line.strip()
        else:
            name, _, value = line.partition(b":")
            fields[name] = value.strip()
    if not line:
        raise ValueError("The archive ends inside a record's header.")
    return {
        name.lower().decode(): value.decode(errors="replace")
        for name, value in fields.items()
    }


def _sha1_to_hex(labelled_digest: str) -> str | None:
    algorithm, _, value = labelled_digest.lower().partition(":")
    if algorithm != "sha1":
        return None
    return base64.b32decode(value, casefold=True).hex() if len(value) == 32 else value


def describe_records(chunks: DataFrame) -> DataFrame:
    """Return one row per record read, with the ``payload_bytes`` and ``payload_digest`` of its full payload.

    Both are computed from the payload data. A revisit takes them from the response it refers to, and has that
    response's page id in ``refers_to_page_id``. These columns are null if the response is missing from ``chunks``.
    """
    payload_stats = named_columns(
        payload_bytes="bytes_so_far", payload_digest="digest_so_far"
    )
    header_cols = ["record_id", "record_type", "page_id", "url", "refers_to"]
    records = checkpoint(chunks.where("is_last").select(*header_cols, *payload_stats))
    non_revisits = records.where("record_type IS DISTINCT FROM 'revisit'")
    responses = non_revisits.dropDuplicates(["record_id"]).selectExpr(
        "record_id AS refers_to",
        "payload_bytes",
        "payload_digest",
        "page_id AS refers_to_page_id",
    )
    revisits = skew_safe_join(
        records.where("record_type = 'revisit'").select(header_cols),
        responses,
        "refers_to",
        "record_id",
    )
    return non_revisits.unionByName(revisits, allowMissingColumns=True)


def _qualify_uri(spark: SparkSession, directory: str) -> str:
    """Fully qualify a path as Spark would, so that one without a scheme doesn't resolve to each executor's local disk."""
    path = spark._jvm.org.apache.hadoop.fs.Path(directory)
    return (
        path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(path)
        .toUri()
        .toASCIIString()
    )


def _locate(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
