"""Web archive (WARC 1.1) writer with revisit-based deduplication, and a chunked reader.

The reader loads archives into a chunked record table. Payloads of any size are streamed as rows
keyed by `record_id` and `chunk_no`, each with the cumulative payload length and SHA-1. Tasks never
need a whole record in memory, and a record's last row has the length and digest of the full payload.
"""

import gzip
import hashlib
import io
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterable, Iterator, Mapping
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from string import punctuation
from typing import Any, BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from murmurlake.llm.corpus import read_corpus_table, materialize
from murmurlake.llm.files import (
    BUFFER_BYTES,
    TASK_BYTES,
    TaskFile,
    create_output_dir,
    open_file,
    estimate_read_tasks,
)
from murmurlake.llm.groups import SaltedGroups
from murmurlake.llm.words import BLOCK_BYTES
from murmurlake.operators.lookup import join_lookup
from murmurlake.sources.storage import Folder, create_scratch_folder

CHUNK_BYTES = 64 * 2**10
# Header blocks are buffered in memory, so a larger one is treated as corrupt.
MAX_HEADER_BYTES = 2**20

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MANIFEST_NAME = "_manifest"
_CHUNK_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "chunk_no": pa.int64(),
        "is_last": pa.bool_(),
        "record_type": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.binary(),
        "data": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "digest_matches": pa.bool_(),
    }
)


def write_warc(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
    archive_bytes: int = TASK_BYTES,
) -> None:
    """Write one record per page (`page_id`, `url`, `html`) into `.warc.gz` files in a new folder.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest
    id is written as a response and the others as revisit records. Rows tied for that id are all
    responses, and null ids sort lowest. Null html becomes an empty payload, and a null URL is
    written as `about:blank`. Other columns are ignored. Each record is a separate gzip member.
    Empty input produces no archives.

    Archives are not splittable, so the writer rolls over to a new file after the record that
    reaches `archive_bytes`, regardless of how the pages are partitioned.
    """
    payload = F.coalesce(pages["html"], F.lit("")).cast("binary")
    hashed_pages = pages.select(
        pages["page_id"].cast("long").alias("page_id"),
        "url",
        payload.alias("payload"),
        F.sha1(payload).alias("digest"),
    )
    revisit_candidates = hashed_pages.where(F.length("payload") >= min_revisit_bytes)
    digest_groups = revisit_candidates.groupBy("digest").agg(
        F.max("page_id").alias("original"), F.count("*").alias("n")
    )
    folder = Folder(pages.sparkSession, path)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(
        _write_archives, create_output_dir(folder), date, archive_bytes
    )
    with materialize(digest_groups.where("n > 1").drop("n")) as duplicates:
        manifest = join_lookup(hashed_pages, duplicates, ["digest"], "left").mapInArrow(
            write_partition, "file string"
        )
        manifest.write.parquet((folder / _MANIFEST_NAME / "files").path)


def _write_archives(
    folder: str, date: str, archive_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    records = (
        _serialize_record(page, memoryview(payload.as_buffer()), date)
        for batch in batches
        for page, payload in zip(
            batch.drop_columns("payload").to_pylist(), batch["payload"]
        )
    )
    for first_record in records:
        bytes_written = 0
        with TaskFile(folder, ".warc.gz") as file:
            for record_chunks in chain([first_record], records):
                compressor = zlib.compressobj(level=3, wbits=31)
                bytes_written += sum(
                    file.write(compressor.compress(chunk)) for chunk in record_chunks
                )
                bytes_written += file.write(compressor.flush())
                if bytes_written >= archive_bytes:
                    break
        yield pa.record_batch({"file": [file.name]})


def _serialize_record(
    page: Mapping[str, Any], payload: memoryview, date: str
) -> Iterator[bytes]:
    def make_record_id(page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, str((page_id, page['digest']))).urn}>"

    is_revisit = page["original"] not in (None, page["page_id"])
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    http_head = _encode_header_block("HTTP/1.1 200 OK", http_fields)
    body = payload[:0] if is_revisit else payload
    warc_fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=punctuation),
        "WARC-Payload-Digest": f"sha1:{b32encode(bytes.fromhex(page['digest'])).decode()}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": make_record_id(page["original"]) if is_revisit else None,
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_head) + len(body),
    }
    yield _encode_header_block("WARC/1.1", warc_fields) + http_head
    for start in range(0, len(body), CHUNK_BYTES):
        yield body[start : start + CHUNK_BYTES]
    yield b"\r\n\r\n"


def _encode_header_block(first_line: str, fields: Mapping[str, Any]) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines, "", ""]).encode()


def read_warc_chunks(
    spark: SparkSession, path: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read the `.warc` and `.warc.gz` files at `path` into a chunked record table.

    Every record has at least one row, with at most `chunk_bytes` of its payload in `data`. Keys in
    `headers` are lowercased. For an HTTP message, the payload is the raw bytes after `http_head`.
    On the last row, `digest_matches` indicates whether the payload matches the record's declared
    SHA-1; it is null if there is none to verify. A corrupt archive fails the job with an error
    that includes its path.
    """
    folder = Folder(spark, path)
    if (folder / _MANIFEST_NAME).exists():
        manifest = spark.read.parquet((folder / _MANIFEST_NAME / "files").path)
        archives = manifest.select(
            F.concat(F.lit(f"{folder.uri}/"), "file").alias("path")
        )
        total_bytes = folder.size()
    else:
        options = {"pathGlobFilter": "*.{warc,warc.gz}", "recursiveFileLookup": True}
        archives = spark.read.format("binaryFile").options(**options).load(path)
        total_bytes = archives.agg(F.sum("length")).first()[0] or 0
    partitioned_paths = archives.select("path").repartitionByRange(
        estimate_read_tasks(spark, total_bytes), "path"
    )
    return partitioned_paths.mapInArrow(
        partial(_read_archives, chunk_bytes), from_arrow_schema(_CHUNK_SCHEMA)
    )


def _read_archives(
    chunk_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path in batch["path"].to_pylist():
            with io.BufferedReader(open_file(path), BUFFER_BYTES) as file:
                stream = (
                    gzip.GzipFile(fileobj=file, mode="rb")
                    if path.endswith(".gz")
                    else file
                )
                try:
                    yield from _batch_chunks(parse_warc_stream(stream, chunk_bytes))
                except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
                    raise ValueError(f"Damaged archive {path}: {error}") from error


def _batch_chunks(chunks: Iterable[dict[str, Any]]) -> Iterator[pa.RecordBatch]:
    rows, batch_bytes = [], 0
    for chunk in chunks:
        rows.append(chunk)
        batch_bytes += (
            len(chunk["data"])
            + len(chunk["http_head"] or b"")
            + len(str(chunk["headers"]))
        )
        if batch_bytes >= BLOCK_BYTES:
            yield pa.RecordBatch.from_pylist(rows, _CHUNK_SCHEMA)
            rows, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _CHUNK_SCHEMA)


def parse_warc_stream(
    stream: BinaryIO, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[dict[str, Any]]:
    """Parse an uncompressed WARC stream, yielding one row per payload chunk."""
    while version_line := stream.readline(MAX_HEADER_BYTES):
        if version_line.isspace():
            continue
        if not version_line.startswith(b"WARC/"):
            raise ValueError(f"a record starts with {version_line[:40]!r}")
        headers = _parse_header_fields(_read_header_block(stream, MAX_HEADER_BYTES))
        if not headers.get("content-length", "").isdigit():
            raise ValueError("a record states no length")
        size = int(headers["content-length"])
        http_head = None
        if headers.get("content-type", "").lower().startswith("application/http"):
            http_head = _read_header_block(stream, min(size, MAX_HEADER_BYTES))
            size -= len(http_head)
        yield from _read_payload_chunks(stream, headers, http_head, size, chunk_bytes)


def _read_payload_chunks(
    stream: BinaryIO,
    headers: dict[str, str],
    http_head: bytes | None,
    size: int,
    chunk_bytes: int,
) -> Iterator[dict[str, Any]]:
    algorithm, _, expected_digest = (
        headers.get("warc-payload-digest", "").lower().partition(":")
    )
    can_verify = algorithm == "sha1" and headers.get("warc-type") != "revisit"
    hasher = hashlib.sha1()
    for chunk_no, start in enumerate(range(0, max(size, 1), chunk_bytes)):
        end = min(start + chunk_bytes, size)
        data = stream.read(end - start)
        if len(data) < end - start:
            raise ValueError("a record is cut off")
        hasher.update(data)
        encoded_digests = (
            hasher.hexdigest(),
            b32encode(hasher.digest()).decode().lower(),
        )
        yield {
            "record_id": headers.get("warc-record-id"),
            "chunk_no": chunk_no,
            "is_last": end == size,
            "record_type": headers.get("warc-type"),
            "headers": headers,
            "http_head": None if chunk_no else http_head,
            "data": data,
            "payload_bytes": end,
            "payload_digest": encoded_digests[0],
            "digest_matches": (
                expected_digest in encoded_digests
                if can_verify and end == size
                else None
            ),
        }


def _read_header_block(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read up to and including the first blank line, stopping early at `max_bytes`."""
    header_block = bytearray()
    while line := stream.readline(max_bytes - len(header_block)):
        header_block += line
        if line in (b"\r\n", b"\n"):
            break
    if len(header_block) >= MAX_HEADER_BYTES:
        raise ValueError("a header block doesn't end")
    return bytes(header_block)


def _parse_header_fields(header_block: bytes) -> dict[str, str]:
    text = header_block.decode(errors="replace").replace("\r\n", "\n")
    unfolded = text.replace("\n\t", " ").replace("\n ", " ")
    fields: dict[str, str] = {}
    for line in filter(None, unfolded.split("\n")):
        name, _, value = line.partition(":")
        name, value = name.strip().lower(), value.strip()
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def resolve_revisits(chunks: DataFrame) -> DataFrame:
    """Return one row per record, resolving revisits to the referenced payload's size and digest.

    `original_headers` holds the referenced record's headers. All three columns are null if that
    record is missing from the archives.
    """
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    original_id = F.when(is_revisit, F.col("headers")["warc-refers-to"]).otherwise(
        F.col("record_id")
    )
    metadata = F.struct("payload_bytes", "payload_digest", "headers")
    records = chunks.where("is_last").select(
        "record_id",
        "record_type",
        "digest_matches",
        metadata.alias("own"),
        original_id.alias("holder"),
    )
    groups = SaltedGroups(materialize(records).frame, "holder", F.col("record_id"))
    originals = groups.totals(
        original=F.first(F.when(~is_revisit, F.col("own")), ignorenulls=True),
        revisits=F.count_if(is_revisit),
    )
    resolved_metadata = F.when(is_revisit, F.col("original")).otherwise(F.col("own"))
    return groups.join(originals.where("revisits > 0"), "left").select(
        "record_id",
        "record_type",
        "own.headers",
        resolved_metadata["payload_bytes"].alias("payload_bytes"),
        resolved_metadata["payload_digest"].alias("payload_digest"),
        "digest_matches",
        F.when(is_revisit, F.col("original.headers")).alias("original_headers"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives, read them back in chunks and return one row per page."""
    path = (create_scratch_folder(spark) / "archives").path
    write_warc(read_corpus_table(spark, data_dir, "pages"), path)
    return resolve_revisits(read_warc_chunks(spark, path)).select(
        F.col("headers")["page-id"].cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("original_headers")["page-id"].cast("long").alias("refers_to"),
    )
