"""Test WARC revisit records, chunked reads, third-party archives, and bounded memory usage."""

import gzip
import hashlib
import io
import shutil
import tracemalloc
from datetime import UTC, datetime
from itertools import accumulate

import pytest

from murmurlake.llm import files
from murmurlake.llm.warc import (
    archived_pages,
    parse_warc_stream,
    read_warc_chunks,
    resolve_revisits,
    write_warc,
)
from murmurlake.operators import lookup
from tests.llm.support import (
    generate_text,
    run_corpus_sql,
    table,
    collect_sorted_tuples,
    write_corpus,
)
from tests.support import assert_tables_equal


def record(kind, name, block, *fields):
    """Build a synthetic WARC record as a third-party writer might format it."""
    header_lines = [
        "WARC/1.0",
        f"warc-type:{kind}",
        f"WARC-Record-ID: <{name}>",
        *fields,
    ]
    header_lines.append(f"Content-Length: {len(block)}")
    return b"\r\n\r\n".join(["\r\n".join(header_lines).encode(), block, b""])


@pytest.mark.parametrize("broadcast_rows", [lookup.MAX_BROADCAST_ROWS, 0])
def test_large_duplicates_become_revisits_of_last_occurrence(
    spark, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_ROWS", broadcast_rows)
    bodies = [
        "é" * 500,
        "x" * 999,
        None,
        "",
        "WARC/1.1\r\n\r\n" * 100,
        generate_text(0, 50_000),
    ]
    pages = [(n, f"https://example.org/{n}", html) for n, html in enumerate(bodies * 3)]
    data_dir = write_corpus(tmp_path, pages=pages)
    archived_df = archived_pages(spark, data_dir)
    revisits = dict(
        collect_sorted_tuples(
            archived_df.filter("record_type = 'revisit'"), "page_id", "refers_to"
        )
    )
    assert revisits == {0: 12, 6: 12, 4: 16, 10: 16, 5: 17, 11: 17}
    assert_tables_equal(archived_df, run_corpus_sql("archived_pages", data_dir))


def test_chunks_reassemble_into_payload_and_include_running_digest(spark, tmp_path):
    html = "😀" * 250
    path = tmp_path / "new archives"
    pages_df = table(
        spark, [(1, "https://example.org/a b\r\nWARC-Type: forged", html)], "pages"
    )
    write_warc(pages_df, str(path), captured_at=datetime(2026, 3, 2, tzinfo=UTC))
    (archive,) = path.glob("*.warc.gz")
    shutil.copy(archive, path / "left-by-a-lost-task.warc.gz")

    chunks = (
        read_warc_chunks(spark, str(path), chunk_bytes=250)
        .orderBy("chunk_no")
        .collect()
    )
    prefixes = list(accumulate(bytes(chunk.data) for chunk in chunks))
    assert prefixes[-1] == html.encode()
    assert [(chunk.payload_bytes, chunk.payload_digest) for chunk in chunks] == [
        (len(prefix), hashlib.sha1(prefix).hexdigest()) for prefix in prefixes
    ]
    assert [chunk.digest_matches for chunk in chunks] == [None, None, None, True]
    assert (chunks[0].record_type, chunks[0].http_head[:12]) == (
        "response",
        b"HTTP/1.1 200",
    )
    assert chunks[0].headers["warc-date"] == "2026-03-02T00:00:00Z"


def test_large_partition_splits_into_size_limited_archives_for_parallel_reads(
    spark, tmp_path, monkeypatch
):
    pages = [(n, None, generate_text(n, 100)) for n in range(200)]
    path = tmp_path / "archives"
    write_warc(table(spark, pages, "pages").coalesce(1), str(path), archive_bytes=4000)
    sizes = [archive.stat().st_size for archive in path.glob("*.warc.gz")]
    assert len(sizes) > 20 and max(sizes) < 5000

    monkeypatch.setattr(files, "TASK_BYTES", 4000)
    chunks_df = read_warc_chunks(spark, str(path)).selectExpr(
        "*", "spark_partition_id() AS task"
    )
    rows = chunks_df.collect()
    assert sorted(bytes(row.data).decode() for row in rows) == sorted(
        html for *_, html in pages
    )
    assert len({row.task for row in rows}) == len(sizes)


def test_null_id_duplicates_become_revisits_and_repeated_rows_are_preserved(
    spark, tmp_path
):
    pages = [(page_id, None, "x" * 1000) for page_id in (None, 1, 1, 2, 2)]
    write_warc(
        table(spark, [*pages, (None, None, None)], "pages"), str(tmp_path / "archives")
    )
    records_df = resolve_revisits(read_warc_chunks(spark, str(tmp_path / "archives")))
    assert collect_sorted_tuples(
        records_df, "record_type", "headers.page-id", "payload_bytes"
    ) == [
        *[("response", "2", 1000)] * 2,
        ("response", None, 0),
        *[("revisit", "1", 1000)] * 2,
        ("revisit", None, 1000),
    ]


def test_reads_uncompressed_and_gzipped_third_party_archives(spark, tmp_path):
    bad_digest_headers = (
        "Content-Type: application/http",
        "WARC-Payload-Digest: sha1:AAAA",
    )
    (tmp_path / "a +%20.warc").write_bytes(
        record("warcinfo", "info", b"software: test", "Note: folded\r\n over two lines")
        + record("response", "page", b"HTTP/1.0 200 OK\n\nbody", *bad_digest_headers)
    )
    targets = ("page", "gone")
    revisits = (
        record("revisit", f"to {n}", b"", f"WARC-Refers-To: <{n}>") for n in targets
    )
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, revisits)))
    records_df = resolve_revisits(read_warc_chunks(spark, str(tmp_path)))
    assert collect_sorted_tuples(
        records_df, "record_id", "payload_bytes", "digest_matches", "headers.note"
    ) == [
        ("<info>", 14, None, "folded over two lines"),
        ("<page>", 4, False, None),
        ("<to gone>", None, None, None),
        ("<to page>", 4, None, None),
    ]

    (tmp_path / "c.warc.gz").write_bytes(
        gzip.compress(record("resource", "cut", b"x" * 99))[:-20]
    )
    with pytest.raises(Exception, match="Damaged archive .*c.warc.gz"):
        read_warc_chunks(spark, str(tmp_path)).collect()


@pytest.mark.parametrize(
    "damaged",
    [b"<html>", b"WARC/1.1\r\n\r\n", record("resource", "cut", b"payload")[:-6]],
)
def test_rejects_malformed_record(damaged):
    with pytest.raises(ValueError, match="record"):
        list(parse_warc_stream(io.BytesIO(damaged)))


def test_streams_large_payload_with_bounded_memory():
    payload = b"0123456789" * 5_000_000
    compressed = gzip.compress(record("resource", "large", payload), 1)
    tracemalloc.start()
    try:
        chunks = parse_warc_stream(gzip.GzipFile(fileobj=io.BytesIO(compressed)))
        (last_chunk,) = (chunk for chunk in chunks if chunk["is_last"])
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert last_chunk["payload_digest"] == hashlib.sha1(payload).hexdigest()
    assert peak_bytes < len(payload) / 25
