"""Test token file round trips against the tokenizer, frame layout, and corruption detection."""

import os
import shutil
import struct
import zlib
from itertools import accumulate
from unittest.mock import Mock

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from murmurlake.llm import token_records
from murmurlake.llm.token_records import (
    frame,
    read_token_records,
    token_record_manifest,
    decode_frames,
    write_token_records,
)
from murmurlake.session import configured
from tests.llm.support import (
    sort_rows,
    make_edge_case_documents,
    generate_text,
    read_stored_rows,
    table,
)
from tests.support import dataset_path

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def tokenizer_file(name="word_bpe_49k"):
    return f"{os.environ['TOKENIZER_DIR']}/{name}.json"


def encode_to_bytes(texts, end_id=1, name="word_bpe_49k"):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [
        np.array([*encoding.ids, end_id], "<u4").tobytes() for encoding in encodings
    ]


def test_manifest_matches_full_text_tokenization(spark):
    doc_ids, texts = zip(
        *sorted(
            read_stored_rows(dataset_path("sf0.001"), "documents", "doc_id", "text")
        )
    )
    sequences = encode_to_bytes(texts)
    lengths = [len(ids) // 4 for ids in sequences]
    expected = zip(
        doc_ids, accumulate(lengths, initial=0), lengths, map(zlib.crc32, sequences)
    )
    assert token_record_manifest(spark, dataset_path("sf0.001")).collect() == list(
        expected
    )


@pytest.mark.parametrize(
    ("name", "by_word", "end_id"),
    [("word_bpe_49k", True, 1), ("byte_bpe_50k", False, 70_000)],
)
def test_edge_case_rows_round_trip_in_sorted_or_shuffled_order(
    spark, tmp_path, name, by_word, end_id
):
    rows = make_edge_case_documents() + [
        (n, f"It's  {generate_text(n, n)}<|endoftext|> ́x") for n in range(60)
    ]
    path = str(tmp_path / "token files")
    with configured(spark, NO_COALESCE_CONF):
        write_token_records(
            table(spark, rows), path, tokenizer_file(name), end_id, by_word
        )
    files = sorted((tmp_path / "token files" / "records").iterdir())
    assert len(files) > 1
    shutil.copy(
        files[0], files[0].with_name("part-0000000-left-by-a-lost-task.records")
    )

    records = read_token_records(spark, path).collect()
    doc_ids, texts = zip(*rows)
    expected = sort_rows(zip(doc_ids, encode_to_bytes(texts, end_id, name)))
    assert sort_rows((row.doc_id, bytes(row.ids)) for row in records) == expected
    assert [row.doc_id for row in records] == sorted(
        doc_ids, key=lambda n: (n is None, n or 0)
    )
    start_offsets = accumulate((row.n_tokens for row in records[:-1]), initial=0)
    assert [row.start for row in records] == list(start_offsets)

    shuffled, same_seed_rows, other_seed_rows = (
        read_token_records(spark, path, seed).collect() for seed in (1, 1, 2)
    )
    assert shuffled == same_seed_rows != other_seed_rows and shuffled != records
    assert sorted(shuffled, key=lambda row: row.start) == records


def test_read_tasks_scale_with_data_size_and_open_each_file_once(
    spark, tmp_path, monkeypatch
):
    documents_df = table(spark, [(n, generate_text(n, 20)) for n in range(200)])
    write_token_records(documents_df, str(tmp_path), tokenizer_file(), 1)
    index = pq.read_table(tmp_path / "index")
    monkeypatch.setattr(
        "murmurlake.llm.files.TASK_BYTES", sum(index["size"].to_pylist()) // 20
    )
    partition_ids = (
        read_token_records(spark, str(tmp_path), 1)
        .selectExpr("spark_partition_id()")
        .collect()
    )
    assert len(partition_ids) == 200 and len(set(partition_ids)) >= 20

    open_file_spy = Mock(wraps=token_records.open_file)
    monkeypatch.setattr(token_records, "open_file", open_file_spy)
    (sampled_batch,) = index.take(
        np.random.default_rng(0).permutation(200)[:90]
    ).to_batches()
    payloads = token_records._read_payloads(f"file:{tmp_path}/records", sampled_batch)
    doc_ids = [int.from_bytes(payload[:8], "little") for payload in payloads]
    assert doc_ids == sampled_batch["doc_id"].to_pylist()
    assert open_file_spy.call_count == len(sampled_batch["file"].unique())


def test_frame_encodes_length_and_payload_with_masked_checksums():
    def masked_crc32(data):
        crc = zlib.crc32(data)
        return (crc // 2**15 + crc % 2**15 * 2**17 + 0xA282EAD8) % 2**32

    length = struct.pack("<Q", 3)
    assert frame(b"abc") == struct.pack(
        "<8sI3sI", length, masked_crc32(length), b"abc", masked_crc32(b"abc")
    )


@given(st.lists(st.binary(), min_size=1), st.data())
def test_frames_round_trip_and_detect_bit_flips_and_truncation(payloads, data):
    encoded = bytearray(b"".join(map(frame, payloads)))
    assert list(map(bytes, decode_frames(encoded))) == payloads
    with pytest.raises(ValueError, match="Damaged"):
        list(decode_frames(encoded[: -data.draw(st.integers(1, 15))]))
    encoded[data.draw(st.integers(0, len(encoded) - 1))] ^= 1 << data.draw(
        st.integers(0, 7)
    )
    with pytest.raises(ValueError, match="Damaged"):
        list(decode_frames(encoded))


def test_rejects_overwrite_and_reports_truncated_file_name(spark, tmp_path):
    documents_df = table(spark, [(1, "some text")])
    write_token_records(documents_df, str(tmp_path), tokenizer_file(), 1)
    with pytest.raises(FileExistsError):
        write_token_records(documents_df, str(tmp_path), tokenizer_file(), 1)
    (file,) = (tmp_path / "records").iterdir()
    file.write_bytes(b"")
    with pytest.raises(Exception, match=file.name):
        read_token_records(spark, str(tmp_path)).collect()


def test_by_word_mode_rejects_whitespace_sensitive_tokenizer(spark, tmp_path):
    args = table(spark, [(1, "a b")]), str(tmp_path), tokenizer_file("byte_bpe_50k"), 1
    with pytest.raises(Exception, match="reads white space"):
        write_token_records(*args, by_word=True)
