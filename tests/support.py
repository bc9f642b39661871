"""Test helpers for building small tables and comparing results with reference SQL in DuckDB."""

import json
import math
import os
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from itertools import groupby
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

import murmurlake
from murmurlake.lake import Lake
from murmurlake.operators.firehose import POST_TYPE
from murmurlake.schemas import SCORED_POST_SCHEMA, TABLE_SCHEMAS
from murmurlake.sources.storage import create_literal_df
from murmurlake.streaming.runner import Stream

PACKAGE = Path(murmurlake.__file__).parent
MONDAY = datetime(2026, 3, 2, tzinfo=UTC)


def dataset_path(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def at(**timedelta_kwargs: float) -> datetime:
    return MONDAY + timedelta(**timedelta_kwargs)


def post(offset: int, text: str | None = "spark", **columns: Any) -> dict[str, Any]:
    """Build a synthetic post that arrives `offset` seconds (modulo 10**6) after `MONDAY`."""
    return {
        "event_id": f"e{offset}",
        "source": "test",
        "author_id": "someone",
        "timestamp": "2026-03-02T00:00:00Z",
        "text": text,
        "language": "en",
        "topic": "posts",
        "partition": 0,
        "offset": offset,
        "kafka_timestamp": at(seconds=offset % 10**6),
        "sentiment": "neutral",
        "sentiment_score": 0.5,
        **columns,
    }


def payload(
    rkey: Any,
    text: Any = "spark",
    *,
    did="a",
    operation="create",
    time_us=1,
    **record: Any,
) -> str:
    """Build a synthetic firehose JSON payload for a post commit."""
    commit = {"operation": operation, "collection": POST_TYPE, "rkey": rkey}
    if operation != "delete":
        commit["record"] = {"$type": POST_TYPE, "text": text, **record}
    return json.dumps(
        {"did": did, "time_us": time_us, "kind": "commit", "commit": commit}
    )


def messages(payloads: Iterable[str], first_id: int = 0) -> list[dict[str, Any]]:
    return [
        {
            "message_id": message_id,
            "received_at": at(seconds=message_id),
            "payload": text,
        }
        for message_id, text in enumerate(payloads, first_id)
    ]


def records(
    values: Iterable[bytes | None], first_offset: int = 0
) -> list[dict[str, Any]]:
    return [
        {
            "topic": "posts",
            "partition": 0,
            "offset": n,
            "timestamp": at(seconds=n),
            "value": value,
        }
        for n, value in enumerate(values, first_offset)
    ]


def frame(
    spark: SparkSession, rows: Sequence[Mapping], schema=SCORED_POST_SCHEMA
) -> DataFrame:
    return create_literal_df(
        spark, rows, TABLE_SCHEMAS[schema] if isinstance(schema, str) else schema
    )


def texts(spark: SparkSession, strings: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame with one post per text and sequential `offset` values."""
    return frame(spark, [post(offset, text) for offset, text in enumerate(strings)])


def collect_by_offset(posts_df: DataFrame, column: Column | str) -> list:
    """Collect a column's values in ascending offset order."""
    return posts_df.orderBy("offset").select(column).toArrow().column(0).to_pylist()


def words(text: str) -> list[str]:
    """Tokenize text into lowercase alphabetic words without using Spark."""
    return [
        "".join(chars)
        for is_letter, chars in groupby(text.lower(), str.isalpha)
        if is_letter
    ]


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns as sorted tuples, or as scalars if only one column is given."""
    rows = _sorted_rows((df.select(*columns) if columns else df).toArrow())
    return [row[0] for row in rows] if len(columns) == 1 else rows


def add(lake: Lake, table_name: str, rows: Sequence[Mapping]) -> None:
    lake.table(table_name).append(frame(lake.spark, rows, table_name).coalesce(2))


def catch_up(lake: Lake, start_stream: Callable[[Lake], Stream]) -> Stream:
    """Start a streaming job from its checkpoint and wait until all available input is processed."""
    stream = start_stream(lake)
    stream.wait()
    return stream


def uncommit_last_batch(lake: Lake, job_name: str) -> None:
    """Simulate a mid-batch crash by deleting the checkpoint's latest commit log entry."""
    (commits_dir,) = Path(lake.checkpoint(job_name).path).rglob("commits")
    last_commit = max(
        commits_dir.glob("[0-9]*"), key=lambda file: int(file.name.partition(".")[0])
    )
    for file in commits_dir.glob(f"*{last_commit.name}*"):
        file.unlink()


def state_rows(stream: Stream) -> int:
    return sum(
        operator["numRowsTotal"]
        for operator in stream.query.lastProgress["stateOperators"]
    )


def write_tables(data_dir: Path, **tables: Sequence[Mapping]) -> str:
    for name, rows in tables.items():
        table = pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[name]))
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def run_sql(name: str, data_dir: str) -> pa.Table:
    """Run one of the package's SQL files in DuckDB against the Parquet tables in `data_dir`."""
    (sql_file,) = PACKAGE.rglob(f"{name}.sql")
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table_name in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{table_name}.parquet"
            if path.exists():
                connection.read_parquet(str(path)).create_view(table_name)
        return connection.sql(sql_file.read_text(encoding="utf-8")).to_arrow_table()


def assert_tables_equal(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and allowing floating-point error."""
    actual_table = actual.toArrow()
    assert [
        (field.name, _normalize_type(field.type)) for field in actual_table.schema
    ] == [(field.name, _normalize_type(field.type)) for field in expected.schema]
    assert actual_table.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual_table), _sorted_rows(expected)
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} differs from {expected_row}"


def _normalize_type(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list of {data_type.value_type}"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def _values_match(ours: Any, theirs: Any) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        both_nan = math.isnan(ours) and math.isnan(theirs)
        return both_nan or math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-12)
    return ours == theirs


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_key_indices = sorted(
        range(table.num_columns),
        key=lambda index: pa.types.is_floating(table.field(index).type),
    )
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in sort_key_indices]
    )
