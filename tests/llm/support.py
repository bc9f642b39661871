"""Helpers to build small synthetic corpora and run the SQL equivalents of the corpus queries."""

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import PACKAGE

LONG = pa.int64()
INT = pa.int32()
TEXT = pa.string()
SCHEMAS = {
    "documents": {
        "doc_id": LONG,
        "text": TEXT,
        "lang": TEXT,
        "source": TEXT,
        "n_chars": LONG,
    },
    "benchmark": {"item_id": LONG, "text": TEXT},
    "labels": {"doc_id": LONG, "quality": INT, "toxic": INT},
    "pages": {"page_id": LONG, "url": TEXT, "html": TEXT},
    "conversations": {"conv_id": LONG, "turn": LONG, "role": TEXT, "text": TEXT},
}

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    *(
        "key",
        "row",
        "salt",
        "_salt",
        "digest",
        "size",
        "count",
        "n",
        "kept",
        "score",
        "spans",
    ),
    *("cell", "rate", "copies", "tokens", "words", "node", "original", "part", "a.b"),
)

_ASCII_LOWERCASE_MAP = str.maketrans(ascii_uppercase, ascii_lowercase)


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWERCASE_MAP)


def split_lowercase_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))


def generate_text(seed: int, num_words: int, vocab_size: int = 10**6) -> str:
    """Generate random words. With a large vocabulary, texts from different seeds rarely overlap."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return null/empty/blank/Unicode/long texts, null/repeated/extreme IDs and a duplicate row."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c"),
        (903, "É ΣΑΣ İ 😀 é a b c \x00 \x1f"),
        (904, generate_text(904, 60_000)),
        (905, generate_text(905, 30)),
        (905, generate_text(905, 30)),
        (905, generate_text(906, 30)),
        (None, generate_text(907, 30)),
        (None, None),
        (-(2**63), "least"),
        (2**63 - 1, "GREATEST"),
    ]


def make_arrow_table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from tuples, filling omitted trailing columns with nulls."""
    schema = pa.schema(SCHEMAS[name])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def table(
    spark: SparkSession, rows: Iterable[Sequence], name: str = "documents"
) -> DataFrame:
    """Build a multi-partition DataFrame with an extra column for each conflicting name."""
    df = spark.createDataFrame(make_arrow_table(name, rows)).repartition(3)
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("mine")))


def write_corpus(output_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write all corpus tables as Parquet and return the directory. Omitted tables are empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def read_stored_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
    return list(zip(*arrow_table.to_pydict().values()))


def run_corpus_sql(name: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for view in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{view}.parquet").create_view(view)
        return connection.sql(
            (PACKAGE / "llm" / f"{name}.sql").read_text()
        ).to_arrow_table()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def sort_rows(rows: Iterable) -> list:
    return sorted(rows, key=repr)


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows(map(tuple, df.select(*columns).collect()))
