"""Copy stored layers into open-format tables and inspect them with a plain Spark reader."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmurlake.functions.measures import total
from murmurlake.lake import Lake
from murmurlake.operators.marts import MARTS
from murmurlake.schemas import LAYER_TABLES
from murmurlake.settings import LAYER_PATHS
from murmurlake.streaming.gold import start_gold
from murmurlake.streaming.replay import Replay
from murmurlake.streaming.runner import Stream, start_append_stream


def start_copying(source: Lake, target: Lake, name: str) -> Stream:
    """Append a table's rows unchanged from `source` to `target`, regardless of table format."""
    job_name = f"copy_{name}"
    return start_append_stream(
        source, job_name, source.stream(name, job_name), target.table(name)
    )


def describe_open_table(
    spark: SparkSession, root: str, path: str, table_format: str
) -> DataFrame:
    """Read a table by path and format only, and return its columns, row count and post count."""
    df = spark.read.format(table_format).load(f"{root}/{path}")
    post_count = total("post_count") if "post_count" in df.columns else F.count("*")
    return df.agg(
        F.lit(path).alias("table_path"),
        F.lit(sorted(df.columns)).alias("column_names"),
        F.count("*").alias("row_count"),
        post_count.alias("post_count"),
    )


def lake_open_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the three layers into open-format tables, refresh the marts and describe each table."""
    lake = Lake.scratch(spark, data_dir, live=True, refresh_seconds=0)
    if not lake.settings.has_open_tables:
        raise ValueError(
            "Set table_format to the format that the open tables should have"
        )
    for name in LAYER_TABLES:
        gold_jobs = [lambda _: start_gold(lake)] if name == "sentiment_events" else []
        Replay(spark, data_dir, name).through(
            partial(start_copying, target=lake, name=name), *gold_jobs
        )
    if lake.gold.versions.latest() is None:
        lake.gold.update_open_marts()
    root = lake.settings.root
    table_format = lake.settings.table_format
    paths = [
        *(LAYER_PATHS[name] for name in LAYER_TABLES),
        *(f"gold/{name}" for name in MARTS),
    ]
    return reduce(
        DataFrame.union,
        (describe_open_table(spark, root, path, table_format) for path in paths),
    )
