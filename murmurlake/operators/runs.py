"""Merging consecutive hours into intervals (gaps and islands)."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from murmurlake.functions.dates import SECONDS_PER_HOUR


def merge_consecutive_hours(
    hourly_df: DataFrame, key: str, name: str, sum_columns: Iterable[str]
) -> DataFrame:
    """Merge each run of consecutive hours into a row with `<name>_start`, `<name>_end` and sums.

    Expects one input row per key and `hour`.
    """
    # Within a run, the hour and row number both increase by one, so their difference identifies it.
    row_number = F.row_number().over(Window.partitionBy(key).orderBy("hour"))
    with_run_id_df = hourly_df.withColumn(
        "run", F.unix_seconds("hour") / SECONDS_PER_HOUR - row_number
    )
    runs = with_run_id_df.groupBy(key, "run").agg(
        F.min("hour").alias(f"{name}_start"),
        F.timestamp_seconds(F.max(F.unix_seconds("hour")) + SECONDS_PER_HOUR).alias(
            f"{name}_end"
        ),
        *(F.sum(column).alias(column) for column in sum_columns),
    )
    return runs.drop("run")
