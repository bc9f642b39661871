"""Row numbering and top-N selection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_position(
    df: DataFrame, order_by: Sequence[Column | str], within: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number as `position`.

    Intended for report-sized data, since each window partition is sorted in a single task.
    """
    window = Window.partitionBy(*within).orderBy(*order_by)
    return df.withColumn("position", F.row_number().over(window))


def top_n_per_group(
    df: DataFrame,
    limit: int,
    order_by: Sequence[Column | str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Return the first `limit` rows of each group, with their `position`.

    Safe on groups of any size: Spark applies the limit in every task before the shuffle.
    """
    return with_position(df, order_by, within).filter(F.col("position") <= limit)
