"""Aggregates and ratios shared across reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from murmurlake.schemas import LABELS


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(column), F.lit(0))


def sums_by(rows: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Group by `keys` and sum each measure, preserving its column name."""
    return rows.groupBy(*keys).agg(
        *(F.expr(f"sum(`{name}`) AS `{name}`") for name in measures)
    )


def divide_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either value is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def share_of_group(count_col: str, *keys: str) -> Column:
    """Return each row's fraction of its group total. Intended for pre-aggregated report rows."""
    return F.col(count_col) / F.sum(count_col).over(Window.partitionBy(*keys))


def label_counts(weight: Column | None = None) -> list[Column]:
    """Build the `positive`, `neutral` and `negative` count aggregates, optionally weighted."""
    weight = F.lit(1) if weight is None else weight
    return [
        total(F.when(F.col("sentiment") == label, weight)).alias(label)
        for label in LABELS
    ]


def polarity() -> Column:
    """Map sentiment to 1 for positive, -1 for negative and 0 otherwise."""
    return F.expr(
        "CASE sentiment WHEN 'positive' THEN 1 WHEN 'negative' THEN -1 ELSE 0 END"
    )
