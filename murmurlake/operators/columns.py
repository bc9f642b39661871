"""Helpers for adding expensive columns to a DataFrame."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compute_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like `withColumn`, evaluating `expr` once per row regardless of downstream use.

    Catalyst inlines a projected expression into every filter that references it. It can't inline
    generator output, so the expression is wrapped in a single-element explode.
    """
    return df.withColumn(name, F.explode(F.array(expr)))
