"""Approximate frequent-item (heavy hitter) detection without counting every distinct value."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A frequent-items sketch of this size overcounts by at most 3.5 / 16,384 of all rows.
MAX_TRACKED_ITEMS = 10_000
# Per-task sketches are first merged into this many groups, so no single task merges them all.
MERGE_GROUPS = 256


def find_frequent_values(df: DataFrame, column: Column, min_share: float) -> DataFrame:
    """Return non-null values (`item`) whose estimated `count` is at least `min_share` of `total`.

    There are no false negatives, and the error bound holds regardless of row order.
    """
    merge_group = F.pmod(F.spark_partition_id(), F.lit(MERGE_GROUPS))
    items = df.select(column.alias("item")).dropna().withColumn("group", merge_group)
    partial_sketches = items.groupBy("group").agg(
        F.count("*").alias("rows"),
        F.expr(f"approx_top_k_accumulate(item, {MAX_TRACKED_ITEMS}) AS sketch"),
    )
    # Group by a constant so empty input yields no rows instead of an empty sketch of unknown type.
    merged_sketch = partial_sketches.groupBy(F.lit(True)).agg(
        F.sum("rows").alias("total"),
        F.expr(f"approx_top_k_combine(sketch, {MAX_TRACKED_ITEMS}) AS sketch"),
    )
    estimates = merged_sketch.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {MAX_TRACKED_ITEMS}))", "total"
    )
    return estimates.filter(F.col("count") >= min_share * F.col("total"))
