"""Exact percentiles of groups that are too large to sort in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from murmurlake.operators.lookup import join_lookup
from murmurlake.sources.storage import Saved, save

# Buckets per factor of e in the initial log-scale histogram: about 11,000 for the int64 range.
LOG_BUCKETS = 128
# Maximum number of sub-buckets a bucket is split into on each refinement pass.
REFINEMENT_BUCKETS = 16_384


def summarize_with_percentile(
    rows: DataFrame, keys: Sequence[str], column: str, percent: int, **sums: Column
) -> DataFrame:
    """Compute a column's `count`, `min`, `max`, `mean` and `percentile` per group, plus any `sums`.

    Uses the nearest-rank method: the value at ascending rank ceil(percent * count / 100). Keys and
    values must be non-null, and values must be integers.

    Raw values are never shuffled. A histogram locates the bucket containing the target rank, and
    that bucket is refined until it has a single distinct value. This takes two passes for values
    up to two million, and five at most.
    """
    keys = list(keys)
    value = F.col(column)
    group_window = Window.partitionBy(*keys)
    sums = {"mean": value.cast("double"), **sums}

    log_bucket = F.signum(value) * F.ceil(
        F.log1p(F.abs(value.cast("double"))) * LOG_BUCKETS
    )
    coarse_histogram = _build_histogram(
        rows, keys, value, log_bucket, **sums
    ).withColumns(
        {
            "count": F.sum("_rows").over(group_window),
            "min": F.min("_low").over(group_window),
            "max": F.max("_high").over(group_window),
            **{name: F.sum(name).over(group_window) for name in sums},
        }
    )
    coarse_histogram = coarse_histogram.withColumn(
        "_rank", F.expr(f"({percent} * count + 99) DIV 100")
    )
    target_buckets = summary = _save_bucket_at_rank(coarse_histogram, keys)

    while target_buckets.measures["widest"]:
        candidates = join_lookup(rows.select(*keys, column), target_buckets, keys)
        candidates = candidates.filter(value.between(F.col("_low"), F.col("_high")))
        sub_bucket = F.expr(
            f"(`{column}` - _low) DIV ((_high - _low) DIV {REFINEMENT_BUCKETS} + 1)"
        )
        target_buckets = _save_bucket_at_rank(
            _build_histogram(candidates, [*keys, "_rank"], value, sub_bucket), keys
        )

    percentiles = target_buckets.frame.select(*keys, F.col("_low").alias("percentile"))
    result = summary.frame.join(percentiles, keys).withColumn(
        "mean", F.col("mean") / F.col("count")
    )
    return result.select(*keys, "count", "min", "max", "percentile", *sums)


def _build_histogram(
    rows: DataFrame, keys: list[str], value: Column, bucket: Column, **sums: Column
) -> DataFrame:
    return rows.groupBy(*keys, bucket.alias("_bucket")).agg(
        F.count("*").alias("_rows"),
        F.min(value).alias("_low"),
        F.max(value).alias("_high"),
        *(F.sum(expr).alias(name) for name, expr in sums.items()),
    )


def _save_bucket_at_rank(histogram: DataFrame, keys: list[str]) -> Saved:
    """Materialize each group's bucket containing `_rank`, making the rank relative to that bucket."""
    cumulative_count = F.sum("_rows").over(Window.partitionBy(*keys).orderBy("_low"))
    relative_rank_df = histogram.withColumn(
        "_rank", F.col("_rank") - cumulative_count + F.col("_rows")
    )
    target_buckets = relative_rank_df.filter("_rank BETWEEN 1 AND _rows")
    return save(target_buckets, widest=F.max(F.col("_high") - F.col("_low")))
