"""Join group aggregates back to their rows, using salting to handle skewed keys.

A window function would send an entire group to one task. Instead, rows are partially aggregated
before the shuffle, and the results are joined back on key and salt. Aggregates are replicated only
to the salts present in their group, so small groups add no overhead and hot keys need not be known
in advance.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_SALT_BUCKETS = 1024


class SaltedGroups:
    """Rows grouped by `key` and salted by `salt_source`, which should vary within each group."""

    def __init__(self, rows: DataFrame, key: str, salt_source: Column):
        self._rows = rows.withColumn(
            "salt",
            F.pmod(F.xxhash64(salt_source), F.lit(NUM_SALT_BUCKETS)).cast("short"),
        )
        self._key = key

    def totals(self, **aggregates: Column) -> DataFrame:
        """Aggregate to one row per group. Callers may filter or add columns before calling `join`."""
        agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
        return self._rows.groupBy(self._key).agg(
            F.collect_set("salt").alias("salt"), *agg_exprs
        )

    def join(self, totals: DataFrame, how: str = "inner") -> DataFrame:
        salted_totals = totals.withColumn("salt", F.explode("salt"))
        return self._rows.join(salted_totals, [self._key, "salt"], how).drop("salt")
