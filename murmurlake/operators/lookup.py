"""Many-to-one lookup joins that handle skewed join keys."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmurlake.operators.frequent import find_frequent_values
from murmurlake.sources.storage import Sized

# A table is broadcast only if its measured size is within both limits.
MAX_BROADCAST_ROWS = 2_000_000
MAX_BROADCAST_BYTES = 32 * 2**20

# Minimum fraction of rows for a key to be hot, which caps hot keys at about 2,000.
HOT_KEY_MIN_SHARE = 0.0005
# Number of salt values used to spread a hot key's rows across tasks.
NUM_SALT_BUCKETS = 1024


def fits_broadcast(table: Sized) -> bool:
    return table.rows <= MAX_BROADCAST_ROWS and table.bytes <= MAX_BROADCAST_BYTES


class LookupJoiner:
    """Joins a DataFrame to lookup tables that each have one row per join key.

    Small tables are broadcast. Otherwise, a frequency sketch detects hot keys (including null)
    once and the result is reused for every table. Rows with hot keys are salted and the matching
    lookup rows are replicated across all salt values; other keys are joined without replication.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        self._rows = rows
        self._keys = list(keys)

    def join(self, table: Sized, how: str = "inner") -> DataFrame:
        if fits_broadcast(table):
            return self._rows.join(F.broadcast(table.frame), self._keys, how)
        if not self._is_hot:
            return self._rows.join(table.frame, self._keys, how)
        salt = F.expr(
            f"if({self._is_hot}, spark_partition_id() % {NUM_SALT_BUCKETS}, 0)"
        )
        exploded_salts = F.expr(
            f"explode(if({self._is_hot}, sequence(0, {NUM_SALT_BUCKETS - 1}), array(0)))"
        )
        salted_df = self._rows.withColumn("_salt", salt)
        replicated_df = table.frame.withColumn("_salt", exploded_salts)
        return salted_df.join(replicated_df, [*self._keys, "_salt"], how).drop("_salt")

    @cached_property
    def _is_hot(self) -> str | None:
        """SQL predicate matching rows with a hot key, or None if there are no hot keys."""
        column_types = dict(self._rows.dtypes)
        key_casts = ", ".join(
            f"CAST(`{key}` AS {column_types[key]})" for key in self._keys
        )
        frequent_df = find_frequent_values(
            self._rows, F.expr(f"xxhash64({key_casts})"), HOT_KEY_MIN_SHARE
        )
        hot_hashes = ", ".join(
            str(row.item)
            for row in frequent_df.filter(F.col("count") > NUM_SALT_BUCKETS).collect()
        )
        return f"xxhash64({key_casts}) IN ({hot_hashes})" if hot_hashes else None


def join_lookup(
    rows: DataFrame, table: Sized, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join to a single lookup table. See `LookupJoiner`."""
    return LookupJoiner(rows, keys).join(table, how)
