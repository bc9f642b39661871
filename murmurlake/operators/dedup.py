"""Post deduplication. Keys are compared exactly, and null is treated as a regular key value."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmurlake.schemas import ARRIVAL_ORDER

EVENT_KEY = ("event_id",)


def deduplicate_by_arrival(
    posts: DataFrame, keys: Sequence[str] = EVENT_KEY, **measures: Column
) -> DataFrame:
    """Return the earliest-arriving row per key, with `measures` aggregated over all its rows.

    Partial aggregation limits the shuffle to one row per key per task, even for hot keys.
    Rows with a null arrival time contribute to the measures but are never selected as the earliest.
    """
    columns = [name for name in posts.columns if name not in measures]
    struct_columns = [
        name for name in dict.fromkeys([*ARRIVAL_ORDER, *columns]) if name not in keys
    ]
    first_arrival = F.min(
        F.when(F.col("kafka_timestamp").isNotNull(), F.struct(*struct_columns))
    )
    grouped = posts.groupBy(*keys).agg(
        first_arrival.alias("_first"),
        *(expr.alias(name) for name, expr in measures.items())
    )
    return grouped.select(*keys, "_first.*", *measures).select(*columns, *measures)


def deduplicate_against_stored(
    posts: DataFrame, stored: DataFrame, keys: Sequence[str] = EVENT_KEY
) -> DataFrame:
    """Return the earliest-arriving row for each key that is not already in `stored`.

    Only the key columns of `stored` are read. They are unioned into the deduplication aggregate
    because an anti join would shuffle the posts a second time.
    """
    stored_keys = stored.select(*keys, F.lit(True).alias("_held"))
    combined = posts.unionByName(stored_keys, allowMissingColumns=True)
    return (
        deduplicate_by_arrival(combined, keys, _held=F.count("_held"))
        .filter("_held = 0")
        .drop("_held")
    )
