"""Linear-time column expressions over arrays of a document's words or lines."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_TYPE = "array<struct<first: int, last: int>>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it inside a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def sliding(items: Column, window_size: int, combine: Callable[..., Column]) -> Column:
    """Apply `combine(*window)` to each sliding window; return an empty array if no window fits.

    Items are accessed by index, since `slice` within a lambda copies the whole array each time.
    """

    def map_windows(array: Column) -> Column:
        last_start = F.size(array) - window_size
        starts = F.when(last_start >= 0, F.sequence(F.lit(0), last_start)).otherwise(
            F.array()
        )
        return F.transform(
            starts,
            lambda i: combine(
                array[i], *(array[i + offset] for offset in range(1, window_size))
            ),
        )

    return let(items, map_windows)


def merge_overlapping_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them sorted. Both ends are inclusive."""

    def to_spans(covered: Column) -> Column:
        def find_boundaries(step: int) -> Column:
            return F.filter(
                covered, lambda x, i: ~F.get(covered, i + step).eqNullSafe(x + step)
            )

        return F.arrays_zip(find_boundaries(-1), find_boundaries(1)).cast(SPANS_TYPE)

    positions = F.flatten(
        F.transform(spans, lambda span: F.sequence(span["first"], span["last"]))
    )
    return let(F.sort_array(F.array_distinct(positions)), to_spans)


def total_span_length(spans: Column) -> Column:
    """Return the total length of the spans, which must not overlap."""
    zero = F.lit(0).cast("long")
    return F.aggregate(
        spans, zero, lambda total, span: total + span["last"] - span["first"] + 1
    )


def empty_spans() -> Column:
    return F.array().cast(SPANS_TYPE)
