"""Array expressions whose cost is roughly linear in the text length."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`, which may reference it repeatedly or inside a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Convert a nested Python value to a single literal, avoiding one JVM call per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0.0), lambda acc, x: acc + x)


def sliding_windows(items: Column, width: int) -> Column:
    """Return the window starting at each position as a struct of `w1` to `w<width>`, null-padded past the end."""
    shifted = (
        F.slice(items, start, F.size(items)).alias(f"w{start}")
        for start in range(1, width + 1)
    )
    return F.arrays_zip(*shifted)


def count_occurrences(sorted_items: Column, distinct_items: Column) -> Column:
    """Count how often each of `distinct_items` occurs in the sorted array `sorted_items`."""
    run_ends = F.transform(
        sorted_items,
        lambda item, i: F.when(~item.eqNullSafe(F.get(sorted_items, i + 1)), i + 1),
    )

    def run_lengths(bounds: Column) -> Column:
        return F.transform(
            bounds, lambda end, i: end - F.coalesce(F.get(bounds, i - 1), F.lit(0))
        )

    counts = let(F.filter(run_ends, lambda end: end.isNotNull()), run_lengths)
    return F.when(F.size(distinct_items) < F.size(sorted_items), counts).otherwise(
        F.array_repeat(F.lit(1), F.size(sorted_items))
    )
