"""Count the rows each filter in a cleaning pipeline would remove, for every filter ordering, in a single scan.

Each row is reduced to a bitmask of the filters it fails. For a given ordering, the first failing filter removes it.
Permutations with a common prefix are adjacent in lexicographic order, so the orderings that remove a mask at a given
step form intervals of Lehmer ranks. Counts are recorded at the interval endpoints as a difference array, and a
cumulative sum over the ranks gives the totals for every ordering.
"""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from itertools import permutations
from math import factorial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aftertaste.functions.arrays import nested_literal
from aftertaste.llm.frames import skew_aware_join, materialise, text_or_empty

# The output includes every permutation of the filters, and seven filters already have 5,040.
MAX_FILTERS = 7


def audit_filters(
    df: DataFrame,
    fails: Mapping[str, Column],
    part: Column,
    watched: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return filter statistics with one row per `part`, `filter_order` and `step`, including zero counts.

    `fails` maps each filter name to its failure condition. `filter_order` is the concatenated filter names, separated
    by `>` unless all are single characters. The metrics are:

    - `kept`: rows remaining after the step.
    - `removed`: rows removed by the step.
    - `redundant`: rows that fail the step's filter but were removed earlier.
    - `unique_fails`: rows that fail only the step's filter.
    - One column per `watched` condition: removed rows that satisfy it.
    - `shapley`: rows removed by the filter, summed over all orderings.

    Null conditions are treated as false, and a null `part` forms its own group. Duplicate rows are each counted, other
    columns are ignored, and empty input gives empty output. Rows are pre-aggregated by bitmask before any shuffle.
    """
    names, watched = sorted(fails), watched or {}
    if not 0 < len(names) <= MAX_FILTERS:
        raise ValueError(f"An audit takes 1 to {MAX_FILTERS} filters")
    spark = df.sparkSession
    metrics = {"removed": F.lit(True), **watched}
    mask = sum(
        F.when(fails[name], 1 << bit).otherwise(0) for bit, name in enumerate(names)
    )
    by_mask = df.groupBy(F.struct(part.alias("part")).alias("part"), mask.alias("mask"))
    mask_counts = materialise(
        by_mask.agg(
            *(F.count_if(condition).alias(name) for name, condition in metrics.items())
        )
    )

    # The endpoint lookup table depends only on the number of filters.
    endpoints = F.broadcast(spark.createDataFrame(rank_interval_endpoints(len(names))))
    by_endpoint = mask_counts.join(endpoints, "mask").groupBy("part", "step", "rank")
    deltas = by_endpoint.agg(
        *(F.sum(F.col("sign") * F.col(name)).alias(name) for name in metrics)
    )

    rank_window = Window.partitionBy("part", "step").orderBy("rank")
    step_window = Window.partitionBy("part", "rank").orderBy("step")
    grid = _build_audit_grid(mask_counts, names).join(
        deltas, ["part", "step", "rank"], "left"
    )
    totals = grid.withColumns(
        {name: F.coalesce(F.sum(name).over(rank_window), F.lit(0)) for name in metrics}
    )
    return totals.select(
        "part.part",
        "filter_order",
        "step",
        (F.col("n_rows") - F.sum("removed").over(step_window)).alias("kept"),
        "removed",
        (F.col("n_failing")[F.col("bit")] - F.col("removed")).alias("redundant"),
        F.col("n_failing_alone")[F.col("bit")].alias("unique_fails"),
        *watched,
        F.sum("removed").over(Window.partitionBy("part", "bit")).alias("shapley"),
    )


def flag_later_duplicates(
    documents: DataFrame, metrics: Column, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return each row's `doc_id`, `metrics` (as `measures`) and a `later_copy` flag for exact duplicates.

    A row is flagged if a row with a smaller id has identical text. Texts of any length are compared by SHA-256, with
    null treated as empty. Rows that share an id do not flag each other, and a row with a null id is never flagged and
    never causes another row to be flagged.
    """
    digest = F.unhex(F.sha2(text_or_empty(text), 256)).alias("digest")
    row_id = F.monotonically_increasing_id().alias("serial")
    hashed = materialise(
        documents.select(
            F.col(doc_id).alias("doc_id"), metrics.alias("measures"), digest, row_id
        )
    )
    counts = hashed.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("n_copies")
    )
    joined = skew_aware_join(
        hashed,
        materialise(counts.where("n_copies > 1")),
        "digest",
        "n_copies",
        spread_by=["serial"],
    )
    is_duplicate = F.coalesce(F.col("first_id") < F.col("doc_id"), F.lit(False))
    return joined.select("doc_id", "measures", is_duplicate.alias("later_copy"))


def rank_interval_endpoints(n_filters: int) -> pa.Table:
    """Return the endpoints of the `rank` intervals in which each `mask` is removed at each `step`.

    `sign` is 1 at an interval's inclusive start and -1 at its exclusive end.
    """
    signs = Counter()
    for mask in range(1, 1 << n_filters):
        for step, start, stop in _removal_intervals(mask, list(range(n_filters))):
            signs[mask, step, start] += 1
            signs[mask, step, stop] -= 1
    columns = zip(*((*endpoint, sign) for endpoint, sign in signs.items() if sign))
    return pa.table(
        [pa.array(column, pa.int32()) for column in columns],
        ["mask", "step", "rank", "sign"],
    )


def _removal_intervals(
    mask: int, unused: list[int], step: int = 1, offset: int = 0
) -> Iterator[tuple[int, int, int]]:
    """Yield (step, start rank, stop rank) for each permutation prefix that ends at the first filter `mask` fails."""
    width = factorial(len(unused) - 1)
    for digit, bit in enumerate(unused):
        start = offset + digit * width
        if mask >> bit & 1:
            yield step, start, start + width
        else:
            yield from _removal_intervals(
                mask, unused[:digit] + unused[digit + 1 :], step + 1, start
            )


def _build_audit_grid(mask_counts: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return one row per part, filter ordering and step, with the part's order-independent counts."""
    bits = range(len(names))
    separator = "" if max(map(len, names)) == 1 else ">"
    steps = [
        {
            "rank": rank,
            "filter_order": separator.join(names[bit] for bit in order),
            "step": step,
            "bit": bit,
        }
        for rank, order in enumerate(permutations(bits))
        for step, bit in enumerate(order, 1)
    ]

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("removed")).otherwise(0))

    part_totals = mask_counts.groupBy("part").agg(
        F.sum("removed").alias("n_rows"),
        F.array(
            *(count_where(F.bit_get("mask", F.lit(bit)) == 1) for bit in bits)
        ).alias("n_failing"),
        F.array(*(count_where(F.col("mask") == 1 << bit) for bit in bits)).alias(
            "n_failing_alone"
        ),
    )
    schema = "array<struct<rank:int, filter_order:string, step:int, bit:int>>"
    return part_totals.select("*", F.inline(nested_literal(steps, schema)))
