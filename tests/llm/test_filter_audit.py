import random
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from aftertaste.llm import queries, queries_sql
from aftertaste.llm.filter_audit import audit_filters, flag_later_duplicates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    run_sql,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, collect_rows

FLAGS_SCHEMA = "part string, dull boolean, rude boolean, short boolean, removed boolean"
FILTERS = {"dull": 1, "rude": 2, "short": 3}


def run_audit(spark, rows):
    df = with_conflicting_columns(create_df(spark, FLAGS_SCHEMA, rows)).withColumn(
        "mask", F.lit("extra")
    )
    return audit_filters(
        df,
        {name: F.col(name) for name in FILTERS},
        F.col("part"),
        {"lost": F.col("removed")},
    )


def test_sample_data_with_edge_cases_matches_reference_sql(spark, odd_dir):
    expected = run_sql(queries_sql.FILTER_ORDERS, odd_dir, "documents", "labels")
    assert len(expected) == 600 * len({row[0] for row in expected})
    assert {
        order[step - 1] for _, order, step, _, n_removed, *_ in expected if n_removed
    } == set("ABCDE")
    assert_same_rows(queries.filter_orders(spark, odd_dir), expected)


def test_every_permutation_matches_applying_filters_sequentially(
    spark, many_partitions
):
    rng, expected = random.Random(1), []
    rows = [
        (rng.choice(["a", None]), *rng.choices([True, False, None], k=4))
        for _ in range(300)
    ]
    rows += [("clean", False, False, None, True)] * 2
    for group in ("a", None, "clean"):
        group_rows, steps = [row for row in rows if row[0] == group], []
        for order in permutations(FILTERS):
            remaining = group_rows
            for step, name in enumerate(order, 1):
                failing, removed = (
                    [row for row in subset if row[FILTERS[name]]]
                    for subset in (group_rows, remaining)
                )
                remaining = [row for row in remaining if not row[FILTERS[name]]]
                n_exclusive = sum(row[1:4].count(True) == 1 for row in failing)
                n_lost = sum(bool(row[4]) for row in removed)
                counts = (
                    len(remaining),
                    len(removed),
                    len(failing) - len(removed),
                    n_exclusive,
                    n_lost,
                )
                steps.append((name, (group, ">".join(order), step, *counts)))
        expected += [
            (
                *row,
                sum(
                    other_row[4]
                    for other_name, other_row in steps
                    if other_name == name
                ),
            )
            for name, row in steps
        ]
    assert_same_rows(run_audit(spark, rows), expected)


def test_flags_duplicate_only_when_same_text_has_smaller_id(spark, few_hot_keys):
    long_text = EDGE_CASE_TEXTS[-1]
    cases = [
        (1, None, False),
        (2, "", True),
        (3, "a", False),
        (3, "a", False),
        (4, "a", True),
        (5, "A", False),
    ]
    cases += [
        (None, "a", False),
        (None, long_text, False),
        (7, long_text, False),
        (8, long_text, True),
        (9, long_text + "a", False),
    ]
    assert_same_rows(
        flag_later_duplicates(
            documents(spark, [case[:2] for case in cases]), F.col("text")
        ),
        cases,
    )


def test_empty_input_returns_no_rows_and_too_many_filters_raises(spark):
    assert not collect_rows(run_audit(spark, []))
    assert not collect_rows(flag_later_duplicates(documents(spark, []), F.col("lang")))
    with pytest.raises(ValueError, match="1 to 7"):
        audit_filters(
            documents(spark, []), dict.fromkeys("ABCDEFGH", F.lit(True)), F.col("lang")
        )
