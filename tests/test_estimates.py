"""Tests that sketch estimates stay within their stated error bounds of the exact results."""

import pytest

from aftertaste.operators.sketches import estimate_frequent_bigrams
from aftertaste.queries import phrases, statistics
from aftertaste.queries.common_sql import (
    CONTENT_TERMS,
    followers,
    posexplode_sql,
    build_query,
    terms,
)
from aftertaste.queries.statistics_sql import MEASURES
from tests.support import collect_rows, run_sql


def test_approx_quartiles_are_within_rank_tolerance(spark, medium_dir):
    values_sql = build_query(
        MEASURES, "SELECT target, measure, list(value) FROM measures GROUP BY ALL"
    )
    exact = {
        (target, measure): values
        for target, measure, values in run_sql(values_sql, medium_dir)[1]
    }
    estimates = collect_rows(statistics.approx_class_quartiles(spark, medium_dir))
    assert len(estimates) == 3 * len(exact)
    for target, measure, quartile, n_reviews, estimate in estimates:
        values = exact[target, measure]
        rank = quartile / 4 * len(values)
        tolerance = 0.001 * len(values) + 1
        assert n_reviews == len(values)
        assert sum(value < estimate for value in values) <= rank + tolerance
        assert sum(value <= estimate for value in values) >= rank - tolerance


def test_approx_vocabulary_sizes_are_within_five_percent(spark, awkward_dir):
    _, exact = run_sql(
        f"""
        SELECT scope, n, count(ngram), count(DISTINCT ngram)
        FROM (SELECT doc_id, unnest([1, 2, 3]) AS n, unnest([token, bigram, trigram]) AS ngram
              FROM {followers(posexplode_sql("reviews", terms("text")))})
        JOIN (SELECT doc_id, unnest(['all', ['negative', 'positive'][target + 1]]) AS scope FROM reviews) USING (doc_id)
        WHERE scope IS NOT NULL GROUP BY ALL ORDER BY ALL""",
        awkward_dir,
    )
    estimates = sorted(
        collect_rows(statistics.approx_vocabulary_size(spark, awkward_dir))
    )
    assert estimates == [(*row[:3], pytest.approx(row[3], rel=0.05)) for row in exact]


def assert_heavy_hitters_reported(result_df, exact: dict[str, int]):
    total = sum(exact.values())
    estimates = {
        bigram: estimate
        for bigram, estimate, n_bigrams in collect_rows(result_df)
        if n_bigrams == total
    }
    assert (
        set()
        < {bigram for bigram, frequency in exact.items() if frequency >= 0.001 * total}
        <= set(estimates)
    )
    for bigram, estimate in estimates.items():
        assert (
            exact[bigram] >= 0.00075 * total
            and 0 <= estimate - exact[bigram] <= 0.00025 * total
        )


def test_approx_frequent_bigrams_reports_heavy_hitters(spark, medium_dir):
    counts_sql = build_query(
        CONTENT_TERMS,
        "SELECT bigram, count(*) FROM content WHERE bigram IS NOT NULL GROUP BY ALL",
    )
    exact = dict(run_sql(counts_sql, medium_dir)[1])
    assert_heavy_hitters_reported(
        phrases.approx_frequent_bigrams(spark, medium_dir), exact
    )


def test_heavy_hitters_are_reported_when_cardinality_exceeds_sketch_capacity(spark):
    second_token = "CASE WHEN id % 1000 = 0 THEN 'just' WHEN id % 2000 = 1 THEN 'under' ELSE string(id) END"
    df = spark.range(300_000).selectExpr(f"array('a', {second_token}) AS tokens")
    exact = dict(
        collect_rows(
            df.selectExpr("array_join(tokens, ' ') AS bigram").groupBy("bigram").count()
        )
    )
    assert_heavy_hitters_reported(estimate_frequent_bigrams(df), exact)
