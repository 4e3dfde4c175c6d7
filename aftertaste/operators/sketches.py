"""Single-pass n-gram estimates for corpora where exact counts are not worth a shuffle. Memory is fixed per task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aftertaste.operators.ngrams import SCOPES, ngram, explode_token_windows
from aftertaste.plans.sizing import limit_partial_aggregates

# 2^15 registers give a standard error of 0.6%.
HYPERLOGLOG_BITS = 15

# A frequent-items sketch that tracks m items overcounts by at most (this factor / m) * total occurrences.
_OVERCOUNT_FACTOR = 3.5


def estimate_vocabulary_sizes(
    df: DataFrame, sizes: Sequence[int] = (1, 2, 3)
) -> DataFrame:
    """Return the exact occurrence count and approximate distinct n-gram count per scope and n-gram size."""
    target = F.col("target")
    windows_df = explode_token_windows(
        limit_partial_aggregates(df), max(sizes), "target"
    )
    aggregates = (
        F.struct(
            F.lit(n).alias("n"),
            F.count(f"w{n}").alias("n_occurrences"),
            F.hll_sketch_agg(
                F.when(
                    F.col(f"w{n}").isNotNull(),
                    F.xxhash64(*(f"w{i}" for i in range(1, n + 1))),
                ),
                HYPERLOGLOG_BITS,
            ).alias("sketch"),
        )
        for n in sizes
    )
    by_class_df = windows_df.groupBy(
        F.when(target.isin(0, 1), target).alias("target")
    ).agg(F.array(*aggregates).alias("figures"))
    scopes = [
        F.lit(name) if label is None else F.when(target == label, name)
        for name, label in SCOPES.items()
    ]
    return (
        by_class_df.select(
            F.explode(F.array_compact(F.array(scopes))).alias("scope"), "figures"
        )
        .select("scope", F.inline("figures"))
        .where(F.col("n_occurrences") > 0)
        .groupBy("scope", "n")
        .agg(
            F.sum("n_occurrences").alias("n_occurrences"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_distinct"),
        )
    )


def estimate_frequent_bigrams(df: DataFrame, min_support: float = 0.001) -> DataFrame:
    """Return every bigram with a relative frequency of at least `min_support`, and none below 75% of that threshold.

    `estimate` exceeds the true count by at most `min_support * n_bigrams / 4`, where `n_bigrams` is the exact total.
    """
    max_items_tracked = int(4 * _OVERCOUNT_FACTOR / min_support)
    bigrams_df = (
        explode_token_windows(limit_partial_aggregates(df), 2)
        .dropna(subset="w2")
        .select(ngram(2).alias("bigram"))
    )
    summary_df = bigrams_df.agg(
        F.expr(
            f"approx_top_k(bigram, {int(2 / min_support):d}, {max_items_tracked:d})"
        ).alias("leaders"),
        F.count("*").alias("n_bigrams"),
    )
    top_bigrams_df = summary_df.select(F.inline("leaders"), "n_bigrams").toDF(
        "bigram", "estimate", "n_bigrams"
    )
    return top_bigrams_df.where(F.col("estimate") >= min_support * F.col("n_bigrams"))
