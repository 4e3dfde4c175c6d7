"""Word and n-gram statistics over an array column of tokens. N-grams never span two reviews.

All rankings break ties by ascending text in code point order, so results do not depend on row order or partitioning.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aftertaste.functions.arrays import sliding_windows
from aftertaste.functions.text import terms
from aftertaste.operators.normalize import remove_stopwords
from aftertaste.plans.joins import SideTable
from aftertaste.plans.lookup import Lookup
from aftertaste.plans.once import explode_non_null
from aftertaste.plans.ranking import top
from aftertaste.plans.scratch import checkpoint
from aftertaste.plans.shares import union_all

# The target value that each scope filters on; None selects all reviews, labelled or not.
SCOPES = {"all": None, "negative": 0, "positive": 1}
OVERALL_SCOPES = ("all",)
CLASS_SCOPES = ("negative", "positive")


def with_content_terms(
    reviews: DataFrame, stopwords: Lookup, text_col: str = "text"
) -> DataFrame:
    """Add `tokens`: the terms of the text that are not stopwords."""
    return remove_stopwords(reviews, terms(text_col), stopwords, "tokens")


def explode_token_windows(
    rows: DataFrame, width: int, *keep_cols: str, tokens: str = "tokens"
) -> DataFrame:
    """Return one row per token, with the sliding window that starts at it in columns w1 to w<width>."""
    return rows.select(*keep_cols, F.inline(sliding_windows(F.col(tokens), width)))


def ngram(n: int) -> Column:
    """Join the first `n` tokens of an `explode_token_windows` row with spaces; null if the review ends earlier."""
    return F.when(
        F.col(f"w{n}").isNotNull(),
        F.concat_ws(" ", *(f"w{i}" for i in range(1, n + 1))),
    )


def explode_ngrams(
    rows: DataFrame, sizes: Sequence[int], *keep_cols: str, tokens: str = "tokens"
) -> DataFrame:
    """Return one (n, ngram) row per n-gram occurrence, for each of the given `sizes`."""
    ngrams = F.array(
        *(F.struct(F.lit(n).alias("n"), ngram(n).alias("ngram")) for n in sizes)
    )
    return (
        explode_token_windows(rows, max(sizes), *keep_cols, tokens=tokens)
        .select(*keep_cols, F.inline(ngrams))
        .dropna(subset="ngram")
    )


def count_by_scope(
    rows: DataFrame, keys: Sequence[str], scopes: Sequence[str]
) -> DataFrame:
    """Return (keys, scope, frequency), omitting zero counts. All scopes share one shuffle row per key."""
    counts = (
        (
            F.count("*")
            if SCOPES[name] is None
            else F.count_if(F.col("target") == SCOPES[name])
        )
        for name in scopes
    )
    wide = rows.groupBy(*keys).agg(
        *(count.alias(name) for count, name in zip(counts, scopes))
    )
    return wide.unpivot(list(keys), list(scopes), "scope", "frequency").where(
        F.col("frequency") > 0
    )


def top_words(
    rows: DataFrame, group_cols: Sequence[str], n: int = 20, tokens: str = "tokens"
) -> DataFrame:
    """Return the `n` most frequent words per group, with the group total `n_words` and each word's percentage of it."""
    words = explode_non_null(rows, tokens, "word", *group_cols)
    counts = checkpoint(
        words.groupBy(*group_cols, "word").agg(F.count("*").alias("frequency"))
    )
    totals = counts.groupBy(*group_cols).agg(F.sum("frequency").alias("n_words"))
    ranked = top(counts, n, [F.desc("frequency"), "word"], group_cols).join(
        totals, list(group_cols)
    )
    percent = (100 * F.col("frequency") / F.col("n_words")).alias("freq_percent")
    return ranked.select(*group_cols, "place", "word", "frequency", "n_words", percent)


def top_ngrams(
    rows: DataFrame,
    sizes: Sequence[int] = (2, 3),
    n: int = 20,
    scopes: Sequence[str] = tuple(SCOPES),
) -> DataFrame:
    """Return the `n` most frequent n-grams per scope and size."""
    counts = count_by_scope(
        explode_ngrams(rows, sizes, *_scope_columns(scopes)), ["n", "ngram"], scopes
    )
    ranked = top(counts, n, [F.desc("frequency"), "ngram"], ["scope", "n"])
    return ranked.select("scope", "n", "place", "ngram", "frequency")


def count_ngrams_containing(
    rows: DataFrame, size: int, keywords: Sequence[str], tokens: str = "tokens"
) -> DataFrame:
    """Return (keyword, ngram, frequency) for each keyword and every n-gram that contains it as a substring."""
    keywords = list(dict.fromkeys(keywords))
    ngrams = explode_token_windows(rows, size, tokens=tokens).select(
        ngram(size).alias("ngram")
    )
    matched_keywords = F.array(
        *(F.when(F.col("ngram").contains(keyword), keyword) for keyword in keywords)
    )
    matches = ngrams.select(
        F.explode(matched_keywords).alias("keyword"), "ngram"
    ).dropna(subset="keyword")
    return matches.groupBy("keyword", "ngram").agg(F.count("*").alias("frequency"))


class BigramCounts:
    """Bigram counts per scope, computed in a single pass, and the rankings derived from them."""

    def __init__(
        self,
        rows: DataFrame,
        scopes: Sequence[str] = OVERALL_SCOPES,
        tokens: str = "tokens",
    ):
        # A review's last token is paired with null, so unigram counts can also be derived from the pairs.
        pairs = explode_token_windows(rows, 2, *_scope_columns(scopes), tokens=tokens)
        self._pairs = checkpoint(count_by_scope(pairs, ["w1", "w2"], scopes))

    def by_frequency(self, n: int) -> DataFrame:
        """Return (scope, place, bigram, frequency) for the `n` most frequent bigrams per scope."""
        return _top_bigrams_per_scope(self._pairs.dropna(subset="w2"), n, "frequency")

    def by_pmi(self, n: int, min_frequency: int = 2) -> DataFrame:
        """Return the top `n` bigrams per scope by pointwise mutual information (Church and Hanks, 1990).

        The output has the columns of `by_frequency` plus `pmi_score`, rounded to six decimals.
        """
        unigrams = SideTable(
            self._pairs.groupBy("scope", "w1").agg(
                F.sum("frequency").cast("double").alias("n1")
            )
        )
        # Safe to broadcast: one row per scope, so three at most.
        totals = F.broadcast(
            unigrams.rows.groupBy("scope").agg(F.sum("n1").alias("n_tokens"))
        )
        pairs = self._pairs.where(
            F.col("w2").isNotNull() & (F.col("frequency") >= min_frequency)
        )
        pairs = unigrams.join_to(pairs, ["scope", "w1"], spread_by=["w2"])
        pairs = unigrams.join_to(
            pairs, ["scope", "w2"], spread_by=["w1"], renamed={"w1": "w2", "n1": "n2"}
        )
        score = F.round(
            F.log2(
                F.col("frequency") * F.col("n_tokens") / (F.col("n1") * F.col("n2"))
            ),
            6,
        )
        return _top_bigrams_per_scope(
            pairs.join(totals, "scope").withColumn("pmi_score", score),
            n,
            "frequency",
            "pmi_score",
        )


def _top_bigrams_per_scope(pairs: DataFrame, n: int, *metric_cols: str) -> DataFrame:
    """Return the top `n` bigrams per scope, ranked by the last of `metric_cols`."""
    bigrams = pairs.select("scope", ngram(2).alias("bigram"), *metric_cols)
    return top(bigrams, n, [F.desc(metric_cols[-1]), "bigram"], ["scope"]).select(
        "scope", "place", "bigram", *metric_cols
    )


def compare_rankings(rows: DataFrame, n: int = 20) -> DataFrame:
    """Return both classes' top bigrams side by side, by frequency and by PMI. The shorter list is padded with nulls."""
    counts = BigramCounts(rows, CLASS_SCOPES)
    rankings = {
        "frequency": (counts.by_frequency(n), "frequency"),
        "pmi": (counts.by_pmi(n), "pmi_score"),
    }
    combined = union_all(
        ranked.withColumns(
            {"measure": F.lit(measure), "score": F.col(score_col).cast("double")}
        ).drop("pmi_score")
        for measure, (ranked, score_col) in rankings.items()
    )
    pivot_cols = (
        F.max(F.when(F.col("scope") == scope, F.col(column))).alias(
            f"{column}_{SCOPES[scope]}"
        )
        for scope in CLASS_SCOPES
        for column in ("bigram", "score")
    )
    return combined.groupBy("measure", "place").agg(*pivot_cols)


def summarize_venues(rows: DataFrame) -> DataFrame:
    """Return each venue's review counts, class balance, and most frequent token in positive and negative reviews."""
    target = F.col("target")
    venue_reviews = rows.dropna(subset="venue_id")
    n_labelled = F.count_if(target.isin(0, 1))
    class_balance = venue_reviews.groupBy("venue_id").agg(
        F.count("*").alias("n_reviews"),
        n_labelled.alias("n_labelled"),
        F.try_divide(F.count_if(target == 1), n_labelled).alias("positive_share"),
    )
    venue_terms = explode_non_null(
        venue_reviews.where(target.isin(0, 1)), "tokens", "term", "venue_id", "target"
    )
    class_counts = (
        F.count_if(target == SCOPES[name]).alias(name) for name in CLASS_SCOPES
    )
    counts = venue_terms.groupBy("venue_id", "term").agg(*class_counts)
    top_terms = (
        F.min(F.when(F.col(name) > 0, F.struct(-F.col(name), "term")))["term"].alias(
            f"top_{name}"
        )
        for name in ("positive", "negative")
    )
    return class_balance.join(
        counts.groupBy("venue_id").agg(*top_terms), "venue_id", "left"
    )


def _scope_columns(scopes: Sequence[str]) -> list[str]:
    return ["target"] if any(SCOPES[name] is not None for name in scopes) else []
