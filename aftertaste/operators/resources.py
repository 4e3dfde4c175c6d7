"""Lazily loaded, cached word lists, dictionaries and rules for text processing."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aftertaste.functions.emoji import EmojiNames
from aftertaste.operators.nearest_terms import SpellingDictionary, SearchCache
from aftertaste.operators.phrases import PhraseRules
from aftertaste.plans.lookup import Lookup
from aftertaste.plans.shares import union_all
from aftertaste.plans.sizing import collect_up_to
from aftertaste.plans.together import map_concurrently
from aftertaste.plans.vectors import VectorTable
from aftertaste.sources.catalog import Catalog

PROTECTED_KINDS = ("blocklist", "whitelist")
EMBEDDING_DIM = 384

# Unicode defines about 5,000 emoji sequences, so a table above this limit indicates bad input.
MAX_EMOJI = 50_000


def get_listed_words(word_lists: DataFrame, *kinds: str) -> DataFrame:
    """Return the words of the given kinds, including duplicates."""
    return word_lists.where(F.col("kind").isin(*kinds)).select("word")


def with_extra_stopwords(catalog: Catalog) -> Catalog:
    """Return a catalog that treats 'extra_stopword' entries as stopwords for every job and saved model."""
    return catalog.replacing(
        word_lists=catalog["word_lists"].replace("extra_stopword", "stopword", ["kind"])
    )


def with_word_lists(catalog: Catalog, **overrides: DataFrame) -> Catalog:
    """Return a catalog with word lists overridden by the given `word` DataFrames, keyed by kind."""
    retained_df = catalog["word_lists"].where(~F.col("kind").isin(list(overrides)))
    override_dfs = (
        words_df.select("word", F.lit(kind).alias("kind"))
        for kind, words_df in overrides.items()
    )
    return catalog.replacing(word_lists=union_all([retained_df, *override_dfs]))


class Resources:
    """Cached text-processing resources for a catalog. Reuse one instance as long as its tables do not change.

    `searches` caches spelling suggestions across jobs. The emoji table is inlined in the query plan, and loading it
    raises ValueError if it has more than `max_emoji` rows.
    """

    def __init__(
        self,
        catalog: Catalog,
        searches: SearchCache | None = None,
        max_emoji: int = MAX_EMOJI,
    ):
        self.catalog = catalog
        self._searches = searches
        self._max_emoji = max_emoji

    def prepare(self, *names: str) -> "Resources":
        """Load the named resources concurrently."""
        map_concurrently(
            self.catalog.spark,
            lambda name: getattr(self, name),
            set(names) - set(vars(self)),
        )
        return self

    @cached_property
    def emoji(self) -> EmojiNames:
        rows = collect_up_to(
            self.catalog["emoji_names"].select("emoji", "name"), self._max_emoji
        )
        if rows is None:
            raise ValueError(f"emoji_names has more than {self._max_emoji} rows")
        return EmojiNames(dict(rows))

    @cached_property
    def dictionary(self) -> SpellingDictionary:
        return SpellingDictionary(self.catalog["spelling_terms"], self._searches)

    @cached_property
    def protected(self) -> DataFrame:
        """Words excluded from spelling correction."""
        return get_listed_words(self.catalog["word_lists"], *PROTECTED_KINDS)

    @cached_property
    def stopwords(self) -> Lookup:
        return self.word_set("stopword")

    @cached_property
    def lemmas(self) -> Lookup:
        return Lookup(
            self.catalog["lemma_forms"].where(F.col("form") != F.col("lemma")),
            "form",
            "lemma",
        )

    @cached_property
    def lexicon(self) -> Lookup:
        return Lookup(
            self.catalog["sentiment_lexicon"],
            "token",
            F.struct("valence", "boost", "negates"),
        )

    @cached_property
    def phrase_rules(self) -> PhraseRules:
        return PhraseRules(self.catalog["phrase_rules"])

    @cached_property
    def token_ids(self) -> Lookup:
        return Lookup(self.catalog["encoder_vocab"], "token", "token_id")

    @cached_property
    def token_vectors(self) -> VectorTable:
        vectors_df = self.catalog["encoder_vocab"].select(
            F.col("token_id").alias("key"), "vector"
        )
        return VectorTable.from_rows(vectors_df, EMBEDDING_DIM)

    def word_set(self, *kinds: str) -> Lookup:
        return Lookup(
            get_listed_words(self.catalog["word_lists"], *kinds).distinct(),
            "word",
            F.lit(True),
        )
