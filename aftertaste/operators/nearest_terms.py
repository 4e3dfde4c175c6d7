"""Find the nearest dictionary term within edit distance 2 using an exact similarity join.

Two strings are within two edits only if deleting up to two characters from each yields the same string. Both sides
therefore generate their deletion variants, which are matched with an equi-join. The distance is then derived from the
deletion positions using only integer comparisons (Bocek, Hunt and Stiller, 2007, extended here to transpositions).
The metric is optimal string alignment distance on code points: an insertion, deletion, substitution or adjacent
transposition costs 1, and no substring is edited twice.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aftertaste.plans.scratch import checkpoint
from aftertaste.plans.sizing import compute_num_partitions
from aftertaste.sources.dictionary import aggregate_valid_terms

MAX_EDIT_DISTANCE = 2
MIN_WORD_LENGTH = 3

# Broadcast a side if its variants fit in this many bytes and the other side has several times as many variants.
BROADCAST_BYTES = 512 << 20
BROADCAST_SIZE_RATIO = 4
VARIANT_OVERHEAD_BYTES = 72
MIN_VARIANTS_PER_TASK = 20_000
MAX_VARIANTS_PER_TASK = 2_000_000

# Join keys of up to two characters are heavily skewed, so they are salted across several tasks.
CROWDED_LENGTH, CROWDED_SALTS = 2, 16

# Previously searched words and their results, keyed by a hash of the dictionary entries.
SearchCache = dict[int | None, DataFrame]


@dataclass(frozen=True)
class Strings:
    """Distinct strings in column `name` of a checkpointed DataFrame, with size statistics for join planning."""

    rows: DataFrame
    name: str
    longest: int
    n_variants: int
    variant_bytes: int

    @classmethod
    def measure(cls, rows: DataFrame, name: str) -> "Strings":
        checkpointed = checkpoint(rows)
        length = F.length(name).cast("double")
        n_variants = 1 + length * (length + 1) / 2
        size_bytes = n_variants * (2 * F.octet_length(name) + VARIANT_OVERHEAD_BYTES)
        stats = checkpointed.agg(
            F.max(length), F.sum(n_variants), F.sum(size_bytes)
        ).first()
        return cls(checkpointed, name, *(int(stat or 0) for stat in stats))

    @property
    def n_tasks(self) -> int:
        return compute_num_partitions(
            self.rows.sparkSession,
            self.n_variants,
            MIN_VARIANTS_PER_TASK,
            MAX_VARIANTS_PER_TASK,
        )

    def variants(self, other: "Strings") -> DataFrame:
        """Return one row per way of deleting up to two characters, skipping strings too long to match `other`.

        `<name>_last` and `<name>_earlier` are the one-based deletion positions, or 0 if that deletion was not made.
        """
        text_col = self.name
        last_col = f"{self.name}_last"
        earlier_col = f"{self.name}_earlier"
        candidates = self.rows.where(
            F.length(text_col) <= other.longest + MAX_EDIT_DISTANCE
        ).repartition(self.n_tasks, text_col)
        return (
            candidates.selectExpr(
                "*", f"explode(sequence(0, length({text_col}))) AS {last_col}"
            )
            .selectExpr("*", *_deletion_sql(text_col, last_col, "shorter"))
            .selectExpr(
                "*",
                f"explode(sequence(0, greatest({last_col} - 1, 0))) AS {earlier_col}",
            )
            .selectExpr("*", *_deletion_sql("shorter", earlier_col, "remainder"))
            .drop("shorter")
        )


class SpellingDictionary:
    """A spelling dictionary built from (term, freq) rows. Invalid rows are skipped and duplicate terms are summed.

    Dictionaries with identical entries that share a `searches` cache never search for the same word twice.
    """

    def __init__(self, entries: DataFrame, searches: SearchCache | None = None):
        self._terms = Strings.measure(aggregate_valid_terms(entries), "term")
        self._searches = searches

    def unknown(self, words: DataFrame) -> DataFrame:
        """Return the rows whose `word` is long enough to be corrected and is not in the dictionary."""
        long_enough = words.where(F.length("word") >= MIN_WORD_LENGTH)
        return long_enough.join(
            self._terms.rows.select(F.col("term").alias("word")), "word", "left_anti"
        )

    def nearest(self, words: DataFrame) -> DataFrame:
        """Return (word, suggestion, distance) for each of the distinct `words` that has a term within two edits.

        Candidates are ranked by ascending distance, then descending frequency, then ascending term.
        """
        if self._searches is None:
            return self._search(words)
        (cache_key,) = self._terms.rows.agg(
            F.bit_xor(F.xxhash64("term", "freq"))
        ).first()
        queries = words.select("word")
        cached = self._searches.get(cache_key)
        cache_misses = checkpoint(
            queries if cached is None else queries.join(cached, "word", "left_anti")
        )
        if cached is None or not cache_misses.isEmpty():
            results = checkpoint(
                cache_misses.join(self._search(cache_misses), "word", "left")
            )
            cached = self._searches[cache_key] = (
                results if cached is None else cached.unionByName(results)
            )
        return cached.dropna(subset="suggestion").join(queries, "word", "left_semi")

    def _search(self, words: DataFrame) -> DataFrame:
        terms = self._terms
        queries = Strings.measure(
            words.select("word").where(
                F.length("word") <= terms.longest + MAX_EDIT_DISTANCE
            ),
            "word",
        )
        pairs = (
            _join_variants(queries, terms)
            .withColumn("distance", _edit_distance())
            .dropna(subset="distance")
        )
        best = F.min(
            F.struct("distance", (-F.col("freq")).alias("rarity"), "term")
        ).alias("best")
        return (
            pairs.groupBy("word")
            .agg(best)
            .select("word", F.col("best.term").alias("suggestion"), "best.distance")
        )


def _join_variants(left: Strings, right: Strings) -> DataFrame:
    """Join the deletion variants of both sides on `remainder`.

    On a large corpus the dictionary is the small side and is broadcast, so the word variants are never shuffled.
    """
    small, large = sorted((left, right), key=lambda side: side.n_variants)
    small_variants = small.variants(large)
    large_variants = large.variants(small)
    if (
        small.variant_bytes <= BROADCAST_BYTES
        and small.n_variants * BROADCAST_SIZE_RATIO <= large.n_variants
    ):
        return large_variants.join(F.broadcast(small_variants), "remainder")
    n_salts = F.when(F.length("remainder") <= CROWDED_LENGTH, CROWDED_SALTS).otherwise(
        1
    )
    join_keys = ["remainder", "salt"]
    replicated = small_variants.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    ).repartition(large.n_tasks, *join_keys)
    salted = large_variants.withColumn(
        "salt", F.pmod(F.hash(large.name), n_salts)
    ).repartition(large.n_tasks, *join_keys)
    return salted.join(replicated.hint("shuffle_hash"), join_keys)


def _deletion_sql(text: str, position: str, into: str) -> list[str]:
    """Return SQL expressions for `text` without the character at `position`, and for that character's code point."""
    return [
        f"if({position} > 0, overlay({text}, '', {position}, 1), {text}) AS {into}",
        f"ascii(substr({text}, {position}, 1)) AS {position}_char",
    ]


def _edit_distance() -> Column:
    """Return the edit cost of a joined variant pair, or null above 2. The minimum over all pairs is the distance."""

    def is_single_edit(word_deletion: str, term_deletion: str, shift: int = 0) -> str:
        """Return a SQL predicate for whether one deletion on each side amounts to a single edit.

        That is a transposition if the same character moved by one position, or otherwise an in-place substitution.
        """
        offset = f"term_{term_deletion} - word_{word_deletion} - ({shift})"
        return f"({offset} = if(word_{word_deletion}_char = term_{term_deletion}_char, 1, 0))"

    n_deletions = " + ".join(
        f"int({side}_{suffix} > 0)"
        for side in ("word", "term")
        for suffix in ("last", "earlier")
    )
    # With three deletions, the unpaired one is an insertion or deletion before or after the paired ones. It must not
    # fall between two transposed characters.
    return F.expr(f"""
        CASE
          WHEN word_earlier > 0 AND term_earlier > 0 THEN
            if({is_single_edit("earlier", "earlier")} AND {is_single_edit("last", "last")}, 2, NULL)
          WHEN word_earlier > 0 AND term_last > 0 THEN
            if({is_single_edit("earlier", "last")} AND word_last > term_last OR {is_single_edit("last", "last", -1)}, 2, NULL)
          WHEN term_earlier > 0 AND word_last > 0 THEN
            if({is_single_edit("last", "earlier")} OR {is_single_edit("last", "last", 1)} AND term_earlier <= word_last, 2, NULL)
          WHEN word_last > 0 AND term_last > 0 AND {is_single_edit("last", "last")} THEN 1
          ELSE {n_deletions}
        END
    """)
