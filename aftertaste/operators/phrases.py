"""Merge phrases into single tokens using ordered replacement rules."""

from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import cached_property, partial

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from aftertaste.functions.arrays import nested_literal
from aftertaste.functions.text import (
    WORD_CHARS,
    Text,
    literal_pattern,
    or_empty,
    spaces_to_underscores,
)
from aftertaste.operators.phrase_index import PhraseIndex
from aftertaste.operators.rule_matcher import RuleMatcher, replace_in_all
from aftertaste.plans.once import pin_columns
from aftertaste.plans.scratch import checkpoint
from aftertaste.plans.sizing import collect_up_to, should_use_arrow_batches

TRIGRAM_GROUPS = 1
BIGRAM_GROUPS = 2
TRIGRAM_LIST = 3
BIGRAM_LIST = 4

# Maximum number of rules to inline in the query plan. Above this, each text is joined with its candidate rules.
INLINE_RULES = 10_000

# Mined rules grow with the corpus, so trying every rule on every text would take quadratic time. Merging only does
# that for up to SCANNED_RULES rules. Above that, and up to INDEXED_RULES, it broadcasts an index of the rules.
SCANNED_RULES, INDEXED_RULES = 200, 250_000

# U+10000 is already a letter. Listing it makes Java's lookbehind use code points rather than UTF-16 code units.
_WORD_CHARACTER = f"[{WORD_CHARS}\U00010000]"
_RULE_TYPE = "array<struct<pass_no:int, ord:int, phrase:string, replacement:string>>"


def effective_replacement() -> Column:
    """Return the rule's replacement, defaulting to its phrase with spaces replaced by underscores."""
    return F.coalesce("replacement", spaces_to_underscores("phrase")).alias(
        "replacement"
    )


class PhraseRules:
    """Replacement rules applied in (pass_no, ord) order, each to the output of the previous rule.

    A rule replaces all non-overlapping occurrences of its phrase. Matching is literal and case-sensitive.
    """

    def __init__(self, rules: DataFrame):
        self._all = rules.select("pass_no", "ord", "phrase", effective_replacement())
        self._active = self._all.where(F.col("phrase") != "")
        self._inlined = collect_up_to(self._active, INLINE_RULES)

    def merge(
        self, rows: DataFrame, text: Text, into: str, whole_words: bool = False
    ) -> DataFrame:
        """Apply all rules to `text` and write the result to `into`. Phrases match inside words unless `whole_words`."""
        if not whole_words and (merge_batch := self._batch_merger(rows)):

            @F.arrow_udf("binary")
            def merge_phrases_udf(texts: pa.Array) -> pa.Array:
                return pa.array(
                    merge_batch(texts.to_numpy(zero_copy_only=False)), pa.binary()
                )

            filled_df = pin_columns(rows.withColumn(into, or_empty(text)), into)
            return filled_df.withColumn(
                into, merge_phrases_udf(F.col(into).cast("binary")).cast("string")
            )

        def step(current: Column, rule: Column) -> Column:
            replaced = _apply_rule(current, rule, whole_words)
            return F.when(current.contains(rule["phrase"]), replaced).otherwise(current)

        def apply_rules(rules: Column) -> Column:
            return F.aggregate(rules, into, step)

        merged_df = self._apply(
            rows.withColumn(into, or_empty(text)), into, apply_rules, whole_words
        )
        return merged_df.withColumn(into, F.coalesce("_outcome", into)).drop("_outcome")

    def hits(self, rows: DataFrame, text: Text) -> DataFrame:
        """Count each rule's replacements when applied in order, the reviews affected, and its standalone matches."""

        def make_hit(rule: Column, n_replaced: Column, n_standalone: Column) -> Column:
            return F.struct(
                rule["pass_no"].alias("pass_no"),
                rule["ord"].alias("ord"),
                n_replaced.cast("bigint").alias("replaced"),
                n_standalone.cast("bigint").alias("alone"),
            )

        def make_state(current: Column, hits: Column) -> Column:
            return F.struct(current.alias("text"), hits.alias("hits"))

        def step(acc: Column, rule: Column) -> Column:
            current = acc["text"]
            hits = F.array_append(
                acc["hits"],
                make_hit(rule, _count_occurrences(current, rule["phrase"]), F.lit(0)),
            )
            next_state = make_state(
                F.replace(current, rule["phrase"], rule["replacement"]), hits
            )
            return F.when(current.contains(rule["phrase"]), next_state).otherwise(acc)

        def collect_hits(rules: Column) -> Column:
            original = F.col("original")
            matching_rules = F.filter(
                rules, lambda rule: original.contains(rule["phrase"])
            )
            standalone_hits = F.transform(
                matching_rules,
                lambda rule: make_hit(
                    rule, F.lit(0), _count_occurrences(original, rule["phrase"])
                ),
            )
            return F.aggregate(rules, make_state(original, standalone_hits), step)[
                "hits"
            ]

        totals_df = (
            self._apply(
                rows.select(or_empty(text).alias("original")), "original", collect_hits
            )
            .select(F.inline_outer("_outcome"))
            .groupBy("pass_no", "ord")
            .agg(
                F.sum("replaced").alias("n_replaced"),
                F.count_if(F.col("replaced") > 0).alias("n_reviews"),
                F.sum("alone").alias("n_alone"),
            )
        )
        report_df = self._all.drop("replacement").join(
            totals_df, ["pass_no", "ord"], "left"
        )
        return report_df.fillna(0, ["n_replaced", "n_reviews", "n_alone"])

    def _apply(
        self,
        rows: DataFrame,
        text: str,
        func: Callable[[Column], Column],
        whole_words: bool = False,
    ) -> DataFrame:
        """Add `_outcome`: `func` applied to a sorted array of candidate rules, or null if none can change the text."""
        if self._inlined is not None:
            rules = nested_literal(
                [rule.asDict() for rule in sorted(self._inlined)], _RULE_TYPE
            )
            return rows.withColumn(
                "_outcome",
                F.when(
                    F.col(text).rlike(_build_prefilter_pattern(self._inlined)),
                    func(rules),
                ),
            )
        indexed_df = checkpoint(
            rows.withColumn("_row", F.monotonically_increasing_id())
        )
        candidates_df = self._own_rules(
            indexed_df.select("_row", text).toDF("row", "text"), whole_words
        ).toDF("_row", "_rules")
        return (
            indexed_df.join(candidates_df, "_row", "left")
            .withColumn("_outcome", func(F.col("_rules")))
            .drop("_row", "_rules")
        )

    def _own_rules(self, texts_df: DataFrame, whole_words: bool) -> DataFrame:
        """Return sorted candidate `rules` per `row`, including all that match its original or any intermediate text.

        One rule's replacement can introduce another rule's phrase, so this iterates to a fixed point: apply the
        candidates, then search the rewritten spans for new matches. The search normalizes underscores to spaces, so
        the many rules that only join words never trigger another iteration.
        """
        matches_df = new_matches_df = checkpoint(
            self._index.occurrences(
                texts_df.withColumn("text", _underscores_to_spaces("text"))
            )
        )
        contexts = _collect_rewrite_contexts(
            F.col("text"), F.col("rules"), whole_words, self._index.longest
        )
        while not (
            rewrites_df := matches_df.where(_changes_words(_rule_struct())).join(
                new_matches_df, "row", "left_semi"
            )
        ).isEmpty():
            pending_df = texts_df.join(
                _collect_sorted_rules(matches_df.join(rewrites_df, "row", "left_semi")),
                "row",
            )
            context_matches_df = self._index.occurrences(
                checkpoint(
                    pending_df.select(
                        "row", _underscores_to_spaces(contexts).alias("text")
                    )
                )
            )
            new_matches_df = checkpoint(
                context_matches_df.join(matches_df, ["row", "entry"], "left_anti")
            )
            matches_df = matches_df.unionByName(new_matches_df)
        return _collect_sorted_rules(matches_df)

    def _batch_merger(
        self, rows: DataFrame
    ) -> Callable[[Sequence[bytes]], list[bytes]] | None:
        """Return a function that merges a batch of UTF-8 texts, or None if native expressions suit `rows` better."""
        if matcher := self._matcher:
            return lambda texts: list(map(matcher.value.apply, texts))
        if self._inlined is not None and should_use_arrow_batches(rows):
            return partial(replace_in_all, rules=_encoded(self._inlined))
        return None

    @cached_property
    def _matcher(self) -> Broadcast | None:
        rules = (
            collect_up_to(self._active, INDEXED_RULES)
            if self._inlined is None
            else self._inlined
        )
        if rules is None or len(rules) <= SCANNED_RULES:
            return None
        return self._active.sparkSession.sparkContext.broadcast(
            RuleMatcher(_encoded(rules))
        )

    @cached_property
    def _index(self) -> PhraseIndex:
        return PhraseIndex(self._active, _underscores_to_spaces("phrase"))


def _encoded(rules: Sequence[Row]) -> list[tuple[bytes, bytes]]:
    return [(rule.phrase.encode(), rule.replacement.encode()) for rule in sorted(rules)]


def _rule_struct() -> Column:
    return F.struct("pass_no", "ord", "phrase", "replacement")


def _collect_sorted_rules(matches_df: DataFrame) -> DataFrame:
    return matches_df.groupBy("row").agg(
        F.sort_array(F.collect_list(_rule_struct())).alias("rules")
    )


def _underscores_to_spaces(text: Text) -> Column:
    return F.replace(text, F.lit("_"), F.lit(" "))


def _changes_words(rule: Column) -> Column:
    return _underscores_to_spaces(rule["phrase"]) != _underscores_to_spaces(
        rule["replacement"]
    )


def _escape_regex(text: Column) -> Column:
    """Escape `text` for literal use as either a Java regex pattern or a replacement string."""
    return F.regexp_replace(text, r"\p{Punct}", r"\\$0")


def _whole_word_pattern(phrase: Column) -> Column:
    return F.concat(
        F.lit(f"(?<!{_WORD_CHARACTER})"),
        _escape_regex(phrase),
        F.lit(f"(?!{_WORD_CHARACTER})"),
    )


def _apply_rule(text: Column, rule: Column, whole_words: bool) -> Column:
    if whole_words:
        return F.regexp_replace(
            text,
            _whole_word_pattern(rule["phrase"]),
            _escape_regex(rule["replacement"]),
        )
    return F.replace(text, rule["phrase"], rule["replacement"])


def _collect_rewrite_contexts(
    text: Column, rules: Column, whole_words: bool, reach: int
) -> Column:
    """Apply `rules` in order and concatenate each word-changing replacement with `reach` characters on each side."""

    def make_state(current: Column, contexts: Column) -> Column:
        return F.struct(current.alias("text"), contexts.alias("places"))

    def truncate_middle(segment: Column) -> Column:
        head_and_tail = F.concat(
            F.left(segment, F.lit(reach)), F.right(segment, F.lit(reach))
        )
        return F.when(F.length(segment) > 2 * reach, head_and_tail).otherwise(segment)

    def step(acc: Column, rule: Column) -> Column:
        segments = F.split(
            acc["text"],
            (_whole_word_pattern if whole_words else _escape_regex)(rule["phrase"]),
        )
        new_contexts = F.call_function(
            "array_join", F.transform(segments, truncate_middle), rule["replacement"]
        )
        contexts = F.when(
            _changes_words(rule), F.concat(acc["places"], new_contexts)
        ).otherwise(acc["places"])
        next_state = make_state(_apply_rule(acc["text"], rule, whole_words), contexts)
        return F.when(acc["text"].contains(rule["phrase"]), next_state).otherwise(acc)

    return F.aggregate(rules, make_state(text, F.lit("")), step)["places"]


def _build_prefilter_pattern(rules: Sequence[Row]) -> str:
    """Build a regex that matches every text containing a rule's phrase. Other texts cannot change and skip the rules.

    Each phrase is matched from its first space onward, grouped by the next character, so most positions fail fast.
    """
    suffixes = defaultdict(list)
    for rule in rules:
        head, space, rest = rule.phrase.partition(" ")
        suffix = space + rest or head
        lookbehind = (
            f"(?<={literal_pattern(rule.phrase)})" if rule.phrase.isascii() else ""
        )
        suffixes[suffix[0], suffix[1:2]].append(
            literal_pattern(suffix[2:]) + lookbehind
        )
    branches = defaultdict(list)
    for (first, second), tails in suffixes.items():
        branches[first].append(f"{literal_pattern(second)}(?:{'|'.join(tails)})")
    return "|".join(
        f"{literal_pattern(first)}(?:{'|'.join(options)})"
        for first, options in branches.items()
    )


def _count_occurrences(text: Column, phrase: Column) -> Column:
    return (
        F.octet_length(text) - F.octet_length(F.replace(text, phrase))
    ) / F.octet_length(phrase)
