"""Match texts against a phrase table of any size, using short anchor substrings as join keys.

A phrase's anchor is a space with up to four characters on either side, or its prefix if it has no space. There are
at most twenty anchor patterns (shapes), so the number of anchors extracted from a text is linear in its length.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aftertaste.plans.joins import SideTable

_SPACE_CONTEXT_PATTERN = r"(?s)^.*?((.{4}|.{2}|.|) (.{4}|.{2}|.|))"
_PREFIX_PATTERN = r"(?s)^(.{8}|.{4}|.{2}|.)"


class PhraseIndex:
    """An index of the rows of `entries` by `phrase`, which must be neither null nor empty."""

    def __init__(self, entries: DataFrame, phrase: Column):
        has_space = phrase.contains(" ")
        prefix = F.regexp_extract(phrase, _PREFIX_PATTERN, 1)
        context, before, after = (
            F.regexp_extract(phrase, _SPACE_CONTEXT_PATTERN, group)
            for group in (1, 2, 3)
        )
        context_shape = F.format_string(
            ".{%d} .{%d}", F.length(before), F.length(after)
        )
        index_cols = {
            "entry": F.monotonically_increasing_id(),
            "sought": phrase,
            "anchor": F.when(has_space, context).otherwise(prefix),
            "shape": F.when(has_space, context_shape).otherwise(
                F.format_string(".{%d}", F.length(prefix))
            ),
        }
        self._entries = SideTable(entries.withColumns(index_cols))
        self._shapes, self.longest = self._entries.rows.agg(
            F.collect_set("shape"), F.max(F.length("sought"))
        ).first()

    def occurrences(self, texts: DataFrame) -> DataFrame:
        """For each `row` of `texts`, return the entries whose phrase occurs in its `text`, once per `entry` ID.

        Phrases match as literal substrings, including inside words. `texts` is scanned several times, so it should
        be materialized first.
        """
        anchor_arrays = (
            F.regexp_extract_all("text", F.lit(f"(?s)(?=({shape}))"))
            for shape in sorted(self._shapes)
        )
        anchors = texts.select(
            "row", F.explode(F.array_distinct(F.concat(*anchor_arrays))).alias("anchor")
        )
        candidates = self._entries.join_to(anchors, ["anchor"], spread_by=["row"]).drop(
            "anchor", "shape"
        )
        return (
            candidates.join(texts, "row")
            .where(F.col("text").contains(F.col("sought")))
            .drop("text", "sought")
        )
