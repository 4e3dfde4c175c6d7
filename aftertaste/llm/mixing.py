"""Mix sources by temperature, with built-in functions only.

A source's weight is its share of the tokens to the power of an exponent: 1 keeps the corpus as it is, and 0 gives
every source the same weight. The weights are then met by reading each source in whole epochs and one partial epoch.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aftertaste.llm.frames import materialise, text_or_empty
from aftertaste.plans.joins import SideTable

# One job evaluates all the midpoints that this many halvings could ask for.
_HALVINGS_PER_JOB = 6
_BISECTION_JOBS = 4


@dataclass(frozen=True)
class MixConfig:
    """How far to even the sources out, and how much to draw.

    The exponent falls from 1 until the weights' entropy has closed `gap_share` of its gap to that of equal weights, or
    has reached `target_entropy` times that. It stops earlier where `max_epochs` readings of a source would no longer
    fill the budget.

    The budget is `budget_share` times the corpus's tokens. If that is None, it is the largest that the weights and
    `max_epochs` allow, and the exponent stops before that falls below `least_share` of the corpus.
    """

    budget_share: float | None = None
    target_entropy: float = 0.99
    gap_share: float = 1.0
    max_epochs: float = 4.0
    least_share: float = 1.0

    def __post_init__(self):
        if not 0 < self.smallest_budget <= self.max_epochs:
            raise ValueError(
                "The budget must be positive and need no more than max_epochs readings of the corpus"
            )

    @property
    def smallest_budget(self) -> float:
        return self.least_share if self.budget_share is None else self.budget_share


def count_words(text: Column | str) -> Column:
    """A stand-in for a token count that needs no tokenizer."""
    return F.regexp_count(text_or_empty(text), F.lit(r"\S+")).cast("long")


def mix_sources(
    documents: DataFrame,
    tokens: Column | str,
    mix: MixConfig = MixConfig(budget_share=1.0),
    seed: int = 0,
    doc_id: str = "doc_id",
    source: str = "source",
) -> DataFrame:
    """Draw the budget of `mix` by the weights of `source_weights`. Rows are left out or repeated, and never cut.

    Adds `epoch` (which copy this is, from 0), the source's `weight`, the `exponent`, and `position`, from 0 to 1.
    Sorted by that, each source is spread evenly over the whole mix, block by block and in another order each epoch.
    The rows of a block share their position, and go by id. No source exceeds its quota, and none falls short by as
    much as a document, however long that is.

    Null is a source like any other. Null tokens count 0, and a source without tokens gets no weight. Rows that share
    an id, or have none, are drawn together. Columns named like the results are replaced; no rows give no rows.
    """
    rows = documents.select(
        F.struct(F.col(source).alias("name")).alias("source"),
        F.greatest(tokens, F.lit(0)).cast("long").alias("tokens"),
        F.xxhash64(F.lit(seed), doc_id).alias("draw"),
        F.struct("*").alias("row"),
    )
    sized = materialise(rows.drop("row"))
    totals = materialise(
        sized.groupBy("source").agg(
            F.sum("tokens").alias("n_tokens"), F.count("*").alias("n_rows")
        )
    )
    # With as many blocks as rows in a block, neither of the two running sums sees more than the root of a source.
    quotas = source_weights(totals, mix).select(
        "source",
        "weight",
        "exponent",
        F.ceil(F.sqrt("n_rows")).alias("n_blocks"),
        F.expr("quota div n_tokens").alias("last_epoch"),
        F.expr("quota % n_tokens").alias("room"),
    )
    stops = _find_quota_cutoffs(sized, SideTable(quotas), seed)
    turn = _turn(F.col("epoch"), seed)
    before_stop = (turn < F.col("stop_turn")) | (
        (turn == F.col("stop_turn")) & (F.col("draw") < F.col("stop_draw"))
    )
    length = F.col("last_epoch") + F.when(
        F.col("room") > 0, _hash_to_unit_interval(F.col("stop_turn"))
    ).otherwise(0)
    row = (
        F.col("row")
        .withField("epoch", F.col("epoch"))
        .withField("weight", F.col("weight"))
        .withField("exponent", F.col("exponent"))
        .withField(
            "position",
            F.try_divide(F.col("epoch") + _hash_to_unit_interval(turn), length),
        )
    )
    return (
        stops.join_to(rows.drop("tokens"), ["source"], spread_by=["draw"])
        .withColumn("epoch", F.explode(F.sequence(F.lit(0).cast("long"), "last_epoch")))
        .where(
            (F.col("epoch") < F.col("last_epoch")) | ((F.col("room") > 0) & before_stop)
        )
        .select(row.alias("row"))
        .select("row.*")
    )


def source_weights(totals: DataFrame, mix: MixConfig) -> DataFrame:
    """Add `exponent`, `weight` and a `quota` of tokens to a table with each source's `n_tokens`."""
    totals = totals.where("n_tokens > 0")
    sums = (
        F.count("*"),
        F.coalesce(F.sum("n_tokens"), F.lit(1)),
        F.sum(F.col("n_tokens") * F.log("n_tokens")),
    )
    n_sources, n_tokens, moment = totals.agg(*sums).first()
    share = F.col("n_tokens") / n_tokens
    exponent, normaliser, boost = 1.0, 1.0, 1.0
    if n_sources > 1:
        own = math.log(n_tokens) - moment / n_tokens
        even = math.log(n_sources)
        entropy = min(own + mix.gap_share * (even - own), mix.target_entropy * even)
        max_boost = mix.max_epochs / mix.smallest_budget
        exponent, normaliser, boost = _bisect_exponent(
            totals.select(share.alias("share")), entropy, max_boost
        )
    weight = F.pow(share, exponent) / normaliser
    budget = (mix.budget_share or mix.max_epochs / boost) * n_tokens
    quota = F.least(
        F.round(weight * budget), F.floor(F.col("n_tokens") * mix.max_epochs)
    )
    return totals.withColumns(
        {"exponent": F.lit(exponent), "weight": weight, "quota": quota.cast("long")}
    )


def _bisect_exponent(
    shares: DataFrame, entropy: float, max_boost: float
) -> tuple[float, float, float]:
    """The exponent, the sum of the shares' powers, and the largest boost, which is a weight over its share.

    Both entropy and boost fall as the exponent rises.
    """
    low = 0.0
    high = 1.0
    n_steps = 2**_HALVINGS_PER_JOB
    power = F.pow("share", "exponent")
    for _ in range(_BISECTION_JOBS):
        points = sorted(
            shares.withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(n_steps))))
            .groupBy(
                (F.col("step") * ((high - low) / n_steps) + low).alias("exponent"),
                "share",
            )
            .agg(F.count("*").alias("n"))
            .groupBy("exponent")
            .agg(
                F.sum(F.col("n") * power).alias("normaliser"),
                F.sum(F.col("n") * power * F.log(power)).alias("moment"),
                F.max(power / F.col("share")).alias("peak"),
            )
            .selectExpr(
                "*",
                "ln(normaliser) - moment / normaliser AS entropy",
                "peak / normaliser AS boost",
            )
            .collect()
        )
        n_too_flat = sum(
            point.entropy >= entropy or point.boost > max_boost for point in points
        )
        flatter = points[max(n_too_flat - 1, 0)]
        steeper = points[min(n_too_flat, n_steps)]
        low, high = flatter.exponent, steeper.exponent
        if low == high:
            break
    chosen = flatter if flatter.boost <= max_boost else steeper
    return chosen.exponent, chosen.normaliser, chosen.boost


def _turn(epoch: Column, seed: int) -> Column:
    """Orders a source's blocks at random, anew in each epoch."""
    return F.xxhash64(F.lit(seed), "source", epoch, F.pmod("draw", "n_blocks"))


def _hash_to_unit_interval(turn: Column) -> Column:
    return turn / 2.0**64 + 0.5


def _find_quota_cutoffs(sized: DataFrame, quotas: SideTable, seed: int) -> SideTable:
    """Each source's quota, with the block and the draw of the first document that its last epoch has no room for."""
    turn = _turn(F.col("last_epoch"), seed)
    kept = quotas.rows.columns
    blocks = quotas.join_to(sized, ["source"], spread_by=["draw"]).withColumn(
        "stop_turn", turn
    )
    stop_blocks = SideTable(
        _first_over_quota(blocks.withColumn("left", F.col("room")), kept, "stop_turn")
    )
    inside = stop_blocks.join_to(sized, ["source"], spread_by=["draw"]).where(
        turn == F.col("stop_turn")
    )
    return SideTable(
        _first_over_quota(
            inside.withColumnRenamed("draw", "stop_draw"),
            [*kept, "stop_turn"],
            "stop_draw",
        )
    )


def _first_over_quota(rows: DataFrame, kept: list[str], order: str) -> DataFrame:
    """Per source, the first value of `order` whose tokens exceed what is `left`, and what is left before it."""
    before = F.sum("tokens").over(Window.partitionBy("source").orderBy(order)) - F.col(
        "tokens"
    )
    return (
        rows.groupBy(*kept, order, "left")
        .agg(F.sum("tokens").alias("tokens"))
        .withColumn("left", F.col("left") - before)
        .where((F.col("left") >= 0) & (F.col("left") < F.col("tokens")))
        .drop("tokens")
    )
