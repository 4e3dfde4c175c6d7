"""Judge URLs by hand-written rules and by a tree of path templates per host, with built-in functions only."""

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aftertaste.llm.frames import materialise, text_or_empty
from aftertaste.plans.joins import SideTable

WILDCARD = "*"
# Parts of a path that vary from page to page, with their stand-ins, in the order of replacement.
VARIABLE_PARTS = ((r"(?<=/)[0-9a-fA-F-]{16,}+(?![^/.])", "{hex}"), (r"[0-9]+", "{n}"))

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class UrlRule(NamedTuple):
    """Fits `host` and all its subdomains where the path starts with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    min_support: int = 5,
    merge_z: float = 2.58,
    smoothing: float = 5.0,
    min_purity: float = 0.6,
    page_id: str = "page_id",
    url: str = "url",
    bad: str = "bad",
) -> DataFrame:
    """One row per input row: `page_id`, `host`, `path`, `rule`, `verdict`, `template` and `purity`.

    The longest fitting rule decides, and the first listed among equally long ones. Without a rule, a page is blocked
    if its template's purity reaches `min_purity`. Templates are learned from all pages and the boolean column `bad`,
    which is null for pages without a label:

    1. Numbers, long hex ids and segments that fewer than `min_support` of the host's pages have become wildcards.
    2. Sibling branches merge if each one's bad rate is within `merge_z` standard errors of the others'.
    3. Purity is a template's bad share, with `smoothing` pages at its host's rate added. The host's rate is drawn
       towards the overall rate in the same way.

    A URL that is null or lacks `://` has an empty host and path. Without labels, only rules block. Repeated rows are
    each returned and each count, ids may be null, other columns are ignored, and no rows give no rows. A very long
    path is kept whole, and gives a template of as many segments.
    """
    host, path = (
        F.regexp_extract(text_or_empty(url), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    shape = F.col("path")
    for pattern, stand_in in VARIABLE_PARTS:
        shape = F.regexp_replace(shape, pattern, stand_in)
    parsed = materialise(
        pages.select(
            F.col(page_id).alias("page_id"),
            F.translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()).alias("host"),
            path.alias("path"),
            F.col(bad).alias("bad"),
            F.monotonically_increasing_id().alias("row"),
        ).withColumn("shape", shape)
    )
    shapes = materialise(
        parsed.groupBy("host", "shape")
        .agg(
            F.count("*").alias("n_pages"),
            F.count("bad").alias("n_labelled"),
            F.count_if("bad").alias("n_bad"),
        )
        .withColumn("leaf", F.monotonically_increasing_id())
    )
    templates = materialise(
        shapes.join(
            _merge_branches(_build_path_tree(shapes, min_support), merge_z), "leaf"
        )
    )
    judged = SideTable(_with_purity(templates, smoothing)).join_to(
        parsed, ["host", "shape"], spread_by=["row"]
    )
    rule = _longest_matching_rule(rules)
    learned = F.when(F.col("purity") >= min_purity, "block").otherwise("allow")
    verdict = F.coalesce(rule["verdict"], learned).alias("verdict")
    return judged.select(
        "page_id",
        "host",
        "path",
        rule["name"].alias("rule"),
        verdict,
        "template",
        "purity",
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    dotted = F.concat(F.lit("."), "host")
    fitting = [
        F.when(
            dotted.endswith(f".{rule.host}") & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("name"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return F.coalesce(*fitting, F.lit(None).cast("struct<name:string, verdict:string>"))


def _build_path_tree(shapes: DataFrame, min_support: int) -> DataFrame:
    """One row per step from a host's root to a leaf, at any depth: the `segment`, and the `parent` it hangs from."""
    place = ["host", "depth", "segment"]
    steps = shapes.select(
        "*", F.posexplode(F.split("shape", "/")).alias("depth", "segment")
    ).drop("shape")
    common = (
        steps.groupBy(*place)
        .agg(F.sum("n_pages").alias("support"))
        .where(F.col("support") >= min_support)
    )
    is_rare = F.col("support").isNull() & (F.col("segment") != "")
    above = (
        Window.partitionBy("leaf")
        .orderBy("depth")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return materialise(
        SideTable(common)
        .join_to(steps, place, spread_by=["leaf"], how="left")
        .withColumn("segment", F.when(is_rare, WILDCARD).otherwise(F.col("segment")))
        .withColumn(
            "parent",
            F.coalesce(F.bit_xor(F.xxhash64(*place)).over(above), F.xxhash64("host")),
        )
        .select("leaf", "depth", "parent", "segment", "n_labelled", "n_bad")
    )


def _merge_branches(steps: DataFrame, merge_z: float) -> DataFrame:
    """The `template` of each leaf, in which siblings that a two-proportion test cannot tell apart are one wildcard."""
    branches = steps.groupBy("parent", "segment").agg(
        F.sum("n_labelled").alias("n"), F.sum("n_bad").alias("bad")
    )
    families = branches.groupBy("parent").agg(
        F.sum("n").alias("n_all"), F.sum("bad").alias("bad_all")
    )
    n = F.col("n")
    n_others = F.col("n_all") - F.col("n")
    pooled = F.try_divide("bad_all", "n_all")
    gap = F.try_divide("bad", n) - F.try_divide(
        F.col("bad_all") - F.col("bad"), n_others
    )
    variance = (
        pooled * (1 - pooled) * F.try_divide("n_all", n.cast("double") * n_others)
    )
    alike = materialise(
        SideTable(families)
        .join_to(branches, ["parent"], spread_by=["segment"])
        .where(F.coalesce(gap * gap <= merge_z**2 * variance, F.lit(True)))
        .select("parent", "segment")
    )
    several = (
        alike.groupBy("parent")
        .count()
        .where("count > 1")
        .select("parent", F.lit(WILDCARD).alias("merged"))
    )
    merged = SideTable(
        SideTable(several).join_to(alike, ["parent"], spread_by=["segment"])
    )
    step = F.struct("depth", F.coalesce("merged", "segment").alias("segment"))
    return (
        merged.join_to(steps, ["parent", "segment"], spread_by=["leaf"], how="left")
        .groupBy("leaf")
        .agg(
            F.array_join(F.sort_array(F.collect_list(step))["segment"], "/").alias(
                "template"
            )
        )
    )


def _with_purity(shapes: DataFrame, smoothing: float) -> DataFrame:
    def smoothed(prior: Column) -> Column:
        return F.coalesce(
            F.try_divide(
                F.sum("n_bad") + smoothing * prior, F.sum("n_labelled") + smoothing
            ),
            prior,
        )

    overall = (
        shapes.agg(F.try_divide(F.sum("n_bad"), F.sum("n_labelled"))).first()[0] or 0.0
    )
    hosts = SideTable(
        shapes.groupBy("host").agg(smoothed(F.lit(overall)).alias("prior"))
    )
    templates = SideTable(
        hosts.join_to(shapes, ["host"], spread_by=["leaf"])
        .groupBy("host", "template", "prior")
        .agg(smoothed(F.col("prior")).alias("purity"))
    )
    return templates.join_to(shapes, ["host", "template"], spread_by=["leaf"]).select(
        "host", "shape", "template", "purity"
    )
