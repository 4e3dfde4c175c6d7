"""Merkle tree manifests for datasets, with inclusion proofs for individual rows.

Each group of rows has its own tree, whose root (the subroot) is a leaf of a top-level tree. Nodes are
content-addressed, stored as records that map a digest to its children. Records from several levels are packed into a
page keyed by its top digest, so traversal takes one join per tier of pages. Requests are batched into one row until
their paths diverge, which prevents even the root from becoming a hot key.
"""

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from aftertaste.llm.frames import materialise
from aftertaste.plans.ranking import with_row_number
from aftertaste.plans.shares import union_all

# Minimum fan-out of a full page, which determines how many tree levels it holds.
PAGE_NODES = 256

_RECORD_TYPE = pa.struct({"digest": pa.string(), "children": pa.list_(pa.string())})
_PAGE_TYPE = pa.struct(
    {"digest": pa.string(), "n_levels": pa.int32(), "records": pa.list_(_RECORD_TYPE)}
)
# One level of a proof: the concatenated digests of the left siblings and of the right siblings.
_SEGMENT_TYPE = pa.struct({"before": pa.string(), "after": pa.string()})
_WALK_RESULT_TYPE = pa.list_(
    pa.struct({"digest": pa.string(), "path": pa.list_(_SEGMENT_TYPE)})
)
_TABLES = ("leaves", "subroots", "pages")


@dataclass(frozen=True)
class Manifest:
    """A dataset's Merkle `root` (None if the dataset is empty) and the tables used to build inclusion proofs.

    `leaves` holds each row's `group`, `rank` within the group, `doc_id`, `leaf` and optional `carried` value.
    `subroots` holds each `group` with its `rank` and `subroot`. `pages` holds the node records by `tier`, numbered
    from the leaves up to the root.
    """

    root: str | None
    arity: int
    n_group_tiers: int
    n_tiers: int
    leaves: DataFrame
    subroots: DataFrame
    pages: DataFrame

    def write(self, folder: str) -> None:
        """Write the manifest to a new folder. The root is written last, so a partial write cannot be read."""
        for name in _TABLES:
            getattr(self, name).write.parquet(f"{folder}/{name}")
        metadata = [(self.root, self.arity, self.n_group_tiers, self.n_tiers)]
        schema = "root string, arity int, n_group_tiers int, n_tiers int"
        self.pages.sparkSession.createDataFrame(metadata, schema).coalesce(
            1
        ).write.parquet(f"{folder}/root")

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Manifest":
        metadata = spark.read.parquet(f"{folder}/root").first()
        return cls(
            *metadata, *(spark.read.parquet(f"{folder}/{name}") for name in _TABLES)
        )


def leaf_digest(*fields: Column | str) -> Column:
    """Return the SHA-256 of the fields, each encoded as `<UTF-8 byte length>:<text>`, or as `-` if null."""
    texts = (
        (F.col(field) if isinstance(field, str) else field).cast("string")
        for field in fields
    )
    encoded = (
        F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))
        for text in texts
    )
    return F.sha2(F.concat(*encoded), 256)


def build_manifest(
    rows: DataFrame,
    leaf: Column,
    group: str = "lang",
    doc_id: str = "doc_id",
    arity: int = 2,
    carried: Column | None = None,
) -> Manifest:
    """Build a Merkle tree over each group's `leaf` digests, and a top-level tree over the resulting subroots.

    Leaves are sorted by id and subroots by group, ascending with nulls first. Until one node remains, each chunk of
    `arity` consecutive nodes is replaced by the SHA-256 of their hex digests, even a trailing chunk of one node. Ties
    on id are broken by leaf digest, and duplicate rows each get a leaf. Texts are hashed before the shuffle, so their
    length does not affect its size. Other columns are ignored, and empty input gives a root of None.
    """
    if arity < 2:
        raise ValueError("A node needs room for two children at least")
    tree_key = F.struct(F.col(group).alias("group")).alias("tree")
    hashed = rows.select(
        tree_key,
        F.col(doc_id).alias("doc_id"),
        leaf.alias("digest"),
        F.lit(carried).alias("carried"),
    )
    hashed = materialise(hashed.drop("carried") if carried is None else hashed)
    leaves = with_row_number(
        hashed, ["doc_id", "digest"], "rank", within=["tree"], start=0
    )
    group_tiers = _build_tiers(leaves, arity)
    subroots = with_row_number(
        group_tiers[-1].select("tree.group", "digest"), ["group"], "rank", start=0
    )
    tiers = group_tiers + _build_tiers(subroots.withColumn("tree", F.lit(0)), arity)
    root_row = tiers[-1].select("digest").first()
    return Manifest(
        root_row and root_row.digest,
        arity,
        len(group_tiers),
        len(tiers),
        leaves.select("tree.group", "*")
        .drop("tree")
        .withColumnRenamed("digest", "leaf"),
        subroots.withColumnRenamed("digest", "subroot"),
        union_all(
            pages.drop("tree", "rank").withColumn("tier", F.lit(tier))
            for tier, pages in enumerate(tiers)
        ),
    )


def build_proofs(manifest: Manifest, requests: DataFrame) -> DataFrame:
    """Add `leaf`, `subroot` and `proof` columns for each requested (`group`, `rank`) by traversing from the root.

    A proof lists the siblings `before` and `after` the path at each level, from the leaf up. Requests are deduplicated
    on (`group`, `rank`), and those not in the manifest are dropped. Other columns are passed through, except that
    existing columns with the output names are overwritten.
    """
    spark = requests.sparkSession
    tiers = range(manifest.n_tiers)
    leaf_requests = requests.select(
        F.struct("group").alias("tree"), "rank", F.struct("*").alias("request")
    )
    group_requests = manifest.subroots.select(
        F.lit(0).alias("tree"), "rank", F.struct("group").alias("request")
    )
    root_df = spark.range(1, numPartitions=1).select(
        F.lit(0).alias("tree"),
        F.lit(manifest.root).cast("string").alias("digest"),
        F.array().cast(from_arrow_type(pa.list_(_SEGMENT_TYPE))).alias("path"),
    )
    subroot_paths = _descend(
        manifest, tiers[manifest.n_group_tiers :], materialise(root_df), group_requests
    )
    subroots = subroot_paths.select(F.col("request").alias("tree"), "digest", "path")
    result = (
        F.col("request")
        .withField("leaf", F.col("digest"))
        .withField("subroot", F.col("top"))
        .withField("proof", F.reverse("path"))
    )
    return _descend(
        manifest, tiers[: manifest.n_group_tiers], subroots, leaf_requests
    ).select(F.inline(F.array(result)))


def root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Recompute the root from a leaf and its proof. The row is in the dataset if this equals the manifest's root."""
    return F.aggregate(
        proof,
        leaf,
        lambda digest, level: F.sha2(F.concat(level.before, digest, level.after), 256),
    )


def proof_digest(proof: Column | str) -> Column:
    """Return the SHA-256 of a proof's sibling digests, concatenated level by level and from left to right."""
    return F.sha2(
        F.array_join(
            F.transform(proof, lambda level: F.concat(level.before, level.after)), ""
        ),
        256,
    )


def _n_levels(n_nodes: int, arity: int) -> int:
    return next(n_levels for n_levels in range(n_nodes) if arity**n_levels >= n_nodes)


def _page_span(arity: int) -> int:
    return arity ** _n_levels(PAGE_NODES, arity)


def _build_tiers(nodes: DataFrame, arity: int) -> list[DataFrame]:
    """Build tiers of pages bottom-up from (`tree`, `rank`, `digest`) nodes. The last tier has one page per tree."""
    span, tiers = _page_span(arity), []
    page_udf = F.arrow_udf(
        lambda digests, leftmost: _build_pages(digests, leftmost, arity, span),
        from_arrow_type(_PAGE_TYPE),
    )
    ordered_digests = F.sort_array(F.collect_list(F.struct("rank", "digest")))["digest"]
    max_leaves = (nodes.agg(F.max("rank")).first()[0] or 0) + 1
    for _ in range(max(_n_levels(max_leaves, span), 1)):
        chunks = nodes.groupBy("tree", F.expr(f"rank div {span}").alias("run")).agg(
            ordered_digests.alias("below")
        )
        pages = chunks.select(
            "tree",
            F.col("run").alias("rank"),
            page_udf("below", F.col("run") == 0).alias("page"),
        )
        tiers.append(nodes := materialise(pages.select("tree", "rank", "page.*")))
    return tiers


def _descend(
    manifest: Manifest, tiers: Sequence[int], roots: DataFrame, requests: DataFrame
) -> DataFrame:
    """Traverse from each tree's root (`top`) to the `digest` at each requested `rank`, adding siblings to `path`."""
    arity = manifest.arity
    span = _page_span(manifest.arity)
    walk_udf = F.arrow_udf(
        lambda pages: _walk_pages(pages, arity), from_arrow_type(_WALK_RESULT_TYPE)
    )

    # Batch the requests by page, bottom-up. Each batch becomes a single request in the tier above.
    batches = []
    requests = requests.where("rank >= 0").dropDuplicates(["tree", "rank"])
    for _ in tiers:
        by_page = requests.groupBy("tree", F.expr(f"rank div {span}").alias("page"))
        batches.append(
            materialise(
                by_page.agg(
                    F.collect_list(F.struct(*requests.drop("tree").columns)).alias(
                        "asked"
                    )
                )
            )
        )
        requests = batches[-1].select("tree", F.col("page").alias("rank"))

    frontier = roots.withColumns({"rank": F.lit(0), "top": F.col("digest")})
    for tier, batch in zip(reversed(tiers), reversed(batches)):
        pages = manifest.pages.where(F.col("tier") == tier).dropDuplicates(["digest"])
        slots = F.transform("asked.rank", lambda rank: rank % span).alias("slots")
        walk_results = walk_udf(F.struct("digest", "n_levels", "records", slots)).alias(
            "found"
        )
        frontier = (
            frontier.withColumnRenamed("rank", "page")
            .join(batch, ["tree", "page"])
            .join(pages, "digest")
            .select("tree", "top", "path", "asked", walk_results)
            .select("tree", "top", "path", F.inline(F.arrays_zip("asked", "found")))
            .where(F.col("found").isNotNull())
            .select(
                "tree",
                "top",
                "asked.*",
                "found.digest",
                F.concat("path", "found.path").alias("path"),
            )
        )
    return frontier


def _build_pages(
    child_digests: pa.Array, leftmost: pa.Array, arity: int, span: int
) -> pa.Array:
    """Build one page from each list of child digests.

    The leftmost page may cover the whole tree, so it stops at the first level with a single node. All other pages are
    built to full height.
    """
    pages = []
    for nodes, is_leftmost in zip(child_digests.to_pylist(), leftmost.to_pylist()):
        n_levels = _n_levels(len(nodes) if is_leftmost else span, arity)
        records = {}
        for _ in range(n_levels):
            chunks = list(batched(nodes, arity))
            nodes = [
                hashlib.sha256("".join(chunk).encode()).hexdigest() for chunk in chunks
            ]
            records.update(zip(nodes, chunks))
        pages.append((nodes[0], n_levels, list(records.items())))
    return pa.array(pages, _PAGE_TYPE)


def _walk_pages(pages: pa.Array, arity: int) -> pa.Array:
    return pa.concat_arrays(
        [
            pa.array([list(_walk_page(page.as_py(), arity))], _WALK_RESULT_TYPE)
            for page in pages
        ]
    )


def _walk_page(page: dict, arity: int) -> Iterator[tuple | None]:
    """Yield the digest at each requested slot and the siblings along its path, or None if the node does not exist."""
    children_by_digest = {
        record["digest"]: record["children"] for record in page["records"]
    }
    for slot in page["slots"]:
        digest, path = page["digest"], []
        for level in reversed(range(page["n_levels"])):
            child_index, slot = divmod(slot, arity**level)
            children = children_by_digest.get(digest, ())
            digest = children[child_index] if child_index < len(children) else None
            path.append(
                ("".join(children[:child_index]), "".join(children[child_index + 1 :]))
            )
        yield (digest, path) if digest and not slot else None
