"""Cluster near-duplicate texts using SuperMinHash signatures, LSH banding, exact Jaccard verification and union-find.

Buckets are never exploded into all pairs. Each member is first compared with the bucket's smallest id, which connects
a cluster of near-duplicates in linear time. Members that are still in different components are then compared in tiles
of bounded size, so no candidate is dropped, however large the bucket.

Pages that share a template produce large buckets without being near-duplicates. These are re-bucketed by their rarest
shingles (prefix filtering, Xiao et al., 2008). Every matching pair is guaranteed to share one of the new buckets, and
the template itself adds no comparisons.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aftertaste.llm.arrays import to_binary_array, flatten_bytes
from aftertaste.llm.components import EDGE_SCHEMA, connected_components, star_edges
from aftertaste.llm.frames import (
    drop_rows,
    skew_aware_join,
    map_groups,
    materialise,
    filter_by_keys,
    text_hash,
    text_or_empty,
)
from aftertaste.llm.minhash import (
    SIGNATURE_SCHEMA,
    SLOT_DTYPE,
    list_shingles,
    shingle_set,
    sign,
)
from aftertaste.plans.joins import SideTable

# A tile pairs two partitions of a bucket, each limited to roughly this many documents or bytes of text.
PART_DOCUMENTS = 512
PART_BYTES = 1 << 20
# Buckets with more than this many members outside their largest component fall back to prefix filtering.
CROWD = 64

_TILE_KEYS = ["bucket", "low_part", "high_part"]
# Relax the filters by this much so that rounding errors never drop a pair exactly at the threshold.
_FLOAT_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity settings. Texts match if the Jaccard similarity of their `n_words`-word shingles reaches `threshold`.

    Each LSH band has `band_slots` signature slots. The number of bands is chosen so that the false negative rate for a
    pair at the threshold is at most `miss_rate`.
    """

    n_words: int = 5
    threshold: float = 0.8
    band_slots: int = 6
    miss_rate: float = 1e-5

    @property
    def n_bands(self) -> int:
        band_miss_prob = 1 - self.threshold**self.band_slots
        return (
            math.ceil(math.log(self.miss_rate, band_miss_prob)) if band_miss_prob else 1
        )

    @property
    def n_slots(self) -> int:
        return self.n_bands * self.band_slots

    @property
    def least_agreement(self) -> float:
        """Minimum number of equal slots for a pair to be verified: 5.5 standard deviations below the mean at the threshold."""
        return self.n_slots * self.threshold - 5.5 * math.sqrt(
            self.n_slots * self.threshold * (1 - self.threshold)
        )


def find_near_duplicates(
    documents: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per id with `doc_id`, `n_shingles`, `component_id` (smallest connected id), `kept` and `text_hash`.

    Words are split on ASCII whitespace, and A-Z is lowercased. A text shorter than a shingle forms a single shingle.
    Null, empty and blank texts never match, and very long texts are compared on all their shingles. For duplicate ids,
    the row with the smallest `text_hash` is used. Rows with a null id and all other columns are ignored. Empty input
    returns an empty DataFrame.
    """
    texts_df = documents.where(F.col(doc_id).isNotNull()).select(
        F.col(doc_id).cast("long").alias("doc_id"),
        text_hash(text).alias("text_hash"),
        text_or_empty(text).alias("text"),
    )
    compute_signatures = partial(
        sign, n_words=likeness.n_words, n_slots=likeness.n_slots
    )
    signatures_df = materialise(
        _first_per_key(
            texts_df.mapInArrow(compute_signatures, SIGNATURE_SCHEMA), "doc_id"
        )
    )
    unique_df = materialise(
        _first_per_key(
            signatures_df.where("n_shingles > 0"),
            "fingerprint",
            F.count("*").alias("n_copies"),
        )
    )
    members_df = _bucket_members(unique_df, likeness)
    sketches_df = materialise(
        unique_df.drop("fingerprint").join(
            members_df.select("doc_id").distinct(), "doc_id", "left_semi"
        )
    )
    contents_df = materialise(
        filter_by_keys(
            texts_df, SideTable(sketches_df.select("doc_id", "text_hash")), "left_semi"
        )
        .dropDuplicates(["doc_id", "text_hash"])
        .select("doc_id", F.col("text").cast("binary"))
    )
    find_edges = partial(
        _find_verified_edges,
        sketches=sketches_df,
        contents=contents_df,
        likeness=likeness,
    )
    pivot_roots_df = connected_components(find_edges(_pivot_probes(members_df)))
    unresolved_df = materialise(
        _cross_component_probes(
            _with_component_id(
                members_df.where("doc_id != pivot").drop("pivot"), pivot_roots_df
            )
        )
    )
    candidates_df = unresolved_df.where(F.col("n_outside") <= CROWD)
    oversized_df = unresolved_df.where(F.col("n_outside") > CROWD)
    if not oversized_df.isEmpty():
        candidates_df = candidates_df.unionByName(
            _prefix_filter_buckets(oversized_df, contents_df, likeness)
        )
    roots_df = connected_components(
        pivot_roots_df.unionByName(find_edges(candidates_df))
    )

    components_df = materialise(
        _with_component_id(unique_df, roots_df).select(
            "fingerprint", "n_copies", "component"
        )
    )
    clustered_df = skew_aware_join(
        signatures_df.drop("signature"),
        components_df,
        "fingerprint",
        "n_copies",
        spread_by=["doc_id"],
    )
    clustered_df = clustered_df.withColumn(
        "component_id", F.coalesce("component", "doc_id")
    )
    return clustered_df.selectExpr(
        "doc_id",
        "n_shingles",
        "component_id",
        "component_id = doc_id AS kept",
        "text_hash",
    )


def drop_near_duplicates(
    documents: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep one row, with all its columns, from each cluster found by `find_near_duplicates`.

    Rows excluded from clustering (null ids, and additional texts under the same id) are kept. Exact duplicate rows are
    reduced to one.
    """
    return drop_rows(
        documents,
        find_near_duplicates(documents, likeness, doc_id, text).where("NOT kept"),
        doc_id,
        text,
    )


def _first_per_key(rows: DataFrame, key: str, *agg_exprs: Column) -> DataFrame:
    grouped_df = (
        rows.groupBy(key).agg(F.min(F.struct("*")).alias("first"), *agg_exprs).drop(key)
    )
    return grouped_df.select("first.*", *grouped_df.drop("first").columns)


def _with_component_id(rows: DataFrame, roots_df: DataFrame) -> DataFrame:
    joined_df = rows.join(
        roots_df.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    return joined_df.select(
        *rows.columns, F.coalesce("root", "doc_id").alias("component")
    )


def _bucket_members(signatures_df: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return the members of each LSH `bucket` with several documents, with its `band` and its smallest id as `pivot`."""
    band_bytes = likeness.band_slots * SLOT_DTYPE.itemsize
    bands_df = signatures_df.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(likeness.n_bands - 1)))
    ).select(
        F.xxhash64(
            "band", F.substring("signature", F.col("band") * band_bytes + 1, band_bytes)
        ).alias("bucket"),
        "band",
        "doc_id",
        F.greatest("n_bytes", F.lit(PART_BYTES // PART_DOCUMENTS)).alias("load"),
    )
    buckets_df = (
        bands_df.groupBy("bucket")
        .agg(F.min("doc_id").alias("pivot"), F.count("*").alias("size"))
        .where("size > 1")
    )
    return materialise(_join_buckets(bands_df, buckets_df).drop("size")).withColumn(
        "n_rarer", F.lit(0)
    )


def _join_buckets(seats: DataFrame, buckets: DataFrame) -> DataFrame:
    """Inner join the bucket membership rows in `seats` to `buckets`, which must have a `size` column."""
    return skew_aware_join(
        seats, materialise(buckets), "bucket", "size", spread_by=["doc_id"]
    ).where("size IS NOT NULL")


def _pivot_probes(members_df: DataFrame) -> DataFrame:
    """Merge the buckets that share a pivot, and mark the pivot as the only probe."""
    distinct_df = members_df.selectExpr(
        "pivot AS bucket", "0 AS band", "n_rarer", "doc_id", "load"
    ).distinct()
    return distinct_df.selectExpr(
        "*", "doc_id AS component", "doc_id = bucket AS probe"
    )


def _cross_component_probes(seats: DataFrame) -> DataFrame:
    """Keep buckets that span multiple components, marking the `n_outside` members outside the largest as probes."""
    seats = materialise(seats)
    mixed_buckets_df = (
        seats.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(F.struct("count", "component")).alias("largest"),
            F.sum("count").alias("size"),
        )
        .selectExpr(
            "bucket",
            "size",
            "largest.component AS largest",
            "size - largest.count AS n_outside",
        )
        .where("n_outside > 0")
    )
    return _join_buckets(seats, mixed_buckets_df).selectExpr(
        *seats.columns, "n_outside", "component != largest AS probe"
    )


def _prefix_filter_buckets(
    oversized_df: DataFrame, contents: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Re-bucket the documents in `oversized_df` by prefix shingle, so that every matching pair shares a bucket.

    Shingles are ordered by ascending frequency among these documents. A matching pair differs in so few shingles that
    its rarest shared shingle is in the prefix of both sets, and in the shorter indexing prefix of the smaller set.
    `n_rarer` is the shingle's zero-based position in the document's ordered set.
    """
    documents_df = oversized_df.select("doc_id", "load", "component").distinct()
    extract_shingles = partial(list_shingles, n_words=likeness.n_words)
    doc_shingles_df = contents.join(documents_df, "doc_id", "left_semi").mapInArrow(
        extract_shingles, "doc_id long, shingles array<long>"
    )
    shingles_df = materialise(doc_shingles_df).selectExpr(
        "doc_id", "size(shingles) AS n_shingles", "explode(shingles) AS bucket"
    )
    shared_df = _join_buckets(
        shingles_df,
        shingles_df.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1"),
    )

    # Shingles unique to one document sort first but were filtered out, so count positions back from the most frequent.
    frequency_window = Window.partitionBy("doc_id").orderBy(
        F.desc("size"), F.desc("bucket")
    )
    n_rarer = F.col("n_shingles") - F.row_number().over(frequency_window)
    prefix_ratio = 1 - likeness.threshold + _FLOAT_TOLERANCE
    prefixes_df = materialise(
        shared_df.withColumn("n_rarer", n_rarer)
        .where(F.col("n_rarer") <= prefix_ratio * F.col("n_shingles"))
        .withColumn(
            "very_early",
            F.col("n_rarer")
            <= prefix_ratio / (1 + likeness.threshold) * F.col("n_shingles"),
        )
    )
    # Deduplicate buckets with identical members: only the rarest shingle's can be a pair's first shared bucket.
    members_key = F.struct(
        F.count("*").alias("size"), F.min("doc_id"), F.bit_xor(F.xxhash64("doc_id"))
    ).alias("members")
    buckets_df = (
        prefixes_df.groupBy("bucket", "size")
        .agg(members_key, F.bool_or("very_early").alias("very_early"))
        .where("very_early AND members.size > 1")
        .groupBy("members")
        .agg(F.min(F.struct("size", "bucket")).alias("rarest"))
        .select("rarest.bucket", "members.size")
    )
    members_df = (
        _join_buckets(prefixes_df.select("bucket", "doc_id", "n_rarer"), buckets_df)
        .drop("size")
        .join(documents_df, "doc_id")
    )
    return _cross_component_probes(members_df).withColumn("band", F.lit(0))


def _find_verified_edges(
    seats: DataFrame,
    sketches: DataFrame,
    contents: DataFrame,
    likeness: SimilarityConfig,
) -> DataFrame:
    """Return edges that connect each probe to the matching members of its bucket.

    Probes are hashed into a bucket's first partitions, each of which is paired with every partition to form a tile.
    Tiles are filtered on signatures first, so a text is shuffled only to tiles where it is part of a candidate pair.
    """
    seats = materialise(seats)
    bucket_stats_df = seats.groupBy("bucket").agg(
        F.count("*").alias("size"),
        F.ceil(F.sum("load") / PART_BYTES).alias("n_parts"),
        F.ceil(F.sum(F.when(F.col("probe"), F.col("load"))) / PART_BYTES).alias(
            "n_probe_parts"
        ),
    )
    tiles_df = (
        _join_buckets(seats, bucket_stats_df)
        .join(sketches, "doc_id")
        .withColumn(
            "part",
            F.pmod(F.xxhash64("doc_id"), F.expr("if(probe, n_probe_parts, n_parts)")),
        )
        .withColumn(
            "other",
            F.explode(
                F.expr(
                    "sequence(0, if(part < n_probe_parts, n_parts, n_probe_parts) - 1)"
                )
            ),
        )
        .withColumns(
            {
                "low_part": F.least("part", "other"),
                "high_part": F.greatest("part", "other"),
            }
        )
        .select(
            *_TILE_KEYS,
            "doc_id",
            "component",
            "band",
            "part",
            "probe",
            "n_rarer",
            "n_shingles",
            "signature",
        )
    )
    candidate_schema = "bucket long, low_part long, high_part long, doc_id long, component long, partners binary"
    candidates_df = map_groups(
        tiles_df,
        _TILE_KEYS,
        partial(_find_candidate_pairs, likeness=likeness),
        candidate_schema,
    )
    return map_groups(
        candidates_df.join(contents, "doc_id"),
        _TILE_KEYS,
        partial(_verify, likeness=likeness),
        EDGE_SCHEMA,
    )


def _find_candidate_pairs(
    tile: pa.RecordBatch, likeness: SimilarityConfig
) -> pa.RecordBatch:
    """Return the documents that are in a candidate pair. One document of each pair lists the other in `partners`.

    A pair is emitted only for the first band that it shares.
    """
    ids, components, partitions, is_probe, sizes = (
        np.asarray(tile[name])
        for name in ("doc_id", "component", "part", "probe", "n_shingles")
    )
    signatures = (
        flatten_bytes(tile["signature"])[0]
        .view(SLOT_DTYPE)
        .reshape(len(ids), -1, likeness.band_slots)
    )
    band = tile["band"][0].as_py()
    same_partition = tile["low_part"][0] == tile["high_part"][0]
    # Positional filter: if this bucket's shingle is the rarest a pair shares, its overlap cannot exceed either suffix.
    suffix_sizes = sizes - np.asarray(tile["n_rarer"])
    min_overlap_ratio = likeness.threshold / (1 + likeness.threshold) - _FLOAT_TOLERANCE
    is_candidate = np.zeros(len(ids), bool)
    partners = [ids[:0]] * len(ids)
    for probe in np.flatnonzero(is_probe):
        candidates = np.flatnonzero(
            (components != components[probe])
            & (same_partition | (partitions != partitions[probe]))
            & (~is_probe | (ids > ids[probe]))
            & (
                np.minimum(suffix_sizes, suffix_sizes[probe])
                >= min_overlap_ratio * (sizes + sizes[probe])
            )
        )
        slot_matches = signatures[candidates] == signatures[probe]
        is_similar = (
            np.count_nonzero(slot_matches, axis=(1, 2)) >= likeness.least_agreement
        )
        candidates = candidates[is_similar][
            ~slot_matches[is_similar, :band].all(axis=2).any(axis=1)
        ]
        if len(candidates):
            is_candidate[probe] = is_candidate[candidates] = True
            partners[probe] = ids[candidates]
    partner_lists = to_binary_array(
        np.concatenate(partners), np.cumsum([0, *map(len, partners)])
    )
    return (
        tile.select([*_TILE_KEYS, "doc_id", "component"])
        .append_column("partners", partner_lists)
        .filter(is_candidate)
    )


def _verify(tile: pa.RecordBatch, likeness: SimilarityConfig) -> pa.RecordBatch:
    """Verify candidate pairs by exact Jaccard similarity, skipping pairs that are already connected."""
    ids = tile["doc_id"].to_pylist()
    texts = tile["text"].to_pylist()
    threshold = Fraction(str(likeness.threshold))
    shingle_sets = {
        doc_id: shingle_set(text, likeness.n_words) for doc_id, text in zip(ids, texts)
    }
    parents = dict(zip(ids, tile["component"].to_pylist()))
    edges = []

    def find(node: int) -> int:
        while (parent := parents.get(node, node)) != node:
            parents[node] = node = parents.get(parent, parent)
        return node

    for probe, partners in zip(ids, tile["partners"].to_pylist()):
        for candidate in np.frombuffer(partners, np.int64).tolist():
            if find(probe) != find(candidate):
                intersection_size = len(shingle_sets[probe] & shingle_sets[candidate])
                union_size = (
                    len(shingle_sets[probe])
                    + len(shingle_sets[candidate])
                    - intersection_size
                )
                if (
                    intersection_size * threshold.denominator
                    >= union_size * threshold.numerator
                ):
                    parents[find(candidate)] = find(probe)
                    edges.append((probe, candidate))
    return star_edges(*np.array(edges, np.int64).reshape(-1, 2).T)
