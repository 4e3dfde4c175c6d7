"""Queries that apply each corpus operator to a full table in a data directory. Each takes (spark, data_dir)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aftertaste.llm.embedding_dedup import find_similar_embeddings
from aftertaste.llm.exact_dedup import find_exact_duplicates
from aftertaste.llm.filter_audit import audit_filters, flag_later_duplicates
from aftertaste.llm.frames import materialise, text_or_empty
from aftertaste.llm.language_id import fit_language_model, identify_languages
from aftertaste.llm.merkle import (
    build_manifest,
    root_from_proof,
    leaf_digest,
    proof_digest,
    build_proofs,
)
from aftertaste.llm.mixing import MixConfig, count_words, mix_sources
from aftertaste.llm.near_dedup import SimilarityConfig, find_near_duplicates
from aftertaste.llm.packing import packing_manifest
from aftertaste.llm.substring_dedup import remove_duplicate_substrings
from aftertaste.llm.suffix_tree import fit_suffix_tree, score_texts
from aftertaste.llm.token_counts import fit_budget, with_prefix_table
from aftertaste.llm.url_filter import UrlRule, classify_urls
from aftertaste.plans.joins import salted_join
from aftertaste.plans.sizing import repartition_small_scan

TOKEN_LIMIT = 512
URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)
LANGUAGE_FOLDS = 4
SCORING_FOLDS = 7
HELD_OUT_FOLD = 2
TAMPERING_FOLDS = 7
MIN_WORDS = 100
MIN_DISTINCT_PERCENT = 80
MAX_CAPITALS_PERCENT = 10


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(spark.read.parquet(f"{data_dir}/documents.parquet"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 1024-token sequences with little padding."""
    return packing_manifest(read_documents(spark, data_dir))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings that are connected by a cosine similarity of at least 0.9."""
    return find_similar_embeddings(spark.read.parquet(f"{data_dir}/embeddings.parquet"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document and report how much of it fits within the token limit."""
    counts_df = with_prefix_table(read_documents(spark, data_dir)).select(
        "doc_id",
        F.octet_length(text_or_empty("text")).cast("long").alias("n_bytes"),
        fit_budget("prefix_table", TOKEN_LIMIT).alias("fit"),
    )
    over_limit = (F.col("fit.n_tokens") > TOKEN_LIMIT).alias("over_limit")
    return materialise(counts_df).select(
        "doc_id",
        "n_bytes",
        "fit.n_tokens",
        over_limit,
        "fit.fit_chars",
        "fit.fit_tokens",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using the URL rules, falling back to its path template.

    A page whose path ends in a document id inherits that document's label: bad if it is low quality or toxic.
    """
    url_doc_id = F.regexp_extract(
        "url", r"^[^?#]*/([0-9]+)(\.[a-z]+|/)?([?#]|$)", 1
    ).try_cast("long")
    pages_df = spark.read.parquet(f"{data_dir}/pages.parquet").select(
        "page_id", "url", url_doc_id.alias("doc_id")
    )
    labels_by_doc = spark.read.parquet(f"{data_dir}/labels.parquet").groupBy("doc_id")
    labels_df = materialise(
        labels_by_doc.agg(
            F.bool_or((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad")
        )
    )
    return classify_urls(pages_df.join(labels_df, "doc_id", "left"), URL_RULES)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents by case-insensitive text and mark the largest id in each group as kept."""
    duplicates_df = find_exact_duplicates(
        read_documents(spark, data_dir), keep="largest"
    )
    return duplicates_df.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    held_out = _in_fold(HELD_OUT_FOLD, LANGUAGE_FOLDS)
    documents_df = read_documents(spark, data_dir).select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    model = fit_language_model(documents_df.where(~F.col("held_out")))
    return materialise(
        identify_languages(documents_df, model).select(
            "doc_id", "held_out", "lang_pred", "score"
        )
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents that share at least 80% of their word bigrams."""
    return find_near_duplicates(
        read_documents(spark, data_dir), SimilarityConfig(n_words=2)
    ).drop("text_hash")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing the 50-byte substrings that also occur in an earlier document."""
    summary_df = remove_duplicate_substrings(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
    return materialise(summary_df)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 1.5x the corpus word count, rebalancing sources halfway to uniform. Return one row per sampled copy."""
    word_counts_df = materialise(
        read_documents(spark, data_dir).select(
            "doc_id", "source", count_words("text").alias("n_tokens")
        )
    )
    return mix_sources(
        word_counts_df,
        "n_tokens",
        MixConfig(budget_share=1.5, target_entropy=1.0, gap_share=0.5),
    )


def manifest_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify each document's Merkle proof against the corpus manifest, tampering with the length of one in seven."""

    def hash_leaf(n_chars: Column) -> Column:
        return leaf_digest("doc_id", "source", "lang", n_chars, "text")

    n_chars = F.col("n_chars").cast("decimal(20)")
    tampered_leaf = F.when(_in_fold(0, TAMPERING_FOLDS), hash_leaf(n_chars + 1))
    manifest = build_manifest(
        read_documents(spark, data_dir), hash_leaf(n_chars), carried=tampered_leaf
    )
    proofs_df = build_proofs(manifest, manifest.leaves.drop("leaf")).select(
        "doc_id",
        "leaf",
        "subroot",
        F.lit(manifest.root).cast("string").alias("root"),
        proof_digest("proof").alias("proof_sha256"),
        root_from_proof(F.coalesce("carried", "leaf"), "proof").alias("folded_root"),
    )
    return proofs_df.withColumn("verified", F.col("folded_root") == F.col("root"))


def document_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a suffix tree and a root-only baseline, holding out one in seven from training."""
    documents_df = read_documents(spark, data_dir)
    held_out = _in_fold(HELD_OUT_FOLD, SCORING_FOLDS)
    tree = fit_suffix_tree(documents_df.where(~held_out))
    train_tokens = F.lit(tree.n_tokens).cast("long").alias("train_tokens")
    return score_texts(documents_df, tree).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "mean_depth",
    )


def filter_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total, good and toxic documents removed per language under every ordering of five filters."""
    texts_df = read_documents(spark, data_dir).select(
        "doc_id", "lang", text_or_empty("text").alias("text")
    )
    texts_df = texts_df.withColumn(
        "words", F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]+"), 0)
    )
    n_words = F.size("words").cast("long")
    n_distinct = F.size(F.array_distinct("words")).cast("long")
    n_uppercase = F.regexp_count("text", F.lit("[A-Z]")).cast("long")
    text_filters = {
        "A": n_words < MIN_WORDS,
        "B": 100 * n_distinct < MIN_DISTINCT_PERCENT * n_words,
        "C": 100 * n_uppercase > MAX_CAPITALS_PERCENT * F.length("text").cast("long"),
        "D": F.col("text").rlike("[#$%&*|]"),
    }
    flagged_df = flag_later_duplicates(
        texts_df,
        F.struct("lang", *(fails.alias(name) for name, fails in text_filters.items())),
    )
    labels_by_doc = spark.read.parquet(f"{data_dir}/labels.parquet").groupBy("doc_id")
    labels_df = labels_by_doc.agg(
        *(F.bool_or(F.col(name) == 1).alias(name) for name in ("quality", "toxic"))
    )
    indexed_df = materialise(
        flagged_df.withColumn("serial", F.monotonically_increasing_id())
    )
    return audit_filters(
        salted_join(
            indexed_df, labels_df, ["doc_id"], spread_by=["serial"], how="left"
        ),
        fails={name: F.col("measures")[name] for name in text_filters}
        | {"E": F.col("later_copy")},
        part=text_or_empty("measures.lang"),
        watched={"good_lost": F.col("quality"), "toxic_lost": F.col("toxic")},
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC32 of `doc_id` modulo `n_folds` equals `fold`. A null id belongs to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
