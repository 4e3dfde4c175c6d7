"""Pipeline stages that turn raw documents into packed sequences. Each takes (spark, docs, data_dir)."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aftertaste.llm.exact_dedup import drop_exact_duplicates
from aftertaste.llm.frames import materialise, text_hash
from aftertaste.llm.language_id import fit_language_model, identify_languages
from aftertaste.llm.mixing import MixConfig, count_words, mix_sources
from aftertaste.llm.near_dedup import drop_near_duplicates
from aftertaste.llm.packing import packing_manifest
from aftertaste.plans.joins import SideTable
from aftertaste.plans.scratch import create_scratch_dir
from aftertaste.plans.sizing import repartition_small_scan

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

MIN_LANGUAGE_SCORE = 0.5
# Documents are never repeated, so rebalancing downsamples the large sources: halfway, and only when needed.
MIX_CONFIG = MixConfig(gap_share=0.5, max_epochs=1, least_share=0.5)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents whose language cannot be identified and fill null `lang` values with the prediction.

    Ties resolve to the more frequent language. Texts that are null, empty or have no letters are dropped, and very
    long texts are scored in full. Duplicate rows are kept or dropped together, and extra columns are preserved. If
    there are no labelled documents to train on, as in an empty table, the input is returned unchanged.
    """
    join_key = F.struct("doc_id", text_hash("text")).alias("key")
    keyed_df = repartition_small_scan(docs).select(
        join_key, "doc_id", "text", "lang", F.struct("*").alias("document")
    )
    model = fit_language_model(keyed_df)
    if not model.languages:
        return docs
    predictions_df = identify_languages(keyed_df, model).withColumn(
        "told", F.col("score") >= MIN_LANGUAGE_SCORE
    )
    changes_df = materialise(
        predictions_df.where("NOT told OR lang IS NULL")
        .select("key", "told", "lang_pred")
        .distinct()
    )
    joined_df = SideTable(changes_df).join_to(
        keyed_df.select("key", "document"), ["key"], spread_by=["key"], how="left"
    )
    document = F.col("document").withField(
        "lang", F.coalesce("document.lang", "lang_pred")
    )
    return (
        joined_df.where("told IS NOT FALSE")
        .select(document.alias("document"))
        .select("document.*")
    )


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate by case-insensitive text, keeping the smallest id, or a null id if the group has no other.

    Null and empty texts are treated as equal, and very long texts are compared in full. Duplicate rows collapse to
    one, while different texts that share an id are kept. Extra columns are preserved. Empty input gives empty output.
    """
    return drop_exact_duplicates(repartition_small_scan(docs))


def keep_one_near_copy(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate documents that share at least 80% of their five-word shingles, keeping the smallest id per group.

    Null and empty texts, rows with a null id and additional texts under the same id are all kept. Very long texts are
    compared in full, and duplicate rows collapse to one. Extra columns are preserved. Empty input gives empty output.
    """
    return drop_near_duplicates(repartition_small_scan(docs))


def even_out_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Rebalance sources by sampling as many words as the `MIX_CONFIG` weights allow.

    The smallest source is kept in full, as are sources that are already balanced. Null counts as a source, and sources
    with no words are dropped. Null and empty texts use no budget, and very long texts are never truncated. Rows that
    share an id are kept or dropped together. Extra columns are preserved. Empty input gives empty output.
    """
    documents_df = repartition_small_scan(docs).select(
        "doc_id", "source", "text", F.struct("*").alias("document")
    )
    return mix_sources(documents_df, count_words("text"), MIX_CONFIG).select(
        "document.*"
    )


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Assign every document chunk to a 1024-token sequence, ordering equal-length chunks by a hash of their ids.

    A null or empty text becomes a single end token, and a very long text spans multiple sequences. Duplicate rows and
    rows with a null id are each packed. Extra columns are ignored. Empty input gives empty output.
    """
    return packing_manifest(repartition_small_scan(docs))


def run_stages(
    spark: SparkSession, stages: Sequence[tuple[str, Stage]], data_dir: str
) -> DataFrame:
    """Run the stages on the documents in `data_dir`, checkpointing each result to the shared scratch directory."""
    scratch_dir = create_scratch_dir(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in stages:
        stage(spark, docs, data_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
