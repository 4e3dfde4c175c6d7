"""Data profiling and data quality reports for exploratory analysis."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aftertaste.functions.text import has_number, has_rating_number
from aftertaste.operators import audit, labels
from aftertaste.operators.normalize import correct_spelling
from aftertaste.operators.resources import Resources
from aftertaste.operators.votes import build_vote_matrix
from aftertaste.plans.once import with_pinned_column
from aftertaste.plans.shares import union_all
from aftertaste.plans.together import map_concurrently
from aftertaste.sources.catalog import Catalog


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data type and completeness of each column in the reviews and annotator calls tables."""
    catalog = Catalog(spark, data_dir)
    return union_all(
        audit.profile_columns(catalog[table_name]).select(
            F.lit(table_name).alias("table_name"), "*"
        )
        for table_name in ("reviews", "annotator_calls")
    )


def flag_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the class balance and the frequency of trailing semicolons, emoji and digits for each split."""
    catalog = Catalog(spark, data_dir)
    text = F.col("text")
    attributes = {
        "target": F.col("target"),
        "ends_with_semicolon": text.endswith(";"),
        "has_emoji": F.when(text.isNotNull(), Resources(catalog).emoji.present(text)),
        "has_number": F.when(text.isNotNull(), has_number(text)),
    }
    return audit.value_counts(catalog["reviews"], attributes, within=["split"])


def missing_text_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reviews with no usable text, along with the preprocessing stage at which the text became empty."""
    catalog = Catalog(spark, data_dir)
    return audit.find_missing_text(
        catalog.texts().select("doc_id", "text", "split", "target"), Resources(catalog)
    )


def inspect_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spot-check lists: all neutral reviews, all with a rating, three with digits and five with corrections."""
    catalog = Catalog(spark, data_dir)
    reviews_df = catalog["reviews"]

    def find_neutral_reviews() -> DataFrame:
        votes_df = build_vote_matrix(
            labels.filter_train_split(reviews_df), catalog.calls(), labels.ANNOTATORS
        )
        return labels.with_consensus(votes_df).where(
            F.col("consensus") == labels.NEUTRAL
        )

    def find_corrected_reviews() -> DataFrame:
        spellchecked_df = correct_spelling(catalog.texts(), Resources(catalog))
        return with_pinned_column(
            spellchecked_df, "changed", F.size("replaced") > 0
        ).where("changed")

    spot_checks = {
        "neutral": (find_neutral_reviews, None),
        "number": (lambda: reviews_df.where(has_number("text")), 3),
        "rating": (lambda: reviews_df.where(has_rating_number("text")), None),
        "corrected": (find_corrected_reviews, 5),
    }

    def build_spot_check_list(list_name: str) -> DataFrame:
        find_reviews, limit = spot_checks[list_name]
        ranked_df = audit.select_spot_check_rows(
            find_reviews().select("doc_id", "text"), limit
        )
        return ranked_df.select(
            F.lit(list_name).alias("list_name"), "place", "doc_id", "text"
        )

    return union_all(map_concurrently(spark, build_spot_check_list, spot_checks))
