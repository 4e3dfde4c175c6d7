"""Queries that ingest, validate and export data."""

from pyspark.sql import DataFrame, SparkSession

from aftertaste.jobs import ingestion
from aftertaste.jobs.workspace import Workspace
from aftertaste.operators.ingest import validate_files
from aftertaste.plans.scratch import create_scratch_dir
from aftertaste.plans.together import run_concurrently
from aftertaste.sources.catalog import Catalog
from aftertaste.sources.csv_files import read_csv, write_csv
from aftertaste.sources.deliveries import archive_lines
from aftertaste.sources.dictionary import read_dictionary_file, write_dictionary_file


def ingest_review_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the delivered lines as files and load them into a review table, quarantining malformed lines."""
    workspace = Workspace.scratch(spark)
    lines = archive_lines(
        Catalog(spark, data_dir)["review_lines"], f"{workspace.folder}/deliveries"
    )
    return ingestion.ingest_lines(lines, workspace)


def validate_review_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each file before loading: header, malformed lines by cause, duplicate ids and trailing semicolons."""
    return validate_files(Catalog(spark, data_dir)["review_lines"])


def upsert_review_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivered files into the review table, so that only inserted and updated reviews need labelling."""
    inputs = Catalog(spark, data_dir)
    workspace = Workspace.scratch(spark)
    ingestion.init_review_table(inputs["reviews"], workspace)
    return ingestion.merge_delivery(inputs["review_lines"], workspace)


def stage_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the reviews to CSV and read them back, preserving the text exactly."""
    export_dir = f"{create_scratch_dir(spark, 'hand-over')}/reviews"
    write_csv(
        Catalog(spark, data_dir).texts().select("doc_id", "text", "split", "target"),
        export_dir,
    )
    return read_csv(
        spark, export_dir, "doc_id bigint, text string, split string, target int"
    )


def load_spelling_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the spelling terms to a dictionary file and load it into the dictionary table."""
    workspace = Workspace.scratch(spark)
    path = f"{workspace.folder}/dictionary_file"
    write_dictionary_file(Catalog(spark, data_dir)["spelling_terms"], path)
    return workspace["dictionary"].replace(read_dictionary_file(spark, path))


def publish_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the protected words and ordered phrase rules shared by training and scoring, and read them back."""
    inputs = Catalog(spark, data_dir)
    workspace = Workspace.scratch(spark)
    run_concurrently(
        spark,
        lambda: workspace.publish_protected_words(inputs["word_lists"]),
        lambda: workspace["phrase_rules"].replace(inputs["phrase_rules"]),
    )
    return workspace.published_entries()
