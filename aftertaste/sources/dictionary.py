"""Read and write spelling dictionary files: one space-separated term and count per line, with no header or quoting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aftertaste.functions.text import SPACE_CHARS


def aggregate_valid_terms(entries_df: DataFrame) -> DataFrame:
    """Filter to single-word terms with positive counts and sum the counts per term."""
    valid_df = entries_df.where(
        (F.col("freq") > 0) & F.col("term").rlike(rf"\A[^{SPACE_CHARS}]+\z")
    )
    return valid_df.groupBy("term").agg(F.sum("freq").alias("freq"))


def write_dictionary_file(entries_df: DataFrame, folder: str) -> None:
    """Write (term, freq) rows as text to a new directory, skipping rows with nulls and terms with line breaks."""
    lines_df = entries_df.select(
        F.concat("term", F.lit(" "), F.col("freq").cast("string")).alias("line")
    )
    lines_df.where(~F.col("line").rlike(r"[\r\n]")).write.text(folder)


def read_dictionary_file(spark: SparkSession, path: str) -> DataFrame:
    """Read the valid terms from a dictionary file, skipping lines that are not exactly a term and a count."""
    fields = F.split("line", " ")
    lines_df = spark.read.schema("line string").text(path).where(F.size(fields) == 2)
    entries_df = lines_df.select(
        F.get(fields, 0).alias("term"),
        F.get(fields, 1).try_cast("bigint").alias("freq"),
    )
    return aggregate_valid_terms(entries_df)
