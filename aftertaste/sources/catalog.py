"""Input table schemas, and a catalog that reads each table from NAME.parquet in a directory."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aftertaste.plans.sizing import repartition_small_scan
from aftertaste.plans.together import map_concurrently
from aftertaste.sources import storage

SCHEMAS = {
    "reviews": "doc_id bigint, text string, split string, target int, venue_id bigint, posted_at timestamp_ntz",
    "review_lines": "file_name string, line_no bigint, line string",
    "annotator_calls": (
        "call_id bigint, doc_id bigint, annotator string, called_at timestamp_ntz, status int, body string"
    ),
    "label_overrides": "doc_id bigint, target int, decided_at timestamp_ntz",
    "judge_replies": "kind string, subject string, doc_id bigint, reply string",
    "spelling_terms": "term string, freq bigint",
    "word_lists": "word string, kind string",
    "lemma_forms": "form string, lemma string",
    "emoji_names": "emoji string, name string",
    "sentiment_lexicon": "token string, valence double, boost double, negates boolean",
    "phrase_rules": "pass_no int, ord int, phrase string, replacement string",
    "encoder_vocab": "token string, token_id bigint, vector array<float>",
}

# Manually curated tables that are populated over the course of a project. Read as empty until they exist.
OPTIONAL_TABLES = frozenset({"word_lists", "phrase_rules", "label_overrides"})


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    columns = [
        F.lit(None).cast(field.dataType).alias(field.name)
        for field in StructType.fromDDL(schema)
    ]
    return spark.range(1).select(*columns).limit(0)


class Catalog:
    """The input tables in a directory. DataFrames passed by keyword override the stored tables of the same name."""

    def __init__(
        self, spark: SparkSession, folder: str | None = None, **overrides: DataFrame
    ):
        self.spark = spark
        self._folder = folder
        self._frames = overrides

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._frames:
            return self._frames[name]
        path = f"{self._folder}/{name}.parquet"
        if self._folder is None or (
            name in OPTIONAL_TABLES and not storage.exists(self.spark, path)
        ):
            return create_empty_df(self.spark, SCHEMAS[name])
        return self.spark.read.schema(SCHEMAS[name]).parquet(path)

    def require(self, *names: str) -> None:
        """Raise FileNotFoundError listing any of the given tables that are missing."""
        existing_files = (
            storage.children(self.spark, self._folder) if self._folder else []
        )
        if missing := [
            name
            for name in names
            if name not in self._frames and f"{name}.parquet" not in existing_files
        ]:
            raise FileNotFoundError(
                f"Input tables are missing from {self._folder}: {', '.join(missing)}"
            )

    def texts(self) -> DataFrame:
        """Return the reviews, partitioned for text processing."""
        return repartition_small_scan(self["reviews"], "doc_id")

    def calls(self) -> DataFrame:
        """Return the annotator call log, partitioned for response parsing."""
        return repartition_small_scan(self["annotator_calls"], "call_id")

    def replacing(self, **overrides: DataFrame) -> "Catalog":
        return Catalog(self.spark, self._folder, **(self._frames | overrides))

    def copy_to(self, folder: str, names: Iterable[str]) -> None:
        """Write the given tables to a new directory that another catalog can read."""
        map_concurrently(
            self.spark,
            lambda name: self[name].write.parquet(f"{folder}/{name}.parquet"),
            names,
        )
