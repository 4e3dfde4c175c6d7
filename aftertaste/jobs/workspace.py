"""A project's output directory, containing the stage tables, shared resources, models and result files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aftertaste.functions.replies import parse_rating
from aftertaste.operators.judge import QUESTION_KEY_COLUMNS
from aftertaste.operators.nearest_terms import SearchCache
from aftertaste.operators.phrases import (
    BIGRAM_GROUPS,
    BIGRAM_LIST,
    TRIGRAM_GROUPS,
    TRIGRAM_LIST,
    effective_replacement,
)
from aftertaste.operators.resources import (
    PROTECTED_KINDS,
    Resources,
    get_listed_words,
    with_word_lists,
)
from aftertaste.operators.votes import VOTE_KEY_COLUMNS, rating_column
from aftertaste.plans.ranking import with_row_number
from aftertaste.plans.scratch import create_scratch_dir
from aftertaste.plans.shares import union_all
from aftertaste.plans.together import map_concurrently
from aftertaste.sources.answers import AnswerStore
from aftertaste.sources.catalog import SCHEMAS, Catalog
from aftertaste.sources.table import Table

_PREPARED_SCHEMA = "doc_id bigint, text string, target int, has_number boolean, has_rating_number boolean"

TABLES = {
    "delivered_reviews": "file_name string, doc_id bigint, split string, text string",
    "quarantine": "file_name string, line string, fault string",
    "unscored_lines": "file_name string, line string, fault string",
    "reviews": "doc_id bigint, split string, text string, target int, merge_action string",
    "votes": (
        "doc_id bigint, annotator string, pass_no int, attempts bigint, reply string, rating int, error string, "
        "text string, text_hash bigint"
    ),
    "judge_replies": f"{SCHEMAS['judge_replies']}, error string, run int, text_hash bigint",
    "labels": "doc_id bigint, label int, origin string, decided_at timestamp_ntz",
    "final_labels": "doc_id bigint, text string, target int, origin string",
    "preprocessed": f"{_PREPARED_SCHEMA}, final_text string, light_text string",
    "enriched": (
        f"{_PREPARED_SCHEMA}, light_text string, final_text_enriched string, text_length int, n_tokens int, sentiment double"
    ),
    "phrase_candidates": "bigram string, frequency bigint, pmi_score double, verdict int",
    "evaluation": (
        "model string, report_row string, protocol string, support bigint, predicted_0 bigint, predicted_1 bigint, "
        "share_0 double, share_1 double, precision_score double, recall_score double, f1_score double, accuracy double"
    ),
    "dictionary": SCHEMAS["spelling_terms"],
    "blocklist": "word string",
    "whitelist": "word string",
    "stopwords": "word string",
    "phrase_rules": SCHEMAS["phrase_rules"],
}
REVIEW_KEYED_TABLES = ("reviews", "labels")

# Maps each word list kind to its table name.
WORD_TABLES = {
    "blocklist": "blocklist",
    "whitelist": "whitelist",
    "stopword": "stopwords",
}

RULE_RESOURCES = {
    TRIGRAM_GROUPS: "trigram_groups",
    BIGRAM_GROUPS: "bigram_groups",
    TRIGRAM_LIST: "trigram_list",
    BIGRAM_LIST: "bigram_list",
}


class Workspace:
    """Exposes the `TABLES` as `workspace[name]`. An unwritten table reads as an empty DataFrame with its schema."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        # Cache of spelling suggestions, shared between the jobs of this run.
        self.searches: SearchCache = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Workspace":
        """Create a temporary workspace in the cluster's shared directory, scoped to the application's lifetime."""
        return cls(spark, create_scratch_dir(spark, "workspace"))

    def __getitem__(self, name: str) -> Table:
        table_args = self.spark, f"{self.folder}/{name}", TABLES[name]
        if name == "votes":
            return AnswerStore(
                *table_args,
                [*VOTE_KEY_COLUMNS, "text_hash", "pass_no"],
                {"rating": parse_rating(F.col("reply"))},
            )
        if name == "judge_replies":
            return AnswerStore(*table_args, [*QUESTION_KEY_COLUMNS, "run"], {})
        return Table(*table_args, ["doc_id"] if name in REVIEW_KEYED_TABLES else [])

    def labelled(self, annotators: Sequence[str]) -> Table:
        """Return the table of reviews with one rating column per annotator. A new annotator's column reads as null."""
        rating_fields = "".join(f", `{rating_column(name)}` int" for name in annotators)
        return Table(
            self.spark,
            f"{self.folder}/labelled",
            f"doc_id bigint, text string{rating_fields}",
        )

    def predictions(self, models: Sequence[str]) -> Table:
        """Return the table of scored reviews, with one prediction column per model."""
        model_fields = "".join(f", {name} double" for name in models)
        schema = f"doc_id bigint, dataset string, text string, target int{model_fields}"
        return Table(self.spark, f"{self.folder}/predictions", schema)

    def delivery_predictions(self, models: Sequence[str]) -> Table:
        """Return the latest delivery's predictions table, with one column per model and a `probabilities` struct."""
        model_fields = ", ".join(f"{name} double" for name in models)
        schema = f"file_name string, doc_id bigint, text string, {model_fields}, probabilities struct<{model_fields}>"
        return Table(self.spark, f"{self.folder}/delivery_predictions", schema)

    def model_folder(self, name: str) -> str:
        return f"{self.folder}/models/{name}"

    def result_folder(self, name: str) -> str:
        return f"{self.folder}/results/{name}"

    def publish_words(
        self, word_lists: DataFrame, kinds: Sequence[str] = tuple(WORD_TABLES)
    ) -> None:
        """Overwrite the stored word lists of the given `kinds` with those in `word_lists`."""
        map_concurrently(
            self.spark,
            lambda kind: self[WORD_TABLES[kind]].replace(
                get_listed_words(word_lists, kind).distinct()
            ),
            kinds,
        )

    def publish_protected_words(self, word_lists: DataFrame) -> None:
        """Overwrite only the stored blocklist and whitelist."""
        self.publish_words(word_lists, PROTECTED_KINDS)

    def protected_words(self) -> DataFrame:
        """Return the stored blocklist and whitelist as (word, kind) rows."""
        return union_all(
            self[kind].read().withColumn("kind", F.lit(kind))
            for kind in PROTECTED_KINDS
        )

    def with_published(self, inputs: Catalog) -> Catalog:
        """Return `inputs` with its word lists and phrase rules overridden by any stored in this workspace."""
        stored_lists = {
            kind: self[name].read()
            for kind, name in WORD_TABLES.items()
            if self[name].exists()
        }
        rules = (
            self["phrase_rules"].read()
            if self["phrase_rules"].exists()
            else inputs["phrase_rules"]
        )
        return with_word_lists(inputs, **stored_lists).replacing(phrase_rules=rules)

    def resources(self, inputs: Catalog) -> Resources:
        """Return the training resources: those used to build this workspace's tables, falling back to `inputs`."""
        return Resources(self.with_published(inputs), self.searches)

    def published_entries(self) -> DataFrame:
        """Return the entries of the two word lists and four rule lists, with each one's list position as `place`."""
        resource_names = F.create_map(
            *(F.lit(part) for pair in RULE_RESOURCES.items() for part in pair)
        )
        rules = self["phrase_rules"].read()
        rules = rules.select(
            resource_names[F.col("pass_no")].alias("resource"),
            "ord",
            "phrase",
            effective_replacement(),
        )
        words = self.protected_words().toDF("phrase", "resource")
        entries = rules.dropna(subset="resource").unionByName(
            words, allowMissingColumns=True
        )
        ranked = with_row_number(
            entries, ["ord", "phrase"], "place", within=["resource"]
        )
        return ranked.select(
            "resource",
            F.col("place").cast("int"),
            F.col("phrase").alias("entry"),
            "replacement",
        )
