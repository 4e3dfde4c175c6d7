"""Streaming jobs that ingest, preprocess, score and aggregate reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aftertaste.functions.text import terms
from aftertaste.ml.store import load_classifier
from aftertaste.operators import ingest
from aftertaste.operators.features import preprocess, with_sentiment
from aftertaste.operators.resources import Resources
from aftertaste.operators.tallies import explode_token_counts
from aftertaste.sources.catalog import SCHEMAS
from aftertaste.sources.table import Table
from aftertaste.streaming.feed import StreamingJob, batch_tag


class ReviewIngestJob(StreamingJob):
    """Keeps the latest record per `doc_id` from a stream of raw lines. Malformed lines are written to `quarantine`."""

    schema = "doc_id bigint, file_name string, split string, text string, n_records bigint, line_no bigint"
    key = ["doc_id"]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.quarantine = Table(
            spark, f"{folder}/quarantine", f"{SCHEMAS['review_lines']}, fault string"
        )

    def digest(self, batch_df: DataFrame) -> DataFrame:
        return ingest.latest_records(ingest.records(ingest.classify_lines(batch_df)))

    def merge(self, df: DataFrame) -> DataFrame:
        return ingest.latest_records(df)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.quarantine.has(batch_tag(batch_id)):
            self.quarantine.add(
                ingest.bad_lines(ingest.classify_lines(batch_df)), batch_tag(batch_id)
            )
        self.quarantine.compact_if_due()
        super().store(batch_df, batch_id)


class PreprocessJob(StreamingJob):
    """Computes the normalised text and the lightly cleaned text of each review."""

    schema = "doc_id bigint, final_text string, light_text string"

    def __init__(self, spark: SparkSession, folder: str, resources: Resources):
        super().__init__(spark, folder)
        self._resources = resources

    def digest(self, batch_df: DataFrame) -> DataFrame:
        return preprocess(batch_df, self._resources)


class ScoringJob(StreamingJob):
    """Scores each review with a saved classifier. The model is loaded once and never refreshed."""

    schema = "doc_id bigint, venue_id bigint, probability double, prediction int"

    def __init__(self, spark: SparkSession, folder: str, model_folder: str):
        super().__init__(spark, folder)
        self._classifier = load_classifier(spark, model_folder)

    def digest(self, batch_df: DataFrame) -> DataFrame:
        return self._classifier.transform(batch_df)


class TermCountJob(StreamingJob):
    """Maintains term frequencies (overall and per class) and document frequencies, for top terms and IDF."""

    counts = ("n_occurrences", "n_reviews", "n_negative", "n_positive")
    schema = "term string" + "".join(f", {name} bigint" for name in counts)
    key = ["term"]

    def digest(self, batch_df: DataFrame) -> DataFrame:
        class_counts = (
            F.when(F.col("target") == label, F.col("n")).otherwise(0)
            for label in (0, 1)
        )
        term_counts_df = explode_token_counts(batch_df, terms("text"), "term", "target")
        return self.merge(
            term_counts_df.select("term", "n", F.lit(1), *class_counts).toDF(
                "term", *self.counts
            )
        )

    def merge(self, df: DataFrame) -> DataFrame:
        return df.groupBy("term").agg(
            *(F.sum(name).alias(name) for name in self.counts)
        )


class DailySentimentJob(StreamingJob):
    """Maintains daily review counts by lexicon sentiment polarity, and the daily mean sentiment."""

    # Scores have four decimal places. Summing them as decimals makes the total independent of row order.
    counts = ("n_reviews", "n_positive", "n_negative", "sentiment_sum")
    schema = "posted_day date, n_reviews bigint, n_positive bigint, n_negative bigint, sentiment_sum decimal(24,4)"
    key = ["posted_day"]

    def __init__(self, spark: SparkSession, folder: str, resources: Resources):
        super().__init__(spark, folder)
        self._lexicon = resources.lexicon

    def digest(self, batch_df: DataFrame) -> DataFrame:
        score = F.col("sentiment")
        metrics = [
            F.lit(1),
            (score > 0).cast("int"),
            (score < 0).cast("int"),
            score.cast("decimal(8,4)"),
        ]
        scored_df = with_sentiment(batch_df.dropna(subset="posted_at"), self._lexicon)
        return self.merge(
            scored_df.select(F.to_date("posted_at"), *metrics).toDF(
                "posted_day", *self.counts
            )
        )

    def merge(self, df: DataFrame) -> DataFrame:
        return df.groupBy("posted_day").agg(
            *(F.sum(name).alias(name) for name in self.counts)
        )

    def read(self) -> DataFrame:
        mean_sentiment = F.col("sentiment_sum").cast("double") / F.col("n_reviews")
        return (
            self.table.read()
            .withColumn("mean_sentiment", mean_sentiment)
            .drop("sentiment_sum")
        )
