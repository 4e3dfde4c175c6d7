"""Feature stages, implemented as `pyspark.ml` estimators and transformers so they can also be used in a `Pipeline`."""

from dataclasses import dataclass
from typing import ClassVar

from pyspark.ml import Estimator, Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aftertaste.ml.logistic import sigmoid
from aftertaste.ml.svd import compute_top_singular_vectors
from aftertaste.operators.encoder import (
    batch_predict,
    embed_with_encoder,
    encode_sequences,
    encode_with_tokenizer,
    broadcast_pickled,
    with_known_token_ids,
)
from aftertaste.operators.features import (
    NUMERIC_FEATURES,
    light_features,
    word_features,
)
from aftertaste.operators.resources import Resources
from aftertaste.operators.term_weights import (
    TERM_KEYS,
    TERM_WEIGHTS,
    Vocabulary,
    with_terms,
)
from aftertaste.plans.once import pin_columns
from aftertaste.plans.vectors import VectorTable


@dataclass(eq=False)
class Stage(Transformer):
    """Base transformer that keeps all of its state in dataclass fields.

    `tables` lists the resource tables the stage reads. `worth_storing` marks output that is small but expensive to
    compute. Dense vectors do not qualify: they are many times larger than their text and cheap to recompute.
    """

    tables: ClassVar[tuple[str, ...]] = ()
    worth_storing: ClassVar[bool] = False

    def __post_init__(self):
        Transformer.__init__(self)


@dataclass(eq=False)
class BinaryEstimator(Estimator):
    """Base estimator that fits a `Stage`. Every training row must have a binary `target`."""

    def __post_init__(self):
        Estimator.__init__(self)


def numeric_features() -> Column:
    return F.array(*NUMERIC_FEATURES).cast("array<double>")


@dataclass(eq=False)
class WordFeatures(Stage):
    """Fully preprocess `text` and add its `terms`, `frequencies` and numeric features (`word_numbers`)."""

    resources: Resources
    tables = (
        "emoji_names",
        "spelling_terms",
        "word_lists",
        "lemma_forms",
        "phrase_rules",
        "sentiment_lexicon",
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        features = with_terms(word_features(dataset, self.resources), "processed_text")
        return features.withColumn("word_numbers", numeric_features()).drop(
            "processed_text", *NUMERIC_FEATURES
        )


@dataclass(eq=False)
class LightFeatures(Stage):
    """Lightly clean `text` and add its in-vocabulary token ids (`light_ids`) and numeric features (`light_numbers`)."""

    resources: Resources
    tables = ("emoji_names", "sentiment_lexicon", "encoder_vocab")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        features = light_features(
            dataset, self.resources.prepare("emoji", "lexicon", "token_ids")
        )
        with_ids = with_known_token_ids(
            features, self.resources.token_ids, "processed_text", "light_ids"
        )
        return with_ids.withColumn("light_numbers", numeric_features()).drop(
            "processed_text", *NUMERIC_FEATURES
        )


@dataclass(eq=False)
class EncodedFeatures(Stage):
    """Lightly clean `text` and add `light_numbers` and an `embedding` computed by the pickled `encoder`."""

    resources: Resources
    encoder: bytes
    batch_size: int
    tables = ("emoji_names", "sentiment_lexicon")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        features = light_features(dataset, self.resources)
        embedded = embed_with_encoder(
            features,
            broadcast_pickled(dataset.sparkSession, self.encoder),
            "processed_text",
            self.batch_size,
        )
        return embedded.withColumn("light_numbers", numeric_features()).drop(
            "processed_text", *NUMERIC_FEATURES
        )


@dataclass(eq=False)
class VocabularyTokenizer(Stage):
    """Encode `text` as `input_ids` and `attention_mask` by looking up whole tokens in the encoder vocabulary."""

    resources: Resources
    tables = ("encoder_vocab",)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return encode_sequences(dataset, self.resources.token_ids)


@dataclass(eq=False)
class CustomTokenizer(Stage):
    """Encode `text` as `input_ids` and `attention_mask` using the pickled `tokenizer`."""

    tokenizer: bytes

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return encode_with_tokenizer(
            dataset, broadcast_pickled(dataset.sparkSession, self.tokenizer)
        )


@dataclass(eq=False)
class CustomSequenceModel(Stage):
    """Predict the probability of class 1 from `input_ids` and `attention_mask` using a pickled two-logit `model`."""

    into: str
    model: bytes
    batch_size: int
    n_features = 0

    def _transform(self, dataset: DataFrame) -> DataFrame:
        encoded = pin_columns(dataset, "input_ids", "attention_mask")
        scored = batch_predict(
            encoded,
            broadcast_pickled(dataset.sparkSession, self.model),
            self.batch_size,
        )
        return scored.select(
            *dataset.columns,
            sigmoid(F.col("logits")[1] - F.col("logits")[0]).alias(self.into)
        )


@dataclass(eq=False)
class RawTokenizer(Stage):
    """Tokenize the raw `text` and add its in-vocabulary token ids as `raw_ids`."""

    resources: Resources
    tables = ("encoder_vocab",)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return with_known_token_ids(
            dataset, self.resources.token_ids, "text", "raw_ids"
        )


@dataclass(eq=False)
class Embedder(Stage):
    """Embed an array of token ids by mean-pooling their frozen, pretrained vectors."""

    resources: Resources
    ids: str
    into: str
    tables = ("encoder_vocab",)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.resources.token_vectors.mean(dataset, self.ids, self.into, "float")


@dataclass(eq=False)
class ScalerModel(Stage):
    numbers: str
    into: str
    means: list[float]
    deviations: list[float]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        moments = enumerate(zip(self.means, self.deviations))
        scaled = (
            (F.col(self.numbers)[i] - mean) / stddev for i, (mean, stddev) in moments
        )
        return pin_columns(dataset, self.numbers).withColumn(
            self.into, F.array(*scaled)
        )


@dataclass(eq=False)
class Scaler(BinaryEstimator):
    """Standardise a numeric array using the population standard deviation (MLlib's scaler uses the sample one)."""

    numbers: str
    into: str
    width: int = len(NUMERIC_FEATURES)

    def _fit(self, dataset: DataFrame) -> ScalerModel:
        columns = [F.col(self.numbers)[i] for i in range(self.width)]
        means = (F.coalesce(F.avg(column), F.lit(0.0)) for column in columns)
        stddevs = (
            F.when(F.min(column) < F.max(column), F.stddev_pop(column)).otherwise(1.0)
            for column in columns
        )
        return ScalerModel(
            self.numbers,
            self.into,
            *dataset.agg(F.array(*means), F.array(*stddevs)).first()
        )


@dataclass(eq=False)
class TermVectorizerModel(Stage):
    vocabulary: Vocabulary

    @property
    def worth_storing(self) -> bool:
        return not self.vocabulary.is_broadcast

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.vocabulary.vectorize(dataset)


@dataclass(eq=False)
class TermVectorizer(BinaryEstimator):
    """Vectorise `terms` and `frequencies` into parallel arrays of term indices, counts and TF-IDF weights.

    Term indices are assigned in descending order of frequency.
    """

    min_reviews: int = 1

    def _fit(self, dataset: DataFrame) -> TermVectorizerModel:
        return TermVectorizerModel(
            Vocabulary.learn(dataset, frequent_first=True, min_reviews=self.min_reviews)
        )


@dataclass(eq=False)
class TruncatedSvdModel(Stage):
    into: str
    directions: VectorTable

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.directions.weighted_sum(dataset, TERM_KEYS, TERM_WEIGHTS, self.into)


@dataclass(eq=False)
class TruncatedSvd(BinaryEstimator):
    """Reduce the TF-IDF weights from a `TermVectorizer` to latent components."""

    into: str = "factors"
    n_components: int = 100
    seed: int = 42

    def _fit(self, dataset: DataFrame) -> TruncatedSvdModel:
        components = compute_top_singular_vectors(
            dataset, TERM_KEYS, TERM_WEIGHTS, self.n_components, self.seed
        )
        return TruncatedSvdModel(self.into, components)
