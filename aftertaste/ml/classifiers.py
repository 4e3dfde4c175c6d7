"""Sentiment classifiers that map raw text to the probability of a positive review.

Classifiers that are fitted or applied together share computation: the text is processed once, and any pipeline prefix
that two recipes have in common, such as the vocabulary or the SVD, is fitted and applied once.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aftertaste.ml.heads import (
    BoostedTreesLearner,
    LogisticLearner,
    MajorityLearner,
    MlpLearner,
)
from aftertaste.ml.stages import (
    Embedder,
    EncodedFeatures,
    BinaryEstimator,
    LightFeatures,
    RawTokenizer,
    Scaler,
    Stage,
    CustomSequenceModel,
    CustomTokenizer,
    TermVectorizer,
    TruncatedSvd,
    VocabularyTokenizer,
    WordFeatures,
)
from aftertaste.operators.encoder import (
    SentenceEncoder,
    SequenceModel,
    SequenceTokenizer,
)
from aftertaste.operators.labels import filter_labelled
from aftertaste.operators.resources import Resources
from aftertaste.operators.term_weights import TERM_COUNTS, TERM_WEIGHTS
from aftertaste.plans.scratch import checkpoint
from aftertaste.plans.sizing import repartition_by_row_count
from aftertaste.plans.together import map_concurrently

MODEL_NAMES = (
    "majority_baseline",
    "bow_lr",
    "tfidf_lr",
    "tfidf_svd_gbt",
    "lsa_lr",
    "embedding_lr",
    "neural_classifier",
)
PRACTICAL_MODEL = "embedding_lr"
BEST_MODEL = "neural_classifier"

# User-supplied code is pickled so it can be broadcast and saved with its model. Larger pickles are rejected.
MAX_USER_MODEL_BYTES = 1 << 30

# Dense features can be up to 100x the size of the compressed text, so a whole file split is too large for one task.
REVIEWS_PER_TASK = 100_000


@dataclass
class Classifier:
    """A pipeline of stateless `extractors`, reusable across fits, and `steps` that output a column called `name`.

    A classifier whose steps include estimators is a recipe; fitting replaces each estimator with its fitted stage.
    """

    name: str
    extractors: Sequence[Stage]
    steps: Sequence[Stage | BinaryEstimator]

    @property
    def n_features(self) -> int:
        return self.steps[-1].n_features

    def transform(self, reviews: DataFrame) -> DataFrame:
        """Add `probability` and `prediction` columns to rows with a raw `text` column."""
        scored_df = score(reviews, [self]).withColumnRenamed(self.name, "probability")
        return scored_df.withColumn("prediction", predicted_label("probability"))


def build_recipes(
    resources: Resources, names: Iterable[str] = MODEL_NAMES
) -> list[Classifier]:
    """Build the unfitted classifiers with the given names (all seven by default)."""
    word_features = WordFeatures(resources)
    light_features = LightFeatures(resources)
    raw_tokenizer = RawTokenizer(resources)
    term_steps = [Scaler("word_numbers", "word_scaled"), TermVectorizer()]
    svd_steps = [*term_steps, TruncatedSvd("factors")]
    embedder = Embedder(resources, "light_ids", "light_embedding")
    embedding_steps = [Scaler("light_numbers", "light_scaled"), embedder]
    pipelines = [
        ([], [MajorityLearner("majority_baseline")]),
        (
            [word_features],
            [*term_steps, LogisticLearner("bow_lr", ["word_scaled"], TERM_COUNTS)],
        ),
        (
            [word_features],
            [*term_steps, LogisticLearner("tfidf_lr", ["word_scaled"], TERM_WEIGHTS)],
        ),
        (
            [word_features],
            [
                *svd_steps,
                BoostedTreesLearner("tfidf_svd_gbt", ["word_scaled", "factors"]),
            ],
        ),
        (
            [word_features],
            [*svd_steps, LogisticLearner("lsa_lr", ["word_scaled", "factors"])],
        ),
        (
            [light_features],
            [
                *embedding_steps,
                LogisticLearner(
                    "embedding_lr",
                    ["light_scaled", "light_embedding"],
                    embedder=embedder,
                ),
            ],
        ),
        (
            [raw_tokenizer],
            [
                Embedder(resources, "raw_ids", "raw_embedding"),
                MlpLearner("neural_classifier", ["raw_embedding"]),
            ],
        ),
    ]
    recipes_by_name = {
        steps[-1].into: Classifier(steps[-1].into, extractors, steps)
        for extractors, steps in pipelines
    }
    return [recipes_by_name[name] for name in names]


def encoder_recipe(
    resources: Resources,
    encoder: SentenceEncoder,
    batch_size: int = 32,
    max_bytes: int = MAX_USER_MODEL_BYTES,
) -> Classifier:
    """Build the `PRACTICAL_MODEL` recipe on a user-supplied sentence encoder of any embedding dimension."""
    steps = [
        Scaler("light_numbers", "light_scaled"),
        LogisticLearner(PRACTICAL_MODEL, ["light_scaled", "embedding"]),
    ]
    return Classifier(
        PRACTICAL_MODEL,
        [
            EncodedFeatures(
                resources, _pickle_with_size_limit(encoder, max_bytes), batch_size
            )
        ],
        steps,
    )


def sequence_classifier(
    model: SequenceModel,
    tokenizer: SequenceTokenizer | Resources,
    batch_size: int = 8,
    max_bytes: int = MAX_USER_MODEL_BYTES,
) -> Classifier:
    """Wrap a pretrained binary sequence model as `BEST_MODEL`, ready for saving and scoring without a fit.

    `tokenizer` is either the model's own tokenizer or the resources whose `encoder_vocab` is used for whole-token lookup.
    """
    if isinstance(tokenizer, Resources):
        tokenizer_stage = VocabularyTokenizer(tokenizer)
    else:
        tokenizer_stage = CustomTokenizer(_pickle_with_size_limit(tokenizer, max_bytes))
    head = CustomSequenceModel(
        BEST_MODEL, _pickle_with_size_limit(model, max_bytes), batch_size
    )
    return Classifier(BEST_MODEL, [], [tokenizer_stage, head])


def predicted_label(probability: str) -> Column:
    return (F.col(probability) > 0.5).cast("int")


def extract_features(
    reviews: DataFrame, classifiers: Sequence[Classifier]
) -> DataFrame:
    """Run the classifiers' extractors once and checkpoint the result for `fit` and `predict`."""
    repartitioned_df = repartition_by_row_count(
        reviews, REVIEWS_PER_TASK, *{"doc_id"}.intersection(reviews.columns)
    )
    return checkpoint(
        _apply(repartitioned_df, (classifier.extractors for classifier in classifiers))
    )


def fit(features_df: DataFrame, classifiers: Sequence[Classifier]) -> list[Classifier]:
    """Fit recipes on the labelled rows of the `extract_features` output."""
    fitted_steps = _fit_chains(
        filter_labelled(features_df).drop("text"),
        {recipe.name: recipe.steps for recipe in classifiers},
    )
    return [
        Classifier(recipe.name, recipe.extractors, fitted_steps[recipe.name])
        for recipe in classifiers
    ]


def predict(features_df: DataFrame, classifiers: Sequence[Classifier]) -> DataFrame:
    """Add a probability column named after each fitted classifier to the `extract_features` output."""
    return _apply(features_df, (classifier.steps for classifier in classifiers))


def score(reviews: DataFrame, classifiers: Sequence[Classifier]) -> DataFrame:
    """Add a probability column named after each fitted classifier to rows with a raw `text` column."""
    # Temporarily alias the input columns so that no stage can overwrite them.
    alias_to_name = {f"_own_{i}": name for i, name in enumerate(reviews.columns)}
    aliased_df = reviews.select(
        "text", *(reviews[name].alias(alias) for alias, name in alias_to_name.items())
    )
    scored_df = _apply(
        aliased_df,
        ([*classifier.extractors, *classifier.steps] for classifier in classifiers),
    )
    return scored_df.select(
        *alias_to_name, *(classifier.name for classifier in classifiers)
    ).withColumnsRenamed(alias_to_name)


def _pickle_with_size_limit(supplied: Callable, max_bytes: int) -> bytes:
    pickled = cloudpickle.dumps(supplied)
    if len(pickled) > max_bytes:
        raise ValueError(
            f"{supplied!r:.80} takes {len(pickled)} bytes, and the limit is {max_bytes}"
        )
    return pickled


def _apply(rows: DataFrame, chains: Iterable[Sequence[Stage]]) -> DataFrame:
    """Apply the chains, running each shared prefix once. Traversal is depth-first, as branches may reuse column names."""
    branches = defaultdict(list)
    for chain in filter(None, chains):
        branches[chain[0].uid].append(chain)
    for branch in branches.values():
        rows = _apply(branch[0][0].transform(rows), (chain[1:] for chain in branch))
    return rows


def _fit_chains(
    rows: DataFrame, chains: Mapping[str, Sequence[Stage | BinaryEstimator]]
) -> dict[str, list[Stage]]:
    """Fit each distinct first step once, then recurse on the remaining steps. Branches are fitted concurrently."""
    branches = defaultdict(dict)
    for name, (first, *rest) in chains.items():
        branches[first][name] = rest

    def fit_branch(step: Stage | BinaryEstimator) -> dict[str, list[Stage]]:
        stage = step.fit(rows) if isinstance(step, BinaryEstimator) else step
        remaining_chains = {name: rest for name, rest in branches[step].items() if rest}
        downstream_stages = {}
        if remaining_chains:
            output_df = stage.transform(rows)
            downstream_stages = _fit_chains(
                checkpoint(output_df) if stage.worth_storing else output_df,
                remaining_chains,
            )
        return {
            name: [stage, *downstream_stages.get(name, [])] for name in branches[step]
        }

    return {
        name: chain
        for fitted in map_concurrently(rows.sparkSession, fit_branch, branches)
        for name, chain in fitted.items()
    }
