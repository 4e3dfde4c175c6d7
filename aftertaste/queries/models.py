"""Queries that train, save and apply the classifiers."""

from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aftertaste.jobs import end_to_end, modelling
from aftertaste.jobs.workspace import Workspace
from aftertaste.ml import classifiers
from aftertaste.ml.classifiers import PRACTICAL_MODEL, predicted_label, build_recipes
from aftertaste.ml.store import load_classifier, save_classifier
from aftertaste.ml.validation import holdout_predict
from aftertaste.operators import encoder
from aftertaste.operators.encoder import (
    SentenceEncoder,
    SequenceModel,
    SequenceTokenizer,
)
from aftertaste.operators.labels import (
    count_classes,
    is_labelled,
    filter_labelled,
    majority_class,
)
from aftertaste.operators.resources import Resources
from aftertaste.plans.scratch import create_scratch_dir
from aftertaste.sources.catalog import Catalog
from aftertaste.sources.deliveries import archive_lines


def majority_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the majority class for every review, as a baseline for the other models."""
    reviews_df = Catalog(spark, data_dir)["reviews"]
    prediction = F.lit(majority_class(count_classes(reviews_df)))
    is_correct = F.when(is_labelled(), F.col("target") == prediction)
    return reviews_df.select(
        "doc_id", "target", prediction.alias("prediction"), is_correct.alias("correct")
    )


def bow_lr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression on word counts and numeric features, and score every review."""
    return _fit_on_all(Catalog(spark, data_dir), "bow_lr")


def tfidf_lr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression on TF-IDF weights and numeric features, and score every review."""
    return _fit_on_all(Catalog(spark, data_dir), "tfidf_lr")


def embedding_lr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the practical model, a logistic regression on embeddings and numeric features, and score every review."""
    return _fit_on_all(Catalog(spark, data_dir), "embedding_lr")


def tfidf_svd_gbt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit gradient-boosted trees on SVD components and numeric features with a 20% holdout, and score every review."""
    return _fit_with_holdout(Catalog(spark, data_dir), "tfidf_svd_gbt")


def lsa_lr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression on the same features as `tfidf_svd_gbt` with a 20% holdout, and score every review."""
    return _fit_with_holdout(Catalog(spark, data_dir), "lsa_lr")


def neural_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a neural network on text embeddings only with a 20% holdout, and score every review."""
    return _fit_with_holdout(Catalog(spark, data_dir), "neural_classifier")


def supplied_encoder_lr(
    spark: SparkSession,
    data_dir: str,
    sentence_encoder: SentenceEncoder | None = None,
    batch_size: int = 32,
) -> DataFrame:
    """Fit the practical model on sentence embeddings, save and reload it with its encoder, and score every review."""
    catalog = Catalog(spark, data_dir)
    model_folder = Workspace.scratch(spark).model_folder(PRACTICAL_MODEL)
    if sentence_encoder is None:
        sentence_encoder = encoder.build_folding_encoder(catalog["encoder_vocab"])
    recipes = [
        classifiers.encoder_recipe(Resources(catalog), sentence_encoder, batch_size)
    ]
    features_df = classifiers.extract_features(
        catalog.texts().select("doc_id", "text", "target"), recipes
    )
    (model,) = classifiers.fit(features_df, recipes)
    save_classifier(spark, model, model_folder)
    loaded_model = load_classifier(spark, model_folder, trust_supplied=True)
    probability_before = F.col(model.name).alias("probability_before")
    rescored_df = loaded_model.transform(
        classifiers.predict(features_df, [model]).select(
            "doc_id", "text", "target", probability_before
        )
    )
    n_features = F.lit(loaded_model.n_features).alias("n_features")
    return rescored_df.select(
        "doc_id",
        "target",
        n_features,
        "probability_before",
        "probability",
        "prediction",
    )


def batch_predict(
    spark: SparkSession,
    data_dir: str,
    load_model: Callable[[], SequenceModel] | None = None,
    batch_size: int = 8,
) -> DataFrame:
    """Run batch inference on every review with a sequence model. The default model sums the token embeddings."""
    catalog = Catalog(spark, data_dir)
    encoded_df = encoder.encode_sequences(catalog.texts(), Resources(catalog).token_ids)
    if load_model is None:
        load_model = encoder.broadcast_pickled(
            spark,
            cloudpickle.dumps(encoder.build_vector_sum_model(catalog["encoder_vocab"])),
        )
    scored_df = encoder.batch_predict(encoded_df, load_model, batch_size)
    return scored_df.select(
        "doc_id",
        *(F.col("logits")[label].alias(f"logit_{label}") for label in (0, 1)),
        "prediction",
    )


def model_roundtrip(
    spark: SparkSession, data_dir: str, name: str = "tfidf_lr"
) -> DataFrame:
    """Save a fitted classifier, reload it using only its folder, and score the validation split with both copies."""
    catalog = Catalog(spark, data_dir)
    model_folder = Workspace.scratch(spark).model_folder(name)
    recipes = build_recipes(Resources(catalog), [name])
    is_validation = F.col("split") == "valid"
    features_df = classifiers.extract_features(
        catalog.texts().where(is_labelled() | is_validation), recipes
    )
    (model,) = classifiers.fit(features_df, recipes)
    save_classifier(spark, model, model_folder)
    scored_df = classifiers.predict(features_df.where(is_validation), [model])
    rescored_df = load_classifier(spark, model_folder).transform(
        scored_df.select("doc_id", "text", F.col(name).alias("before"))
    )
    comparison_df = rescored_df.select(
        "doc_id", "before", "probability", predicted_label("before"), "prediction"
    )
    return comparison_df.toDF(
        "doc_id",
        "probability_before",
        "probability_after",
        "prediction_before",
        "prediction_after",
    )


def train_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save all seven classifiers, and return their training metrics."""
    catalog = Catalog(spark, data_dir)
    return modelling.train_models(
        catalog.texts(), build_recipes(Resources(catalog)), Workspace.scratch(spark)
    )


def score_and_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and reload the seven classifiers, score the train and validation splits, and export the results."""
    catalog = Catalog(spark, data_dir)
    workspace = Workspace.scratch(spark)
    modelling.train_models(
        catalog.texts(),
        build_recipes(Resources(catalog, workspace.searches)),
        workspace,
    )
    return modelling.score_and_export(catalog.texts(), workspace)


def score_from_workspace(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Train and save models to a workspace, then score the delivered files in a separate run given only its path."""
    catalog = Catalog(spark, data_dir)
    folder = folder or Workspace.scratch(spark).folder
    modelling.train_models(
        catalog.texts(), build_recipes(Resources(catalog)), Workspace(spark, folder)
    )
    return modelling.score_delivery(
        _archive_delivered_lines(catalog), Workspace(spark, folder)
    ).drop("probabilities")


def score_with_supplied_models(
    spark: SparkSession,
    data_dir: str,
    sentence_encoder: SentenceEncoder | None = None,
    sequence_model: SequenceModel | None = None,
    tokenizer: SequenceTokenizer | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Save a practical model fitted on a supplied encoder and a pretrained best model, then score the delivered files.

    The scoring run receives only the workspace path and `trust_supplied=True`, which allows it to load user-supplied
    code. Any encoder, model or tokenizer that is omitted is built from the encoder vocabulary.
    """
    catalog = Catalog(spark, data_dir)
    folder = folder or Workspace.scratch(spark).folder
    resources = Resources(catalog)
    vocab_df = catalog["encoder_vocab"]
    recipes = [
        classifiers.encoder_recipe(
            resources, sentence_encoder or encoder.build_folding_encoder(vocab_df)
        )
    ]
    practical_models = classifiers.fit(
        classifiers.extract_features(filter_labelled(catalog.texts()), recipes), recipes
    )
    pretrained_model = sequence_model or encoder.build_vector_sum_model(vocab_df)
    best_model = classifiers.sequence_classifier(
        pretrained_model, tokenizer or resources
    )
    modelling.save_models([*practical_models, best_model], Workspace(spark, folder))

    scored_df = modelling.score_delivery(
        _archive_delivered_lines(catalog), Workspace(spark, folder), trust_supplied=True
    )
    probability = F.col("probabilities")[PRACTICAL_MODEL].alias("probability")
    prediction_cols = (
        F.col(name).alias(alias) for alias, name in modelling.RECOMMENDED.items()
    )
    return scored_df.select(
        "file_name", "doc_id", "text", probability, *prediction_cols
    )


def run_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on unlabelled reviews: label, reconcile, preprocess, enrich, train, score and export."""
    return end_to_end.run_end_to_end(spark, data_dir, Workspace.scratch(spark).folder)


def _archive_delivered_lines(catalog: Catalog) -> DataFrame:
    return archive_lines(
        catalog["review_lines"],
        f"{create_scratch_dir(catalog.spark, 'delivery')}/files",
    )


def _extract_features(
    catalog: Catalog, name: str
) -> tuple[DataFrame, list[classifiers.Classifier]]:
    recipes = build_recipes(Resources(catalog), [name])
    return (
        classifiers.extract_features(
            catalog.texts().select("doc_id", "text", "target"), recipes
        ),
        recipes,
    )


def _outcome(scored_df: DataFrame, name: str, *extra_cols: str) -> DataFrame:
    prediction_cols = [
        F.col(name).alias("probability"),
        predicted_label(name).alias("prediction"),
    ]
    return scored_df.select("doc_id", "target", *extra_cols, *prediction_cols)


def _fit_on_all(catalog: Catalog, name: str) -> DataFrame:
    features_df, recipes = _extract_features(catalog, name)
    return _outcome(
        classifiers.predict(features_df, classifiers.fit(features_df, recipes)), name
    )


def _fit_with_holdout(catalog: Catalog, name: str) -> DataFrame:
    return _outcome(holdout_predict(*_extract_features(catalog, name)), name, "side")
