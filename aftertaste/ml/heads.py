"""Classifier heads: final pipeline stages that write the probability of class 1 to the column named by `into`."""

import threading
from abc import abstractmethod
from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, MultilayerPerceptronClassifier
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aftertaste.ml.boosting import Tree, fit_trees, log_odds
from aftertaste.ml.logistic import LinearModel, fit_logistic, sigmoid
from aftertaste.ml.stages import Embedder, BinaryEstimator, Stage
from aftertaste.operators.labels import (
    compute_balanced_weights,
    count_classes,
    majority_class,
    weight_column,
)
from aftertaste.operators.term_weights import TERM_KEYS
from aftertaste.plans.once import pin_columns
from aftertaste.plans.scratch import checkpoint
from aftertaste.plans.sizing import (
    cores,
    round_up_to_core_multiple,
    compute_num_partitions,
)

# MLlib's solvers launch hundreds of jobs, so each task needs enough feature values to amortise scheduling overhead.
MIN_VALUES_PER_TASK = 1_750_000
MAX_VALUES_PER_TASK = 25_000_000

# MLlib caches its input. Fits with more than one full task per core run serially to avoid evicting each other's cache to disk.
_large_fit_lock = threading.Lock()


@dataclass(eq=False)
class MajorityModel(Stage):
    into: str
    label: int
    n_features = 0

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(self.into, F.lit(float(self.label)))


@dataclass(eq=False)
class MajorityLearner(BinaryEstimator):
    """Baseline that always predicts the majority class."""

    into: str

    def _fit(self, dataset: DataFrame) -> MajorityModel:
        return MajorityModel(self.into, majority_class(count_classes(dataset)))


@dataclass(eq=False)
class LogisticModel(Stage):
    into: str
    term_values: str | None
    linear: LinearModel

    @property
    def n_features(self) -> int:
        return self.linear.n_features

    def _transform(self, dataset: DataFrame) -> DataFrame:
        margins_df = self.linear.with_margin(
            dataset, TERM_KEYS, self.term_values, self.into
        )
        return margins_df.withColumn(self.into, sigmoid(F.col(self.into)))


@dataclass(eq=False)
class LogisticLearner(BinaryEstimator):
    """Class-balanced logistic regression on the array columns `inputs` and, optionally, on term counts or weights.

    Given the `embedder` that produced one of the inputs, the fit caches that input's token ids instead of its vectors.
    """

    into: str
    inputs: Sequence[str]
    term_values: str | None = None
    max_iterations: int = 1000
    embedder: Embedder | None = None

    def _fit(self, dataset: DataFrame) -> LogisticModel:
        expanders = {}
        if (
            self.embedder
            and (token_vectors := self.embedder.resources.token_vectors).tail is None
        ):
            dataset = dataset.withColumn(self.embedder.into, F.col(self.embedder.ids))
            expanders[self.embedder.into] = token_vectors.head_means("float")
        linear_model = fit_logistic(
            dataset,
            self.inputs,
            TERM_KEYS,
            self.term_values,
            self.max_iterations,
            expanders,
        )
        return LogisticModel(self.into, self.term_values, linear_model)


@dataclass(eq=False)
class MllibModel(Stage):
    into: str
    inputs: Sequence[str]
    model: PipelineModel

    @property
    def n_features(self) -> int:
        return self.model.stages[-1].numFeatures

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scored_df = self.model.transform(
            dataset.withColumn("_features", _as_vector(self.inputs))
        )
        return scored_df.select(
            *dataset.columns, vector_to_array(F.col("_chances"))[1].alias(self.into)
        )


@dataclass(eq=False)
class MllibLearner(BinaryEstimator):
    """Base class for MLlib classifiers fitted on the concatenation of the array columns `inputs`."""

    into: str
    inputs: Sequence[str]

    @abstractmethod
    def _train(
        self, train_df: DataFrame, width: int, n_partitions: int
    ) -> PipelineModel:
        """Fit on `label`, `weight` and `_features` (a vector of size `width`) using `n_partitions` partitions."""

    def _fit(self, dataset: DataFrame) -> Stage:
        class_counts = count_classes(dataset)
        if not sum(class_counts):
            raise ValueError("There are no labelled reviews to fit on")
        (width,) = dataset.select(F.size(F.concat(*self.inputs))).first()
        spark = dataset.sparkSession
        n_values = sum(class_counts) * width
        n_partitions = round_up_to_core_multiple(
            spark,
            compute_num_partitions(
                spark, n_values, MIN_VALUES_PER_TASK, MAX_VALUES_PER_TASK
            ),
        )
        return self._fit_in_tasks(dataset, class_counts, width, n_partitions)

    def _fit_in_tasks(
        self,
        dataset: DataFrame,
        class_counts: Sequence[int],
        width: int,
        n_partitions: int,
    ) -> Stage:
        train_df = dataset.select(
            "target",
            weight_column(compute_balanced_weights(class_counts)),
            _as_vector(self.inputs),
        )
        with (
            _large_fit_lock
            if n_partitions > cores(dataset.sparkSession)
            else nullcontext()
        ):
            model = self._train(
                train_df.toDF("label", "weight", "_features"), width, n_partitions
            )
        model.stages[-1].setProbabilityCol("_chances").setPredictionCol(
            ""
        ).setRawPredictionCol("")
        return MllibModel(self.into, self.inputs, model)


@dataclass(eq=False)
class BoostedTreesModel(Stage):
    into: str
    inputs: Sequence[str]
    trees: Sequence[Tree]
    n_features: int

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return pin_columns(dataset, *self.inputs).withColumn(
            self.into, sigmoid(log_odds(F.concat(*self.inputs), self.trees))
        )


@dataclass(eq=False)
class BoostedTreesLearner(MllibLearner):
    """Class-balanced gradient-boosted trees with log loss.

    MLlib has lower job startup overhead, so it is used when the data fits in one task. Larger datasets use `boosting`.
    """

    n_trees: int = 200
    max_depth: int = 3
    learning_rate: float = 0.05
    seed: int = 42

    def _fit_in_tasks(
        self,
        dataset: DataFrame,
        class_counts: Sequence[int],
        width: int,
        n_partitions: int,
    ) -> Stage:
        if sum(class_counts) * width <= MAX_VALUES_PER_TASK:
            return super()._fit_in_tasks(dataset, class_counts, width, n_partitions)
        train_df = dataset.select(
            "target", F.concat(*self.inputs).cast("array<double>").alias("features")
        ).coalesce(n_partitions)
        hyperparams = self.n_trees, self.max_depth, self.learning_rate, self.seed
        trees = fit_trees(
            train_df,
            sum(class_counts),
            compute_balanced_weights(class_counts),
            *hyperparams,
        )
        return BoostedTreesModel(self.into, self.inputs, trees, width)

    def _train(
        self, train_df: DataFrame, width: int, n_partitions: int
    ) -> PipelineModel:
        gbt = GBTClassifier(
            featuresCol="_features",
            weightCol="weight",
            maxIter=self.n_trees,
            maxDepth=self.max_depth,
            stepSize=self.learning_rate,
            seed=self.seed,
        )
        # Every tree level is a job that carries the input's lineage, so checkpoint to truncate it.
        # Coalescing afterwards lets all cores compute the features.
        return Pipeline(stages=[gbt]).fit(checkpoint(train_df).coalesce(n_partitions))


@dataclass(eq=False)
class MlpLearner(MllibLearner):
    """A feed-forward network with one hidden layer, trained with unweighted log loss.

    Inputs are standardised because 20 iterations then converge further than 50 do on raw embeddings.
    """

    hidden_units: int = 16
    max_iterations: int = 20
    seed: int = 42

    def _train(
        self, train_df: DataFrame, width: int, n_partitions: int
    ) -> PipelineModel:
        scaler = StandardScaler(
            inputCol="_features", outputCol="_standard", withMean=True
        )
        mlp = MultilayerPerceptronClassifier(
            featuresCol="_standard",
            layers=[width, self.hidden_units, 2],
            maxIter=self.max_iterations,
            seed=self.seed,
        )
        return Pipeline(stages=[scaler, mlp]).fit(train_df.coalesce(n_partitions))


def _as_vector(input_cols: Sequence[str]) -> Column:
    return array_to_vector(F.concat(*input_cols))
