"""Fraud classifier: a Spark ML tree ensemble with null-safe scoring and deterministic training."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Literal

from pyspark import StorageLevel
from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if, least, lit, when

from cardsift.errors import InsufficientDataError
from cardsift.functions import risk
from cardsift.functions.metrics import is_binary
from cardsift.functions.spending import GRID_POINTS_PER_UNIT
from cardsift.models.categories import RISK, CategoryRisks, learn_category_risks
from cardsift.models.feature_sets import CATEGORY, LABEL
from cardsift.sources.warehouse import Commit, CommitLog

# Maximum number of bins per feature, which limits the split candidates.
MAX_BINS = 32
# Replaces nulls. It is far below any real value, so a tree split can isolate missing values.
MISSING_VALUE_SENTINEL = -1e15

ROWS_PER_TRAINING_TASK = 1_000_000
MIN_TRAINING_TASKS = 8
# Training alternates between short jobs and planning, so a few concurrent fits keep executors busy.
CONCURRENT_FITS = 4
# A random forest caches about 250 bytes per row and scans the cache once per tree level.
# This limits the combined cache of concurrent fits to about 0.5 GB per core.
CACHED_ROWS_PER_CORE = 2_000_000

# Subdirectory of a saved model that holds the category risk lookup table.
CATEGORY_FOLDER = "categories"

_ENCODED_PREFIX = "_input_"
_VECTOR = "_inputs"
_WEIGHT = "_weight"
_PROBABILITY = "_probabilities"
# Label metadata that lets Spark ML skip a pass over the data to count the classes.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


@dataclass(frozen=True)
class Hyperparameters:
    """Hyperparameters for the tree ensemble.

    A random forest needs about one pass over the data per level; boosting needs one per level per tree.
    ``min_leaf_frauds`` sets the minimum leaf weight as a number of fraud rows. With balanced class weights,
    a single fraud row outweighs dozens of legitimate rows and would otherwise form its own leaf.
    """

    algorithm: Literal["forest", "boosting"] = "forest"
    trees: int = 30
    max_depth: int = 7
    min_leaf_frauds: int = 2
    seed: int = 42


DEFAULT_HYPERPARAMETERS = Hyperparameters()


class FraudModel:
    """A fitted ``PipelineModel``, plus a risk lookup table joined before scoring if the category is a feature."""

    def __init__(
        self, pipeline_model: PipelineModel, category_risks: CategoryRisks | None = None
    ):
        self._stages = pipeline_model
        self._categories = category_risks
        *_, assembler, self._ensemble = pipeline_model.stages
        self.inputs = [
            name.removeprefix(_ENCODED_PREFIX) for name in assembler.getInputCols()
        ]

    @classmethod
    def load(cls, commit: Commit) -> "FraudModel":
        model = cls(PipelineModel.load(commit.path))
        if CATEGORY in model.inputs:
            model._categories = CategoryRisks(
                SparkSession.active().read.parquet(f"{commit.path}/{CATEGORY_FOLDER}")
            )
        return model

    def save(self, commit_log: CommitLog, tag: str | None = None) -> Commit:
        def write(path: str) -> None:
            self._stages.save(path)
            if self._categories:
                self._categories.table.write.parquet(f"{path}/{CATEGORY_FOLDER}")

        return commit_log.commit(write, tag)

    def score(
        self, df: DataFrame, threshold: float = risk.DECISION_THRESHOLD
    ) -> DataFrame:
        """Add ``predicted_fraud`` and ``fraud_probability``, and rename the label, if present, to ``actual_fraud``."""
        probability = least(vector_to_array(col(_PROBABILITY))[1], lit(1.0))
        prediction = risk.predicted_class(threshold=threshold).alias("predicted_fraud")
        return (
            self._stages.transform(
                self._categories.apply(df) if self._categories else df
            )
            .withColumn("fraud_probability", probability)
            .select(*df.columns, prediction, "fraud_probability")
            .withColumnRenamed(LABEL, "actual_fraud")
        )

    def importances(self) -> dict[str, float]:
        """Return feature importances: each feature's share of the total impurity reduction."""
        return dict(
            zip(self.inputs, self._ensemble.featureImportances.toArray().tolist())
        )


def require_both_classes(non_frauds: int, frauds: int) -> None:
    if not (non_frauds and frauds):
        raise InsufficientDataError(
            f"Training needs both classes; found {non_frauds} honest and {frauds} fraudulent rows"
        )


class Trainer:
    """Trains models on one dataset, computing class counts and category risks once for all fits.

    Class weights are balanced and rows with non-binary labels are dropped. Each fit may use any subset of ``inputs``.
    """

    def __init__(self, df: DataFrame, inputs: Sequence[str]):
        labelled_df = df.filter(is_binary(LABEL)).select(
            "transaction_id", *inputs, LABEL
        )
        self._honest, self._frauds = labelled_df.agg(
            *(count_if(col(LABEL) == label) for label in (0, 1))
        ).first()
        require_both_classes(self._honest, self._frauds)
        self._labelled = labelled_df
        self._categories, self._with_risks = (
            learn_category_risks(labelled_df)
            if CATEGORY in inputs
            else (None, labelled_df)
        )

    @property
    def concurrent_fits(self) -> int:
        """Number of fits that can run concurrently without evicting each other's cached data."""
        max_cached_rows = (
            self._labelled.sparkSession.sparkContext.defaultParallelism
            * CACHED_ROWS_PER_CORE
        )
        return min(
            max(max_cached_rows // (self._honest + self._frauds), 1), CONCURRENT_FITS
        )

    def fit(
        self, inputs: Sequence[str], settings: Hyperparameters = DEFAULT_HYPERPARAMETERS
    ) -> FraudModel:
        with self.fitting(inputs) as fit_model:
            return fit_model(settings)

    @contextmanager
    def fitting(
        self, inputs: Sequence[str]
    ) -> Iterator[Callable[[Hyperparameters], FraudModel]]:
        """Yield a function that fits a model given hyperparameters. Calls in the block share persisted training data."""
        category_risks, labelled_df = (
            (self._categories, self._with_risks)
            if CATEGORY in inputs
            else (None, self._labelled)
        )
        encoder = _build_numeric_encoder(inputs)
        encoded_cols = [_ENCODED_PREFIX + name for name in inputs]
        assembler = VectorAssembler(inputCols=encoded_cols, outputCol=_VECTOR)
        train_df = self._weighted_vectors(encoder.transform(labelled_df), encoded_cols)

        def fit_model(settings: Hyperparameters) -> FraudModel:
            ensemble = _estimator(settings, self._frauds).fit(train_df)
            return FraudModel(
                PipelineModel([encoder, assembler, ensemble]), category_risks
            )

        # The estimator scans its input several times before caching a binned copy.
        # Persist to disk to leave memory for that copy.
        train_df.persist(StorageLevel.DISK_ONLY)
        try:
            yield fit_model
        finally:
            train_df.unpersist()

    def _weighted_vectors(self, encoded_df: DataFrame, inputs: list[str]) -> DataFrame:
        # Spark draws bootstrap and split samples by row position. Partitioning and sorting by value
        # makes training deterministic regardless of file layout, cluster size or task retries.
        non_frauds = self._honest
        frauds = self._frauds
        columns = [*inputs, LABEL]
        num_partitions = max(
            MIN_TRAINING_TASKS, (non_frauds + frauds) // ROWS_PER_TRAINING_TASK
        )
        partitioned_df = (
            encoded_df.groupBy(columns)
            .count()
            .repartition(num_partitions, *columns)
            .sortWithinPartitions(columns)
        )

        # Integer weights sum exactly, regardless of aggregation order.
        non_fraud_weight = max(1, round(frauds / non_frauds))
        fraud_weight = max(1, round(non_frauds / frauds))
        weight = col("count") * when(col(LABEL) == 1, fraud_weight).otherwise(
            non_fraud_weight
        )
        return partitioned_df.select(
            array_to_vector(array(inputs)).alias(
                _VECTOR, metadata={"ml_attr": {"num_attrs": len(inputs)}}
            ),
            col(LABEL).alias(LABEL, metadata=_BINARY_LABEL_METADATA),
            weight.cast("double").alias(_WEIGHT),
        )


def fit(
    df: DataFrame,
    inputs: Sequence[str],
    settings: Hyperparameters = DEFAULT_HYPERPARAMETERS,
) -> FraudModel:
    """Train a classifier on ``inputs`` with balanced class weights. Rows with non-binary labels are dropped."""
    return Trainer(df, inputs).fit(inputs, settings)


def _build_numeric_encoder(feature_cols: Sequence[str]) -> SQLTransformer:
    scale = GRID_POINTS_PER_UNIT
    rounded_exprs = {
        name: f"rint(double({RISK if name == CATEGORY else name}) * {scale}) / {scale}"
        for name in feature_cols
    }
    select_exprs = [
        f"coalesce({expr}, {MISSING_VALUE_SENTINEL}D) AS {_ENCODED_PREFIX}{name}"
        for name, expr in rounded_exprs.items()
    ]
    return SQLTransformer(
        statement=f"SELECT {', '.join(['*', *select_exprs])} FROM __THIS__"
    )


def _estimator(settings: Hyperparameters, frauds: int) -> Estimator:
    common_params = {
        "featuresCol": _VECTOR,
        "labelCol": LABEL,
        "weightCol": _WEIGHT,
        "predictionCol": "_prediction",
        "maxBins": MAX_BINS,
        "maxDepth": settings.max_depth,
        "minWeightFractionPerNode": min(0.1, settings.min_leaf_frauds / (2 * frauds)),
        "seed": settings.seed,
    }
    if settings.algorithm == "boosting":
        estimator = GBTClassifier(maxIter=settings.trees, stepSize=0.3, **common_params)
    else:
        estimator = RandomForestClassifier(numTrees=settings.trees, **common_params)
    return estimator.setProbabilityCol(_PROBABILITY).setRawPredictionCol("_margins")
