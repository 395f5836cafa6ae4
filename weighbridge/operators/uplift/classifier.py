"""A wrapper for training, scoring, saving and loading preconfigured Spark ML classifiers."""

from collections.abc import Sequence
from typing import Any

from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LinearSVC,
    LinearSVCModel,
    LogisticRegression,
    LogisticRegressionModel,
    MultilayerPerceptronClassifier,
)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weighbridge.functions.columns import all_non_missing, named, quote_identifier
from weighbridge.operators.uplift import boosting, perceptron, tree_scores
from weighbridge.operators.uplift.experiment import (
    ROW_KEY,
    repartition_for_training,
    uniform,
)
from weighbridge.sources import workspace

# Estimator class and default hyperparameters for each kind of classifier.
PRESETS = {
    "GBT": (GBTClassifier, {"maxIter": 100, "maxDepth": 7, "subsamplingRate": 0.8}),
    "MLP": (MultilayerPerceptronClassifier, {"maxIter": 200, "stepSize": 0.03}),
    "LogisticRegression": (
        LogisticRegression,
        {"maxIter": 100, "regParam": 0.1, "elasticNetParam": 0.5},
    ),
    "LinearSVC": (LinearSVC, {"maxIter": 100, "regParam": 0.01}),
}
HIDDEN_UNITS = 5
SEED = 42

_LINEAR_MODELS = (LogisticRegressionModel, LinearSVCModel)
_SAVED_MARKER = "_SAVED"
_JITTER_SCALE = 0.017


class Classifier:
    """Binary classifier that predicts a 0/1 ``label`` from numeric feature columns.

    ``kind`` is a key of ``PRESETS``, and ``params`` override its Spark ML parameters. ``weight``
    optionally names a sample weight column, which the perceptron doesn't support. If the training
    data lacks either class, no estimator is fitted and every row is scored as null.
    """

    def __init__(
        self,
        kind: str | None,
        features: Sequence[str],
        label: str = "label",
        weight: str | None = None,
        **params: Any,
    ) -> None:
        self.features, self.label = list(features), label
        self._stages = (
            None if kind is None else _stages(kind, features, label, weight, params)
        )
        self._model: PipelineModel | None = None

    @classmethod
    def of(cls, model: PipelineModel) -> "Classifier":
        """Wrap any fitted Spark ML pipeline that assembles features and ends in a classifier."""
        assembler = next(
            stage for stage in model.stages if isinstance(stage, VectorAssembler)
        )
        classifier = cls(None, [name.strip("`") for name in assembler.getInputCols()])
        classifier._model = model
        return classifier

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Classifier":
        """Load a saved classifier for scoring."""
        if not cls.is_saved(spark, path):
            raise FileNotFoundError(f"There is no saved model at {path}.")
        return cls.of(PipelineModel.load(path))

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        """Check whether a save to ``path`` completed successfully."""
        return workspace.exists(spark, f"{path}/{_SAVED_MARKER}")

    @property
    def model(self) -> PipelineModel:
        """The fitted Spark ML pipeline."""
        if self._model is None:
            raise ValueError("This model has not been trained yet.")
        return self._model

    @property
    def has_learnt(self) -> bool:
        return not isinstance(self.model.stages[-1], VectorAssembler)

    @property
    def gives_margins(self) -> bool:
        """Whether scores are signed margins rather than probabilities."""
        return self.has_learnt and not self.model.stages[-1].hasParam("probabilityCol")

    def fit(self, df: DataFrame) -> "Classifier":
        """Train on rows with no missing features and a label of 0 or 1."""
        if self._stages is None:
            raise ValueError(
                "A model that was loaded or wrapped can't be trained again."
            )
        stages, label = self._stages, named(self.label)
        min_label, max_label, n_rows = df.agg(
            F.min(label), F.max(label), F.count("*")
        ).first()
        if min_label == max_label:
            stages = stages[:1]
        elif isinstance(stages[-1], LinearSVC):
            df = _add_jitter(df, self.features)
        elif isinstance(stages[-1], GBTClassifier) and boosting.should_use_columnar_fit(
            stages[-1], df, n_rows
        ):
            stages = [*stages[:-1], boosting.fit(stages[-1], df, self.features, n_rows)]
        elif isinstance(
            stages[-1], MultilayerPerceptronClassifier
        ) and perceptron.suits(stages[-1], df, n_rows):
            assembler, scaler = Pipeline(stages=stages[:-1]).fit(df).stages
            mlp_model = perceptron.fit(stages[-1], scaler, df, self.features, n_rows)
            stages = [assembler, scaler, mlp_model]
        self._model = Pipeline(stages=stages).fit(df)
        return self

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a column with the probability of label 1, or the margin; null if a feature is missing.

        Rows are scored independently, so this also works on streaming DataFrames.
        """
        last_stage = self.model.stages[-1]
        if not self.has_learnt:
            return df.withColumn(output_col, F.lit(None).cast("double"))
        margin = (
            _direct_margin(last_stage, self.features)
            if len(self.model.stages) == 2
            else None
        )
        if margin is not None:
            scored_df = df
            score_expr = margin if self.gives_margins else logistic(margin)
        else:
            vector_col = (
                last_stage.getRawPredictionCol()
                if self.gives_margins
                else last_stage.getProbabilityCol()
            )
            scored_df = self.model.transform(df)
            score_expr = vector_to_array(F.col(vector_col))[1]
        temp_cols = set(scored_df.columns) - {*df.columns, output_col}
        return scored_df.withColumn(
            output_col, F.when(all_non_missing(self.features), score_expr)
        ).drop(*temp_cols)

    def area_under_roc(self, holdout_df: DataFrame) -> float:
        """Compute the exact, unweighted ROC AUC on labelled rows with no missing features."""
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="_score", labelCol=self.label, numBins=0
        )
        return evaluator.evaluate(self.score(holdout_df, "_score"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to ``path``, overwriting an existing model but never unrelated files."""
        workspace.check_no_unexpected_files(
            spark, path, "metadata", "stages", _SAVED_MARKER
        )
        self.model.write().overwrite().save(path)
        workspace.touch(spark, f"{path}/{_SAVED_MARKER}")


def validate_model_kinds(kinds: Sequence[str]) -> None:
    """Raise ``ValueError`` if any kind is not a key of ``PRESETS``."""
    for kind in kinds:
        if kind not in PRESETS:
            raise ValueError(
                f"Unknown model {kind!r}; choose from {', '.join(PRESETS)}."
            )


def linear_margin(
    coefficients: Column | Sequence[Column], features: Sequence[str]
) -> Column:
    """Return the intercept ``coefficients[0]`` plus the dot product of the rest and the features."""
    terms = (
        coefficients[index] * named(name)
        for index, name in enumerate(features, start=1)
    )
    return sum(terms, start=coefficients[0])


def logistic(margin: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + F.exp(-margin))


def _direct_margin(model: Model, features: Sequence[str]) -> Column | None:
    """Compute the margin directly from feature columns, or return None if the model needs vectors."""
    if isinstance(model, _LINEAR_MODELS):
        coefficients = map(
            F.lit, [model.intercept, *model.coefficients.toArray().tolist()]
        )
        return linear_margin(list(coefficients), features)
    if isinstance(model, GBTClassificationModel):
        return tree_scores.log_odds(model, *map(named, features))
    return None


def _add_jitter(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add small noise to each feature, scaled by its standard deviation and seeded by the row key.

    Many duplicate rows create one large kink in the hinge loss, where Spark's optimiser stalls
    before converging. Jitter splits it into many small kinks and barely moves the minimum.
    """
    if ROW_KEY not in df.columns:
        df = repartition_for_training(df, df.count())
    stddevs = df.agg(*[F.stddev_pop(named(name)) for name in features]).first()
    return df.withColumns(
        {
            name: named(name)
            + (uniform([ROW_KEY], index) - 0.5) * (_JITTER_SCALE * stddev)
            for index, (name, stddev) in enumerate(zip(features, stddevs, strict=True))
        }
    )


def _stages(
    kind: str,
    features: Sequence[str],
    label: str,
    weight: str | None,
    params: dict[str, Any],
) -> list[VectorAssembler | Estimator]:
    validate_model_kinds([kind])
    estimator_class, preset_params = PRESETS[kind]
    input_cols = [quote_identifier(name) if "." in name else name for name in features]
    stages = [
        VectorAssembler(
            inputCols=input_cols, outputCol="_features", handleInvalid="keep"
        )
    ]
    if estimator_class is MultilayerPerceptronClassifier:
        # Sigmoid units saturate on unscaled inputs. The linear models standardise internally.
        stages.append(
            StandardScaler(inputCol="_features", outputCol="_scaled", withMean=True)
        )
    base_params = {
        "featuresCol": stages[-1].getOutputCol(),
        "labelCol": label,
        "weightCol": weight,
        "rawPredictionCol": "_raw_prediction",
        "probabilityCol": "_probability",
        "predictionCol": "_prediction",
        "layers": [len(features), HIDDEN_UNITS, 2],
        "seed": SEED,
    }
    estimator = estimator_class()
    supported_params = {
        key: value
        for key, value in base_params.items()
        if value and estimator.hasParam(key)
    }
    for key, value in (supported_params | preset_params | params).items():
        estimator.set(estimator.getParam(key), value)
    return [*stages, estimator]
