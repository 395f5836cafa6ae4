"""Test the columnar block-based multilayer perceptron trainer against Spark ML's trainer."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import MultilayerPerceptronClassifier
from weighbridge.operators.uplift import perceptron
from weighbridge.operators.uplift.classifier import Classifier

N_ROWS = 2_000
FEATURES = ["a", "b.c", "flag", "constant"]
ARROW_BATCH_SIZE_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(0)
    a, b = rng.normal(size=(2, N_ROWS))
    flag = rng.integers(0, 2, N_ROWS)
    pdf = pd.DataFrame({"a": a, "b.c": 1e6 + 50 * b, "flag": flag, "constant": 1})
    pdf["label"] = (a * b + flag > rng.logistic(1, 1, N_ROWS)) * 1
    return spark.createDataFrame(pdf).repartition(3).localCheckpoint()


@pytest.fixture
def fit_in_blocks(spark, monkeypatch):
    original_fit = MultilayerPerceptronClassifier._fit

    def fit_with_zero_iterations(estimator, df):
        assert estimator.getMaxIter() == 0, "Trained row by row."
        return original_fit(estimator, df)

    def fit(df, **settings) -> Classifier:
        spark.conf.set(perceptron.MIN_ROWS.key, N_ROWS)
        spark.conf.set(ARROW_BATCH_SIZE_KEY, 100)
        monkeypatch.setattr(perceptron, "_FEWEST_ROWS_PER_TASK", N_ROWS // 2)
        monkeypatch.setattr(
            MultilayerPerceptronClassifier, "_fit", fit_with_zero_iterations
        )
        return Classifier("MLP", FEATURES, **settings).fit(df)

    yield fit
    spark.conf.unset(perceptron.MIN_ROWS.key)
    spark.conf.unset(ARROW_BATCH_SIZE_KEY)


@pytest.mark.parametrize(
    "settings",
    [
        {"maxIter": 20},
        {"maxIter": 12, "layers": [4, 3, 2, 2], "seed": 7},
        {"maxIter": 200, "layers": [4, 2], "tol": 1e-3},
    ],
)
def test_block_training_matches_spark_ml(
    spark, rows, fit_in_blocks, tmp_path, settings
):
    expected = Classifier("MLP", FEATURES, **settings).fit(rows)
    fit_in_blocks(rows, **settings).save(spark, f"{tmp_path}/model")
    actual = Classifier.load(spark, f"{tmp_path}/model")
    scores = actual.score(expected.score(rows, "expected"), "found").select(
        "found", "expected"
    )
    np.testing.assert_allclose(*scores.toPandas().to_numpy().T, atol=1e-5)
    assert actual.model.stages[-1].getMaxIter() == settings["maxIter"]


def test_non_binary_labels_are_rejected(rows, fit_in_blocks):
    with pytest.raises(Exception, match="Labels must be 0 or 1"):
        fit_in_blocks(rows.withColumn("label", rows.label * 2))
