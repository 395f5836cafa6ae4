"""Tests comparing gradient boosting on columnar blocks with Spark ML's built-in trainer."""

import numpy as np
import pandas as pd
import pytest
from pyspark import RDD
from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from weighbridge.operators.uplift import boosting, experiment
from weighbridge.operators.uplift.classifier import Classifier
from weighbridge.plans import trials, uplift

N_ROWS = 4_000
LOW_CARDINALITY_FEATURES = ["a", "b", "flag", "constant"]


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(0)
    a, b = rng.integers(-9, 9, (2, N_ROWS))
    pdf = pd.DataFrame(
        {"a": a, "b": b / 4, "flag": rng.integers(0, 2, N_ROWS), "constant": 1}
    )
    pdf["fine"] = rng.normal(size=N_ROWS).clip(0)
    pdf["label"] = (a * b / 20 + pdf.flag + pdf.fine > rng.logistic(1, 1, N_ROWS)) * 1
    pdf["weight"] = rng.uniform(0.5, 3, N_ROWS)
    return experiment.repartition_for_training(
        spark.createDataFrame(pdf), N_ROWS
    ).localCheckpoint()


@pytest.fixture
def fit_in_blocks(spark, monkeypatch):
    def fit(df, features, **params) -> Classifier:
        spark.conf.set(boosting.MIN_ROWS.key, N_ROWS)
        monkeypatch.setattr(
            GBTClassifier, "_fit", lambda *_: pytest.fail("Trained row by row.")
        )
        return Classifier("GBT", features, weight="weight", **params).fit(df)

    yield fit
    spark.conf.unset(boosting.MIN_ROWS.key)


def scores(model: Classifier, df) -> np.ndarray:
    return model.score(df, "score").toPandas().score.to_numpy()


def test_model_matches_spark_ml_without_subsampling(
    spark, rows, fit_in_blocks, tmp_path
):
    params = {"maxIter": 4, "maxDepth": 5, "subsamplingRate": 1.0}
    expected = Classifier(
        "GBT", LOW_CARDINALITY_FEATURES, weight="weight", **params
    ).fit(rows)
    fit_in_blocks(rows, LOW_CARDINALITY_FEATURES, **params).save(
        spark, f"{tmp_path}/model"
    )
    actual = Classifier.load(spark, f"{tmp_path}/model")
    np.testing.assert_allclose(scores(actual, rows), scores(expected, rows), atol=1e-6)
    importances = [
        m.model.stages[-1].featureImportances.toArray() for m in (actual, expected)
    ]
    np.testing.assert_allclose(*importances, atol=1e-6)


def test_trees_are_independent_of_partitioning(rows, fit_in_blocks, monkeypatch):
    features = [*LOW_CARDINALITY_FEATURES, "fine"]
    params = {"maxIter": 3, "maxDepth": 2}
    baseline_model = fit_in_blocks(rows, features, **params)
    monkeypatch.setattr(boosting, "_FEWEST_ROWS_PER_TASK", 100)
    monkeypatch.setattr(boosting, "_TREES_PER_CHECKPOINT", 1)
    repartitioned_model = fit_in_blocks(rows.repartition(3), features, **params)
    np.testing.assert_array_equal(
        scores(repartitioned_model, rows), scores(baseline_model, rows)
    )


def test_blocks_are_persisted_deserialized(rows, fit_in_blocks, monkeypatch):
    storage_levels, original_persist = [], RDD.persist
    monkeypatch.setattr(
        RDD,
        "persist",
        lambda rdd, level: storage_levels.append(level) or original_persist(rdd, level),
    )
    fit_in_blocks(rows, LOW_CARDINALITY_FEATURES, maxIter=2, maxDepth=1)
    assert [level.deserialized for level in storage_levels] == [True, True]


@pytest.mark.parametrize(
    "features", [[*LOW_CARDINALITY_FEATURES, "fine"], ["constant"]]
)
def test_batch_scoring_matches_spark_ml(rows, features, monkeypatch):
    model = Classifier("GBT", features, maxIter=3).fit(rows)
    # Midpoints between training values fall exactly on the split thresholds.
    test_df = rows.withColumns(
        {"a": rows.a + 0.5, "fine": F.when(rows.a != 0, rows.fine)}
    )
    expected = [
        np.nan if None in [row[name] for name in features] else row["_probability"][1]
        for row in model.model.transform(test_df).collect()
    ]
    monkeypatch.setattr(
        GBTClassificationModel, "_transform", lambda *_: pytest.fail("Row by row.")
    )
    np.testing.assert_allclose(scores(model, test_df), expected, rtol=1e-13)


def test_scores_trees_with_categorical_splits(rows):
    nominal_df = rows.withMetadata("b", {"ml_attr": {"type": "nominal", "num_vals": 3}})
    nominal_df = nominal_df.where(F.col("b").isin(0, 1, 2))
    stages = [
        VectorAssembler(inputCols=["b"], outputCol="features"),
        GBTClassifier(maxIter=2),
    ]
    model = Classifier.of(Pipeline(stages=stages).fit(nominal_df))
    assert "feature 0 in {" in model.model.stages[-1].toDebugString
    expected = [
        row.probability[1] for row in model.model.transform(nominal_df).collect()
    ]
    np.testing.assert_array_equal(scores(model, nominal_df), expected)


@pytest.fixture
def only_in_blocks(spark, short_training, monkeypatch):
    spark.conf.set(boosting.MIN_ROWS.key, 1)
    monkeypatch.setattr(
        GBTClassifier, "_fit", lambda *_: pytest.fail("Trained row by row.")
    )
    yield
    spark.conf.unset(boosting.MIN_ROWS.key)


def test_model_search_resumes_from_saved_block_trained_models(
    spark, data_root, only_in_blocks, tmp_path, monkeypatch
):
    def run_search() -> list:
        result_df = uplift.uplift_best_model(
            spark, f"{data_root}/sf0.001", candidates=["GBT"], output=str(tmp_path)
        )
        return sorted(result_df.collect())

    first_result = run_search()
    monkeypatch.setattr(boosting, "fit", lambda *_: pytest.fail("Trained again."))
    assert (
        len({row.uplift for row in first_result}) > 2 and run_search() == first_result
    )


def test_csv_model_comparison_uses_block_training(spark, sample, only_in_blocks):
    (metrics,) = trials.model_comparison(spark, sample.path, models=["GBT"]).collect()
    assert min(metrics.treated_auc, metrics.untreated_auc) > 0.6
