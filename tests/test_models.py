"""Test classifiers, uplift and per-campaign models against exact solvers and held-out AUC."""

import json

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests import textbook_models as textbook
from tests.support import Tables, build_parametrize_args, pairwise_auc
from weighbridge.operators.uplift import experiment, per_group
from weighbridge.operators.uplift.classifier import PRESETS, Classifier
from weighbridge.plans import uplift, uplift_sql

FEATURES = textbook.FEATURES
SCORE_COLUMNS = list(uplift.UPLIFT_COLUMNS)

SQL_BY_JOB = {
    uplift.feature_vectors: uplift_sql.FEATURE_VECTORS,
    uplift.class_weights: uplift_sql.CLASS_WEIGHTS,
    uplift.arm_split: uplift_sql.ARM_SUMMARY,
}


@pytest.fixture
def training_rows(spark, awkward_dir):
    subjects = spark.read.parquet(f"{awkward_dir}/subjects.parquet")
    return experiment.filter_trainable_subjects(subjects, FEATURES)


def split_result_by_arm(result: pd.DataFrame, tables: Tables) -> list[pd.DataFrame]:
    """Join a classification result to subject features and weights; return [treated, control]."""
    subjects = textbook.load_complete_subjects(tables)
    joined = result.merge(subjects, on=["subject_id", "treatment", "label"])
    assert len(joined) == len(result) == len(subjects)
    return [joined[joined.treatment == treatment] for treatment in (1, 0)]


@pytest.mark.parametrize(**build_parametrize_args(SQL_BY_JOB))
def test_job_matches_reference_sql(spark, tables, job, sql):
    tables.assert_states(job(spark, tables.path), sql)


def test_subjects_with_missing_features_are_reported(spark, awkward, tmp_path):
    vectors = uplift.feature_vectors(spark, awkward.path, report=f"{tmp_path}/report")
    report = spark.read.parquet(f"{tmp_path}/report").collect()
    assert vectors.count() + len(report) == len(awkward.frame("FROM subjects"))
    assert report and all(len(row.missing_features) == 1 for row in report)


def test_arm_split_output_is_partitioned_by_arm(spark, awkward, tmp_path):
    uplift.arm_split(spark, awkward.path, output=f"{tmp_path}/arms")
    treated = spark.read.parquet(f"{tmp_path}/arms/arm=treated")
    assert treated.count() == len(awkward.frame("FROM subjects WHERE treatment = 1"))


def test_train_test_split_is_proportional_and_deterministic(spark, tables):
    def run_split(**options) -> pd.DataFrame:
        rows = uplift.train_test_split(spark, tables.path, **options).toPandas()
        return rows.merge(
            tables.frame("SELECT subject_id, label FROM subjects"), sort=True
        )

    baseline = run_split()
    assert len(baseline) == len(tables.frame("FROM subjects WHERE treatment IN (0, 1)"))
    for keys in (["treatment"], ["treatment", "label"]):
        for _, is_test in baseline.groupby(keys).is_test:
            assert (
                abs(is_test.sum() - 0.2 * len(is_test)) <= 2 * len(is_test) ** 0.5 + 1
            )
    assert baseline.equals(run_split()) and not baseline.equals(run_split(seed=1))
    assert run_split(test_share=1).is_test.all()


def test_logistic_regression_matches_exact_solver(spark, tables, tmp_path):
    result = uplift.classify_logistic(
        spark, tables.path, report=f"{tmp_path}/auc"
    ).toPandas()
    (report,) = spark.read.parquet(f"{tmp_path}/auc").collect()
    for arm, auc in zip(split_result_by_arm(result, tables), report[1:], strict=True):
        assert (
            abs(
                arm.probability - textbook.fit_elastic_net(arm[~arm.is_test])(arm)
            ).max()
            < 0.002
        )
        assert (arm.prediction == (arm.probability > 0.5)).all()
        held_out = arm[arm.is_test]
        assert auc == pytest.approx(pairwise_auc(held_out.probability, held_out.label))


def test_svc_hinge_objective_is_near_optimal(spark, tables):
    for arm in split_result_by_arm(
        uplift.classify_svc(spark, tables.path).toPandas(), tables
    ):
        assert textbook.hinge_objective_ratio(arm[~arm.is_test]) < 1.01
        assert (arm.prediction == (arm.margin > 0)).all()


@pytest.mark.parametrize("job", [uplift.classify_mlp, uplift.classify_gbt])
def test_nonlinear_models_generalise_to_held_out_subjects(spark, sample, job):
    for arm in split_result_by_arm(job(spark, sample.path).toPandas(), sample):
        test = arm[arm.is_test]
        baseline = textbook.fit_logistic_mle(arm[~arm.is_test], FEATURES, "label")(test)
        assert (
            pairwise_auc(test.probability, test.label)
            > pairwise_auc(baseline, test.label) - 0.15
        )


def test_uplift_matches_difference_of_reference_arm_models(spark, tables):
    result = (
        uplift.uplift_scores(spark, tables.path).toPandas().sort_values("prospect_id")
    )
    prospects = tables.frame("FROM prospects ORDER BY prospect_id")
    expected = textbook.uplift(textbook.load_complete_subjects(tables), prospects)
    assert result.prospect_id.tolist() == prospects.prospect_id.tolist()
    np.testing.assert_allclose(result[SCORE_COLUMNS], expected, atol=0.002)


def test_class_weights_can_be_disabled(spark, sample):
    result = uplift.uplift_scores(spark, sample.path, weighted=False).orderBy(
        "prospect_id"
    )
    subjects = textbook.load_complete_subjects(sample).assign(weight=1.0)
    expected = textbook.uplift(
        subjects, sample.frame("FROM prospects ORDER BY prospect_id")
    )
    np.testing.assert_allclose(result.toPandas()[SCORE_COLUMNS], expected, atol=0.002)


def test_per_campaign_uplift_matches_reference_models(spark, tables):
    result = (
        uplift.uplift_by_campaign(spark, tables.path).toPandas().set_index("subject_id")
    )
    subjects = textbook.load_complete_subjects(tables).dropna(subset="campaign_id")
    assert len(result) == len(subjects)
    for campaign_id, group in subjects.groupby("campaign_id"):
        scored = result.loc[group.subject_id]
        assert (scored.campaign_id == campaign_id).all()
        expected = textbook.uplift(textbook.with_class_weights(group), group)
        np.testing.assert_allclose(scored[SCORE_COLUMNS], expected, atol=1e-4)


def test_campaign_scores_are_null_when_fit_fails(
    training_rows, as_if_large, monkeypatch
):
    # Campaigns 0 and 1 fit in one block; 2 and 3 don't. Odd campaigns contain one extreme outlier.
    campaign = F.col("campaign_id")
    min_subject_id = training_rows.agg(F.min("subject_id")).first()[0]
    is_outlier = (campaign % 2 == 1) & (F.col("subject_id") == min_subject_id)
    df = (
        training_rows.withColumn("campaign_id", F.explode(F.lit([0, 1, 2, 3])))
        .where(F.col("subject_id") < F.when(campaign < 2, 24).otherwise(90))
        .withColumn("feature2", F.when(is_outlier, 1e200).otherwise(F.col("feature2")))
    )
    scored = per_group.score_uplift_per_group(
        df, "subject_id", "campaign_id", FEATURES
    ).toPandas()
    for campaign_id, group in scored.merge(df.toPandas()).groupby("campaign_id"):
        expected = (
            np.nan
            if campaign_id % 2
            else textbook.uplift(textbook.with_class_weights(group), group)
        )
        assert np.isnan(expected).any() == campaign_id % 2
        np.testing.assert_allclose(group[SCORE_COLUMNS], expected, atol=1e-4)

    monkeypatch.setattr(per_group, "_MAX_STEPS", 1)
    unconverged = per_group.score_uplift_per_group(
        df, "subject_id", "campaign_id", FEATURES
    )
    assert unconverged.select(*SCORE_COLUMNS).distinct().collect() == [
        (None, None, None)
    ]


def test_loaded_model_scores_match_trained_model(spark, tables):
    result = (
        uplift.model_save_load(spark, tables.path).toPandas().sort_values("prospect_id")
    )
    prospects = tables.frame("SELECT DISTINCT * FROM prospects ORDER BY prospect_id")
    expected = textbook.uplift(textbook.load_complete_subjects(tables), prospects)[:, 0]
    np.testing.assert_allclose(result.trained_prob, expected, atol=0.002)
    np.testing.assert_array_equal(result.trained_prob, result.loaded_prob)


def test_every_model_type_round_trips_when_overwriting(spark, training_rows, tmp_path):
    for model_type in PRESETS:
        trained = Classifier(model_type, FEATURES, maxIter=2).fit(training_rows)
        trained.save(spark, f"{tmp_path}/model")
        loaded = Classifier.load(spark, f"{tmp_path}/model")
        scores = loaded.score(
            trained.score(training_rows, "before"), "after"
        ).toPandas()
        assert scores.before.nunique() > 1 and scores.before.equals(scores.after)


def test_invalid_classifier_usage_raises_clear_errors(spark, training_rows, tmp_path):
    untrained = Classifier("GBT", FEATURES)
    with pytest.raises(ValueError, match="Unknown model"):
        Classifier("Forest", FEATURES)
    with pytest.raises(ValueError, match="not been trained"):
        untrained.score(training_rows, "score")
    with pytest.raises(ValueError, match="not been trained"):
        untrained.save(spark, f"{tmp_path}/model")
    with pytest.raises(FileNotFoundError):
        Classifier.load(spark, f"{tmp_path}/model")


def test_auc_used_for_tuning_is_exact(spark, sample):
    df = experiment.filter_trainable_subjects(
        spark.read.parquet(f"{sample.path}/subjects.parquet"), FEATURES
    )
    model = Classifier("LogisticRegression", FEATURES, regParam=0.0).fit(df)
    scored = model.score(df, "score").toPandas()
    exact_auc = pairwise_auc(scored.score, scored.label)
    assert model.area_under_roc(df) == pytest.approx(exact_auc, 1e-12)


def test_best_model_ranking_correlates_with_logistic_baseline(spark, sample):
    best = (
        uplift.uplift_best_model(spark, sample.path).orderBy("prospect_id").toPandas()
    )
    prospects = sample.frame("SELECT DISTINCT * FROM prospects ORDER BY prospect_id")
    subjects = textbook.load_complete_subjects(sample)
    baseline = pd.DataFrame(textbook.uplift(subjects, prospects), columns=SCORE_COLUMNS)
    assert all(
        best[name].rank().corr(baseline[name].rank()) >= 0.5
        for name in SCORE_COLUMNS[:2]
    )
