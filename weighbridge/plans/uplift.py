"""Uplift modelling jobs for a marketing experiment.

The jobs train on the ``subjects`` table, score the ``prospects`` table, and evaluate an external
scorer's predictions from the ``score_log`` table.
"""

import logging
from collections.abc import Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weighbridge.operators.uplift import (
    arm_models,
    evaluation,
    experiment,
    policy,
    propensity,
    score_log,
    tuning,
)
from weighbridge.operators.uplift.arm_models import UPLIFT_COLUMNS, ArmModels
from weighbridge.operators.uplift.classifier import Classifier
from weighbridge.operators.uplift.experiment import ARMS, WEIGHT
from weighbridge.operators.uplift.per_group import score_uplift_per_group
from weighbridge.sources.tables import read_table, replace_table, write_table
from weighbridge.sources.workspace import new_folder

log = logging.getLogger(__name__)

PROPENSITY_FEATURES = ("feature1", "feature2", "feature3")


def feature_vectors(
    spark: SparkSession, data_dir: str, *, report: str | None = None
) -> DataFrame:
    """Assemble a feature vector per subject; list subjects with missing features in ``report``."""
    subjects_df, feature_cols = _read_subjects(spark, data_dir)
    missing_df = experiment.missing_features(
        subjects_df.select("subject_id", *feature_cols), feature_cols
    )
    write_table(missing_df, report or new_folder(spark, "missing-features"))
    return experiment.with_feature_vector(subjects_df, feature_cols).select(
        "subject_id",
        vector_to_array(F.col("features")).alias("features"),
        "treatment",
        "label",
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each subject by the inverse frequency of its label to balance the classes."""
    subjects_df = read_table(spark, data_dir, "subjects")
    return experiment.with_class_weights(subjects_df.select("subject_id", "label"))


def arm_split(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write subjects partitioned by arm; return arm sizes and response rates per campaign."""
    subjects_df = read_table(spark, data_dir, "subjects").filter(
        experiment.is_binary("treatment")
    )
    with_arm_df = subjects_df.withColumn("arm", experiment.arm_name())
    written_df = write_table(
        with_arm_df, output or new_folder(spark, "arms"), partition_by=["arm"]
    )
    return experiment.summarise_arms(written_df, ["campaign_id"])


def train_test_split(
    spark: SparkSession, data_dir: str, *, test_share: float = 0.2, seed: int = 42
) -> DataFrame:
    """Assign a random fraction of each arm to the test set, reproducibly across runs."""
    subjects_df = read_table(spark, data_dir, "subjects").filter(
        experiment.is_binary("treatment")
    )
    subjects_df = subjects_df.select("subject_id", "treatment")
    return experiment.with_test_flag(subjects_df, ["subject_id"], test_share, seed)


def classify_gbt(
    spark: SparkSession, data_dir: str, *, report: str | None = None
) -> DataFrame:
    """Score each arm with class-weighted boosted trees. Write held-out AUCs to ``report``."""
    return _classify(spark, data_dir, "GBT", report)


def classify_mlp(
    spark: SparkSession, data_dir: str, *, report: str | None = None
) -> DataFrame:
    """Score each arm with a small multilayer perceptron. Write held-out AUCs to ``report``."""
    return _classify(spark, data_dir, "MLP", report)


def classify_logistic(
    spark: SparkSession, data_dir: str, *, report: str | None = None
) -> DataFrame:
    """Score each arm with elastic-net logistic regression. Write held-out AUCs to ``report``."""
    return _classify(spark, data_dir, "LogisticRegression", report)


def classify_svc(
    spark: SparkSession, data_dir: str, *, report: str | None = None
) -> DataFrame:
    """Score each arm with a linear support vector classifier. Write held-out AUCs to ``report``."""
    return _classify(
        spark, data_dir, "LinearSVC", report, score="margin", threshold=0.0
    )


def model_tuning(
    spark: SparkSession,
    data_dir: str,
    *,
    grid: tuning.Grid | None = None,
    folds: int = 3,
) -> DataFrame:
    """Tune the hyperparameters of the four classifiers on each arm by cross-validated ROC AUC.

    ``grid`` maps each model type to the preset overrides to evaluate.
    """
    subjects_df, feature_cols = _read_weighted_subjects(spark, data_dir)
    return tuning.tune(subjects_df, feature_cols, ["subject_id"], grid, folds)


def model_save_load(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str = "LogisticRegression",
    model_dir: str | None = None,
) -> DataFrame:
    """Train and save the treated arm's model; score prospects before and after reloading it."""
    model_dir = model_dir or new_folder(spark, "response-model")
    subjects_df, feature_cols = _read_weighted_subjects(spark, data_dir)
    classifier = Classifier(model, feature_cols, weight=WEIGHT)
    classifier.fit(subjects_df.filter(F.col("treatment") == ARMS["treated"])).save(
        spark, model_dir
    )

    scored_df = classifier.score(
        _read_distinct_prospects(spark, data_dir), "trained_prob"
    )
    scored_df = Classifier.load(spark, model_dir).score(scored_df, "loaded_prob")
    return scored_df.select("prospect_id", "trained_prob", "loaded_prob")


def model_score(spark: SparkSession, data_dir: str, *, model_dir: str) -> DataFrame:
    """Score prospects with a previously saved model, without retraining."""
    model = Classifier.load(spark, model_dir)
    return model.score(_read_distinct_prospects(spark, data_dir), "score").select(
        "prospect_id", "score"
    )


def uplift_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    model: str = "LogisticRegression",
    weighted: bool = True,
) -> DataFrame:
    """Train one model per arm; score each prospect's uplift as the difference in probabilities.

    When ``weighted`` is true, classes are balanced, which overestimates a rare response.
    """
    prospects_df = read_table(spark, data_dir, "prospects")
    scored_df = train_arm_models(spark, data_dir, model, weighted).with_uplift(
        prospects_df
    )
    return scored_df.select("prospect_id", *UPLIFT_COLUMNS)


def uplift_best_model(
    spark: SparkSession,
    data_dir: str,
    *,
    candidates: Sequence[str] = ("GBT", "MLP", "LogisticRegression"),
    output: str | None = None,
) -> DataFrame:
    """Compare classifiers on held-out subjects and score every prospect with the best model pair.

    Writes ``report``, ``winner`` and all ``candidates`` under ``output``. Rerunning with the same
    directory resumes the job and trains only the unfinished models.
    """
    output = output or new_folder(spark, "best-model")
    subjects_df, feature_cols = _read_weighted_subjects(spark, data_dir)
    subjects_df = experiment.with_test_flag(subjects_df, ["subject_id"])
    fitted_models = arm_models.fit_arm_models(
        subjects_df.filter("NOT is_test"),
        feature_cols,
        candidates,
        store=f"{output}/candidates",
    )
    auc_df = arm_models.held_out_auc(fitted_models, subjects_df.filter("is_test"))
    best_model_name = arm_models.best_model(
        replace_table(auc_df, f"{output}/report"), candidates
    )
    fitted_models[best_model_name].save(spark, f"{output}/winner")

    scored_df = fitted_models[best_model_name].with_uplift(
        _read_distinct_prospects(spark, data_dir)
    )
    return scored_df.select(
        "prospect_id", F.lit(best_model_name).alias("model"), *UPLIFT_COLUMNS
    )


def uplift_by_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a separate pair of response models for each campaign and score its subjects."""
    subjects_df, feature_cols = _read_subjects(spark, data_dir)
    valid_df = experiment.filter_trainable_subjects(subjects_df, feature_cols)
    return score_uplift_per_group(valid_df, "subject_id", "campaign_id", feature_cols)


def uplift_policy_value(
    spark: SparkSession,
    data_dir: str,
    *,
    percents: Sequence[int] = tuple(range(0, 101, 10)),
) -> DataFrame:
    """Estimate the response rate if only the subjects with the highest uplift were treated."""
    subjects_df = _score_propensity(spark, data_dir)
    valid_df = experiment.filter_trainable_subjects(
        subjects_df, _features(subjects_df.drop(propensity.SCORE))
    )
    scored_df = train_arm_models(spark, data_dir, "LogisticRegression").with_uplift(
        valid_df
    )
    return policy.estimate_policy_value(scored_df, "subject_id", percents)


def propensity_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    features: Sequence[str] = PROPENSITY_FEATURES,
    treatment: str = "treatment",
    score: str = propensity.SCORE,
) -> DataFrame:
    """Estimate each subject's probability of being treated."""
    subjects_df = read_table(spark, data_dir, "subjects")
    model = propensity.PropensityModel(features, treatment, score).fit(subjects_df)
    return model.transform(subjects_df).select("subject_id", treatment, score)


def propensity_weighted_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each campaign's average treatment effect with inverse propensity weighting."""
    return propensity.estimate_ipw_effect(
        _score_propensity(spark, data_dir), ["campaign_id"]
    )


def propensity_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute covariate balance between the arms, before and after propensity weighting."""
    scored_df = _score_propensity(spark, data_dir)
    return propensity.compute_covariate_balance(
        scored_df, _features(scored_df.drop(propensity.SCORE))
    )


def propensity_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each treated subject to the nearest control in its campaign by propensity score."""
    scored_df = _score_propensity(spark, data_dir)
    return propensity.match_controls(scored_df, "subject_id", ["campaign_id"])


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each logged model's exact ROC AUC per campaign and overall (null ``campaign_id``)."""
    campaign_rollup = F.explode(F.array("campaign_id", F.lit(None)))
    scores_df = _read_labeled_scores(spark, data_dir).withColumn(
        "campaign_id", campaign_rollup
    )
    return evaluation.roc_auc(scores_df, ["side", "campaign_id"])


def roc_curve_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each logged model's ROC curve and AUC using quantile sketches."""
    return evaluation.approximate_roc_curve(
        _read_labeled_scores(spark, data_dir), ["side"]
    )


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare logged probabilities with observed rates, since uplift assumes calibrated scores."""
    return evaluation.compute_calibration(
        _read_labeled_scores(spark, data_dir), ["side"]
    )


def uplift_from_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's uplift from the latest logged predictions of the two models."""
    return _read_customer_uplift(spark, data_dir).select("customer_id", *UPLIFT_COLUMNS)


def uplift_gain_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate predicted uplift by reporting observed outcomes and cumulative gain per decile."""
    return score_log.compute_gain_deciles(_read_customer_uplift(spark, data_dir))


def uplift_target_list(
    spark: SparkSession, data_dir: str, *, percent: int = 10
) -> DataFrame:
    """Select the top ``percent`` of each campaign's customers by predicted uplift."""
    return score_log.select_target_customers(
        _read_customer_uplift(spark, data_dir), percent
    )


def uplift_thresholds_approx(
    spark: SparkSession,
    data_dir: str,
    *,
    percents: Sequence[int] = (10, 25, 50, 75, 90, 99),
) -> DataFrame:
    """Compute approximate uplift percentiles per campaign, for use as targeting thresholds."""
    return score_log.compute_uplift_thresholds(
        _read_customer_uplift(spark, data_dir), percents
    )


def train_arm_models(
    spark: SparkSession, data_dir: str, model: str, weighted: bool = True
) -> ArmModels:
    """Train one model per arm on all valid subjects, optionally with class weights."""
    subjects_df, feature_cols = _read_weighted_subjects(spark, data_dir)
    if not weighted:
        subjects_df = subjects_df.withColumn(WEIGHT, F.lit(1.0))
    return arm_models.fit_arm_models(subjects_df, feature_cols, [model])[model]


def _features(subjects: DataFrame) -> list[str]:
    return experiment.feature_names(subjects, exclude=["subject_id", "campaign_id"])


def _read_subjects(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    subjects_df = read_table(spark, data_dir, "subjects")
    return subjects_df, _features(subjects_df)


def _read_weighted_subjects(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, list[str]]:
    subjects_df, feature_cols = _read_subjects(spark, data_dir)
    return (
        experiment.with_class_weights(
            experiment.filter_trainable_subjects(subjects_df, feature_cols)
        ),
        feature_cols,
    )


def _read_distinct_prospects(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prospects").dropDuplicates(["prospect_id"])


def _classify(
    spark: SparkSession,
    data_dir: str,
    model: str,
    report: str | None,
    score: str = "probability",
    threshold: float = 0.5,
) -> DataFrame:
    subjects_df, feature_cols = _read_weighted_subjects(spark, data_dir)
    subjects_df = experiment.with_test_flag(subjects_df, ["subject_id"])
    fitted_models = arm_models.fit_arm_models(
        subjects_df.filter("NOT is_test"), feature_cols, [model]
    )
    auc_df = arm_models.held_out_auc(fitted_models, subjects_df.filter("is_test"))
    report_df = write_table(auc_df, report or new_folder(spark, "held-out-auc"))
    log.info("Held-out ROC areas: %s", report_df.first().asDict())

    prediction = (F.col(score) > threshold).cast("int").alias("prediction")
    scored_df = fitted_models[model].score_own_arm(subjects_df, score)
    return scored_df.select(
        "subject_id", "treatment", "label", "is_test", score, prediction
    )


def _score_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    subjects_df = read_table(spark, data_dir, "subjects")
    return (
        propensity.PropensityModel(PROPENSITY_FEATURES)
        .fit(subjects_df)
        .transform(subjects_df)
    )


def _read_labeled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_log.get_latest_labelled_scores(
        read_table(spark, data_dir, "score_log")
    )


def _read_customer_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_log.compute_customer_uplift(read_table(spark, data_dir, "score_log"))
