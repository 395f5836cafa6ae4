"""Test propensity scores against Newton's method and downstream jobs against brute force."""

import numpy as np
import pandas as pd
import pytest

from tests import textbook_models as textbook
from tests.support import Tables, assert_same_rows
from weighbridge.operators.uplift import propensity
from weighbridge.operators.uplift.propensity import PropensityModel
from weighbridge.plans import uplift
from weighbridge.sources.tables import create_small_dataframe

PROPENSITY_FEATURES = list(uplift.PROPENSITY_FEATURES)

OVERLAPPING_ROWS = [(1.0, 0), (2.0, 1), (3.0, 0), (4.0, 1), (5.0, 1)]
NON_CONVERGENT_CASES = {
    "one arm only": [(1.0, 1), (2.0, 1)],
    "separated": [(1.0, 0), (2.0, 0), (3.0, 1), (4.0, 1)],
    "separated but for a shared value": [(1.0, 0), (2.0, 0), (2.0, 1), (3.0, 1)],
    "one rare value in one arm": [(0.0, 0), (0.0, 1)] * 200 + [(1.0, 1)],
}


def reference_propensity_scores(tables: Tables) -> pd.DataFrame:
    subjects = tables.frame("FROM subjects ORDER BY subject_id")
    train = subjects[subjects.treatment.isin([0, 1])].dropna(subset=PROPENSITY_FEATURES)
    score = textbook.fit_logistic_mle(train, PROPENSITY_FEATURES, "treatment")(subjects)
    assigned_arm_prob = np.where(subjects.treatment == 1, score, 1 - score)
    return subjects.assign(score=score, weight=1 / assigned_arm_prob.clip(0.01, 0.99))


def split_by_arm(pdf: pd.DataFrame) -> list[pd.DataFrame]:
    return [
        pdf[(pdf.treatment == treatment) & pdf.score.notna()] for treatment in (1, 0)
    ]


def test_scores_match_maximum_likelihood_estimates(spark, tables):
    result = (
        uplift.propensity_scores(spark, tables.path).orderBy("subject_id").toPandas()
    )
    expected = reference_propensity_scores(tables)[["subject_id", "treatment", "score"]]
    np.testing.assert_allclose(result, expected, atol=2e-5, rtol=0)


def test_effects_are_differences_of_weighted_rates(spark, tables):
    expected = []
    for campaign_id, group in reference_propensity_scores(tables).groupby(
        "campaign_id", dropna=False
    ):
        arms = split_by_arm(group[group.label.isin([0, 1])])
        rates = [
            np.average(arm.label, weights=arm.weight) if len(arm) else None
            for arm in arms
        ]
        effect = None if None in rates else rates[0] - rates[1]
        if any(map(len, arms)):
            key = None if pd.isna(campaign_id) else int(campaign_id)
            expected.append((key, *map(len, arms), *rates, effect))
    result = uplift.propensity_weighted_effect(spark, tables.path).collect()
    assert_same_rows(result, expected, absolute=2e-5)


def test_covariate_balance_compares_unweighted_and_weighted_means(spark, tables):
    subjects = reference_propensity_scores(tables)
    expected = []
    for feature in textbook.FEATURES:
        arms = split_by_arm(subjects.dropna(subset=feature))
        unweighted = [arm[feature].mean() for arm in arms]
        weighted = [np.average(arm[feature], weights=arm.weight) for arm in arms]
        pooled_std = np.mean([arm[feature].var() for arm in arms]) ** 0.5
        standardised_diffs = [
            (a - b) / pooled_std if pooled_std else None
            for a, b in (unweighted, weighted)
        ]
        expected.append((feature, *unweighted, *weighted, *standardised_diffs))
    assert_same_rows(
        uplift.propensity_balance(spark, tables.path).collect(), expected, 1e-5, 1e-4
    )


def test_each_treated_subject_is_matched_to_nearest_control(spark, tables):
    subjects = reference_propensity_scores(tables).dropna(subset="campaign_id")
    treated, controls = split_by_arm(subjects)
    control_scores_by_campaign = dict(
        list(controls.set_index("subject_id").groupby("campaign_id").score)
    )
    treated_scores = dict(zip(treated.subject_id, treated.score, strict=True))
    matches = uplift.propensity_matching(spark, tables.path).collect()
    assert sorted(match.subject_id for match in matches) == list(treated_scores)
    for match in matches:
        if match.campaign_id not in control_scores_by_campaign:
            assert match.control_id is None and match.control_score is None
            continue
        distances = (
            control_scores_by_campaign[match.campaign_id]
            - treated_scores[match.subject_id]
        ).abs()
        assert distances[match.control_id] <= distances.min() + 5e-5


def test_matching_breaks_ties_by_lowest_control_id(spark, as_if_large):
    rng = np.random.default_rng(6)
    steps = rng.choice([*range(17), 8, 8, 8, 8, 9, 9, 9], 400).tolist()
    rows = [
        (i, 1, int(step % 2 or rng.random() < 0.5), step / 16)
        for i, step in enumerate(steps)
    ]
    scored = create_small_dataframe(
        spark, rows, "id long, shop int, treatment int, propensity_score double"
    )
    controls = [(row[0], row[3]) for row in rows if not row[2]]
    expected = [
        (
            i,
            shop,
            score,
            *min(controls, key=lambda control: (abs(control[1] - score), control)),
        )
        for i, shop, is_treated, score in rows
        if is_treated
    ]
    assert_same_rows(
        propensity.match_controls(scored, "id", ["shop"]).collect(), expected
    )


@pytest.mark.parametrize(
    "rows", NON_CONVERGENT_CASES.values(), ids=NON_CONVERGENT_CASES
)
def test_scores_are_null_when_no_finite_mle_exists(spark, rows):
    subjects = create_small_dataframe(
        spark, rows, "age double, treatment int"
    ).coalesce(1)
    scored = PropensityModel(["age"]).fit(subjects).transform(subjects)
    assert {row.propensity_score for row in scored.collect()} == {None}


@pytest.mark.parametrize("outlier", [(1e9, 1), (1e9, 0), (-1e14, 0)])
def test_outlier_is_not_mistaken_for_separation(spark, outlier):
    rng = np.random.default_rng(1)
    ages, incomes = rng.normal(4, 1, (2, 500))
    pdf = pd.DataFrame({"age": ages, "income": incomes})
    pdf["treatment"] = (rng.logistic(size=500) < incomes - ages).astype(int)
    pdf.loc[0, ["income", "treatment"]] = outlier
    subjects = spark.createDataFrame(pdf).coalesce(1)
    scored = (
        PropensityModel(["age", "income"]).fit(subjects).transform(subjects).toPandas()
    )
    # An outlier that follows the trend has no effect; one against it drives the income slope to 0.
    effective_features = ["age"] if outlier == (1e9, 0) else ["age", "income"]
    expected = textbook.fit_logistic_mle(pdf[1:], effective_features, "treatment")(
        pdf[1:]
    )
    np.testing.assert_allclose(scored.propensity_score[1:], expected, atol=1e-6)


def test_policy_values_match_doubly_robust_estimates(spark, tables):
    pdf = textbook.load_complete_subjects(tables).merge(
        reference_propensity_scores(tables)[["subject_id", "score"]]
    )
    models = uplift.train_arm_models(spark, tables.path, "LogisticRegression")
    scored = models.with_uplift(
        spark.createDataFrame(pdf[textbook.FEATURES])
    ).toPandas()
    pdf[["p1", "p0", "uplift"]] = scored[list(uplift.UPLIFT_COLUMNS)]
    pdf = pdf.sort_values(["uplift", "subject_id"], ascending=[False, True])
    clipped_score = pdf.score.clip(0.01, 0.99)
    expected = []
    treated_outcome = pdf.p1 + pdf.treatment * (pdf.label - pdf.p1) / clipped_score
    control_outcome = pdf.p0 + (1 - pdf.treatment) * (pdf.label - pdf.p0) / (
        1 - clipped_score
    )
    for percent in range(0, 101, 10):
        n = len(pdf) * percent // 100
        values = pd.concat([treated_outcome.iloc[:n], control_outcome.iloc[n:]])
        expected.append(
            (
                percent,
                n,
                values.mean(),
                values.sem(),
                values.mean() - control_outcome.mean(),
            )
        )
    result = uplift.uplift_policy_value(spark, tables.path).collect()
    assert_same_rows(result, expected, absolute=1e-8)


def test_supports_collinear_features_and_custom_column_names(spark):
    rows = [(age, 2 * age, 7, mailed) for age, mailed in OVERLAPPING_ROWS]
    schema = "age double, twice double, same int, mailed int"
    subjects = create_small_dataframe(spark, rows, schema).coalesce(1)
    model = PropensityModel(
        ["age", "twice", "same"], treatment="mailed", score="chance"
    )
    with pytest.raises(ValueError, match="not been trained"):
        model.transform(subjects)
    assert model.fit(subjects).transform(
        subjects
    ).toPandas().chance.mean() == pytest.approx(0.6)
