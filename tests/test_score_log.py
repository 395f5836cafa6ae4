"""Test jobs on logged predictions against reference SQL and sketches against their error bounds."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import build_parametrize_args, pairwise_auc
from weighbridge.operators.uplift import evaluation
from weighbridge.plans import uplift, uplift_sql
from weighbridge.sources.tables import create_small_dataframe

SQL_BY_JOB = {
    uplift.roc_auc: uplift_sql.ROC_AUC,
    uplift.score_calibration: uplift_sql.CALIBRATION,
    uplift.uplift_from_scores: uplift_sql.CUSTOMER_UPLIFT,
    uplift.uplift_gain_deciles: uplift_sql.GAIN_DECILES,
    uplift.uplift_target_list: uplift_sql.TARGET_LIST,
}


@pytest.mark.parametrize(**build_parametrize_args(SQL_BY_JOB))
def test_job_matches_reference_sql(spark, tables, job, sql):
    tables.assert_states(job(spark, tables.path), sql)


def test_auc_counts_tied_scores_as_half(spark):
    scored = create_small_dataframe(
        spark, [(0.1, 0), (0.4, 0), (0.4, 1), (0.8, 1)], "score double, label int"
    )
    assert evaluation.roc_auc(scored).collect() == [(2, 2, 0.875)]


def test_approx_roc_curve_is_close_to_exact_curve(spark, tables):
    curves = (
        uplift.roc_curve_approx(spark, tables.path).toPandas().sort_values("fpr_pct")
    )
    for side, group in tables.frame(uplift_sql.LATEST_LABELED_SCORES).groupby("side"):
        curve = curves[curves.side == side]
        assert (
            curve.fpr_pct.tolist() == list(range(1, 100))
            and curve.tpr.is_monotonic_increasing
        )
        exact_auc = pairwise_auc(group.score, group.label)
        assert curve.auc.unique() == pytest.approx([exact_auc], abs=0.0012)

        label_counts = (
            group.assign(other=1 - group.label)
            .groupby("score")[["other", "label"]]
            .sum()[::-1]
        )
        roc_points = np.vstack([[0, 0], label_counts.cumsum() / label_counts.sum()])
        fpr = curve.fpr_pct / 100
        projected_fpr = np.interp(
            fpr + curve.tpr, roc_points.sum(axis=1), roc_points[:, 0]
        )
        assert abs(projected_fpr - fpr).max() <= 0.001


def test_sketch_is_compact_and_accurate_for_narrow_score_range(spark):
    scored = spark.range(200_000).select(
        (0.5 + 1e-9 * (F.randn(1) + (F.col("id") % 5 == 0).cast("int"))).alias("score"),
        (F.col("id") % 5 == 0).cast("int").alias("label"),
    )
    sketch = evaluation.approx_count_labels_by_score(scored, [])
    exact = evaluation.roc_auc(scored).first()
    estimated = evaluation.roc_auc_from_counts(sketch, []).first()
    assert sketch.count() <= 2_000 and estimated[:2] == exact[:2] == (40_000, 160_000)
    assert estimated.auc == pytest.approx(exact.auc, abs=0.0012)


def test_approx_thresholds_are_within_rank_error_bound(spark, tables):
    uplifts = tables.frame(uplift_sql.UPLIFT_WITH_OUTCOME).groupby("campaign_id").uplift
    rows = uplift.uplift_thresholds_approx(spark, tables.path).collect()
    assert len(rows) == 6 * uplifts.ngroups
    for campaign_id, pct, n, threshold in rows:
        values = np.sort(uplifts.get_group(campaign_id))
        ranks = np.flatnonzero(values == threshold) + 1
        assert n == len(values) and abs(ranks - pct * n / 100).min() <= 0.001 * n + 1
