"""Tests comparing AHP weights and rankings with reference SQL and their mathematical definitions."""

import itertools
import json

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from tests.support import assert_same_rows, build_parametrize_args
from weighbridge.functions import eigenvector
from weighbridge.functions.dominance import (
    WeightBounds,
    DominanceFilter,
    generate_shortlists,
)
from weighbridge.functions.eigenvector import compute_priorities
from weighbridge.operators.ahp.preferences import (
    STANDARD_PREFERENCES,
    STANDARD_WEIGHTS,
    Preferences,
)
from weighbridge.operators.ahp.top_k import get_top_k_alternatives
from weighbridge.operators.ahp.weights import compute_weights_from_judgments
from weighbridge.plans import ahp, ahp_sql
from weighbridge.sources.tables import create_small_dataframe

SQL_BY_JOB = {
    ahp.ahp_ranking: ahp_sql.RANKING,
    ahp.ahp_normalize: ahp_sql.SHARES,
    ahp.ahp_rescale_log: ahp_sql.LOG_RESCALED,
    ahp.ahp_rescale_max: ahp_sql.RELATIVE_TO_BEST,
    ahp.ahp_sensitivity: ahp_sql.SENSITIVITY,
    ahp.ahp_supplier_ranking: ahp_sql.SUPPLIER_RANKING,
    ahp.ahp_judgment_audit: ahp_sql.JUDGMENT_AUDIT,
    ahp.ahp_local_weights: ahp_sql.LOCAL_WEIGHTS,
    ahp.ahp_consistency: ahp_sql.CONSISTENCY,
    ahp.ahp_judgment_deviations: ahp_sql.JUDGMENT_DEVIATIONS,
    ahp.ahp_group_weights: ahp_sql.CONSENSUS_WEIGHTS,
    ahp.ahp_global_weights: ahp_sql.LEAF_WEIGHTS,
    ahp.ahp_profile_ranking: ahp_sql.PROFILE_RANKING,
    ahp.ahp_profile_top_k: ahp_sql.PROFILE_TOP_FIVE,
}


def principal_eigenvector(matrix: np.ndarray) -> np.ndarray:
    eigenvalues, eigenvectors = np.linalg.eig(matrix)
    vector = abs(eigenvectors[:, eigenvalues.real.argmax()])
    return vector / vector.sum()


def weights_by_coordinate_descent(matrix: np.ndarray) -> np.ndarray | None:
    """Compute weights after imputing NaN cells one at a time to minimise the principal eigenvalue."""
    if not np.linalg.matrix_power(~np.isnan(matrix), len(matrix)).all():
        return None
    missing_cells = np.argwhere(np.triu(np.isnan(matrix)))
    matrix = np.nan_to_num(matrix, nan=1)
    for _ in range(5_000):
        previous = matrix.copy()
        for i, j in missing_cells:
            right = principal_eigenvector(matrix)
            left = principal_eigenvector(matrix.T)
            target_ratio = np.sqrt(left[j] * right[i] / (left[i] * right[j]))
            matrix[i, j] = np.sqrt(matrix[i, j] * target_ratio)
            matrix[j, i] = 1 / matrix[i, j]
        if abs(matrix / previous - 1).max() < 1e-11:
            return principal_eigenvector(matrix)
    raise AssertionError("The descent did not settle.")


@pytest.mark.parametrize(**build_parametrize_args(SQL_BY_JOB))
def test_job_matches_reference_sql(spark, tables, job, sql):
    tables.assert_states(job(spark, tables.path), sql)


def test_incomplete_matrix_completion_minimises_inconsistency(spark, tables):
    criteria_by_parent = (
        tables.frame("FROM criteria").groupby("parent_path").criterion.agg(list)
    )
    cells = tables.frame(f"FROM ({ahp_sql.MATRIX_CELLS}) WHERE NOT complete")
    expected = []
    for (profile, parent), known_cells in cells.groupby(["profile_id", "parent_path"]):
        criteria = criteria_by_parent[parent]
        matrix = known_cells.pivot(index="line", columns="criterion", values="entry")
        matrix = matrix.reindex(index=criteria, columns=criteria).to_numpy(copy=True)
        np.fill_diagonal(matrix, 1)
        weights, n_missing = (
            weights_by_coordinate_descent(matrix),
            np.isnan(matrix).sum() // 2,
        )
        if weights is not None:
            expected += [
                (profile, parent, c, n_missing, w) for c, w in zip(criteria, weights)
            ]
    assert_same_rows(
        ahp.ahp_incomplete_weights(spark, tables.path).collect(), expected, 1e-7
    )


def test_quarantines_each_invalid_judgment_once_with_reason(spark, awkward, tmp_path):
    ahp.ahp_judgment_audit(spark, awkward.path, quarantine=f"{tmp_path}/bad")
    reason_counts_df = spark.read.parquet(f"{tmp_path}/bad").groupBy("reason").count()
    assert dict(reason_counts_df.collect()) == {
        "bad_ratio": 4,
        "compared_with_itself": 1,
        "unknown_criterion": 2,
        "parent_not_judged": 2,
    }


def test_large_matrices_require_random_index_and_are_not_dropped(spark, tmp_path):
    criteria = [f"c{number:02}" for number in range(1, 12)]
    pairs = list(itertools.combinations(criteria, 2))
    consistent = [(1, "r", a, b, int(a[1:]) / int(b[1:])) for a, b in pairs]
    inconsistent = [(2, "r", a, b, 9.0 ** (-1) ** i) for i, (a, b) in enumerate(pairs)]
    tables = {
        "criteria": spark.createDataFrame(
            [(f"r/{name}", "r", "r", name) for name in criteria],
            "node_path string, tree string, parent_path string, criterion string",
        ),
        "judgments": spark.createDataFrame(
            [
                (judgment_id, *row)
                for judgment_id, row in enumerate(consistent + inconsistent)
            ],
            ["judgment_id", "profile_id", "parent_path", "crit_a", "crit_b", "ratio"],
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")

    consensus = ahp.ahp_group_weights(
        spark, str(tmp_path), random_index={11: 1.5}
    ).collect()
    assert_same_rows(
        consensus, [("r", name, 1, int(name[1:]) / 66) for name in criteria]
    )
    deviations_df = ahp.ahp_judgment_deviations(
        spark, str(tmp_path), random_index={11: 1.5}
    )
    assert [row.profile_id for row in deviations_df.collect()] == [2] * len(pairs)
    for job in (ahp.ahp_group_weights, ahp.ahp_judgment_deviations):
        with pytest.raises(SparkRuntimeException, match="no entry for 11 criteria"):
            job(spark, str(tmp_path)).collect()


def test_weights_without_hierarchy_handle_missing_and_invalid_judgments(spark):
    complete = [
        ("wide", b, a, b / a) for a, b in itertools.combinations(range(1, 8), 2)
    ]
    incomplete = [
        ("chain", 1, 2, 1.0),
        ("chain", 2, 3, 1.0),
        ("chain", 3, 2, 4.0),
        ("chain", 1, 1, 5.0),
    ]
    rows = [*complete, *incomplete, (None, 1, 2, 0.0)]
    judgments_df = create_small_dataframe(
        spark, rows, "name string, crit_a int, crit_b int, ratio double"
    )
    expected = [
        *[("wide", c, 7, round(c / 28, 4), 7.0, 0.0, True) for c in range(1, 8)],
        *[
            ("chain", c, 3, weight, 3.0, 0.0, True)
            for c, weight in enumerate([0.25, 0.25, 0.5], 1)
        ],
        *[(None, c, 2, None, None, None, None) for c in (1, 2)],
    ]
    assert_same_rows(
        compute_weights_from_judgments(judgments_df, ["name"]).collect(), expected
    )


def test_unconverged_completion_returns_nan_weights(monkeypatch):
    monkeypatch.setattr(eigenvector, "_NEWTON_STEPS", 1)
    known_log_ratios = [2, -2, 1, 3, 0, -1, 1, -3, 2]
    weights, _ = compute_priorities(
        np.array([[*known_log_ratios, np.nan], [*known_log_ratios, 0]])
    )
    assert np.isnan(weights).all(axis=1).tolist() == [True, False]


def test_shortlists_shrink_as_buyer_count_grows():
    rng = np.random.default_rng(3)
    shares = rng.dirichlet([3] * 4, 3_000)

    def pairs_per_buyer(n_buyers: int) -> float:
        shortlists = generate_shortlists(
            rng.dirichlet([2] * 4, n_buyers), np.arange(3_000), shares, 5
        )
        return (
            sum(len(group) * len(shortlist) for group, shortlist in shortlists)
            / n_buyers
        )

    assert pairs_per_buyer(10_000) < min(pairs_per_buyer(1_000) / 2, 150)


def test_approximate_percentile_is_accurate_and_monotonic(spark, tables):
    estimated = (
        ahp.ahp_percentile_approx(spark, tables.path).toPandas().sort_values("score")
    )
    merged = estimated.merge(
        tables.frame(ahp_sql.EXACT_PERCENTILE), on="bid_id", how="outer"
    )
    assert np.allclose(merged.score_x, merged.score_y, rtol=1e-12, atol=0)
    assert (merged.standing_x - merged.standing_y).abs().max() <= 0.0011
    assert (
        estimated.standing.is_monotonic_increasing and estimated.standing.iloc[-1] == 1
    )


def test_top_k_is_exact_for_anticorrelated_ratings(spark):
    rng = np.random.default_rng(9)
    ratings = rng.multinomial(30, [1 / 3] * 3, 3_000)
    weights = rng.dirichlet([1] * 3, 60)
    bids_df = create_small_dataframe(
        spark,
        [(i, *row) for i, row in enumerate(ratings.tolist())],
        "id long, a int, b int, c int",
    )
    buyers_df = create_small_dataframe(
        spark, enumerate(weights.tolist()), "buyer int, weights array<double>"
    )
    expected = [
        (buyer, rank, bid, scores[bid])
        for buyer, buyer_weights in enumerate(weights)
        for scores in [(ratings / ratings.sum(axis=0) * buyer_weights).sum(axis=1)]
        for rank, bid in enumerate(np.argsort(-scores, kind="stable")[:3], start=1)
    ]
    assert_same_rows(
        get_top_k_alternatives(bids_df, "id", ["a", "b", "c"], buyers_df, 3).collect(),
        expected,
    )


def test_standard_preferences_produce_standard_weights(spark):
    weights, report_df = STANDARD_PREFERENCES.solve(spark)
    assert weights == pytest.approx(STANDARD_WEIGHTS, rel=1e-14)
    assert list(weights) == list(STANDARD_WEIGHTS)
    (cost,) = report_df.where("criterion = 'cost'").collect()
    assert (cost.weight, cost.consistency_ratio) == (0.3932, 0.0027)
    assert cost.lambda_max == pytest.approx(3.002641, abs=1e-6)


def test_ranking_uses_custom_preferences_and_writes_report(spark, sample, tmp_path):
    config = {
        "leaves": ["r/price", "r/service"],
        "judgments": [["r", "service", "price", 3]],
    }
    (tmp_path / "mine.json").write_text(json.dumps(config))
    preferences = Preferences.from_file(f"{tmp_path}/mine.json")
    report_path = f"{tmp_path}/report"
    ranked = ahp.ahp_ranking(
        spark, sample.path, preferences=preferences, report=report_path
    ).toPandas()
    assert ranked.service_part.sum() == pytest.approx(0.75)
    report_rows = (
        spark.read.parquet(report_path)
        .select("criterion", "weight", "consistency_ratio")
        .collect()
    )
    assert sorted(report_rows) == [("price", 0.25, 0), ("service", 0.75, 0)]


def test_rejects_preferences_with_missing_pair(spark):
    with pytest.raises(ValueError, match="standard/lead_time"):
        Preferences(
            STANDARD_PREFERENCES.leaves, STANDARD_PREFERENCES.judgments[:-1]
        ).solve(spark)


@settings(deadline=None, derandomize=True)
@given(st.lists(st.floats(-200, 200), min_size=2, max_size=9))
def test_recovers_weights_from_consistent_judgments(log_weights):
    log_ratios = [
        log_weights[i] - log_weights[j]
        for j in range(len(log_weights))
        for i in range(j)
    ]
    (weights,), (eigenvalue,) = compute_priorities(np.array([log_ratios]))
    assert weights == pytest.approx(
        np.exp(log_weights) / np.exp(log_weights).sum(), rel=1e-9
    )
    assert eigenvalue == pytest.approx(len(log_weights))


def test_circular_judgments_give_equal_weights():
    (weights,), (eigenvalue,) = compute_priorities(np.log([[3, 1 / 3, 3]]))
    assert weights == pytest.approx([1 / 3] * 3) and eigenvalue == pytest.approx(13 / 3)


def test_completion_handles_highly_inconsistent_judgments():
    rng = np.random.default_rng(2)
    log_ratios = np.where(
        rng.random((25, 15)) < 0.45, np.nan, rng.uniform(-4, 4, (25, 15))
    )
    j, i = np.tril_indices(6, -1)
    for upper_triangle, weights in zip(
        log_ratios, compute_priorities(log_ratios)[0], strict=True
    ):
        matrix = np.ones((6, 6))
        matrix[i, j], matrix[j, i] = np.exp(upper_triangle), np.exp(-upper_triangle)
        expected = weights_by_coordinate_descent(matrix)
        assert (
            np.isnan(weights).all()
            if expected is None
            else weights == pytest.approx(expected)
        )


def test_extreme_ratios_give_normalised_weights():
    log_ratios = np.random.default_rng(4).choice([-700.0, 700.0, 1.0], (200, 15))
    log_ratios[100:, ::4] = np.nan
    assert compute_priorities(log_ratios)[0].sum(axis=1) == pytest.approx(1)


@settings(deadline=None, derandomize=True)
@given(seed=st.integers(0, 10_000), k=st.integers(1, 6), levels=st.integers(1, 30))
def test_dominance_filter_keeps_all_top_k_candidates(seed, k, levels):
    rng = np.random.default_rng(seed)
    shares = rng.integers(0, levels + 1, (400, 3)).astype(float)
    ids = rng.permutation(400)
    bounds = WeightBounds(*np.sort(rng.integers(0, 5, (2, 3)).astype(float), axis=0))
    dominance_filter = DominanceFilter(bounds, k)
    batches = zip(np.split(ids, 4), np.split(shares, 4), strict=True)
    candidate_ids = {
        i
        for batch_ids, batch_shares in batches
        for i in batch_ids[dominance_filter.survivors(batch_ids, batch_shares)]
    }
    for weights in itertools.product(
        *[np.linspace(*interval, 3) for interval in zip(*bounds, strict=True)]
    ):
        assert candidate_ids.issuperset(ids[np.lexsort([ids, -(shares @ weights)])[:k]])
