"""Time-series jobs checked against per-series reference implementations."""

import itertools

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests import textbook_series as textbook
from tests.support import (
    Tables,
    assert_same_rows,
    build_parametrize_args,
    get_physical_plan,
)
from weighbridge.functions import lag_regression
from weighbridge.functions.distributions import DICKEY_FULLER, ENGLE_GRANGER, f_survival
from weighbridge.operators.timeseries import causality, forecasts, stationarity
from weighbridge.operators.timeseries.panel import Panel
from weighbridge.plans import discount, discount_sql, timeseries, timeseries_sql
from weighbridge.session import BLOCK_ROWS, MIN_RANGE_ROWS
from weighbridge.sources.tables import create_small_dataframe

SQL_BY_JOB = {
    timeseries.ts_panel_merge: timeseries_sql.LATEST_READINGS,
    timeseries.ts_difference: timeseries_sql.DIFFERENCES,
}


def group_by_series(tables: Tables) -> dict[int, pd.DataFrame]:
    points = tables.frame(timeseries_sql.LATEST_READINGS).sort_values("ts")
    return {
        series_id: rows.dropna(subset=["y", "x"])
        for series_id, rows in points.groupby("series_id")
    }


def to_yx_arrays(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    return rows.y.to_numpy(), rows.x.to_numpy()


def fixed_lag_rows(rows):
    taus = {
        (v, lags): textbook.adf_statistic(rows[v].to_numpy(), lags)
        for v in "yx"
        for lags in (0, 1)
    }
    return [(*case, len(rows), tau) for case, tau in taus.items()]


def stationarity_rows(rows):
    return [
        (name, len(rows), *textbook.adf_test(rows[name].to_numpy())) for name in "yx"
    ]


def stationary_points(rows):
    order = textbook.find_integration_order(*to_yx_arrays(rows))
    if order is None:
        return []
    differenced = [np.diff(values, order).round(6) for values in to_yx_arrays(rows)]
    return [
        (ts, order, y, x)
        for ts, y, x in zip(rows.ts.iloc[order:], *differenced, strict=True)
    ]


def var_rows(rows):
    return [
        (
            v,
            len(rows),
            *textbook.fit_var_equation(rows[v].to_numpy(), *to_yx_arrays(rows)),
        )
        for v in "yx"
    ]


def forecast_rows(rows, method=textbook.forecast):
    model, _ = textbook.causality_test(*to_yx_arrays(rows))
    points = method(*to_yx_arrays(rows), model) if model else []
    return [(step, model, *point) for step, point in enumerate(points, start=1)]


def backtest_rows(rows):
    for held_out, (index, name) in itertools.product((7, 14, 21), enumerate("yx")):
        history = rows.iloc[:-held_out]
        actual = rows[name].iloc[-held_out:].iloc[:7]
        predictions, metrics = forecast_rows(history), [None] * 3
        if predictions:
            values = [row[2 + index] for row in predictions]
            mae = None if None in values else (actual - values).abs().mean()
            metrics = [
                predictions[0][1],
                mae,
                (actual - history[name].iloc[-1]).abs().mean(),
            ]
        yield held_out, name, len(history), *metrics


def rolling_rows(rows):
    months = rows.ts.dt.to_period("M")
    windows = {
        month: rows[months.between(month - 2, month)] for month in months.unique()
    }
    return [
        (
            month.start_time.date(),
            len(window),
            *textbook.granger_test(*to_yx_arrays(window))[:2],
        )
        for month, window in windows.items()
    ]


PER_SERIES_REFERENCES = {
    timeseries.ts_adf_fixed_lag: fixed_lag_rows,
    timeseries.ts_stationarity: stationarity_rows,
    timeseries.ts_make_stationary: stationary_points,
    timeseries.ts_cointegration: lambda rows: [
        textbook.engle_granger_test(*to_yx_arrays(rows))
    ],
    timeseries.ts_var_fit: var_rows,
    timeseries.ts_granger: lambda rows: [
        (len(rows), *textbook.granger_test(*to_yx_arrays(rows)))
    ],
    timeseries.ts_vecm_fit: lambda rows: [textbook.fit_vecm(*to_yx_arrays(rows))],
    timeseries.ts_causality: lambda rows: [
        (len(rows), *textbook.causality_test(*to_yx_arrays(rows)))
    ],
    timeseries.ts_forecast: forecast_rows,
    timeseries.ts_forecast_backtest: backtest_rows,
    timeseries.ts_impulse_response: lambda rows: forecast_rows(
        rows, textbook.impulse_response
    ),
    timeseries.ts_rolling_granger: rolling_rows,
}


def assert_close(actual, expected):
    assert_same_rows(actual, expected, relative=1e-7, absolute=1e-9)


@pytest.mark.parametrize(**build_parametrize_args(SQL_BY_JOB))
def test_job_matches_sql(spark, tables, job, sql):
    tables.assert_states(job(spark, tables.path), sql)


@pytest.mark.parametrize("job", PER_SERIES_REFERENCES)
def test_job_matches_reference_implementation(spark, tables, job):
    series = group_by_series(tables)
    expected = [
        (key, *row)
        for key, rows in series.items()
        for row in PER_SERIES_REFERENCES[job](rows)
    ]
    assert_close(job(spark, tables.path).collect(), expected)


def test_market_leaders_joins_series_on_timestamp(spark, tables):
    markets, expected = {}, []
    for series_id, rows in group_by_series(tables).items():
        for market, market_rows in rows.groupby("market_id"):
            markets.setdefault(market, []).append((series_id, market_rows))
    for market, members in markets.items():
        for (leader, leader_rows), (follower, follower_rows) in itertools.permutations(
            members, 2
        ):
            joined = follower_rows[["ts", "y"]].merge(leader_rows[["ts", "x"]])
            y, x = map(np.diff, to_yx_arrays(joined))
            if len(y) >= 20:
                expected.append(
                    (market, leader, follower, len(y), *textbook.granger_test(y, x)[:2])
                )
    assert_close(timeseries.ts_market_leaders(spark, tables.path).collect(), expected)


def test_causality_screen_applies_benjamini_hochberg_correction(spark, tables):
    results = {
        key: textbook.causality_test(*to_yx_arrays(rows))
        for key, rows in group_by_series(tables).items()
    }
    p_values = np.array([p for model, p in results.values() if model])
    adjusted = np.array([p * len(p_values) / (p_values <= p).sum() for p in p_values])
    q_values = {
        key: adjusted[p_values >= p].min()
        for key, (model, p) in results.items()
        if model
    }
    expected = [(key, *results[key], q, q <= 0.05) for key, q in q_values.items()]
    assert_close(timeseries.ts_causality_screen(spark, tables.path).collect(), expected)


def test_demand_causality_uses_daily_series_per_portfolio(spark, tables):
    daily_demand = (
        tables.frame(discount_sql.DAILY_DEMAND)
        .sort_values("day")
        .groupby("portfolio_id")
    )
    expected = [
        (key, len(rows), *textbook.causality_test(*to_yx_arrays(rows)))
        for key, rows in daily_demand
    ]
    assert_close(
        discount.discount_demand_causality(spark, tables.path).collect(), expected
    )


def test_recovers_known_model_types_up_to_max_order(spark, awkward_dir):
    rows = timeseries.ts_causality(
        spark, str(awkward_dir), alpha=0.01, max_order=1
    ).collect()
    by_series = {row.series_id: row for row in rows}
    assert [by_series[key].model_type for key in range(4)] == [
        "VAR",
        "VEC",
        "VAR_DIFF_1",
        None,
    ]
    assert (
        by_series[0].p_value == by_series[1].p_value == 0
        and by_series[2].p_value > 0.01
    )


@pytest.mark.parametrize("range_rows", [1, 100_000])
def test_tau_is_invariant_to_scale_and_partitioning(spark, as_if_large, range_rows):
    walk = np.random.default_rng(8).normal(size=200).cumsum().round(2)
    rows = [
        ("a", step, value, 1e9 - 3e2 * value)
        for step, value in enumerate(walk.tolist())
    ]
    points_df = create_small_dataframe(
        spark, rows, "name string, step int, sales double, other double"
    )
    spark.conf.set(MIN_RANGE_ROWS.key, range_rows)
    panel = Panel.of(points_df, ["name"], ts="step", y="sales", x="other")
    expected = [("a", name, 200, *textbook.adf_test(walk)) for name in "yx"]
    assert_close(stationarity.run_adf_test(panel).collect(), expected)


def test_extreme_values_do_not_affect_other_series(spark, as_if_large):
    # Each 22-point series fits in one block, while each 200-point series spans several.
    spark.conf.set(MIN_RANGE_ROWS.key, 100_000)
    spark.conf.set(BLOCK_ROWS.key, 60)
    y, x = np.random.default_rng(5).normal(size=(2, 200))
    cases = list(itertools.product([22, 200], [y[9], 1e200, -1.7e308]))
    rows = [
        (series, step, spike if step == 9 else y[step], x[step])
        for series, (n, spike) in enumerate(cases)
        for step in range(n)
    ]
    panel = Panel.of(
        create_small_dataframe(spark, rows, "series int, ts int, y double, x double"),
        ["series"],
    )
    expected = [
        (
            series,
            n,
            *(textbook.causality_test(y[:n], x[:n]) if spike == y[9] else (None, None)),
        )
        for series, (n, spike) in enumerate(cases)
    ]
    assert_close(causality.run_causality_test(panel).collect(), expected)


@pytest.mark.parametrize("unit_roots", [0, 1, 2])
def test_merged_block_factors_support_every_differencing_order(unit_roots):
    values = np.random.default_rng(unit_roots).normal(0.1, 1, 6_000)
    for _ in range(unit_roots):
        values = values.cumsum()
    depth = lag_regression.max_lag(len(values)) + 3
    blocks = [
        values[max(0, start - depth - 1) : start + 900]
        for start in range(0, 6_000, 900)
    ]
    merged = lag_regression.merge_factors(
        [lag_regression.factorise_block(b, depth) for b in blocks]
    )
    for order in range(4):
        points = np.diff(values, order)
        max_lags = lag_regression.max_lag(len(points))
        factor = lag_regression.differenced_factor(merged, values, order, max_lags)
        (lags,), (tau,) = lag_regression.select_best_fits(
            factor[None],
            points[None, : max_lags + 1],
            np.array([len(points)]),
            np.zeros(1),
        )
        assert (lags, tau) == pytest.approx(textbook.adf_test(points)[:2], rel=1e-7)


def test_p_values_match_published_critical_values(spark):
    p_values = [
        f_survival(F.lit(4.9646), F.lit(10)),
        f_survival(F.lit(3.8415), F.lit(10**10)),
        DICKEY_FULLER.p_value(F.lit(-2.8615)),
        ENGLE_GRANGER.p_value(F.lit(-3.3361)),
    ]
    computed = spark.range(1).select(*p_values).first()
    assert list(computed) == pytest.approx([0.05] * 4, abs=3e-4)


def test_fixed_lag_statistics_use_no_python_udfs(spark, sample):
    assert "Python" not in get_physical_plan(timeseries.ts_granger(spark, sample.path))


def make_random_walks(size: int) -> pd.DataFrame:
    increments = np.random.default_rng(size).normal(size=(size, 2))
    return pd.DataFrame(increments, columns=["y", "x"]).cumsum()


def test_backtest_builds_blocks_once_and_keeps_degenerate_series(
    spark, as_if_large, monkeypatch
):
    walks = {
        1: make_random_walks(120),
        2: make_random_walks(36),
        3: make_random_walks(5),
    }
    rows = [(key, *point) for key, walk in walks.items() for point in walk.itertuples()]
    rows += [(None, *point) for point in make_random_walks(60).itertuples()]
    rows += [
        (1, 500, None, 1.0),
        (1, 501, np.nan, 1.0),
        (2, None, 9.0, 9.0),
        (4, 0, None, None),
    ]
    readings = [(reading_id, *row) for reading_id, row in enumerate(rows)] * 2
    schema = "reading_id long, series_id long, ts long, y double, x double"

    point_counts, original_blocks = [], Panel.blocks

    def blocks_spy(panel: Panel, depth: int):
        point_counts.append(panel.points.count())
        return original_blocks(panel, depth)

    monkeypatch.setattr(Panel, "blocks", blocks_spy)
    result = forecasts.backtest(
        Panel.from_readings(create_small_dataframe(spark, readings, schema))
    )
    assert point_counts == [len(rows)]

    # The point with a null timestamp and the series with a null key are counted but not modelled.
    expected = [
        (key, held_out, name, n_history + (key == 2), *metrics)
        for key, walk in walks.items()
        for held_out, name, n_history, *metrics in backtest_rows(walk)
    ]
    for (key, n), held_out, name in itertools.product(
        [(None, 60), (4, 0)], (7, 14, 21), "yx"
    ):
        expected.append((key, held_out, name, max(n - held_out, 0), None, None, None))
    assert_close(result.collect(), expected)
