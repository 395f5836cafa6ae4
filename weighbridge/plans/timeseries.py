"""Time-series jobs on the panel of (x, y) series pairs in the ``readings`` table.

Readings are deduplicated to the latest record per series and timestamp. Statistical tests use only
observations where both values are present, ordered by time, and ignore gaps.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weighbridge.operators.timeseries import (
    autoregression,
    causality,
    cointegration,
    forecasts,
    leaders,
    merge,
    monthly,
    stationarity,
)
from weighbridge.operators.timeseries.panel import VARIABLES, Panel
from weighbridge.sources.deliveries import split_into_batches
from weighbridge.sources.tables import read_table
from weighbridge.sources.workspace import new_folder


def ts_causality(
    spark: SparkSession, data_dir: str, *, alpha: float = 0.05, max_order: int = 3
) -> DataFrame:
    """Select a model for each series pair and use it to test whether x Granger-causes y."""
    return causality.run_causality_test(_read_panel(spark, data_dir), alpha, max_order)


def ts_causality_screen(
    spark: SparkSession, data_dir: str, *, false_discovery_rate: float = 0.05
) -> DataFrame:
    """Flag causality results that remain significant after panel-wide FDR correction."""
    results_df = ts_causality(spark, data_dir).drop("n")
    return causality.control_false_discoveries(
        results_df, "series_id", false_discovery_rate
    )


def ts_forecast(spark: SparkSession, data_dir: str, *, steps: int = 7) -> DataFrame:
    """Forecast each series pair with its selected model."""
    return forecasts.forecast(_read_panel(spark, data_dir), steps)


def ts_forecast_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    held_out: Sequence[int] = (7, 14, 21),
    steps: int = 7,
) -> DataFrame:
    """Backtest model selection and forecasting against a naive no-change baseline."""
    return forecasts.backtest(_read_panel(spark, data_dir), held_out, steps)


def ts_impulse_response(
    spark: SparkSession, data_dir: str, *, steps: int = 7
) -> DataFrame:
    """Compute the impulse response of y to a shock in x, using each series' selected model."""
    return forecasts.impulse_response(_read_panel(spark, data_dir), steps)


def ts_panel_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    deliveries: int = 3,
    output: str | None = None,
) -> DataFrame:
    """Upsert readings in batches into a table with one row per series and timestamp.

    ``output`` is a plain Parquet table partitioned by month, with the batch log in ``_deliveries``.
    Rerunning with the same ``output`` merges only the readings that would still change the table.
    """
    output = output or new_folder(spark, "panel")
    panel_table = merge.open_panel_table(spark, f"{output}/_deliveries")
    unmerged_df = merge.filter_unmerged_readings(
        panel_table, read_table(spark, data_dir, "readings")
    )
    batches = split_into_batches(unmerged_df, "received_at", deliveries)
    for batch_no, batch_df in enumerate(batches, panel_table.next_number()):
        merge.merge_delivery(panel_table, batch_no, batch_df)
    merge.publish_panel(panel_table, output)
    return panel_table.read().drop(monthly.MONTH)


def ts_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each variable's first difference from its previous non-missing value."""
    return _read_panel(spark, data_dir).differences()


def ts_adf_fixed_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fast ADF unit-root statistics for every variable at fixed lags 0 and 1."""
    return stationarity.run_fixed_lag_adf_test(_read_panel(spark, data_dir))


def ts_stationarity(
    spark: SparkSession, data_dir: str, *, alpha: float = 0.05
) -> DataFrame:
    """Run the augmented Dickey-Fuller test on every variable, selecting the lag order by AIC."""
    return stationarity.run_adf_test(_read_panel(spark, data_dir), alpha)


def ts_make_stationary(
    spark: SparkSession, data_dir: str, *, alpha: float = 0.05, max_order: int = 3
) -> DataFrame:
    """Difference each pair until both variables are stationary, and round to six decimals."""
    stationary_df = stationarity.make_stationary(
        _read_panel(spark, data_dir), alpha, max_order
    )
    return stationary_df.withColumns({name: F.round(name, 6) for name in VARIABLES})


def ts_cointegration(
    spark: SparkSession, data_dir: str, *, alpha: float = 0.05
) -> DataFrame:
    """Run the Engle-Granger cointegration test on y and x for every series."""
    return cointegration.run_engle_granger_test(
        _read_panel(spark, data_dir).blocks(cointegration.DEPTH), alpha
    )


def ts_vecm_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a VECM per pair: the cointegrating relation and each variable's adjustment speed."""
    return cointegration.fit_vecm(
        _read_panel(spark, data_dir).blocks(cointegration.DEPTH)
    )


def ts_var_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a first-order vector autoregression to every series pair."""
    return autoregression.fit_var_model(_read_panel(spark, data_dir))


def ts_granger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both lag-1 F-tests of whether x Granger-causes y, on levels, for every series."""
    return autoregression.run_granger_test(_read_panel(spark, data_dir))


def ts_rolling_granger(
    spark: SparkSession, data_dir: str, *, months: int = 3
) -> DataFrame:
    """For each month, test whether x Granger-causes y over a rolling window of ``months``."""
    return monthly.run_rolling_granger_tests(_read_panel(spark, data_dir), months).drop(
        "p_var"
    )


def ts_market_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within each market, test whether one series' x Granger-causes another series' y."""
    return leaders.run_pairwise_granger_tests(
        read_table(spark, data_dir, "readings")
    ).drop("p_var")


def _read_panel(spark: SparkSession, data_dir: str) -> Panel:
    return Panel.from_readings(read_table(spark, data_dir, "readings"))
