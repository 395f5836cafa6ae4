"""Augmented Dickey-Fuller (ADF) test with AIC lag selection, for series of any length."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weighbridge.functions import lag_regression
from weighbridge.functions.arrow import DOUBLE_LIST_TYPE, map_rows
from weighbridge.functions.distributions import DICKEY_FULLER
from weighbridge.operators.lookup import lookup
from weighbridge.operators.timeseries.panel import (
    MIN_POINTS,
    RELATIVE_NOISE,
    VARIABLES,
    Blocks,
    Panel,
)
from weighbridge.sources.workspace import checkpoint_dataframe

# Average number of factors of one series that a task merges at a time.
_FAN_IN = 16

_FIT_SCHEMA = "lags int, tau double"


def prepare_unit_root_blocks(panel: Panel, max_order: int) -> Blocks:
    """Materialise blocks with enough lookback to test any series differenced up to ``max_order`` times."""
    return panel.blocks(
        lag_regression.max_lag(panel.ranges.n_rows) + max_order + 2
    ).stored()


def run_unit_root_tests(blocks: Blocks, orders: Sequence[int]) -> DataFrame:
    """Run the ADF test per series, ``variable`` and ``diff_order``.

    ``blocks`` must come from ``prepare_unit_root_blocks``. Single-block series are tested locally.
    For longer series, each block is reduced to a small matrix factor, and the factors are merged
    by tree aggregation.
    """
    keys = list(blocks.keys)
    multi_block_df = checkpoint_dataframe(
        blocks.frame.groupBy(*keys)
        .agg(F.sum("n_own").alias("n"), F.count("*").alias("n_blocks"))
        .filter(F.col("n_blocks") > 1)
    )
    (max_blocks,) = multi_block_df.agg(F.max("n_blocks")).first()

    variable_structs = [
        F.struct(F.lit(v).alias("variable"), F.col(v).alias("values"))
        for v in VARIABLES
    ]
    unpivoted_df = (
        lookup(blocks.frame, multi_block_df, keys, spread_by="block_id", how="left")
        .select(
            *keys,
            "block_id",
            "n_context",
            "n_own",
            "n",
            F.inline(F.array(*variable_structs))
        )
        .withColumn(
            "largest", F.expr("greatest(array_max(values), -array_min(values))")
        )
    )

    def fit_each_order(df: DataFrame, fit_fn: Callable, *input_cols: str) -> DataFrame:
        fit_col = F.arrow_udf(fit_fn, _FIT_SCHEMA)(
            *input_cols, "diff_order", "largest"
        ).alias("fit")
        exploded_df = df.withColumn("diff_order", F.explode(F.lit(list(orders))))
        return exploded_df.select(*keys, "variable", "diff_order", "n", fit_col)

    single_block_df = unpivoted_df.filter(F.col("n").isNull()).withColumn(
        "n", F.col("n_own").cast("long")
    )
    fits_df = fit_each_order(single_block_df, _fit_single_block_series, "values")
    if max_blocks:
        factors_df = _compute_block_factors(
            unpivoted_df.filter(F.col("n").isNotNull()), blocks.depth, max(orders)
        )
        merged_df = _tree_merge_factors(
            factors_df, [*keys, "variable", "n"], max_blocks
        )
        fits_df = fits_df.unionByName(
            fit_each_order(merged_df, _fit_multi_block_series, "factor", "head", "n")
        )
    return fits_df.select(*keys, "variable", "diff_order", "n", "fit.*").withColumn(
        "p_value", DICKEY_FULLER.p_value(F.col("tau"))
    )


def _compute_block_factors(
    blocks_df: DataFrame, depth: int, max_order: int
) -> DataFrame:
    """Add each block's ``factor``, with enough lags for all orders, and ``head`` for leading blocks."""

    @F.arrow_udf("array<double>")
    def factorise_udf(
        blocks: pa.Array, context_sizes: pa.Array, lengths: pa.Array
    ) -> pa.Array:
        def factorise_block(values: np.ndarray, n_context: int, n: int) -> np.ndarray:
            lags = lag_regression.max_lag(n) + max_order
            excess_context = max(0, n_context - (lags + 1))
            return lag_regression.factorise_block(values[excess_context:], lags).ravel()

        return pa.array(
            map_rows(factorise_block, blocks, context_sizes, lengths), DOUBLE_LIST_TYPE
        )

    # A block with fewer than ``depth`` context points starts at the beginning of its series.
    head = F.when(F.col("n_context") < depth, F.slice("values", 1, depth))
    return blocks_df.withColumns(
        {"factor": factorise_udf("values", "n_context", "n"), "head": head}
    )


def _tree_merge_factors(
    factors: DataFrame, keys: list[str], max_blocks: int
) -> DataFrame:
    n_buckets = 1
    while n_buckets < max_blocks:
        n_buckets *= _FAN_IN
    while n_buckets > 1:
        n_buckets //= _FAN_IN
        factors = factors.groupBy(
            *keys, F.pmod("block_id", F.lit(n_buckets)).alias("block_id")
        ).agg(
            F.arrow_udf(_merge, "array<double>")(F.collect_list("factor")).alias(
                "factor"
            ),
            # Every head is a prefix of the longest one, so max() returns the longest.
            F.max("head").alias("head"),
            F.max("largest").alias("largest"),
        )
    return factors


def _fit_single_block_series(
    series: pa.Array, orders: pa.Array, largest: pa.Array
) -> pa.Array:
    differenced = map_rows(np.diff, series, orders)

    def compute_factors(indices: np.ndarray, max_lag: int) -> np.ndarray:
        batch_size = max(1, lag_regression.SLICE_ROWS // len(differenced[indices[0]]))
        selected = [differenced[i] for i in indices]
        batches = [
            selected[start : start + batch_size]
            for start in range(0, len(selected), batch_size)
        ]
        return np.concatenate(
            [lag_regression.factorise_short_series(batch, max_lag) for batch in batches]
        )

    return _fit_grouped_by_max_lag(
        compute_factors, differenced, np.array([len(s) for s in differenced]), largest
    )


def _merge(factor_lists: pa.Array) -> pa.Array:
    def merge_row(factors: np.ndarray) -> np.ndarray:
        return lag_regression.merge_factors(
            [_to_square_matrix(factor) for factor in factors]
        ).ravel()

    return pa.array(map_rows(merge_row, factor_lists), DOUBLE_LIST_TYPE)


def _fit_multi_block_series(
    factors: pa.Array,
    heads: pa.Array,
    lengths: pa.Array,
    orders: pa.Array,
    largest: pa.Array,
) -> pa.Array:
    def compute_differenced_factor(
        factor: np.ndarray, head: np.ndarray, n: int, order: int
    ) -> np.ndarray:
        lags = lag_regression.max_lag(n - order)
        return lag_regression.differenced_factor(
            _to_square_matrix(factor), head, order, lags
        )

    differenced_factors = map_rows(
        compute_differenced_factor, factors, heads, lengths, orders
    )
    return _fit_grouped_by_max_lag(
        lambda indices, _: np.stack([differenced_factors[i] for i in indices]),
        map_rows(np.diff, heads, orders),
        lengths.to_numpy() - orders.to_numpy(),
        largest,
    )


def _fit_grouped_by_max_lag(
    factors: Callable[[np.ndarray, int], np.ndarray],
    heads: Sequence[np.ndarray],
    n: np.ndarray,
    largest: pa.Array,
) -> pa.Array:
    """Fit the series with at least ``MIN_POINTS`` points, batched by maximum lag.

    Each series is rescaled by the magnitude of its largest absolute value so squares can't overflow.
    """
    mantissas, exponents = np.frexp(largest.to_numpy(zero_copy_only=False))
    max_lags = np.where(
        n >= MIN_POINTS, list(map(lag_regression.max_lag, n.tolist())), 0
    )
    lags = np.zeros(len(n), np.int32)
    tau = np.full(len(n), np.nan)
    for max_lag in set(max_lags.tolist()) - {0}:
        indices = np.flatnonzero(max_lags == max_lag)
        scaled_heads = np.stack(
            [np.ldexp(heads[i][: max_lag + 1], -exponents[i]) for i in indices]
        )
        scaled_factors = factors(indices, max_lag)
        scaled_factors[..., 1:] = np.ldexp(
            scaled_factors[..., 1:], -exponents[indices, None, None]
        )
        lags[indices], tau[indices] = lag_regression.select_best_fits(
            scaled_factors,
            scaled_heads,
            n[indices],
            mantissas[indices] * RELATIVE_NOISE,
        )
    return pa.StructArray.from_arrays(
        [lags, tau], ["lags", "tau"], mask=pa.array(np.isnan(tau))
    )


def _to_square_matrix(flat: np.ndarray) -> np.ndarray:
    return flat.reshape(round(len(flat) ** 0.5), -1)
