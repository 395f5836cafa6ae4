"""Histogram-based gradient-boosted trees for large datasets.

The algorithm and resulting model match Spark ML's ``GBTClassifier``: regression trees on quantile
bins, the first fitted to the labels and the rest to the gradient of the log loss. Spark's trainer
accesses several objects per row for every level of every tree. This one caches rows as columnar
blocks and aggregates only the lower-weight child of each split, deriving its sibling by subtraction.

Sums are integer-valued and subsampling is determined by the row key, so the trees don't depend on
how the rows are partitioned.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import batched

import numpy as np
from pyspark import RDD
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weighbridge.functions.columns import named
from weighbridge.operators.uplift.blocks import UNCOMPRESSED, as_blocks, n_tasks, summed
from weighbridge.operators.uplift.experiment import (
    ROW_KEY,
    repartition_for_training,
    uniform,
)
from weighbridge.operators.uplift.trees import Tree, as_spark_model, reached
from weighbridge.session import IntSetting
from weighbridge.sources.workspace import ensure_checkpoint_dir

# Below this, Python task startup costs more than a tree level, so Spark ML's trainer is faster.
MIN_ROWS = IntSetting("spark.weighbridge.columnarBoostingRows", 100_000)

# Starting a Python task takes about as long as processing one tree level for this many rows.
_FEWEST_ROWS_PER_TASK = 1_000_000
_BATCHES_PER_BLOCK = 4
_BINNING_ROWS = 10_000
_TREES_PER_CHECKPOINT = 25
# A histogram with at most this many cells fits in the CPU cache.
_CACHED_CELLS = 2**15
# Weights are scaled to this total. Residuals stay below 4, so doubles hold every sum exactly.
_TOTAL_WEIGHT = 2.0**50
_DEFAULT_ONLY_PARAMS = (
    "featureSubsetStrategy",
    "minInstancesPerNode",
    "minWeightFractionPerNode",
)

# Bin indices (one array row per feature), row keys, weights signed by label, and current margins.
Block = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def should_use_columnar_fit(
    estimator: GBTClassifier, df: DataFrame, n_rows: int
) -> bool:
    """Check that ``fit`` supports the estimator's settings and is worthwhile for ``n_rows`` rows."""
    return (
        n_rows >= MIN_ROWS.read(df.sparkSession)
        and 0 < estimator.getMaxDepth() <= 10
        and estimator.getMaxBins() <= 256
        and not estimator.isSet("validationIndicatorCol")
        and not any(map(estimator.isSet, _DEFAULT_ONLY_PARAMS))
    )


def fit(
    estimator: GBTClassifier, df: DataFrame, features: Sequence[str], n_rows: int
) -> GBTClassificationModel:
    """Train with the estimator's settings on ``n_rows`` rows with no missing features."""
    ensure_checkpoint_dir(df.sparkSession)
    if ROW_KEY not in df.columns:
        df = repartition_for_training(df, n_rows)
    weight = (
        named(estimator.getWeightCol()) if estimator.isSet("weightCol") else F.lit(1.0)
    )
    numeric_df = df.select(
        ROW_KEY,
        (weight.cast("double") * (2 * named(estimator.getLabelCol()) - 1)).alias(
            "signed"
        ),
        *[
            named(name).cast("double").alias(f"x{index}")
            for index, name in enumerate(features)
        ],
    )
    weight_unit = numeric_df.agg(F.sum(F.abs("signed"))).first()[0] / _TOTAL_WEIGHT
    thresholds = _compute_split_thresholds(numeric_df, n_rows, estimator)
    trees = list(
        _grow_trees(
            _blocks(numeric_df, n_rows, thresholds, weight_unit),
            len(features),
            estimator,
        )
    )
    return as_spark_model(df.sparkSession, estimator, trees, thresholds, weight_unit)


def _compute_split_thresholds(
    numbers: DataFrame, n_rows: int, estimator: GBTClassifier
) -> list[np.ndarray]:
    """Compute each feature's candidate splits from the weighted quantiles of a bounded sample."""
    n_bins = estimator.getMaxBins()
    sample_fraction = max(_BINNING_ROWS, n_bins**2) / n_rows
    sample = numbers.filter(
        uniform([ROW_KEY], estimator.getSeed()) < sample_fraction
    ).toArrow()
    _, signed_weights, *columns = (
        column.to_numpy() for column in sample.sort_by(ROW_KEY).columns
    )
    thresholds = []
    for column in columns:
        values, value_indices = np.unique(column, return_inverse=True)
        bin_ends = bin_indices = np.arange(min(len(values), n_bins) - 1)
        if len(values) > n_bins:
            cdf = (
                np.cumsum(np.bincount(value_indices, abs(signed_weights)))
                / abs(signed_weights).sum()
            )
            bin_ends = np.searchsorted(cdf, (bin_indices + 1) / n_bins)
            # If one value spans several bins, reassign the extra bins to the following values.
            bin_ends = np.maximum.accumulate(bin_ends - bin_indices) + bin_indices
            bin_ends = np.unique(np.minimum(bin_ends, len(values) - 2))
        thresholds.append(values[bin_ends] / 2 + values[bin_ends + 1] / 2)
    return thresholds


def _blocks(
    numbers: DataFrame, n_rows: int, thresholds: list[np.ndarray], weight_unit: float
) -> RDD:
    def build_block(
        keys: np.ndarray, signed_weights: np.ndarray, *columns: np.ndarray
    ) -> Block:
        bins = np.array(list(map(np.searchsorted, thresholds, columns)), np.uint8)
        weights = np.copysign(
            np.ceil(abs(signed_weights) / weight_unit), signed_weights
        ).astype(np.float32)
        return bins, keys.astype(np.uint32), weights, np.zeros_like(weights)

    numbers = numbers.coalesce(
        n_tasks(numbers.sparkSession, n_rows, _FEWEST_ROWS_PER_TASK)
    )
    return as_blocks(numbers, build_block, _BATCHES_PER_BLOCK)


def _grow_trees(
    blocks: RDD, n_features: int, estimator: GBTClassifier
) -> Iterator[Tree]:
    """Grow the trees sequentially, with one pass over the blocks per tree level."""
    rng = np.random.default_rng(estimator.getSeed() % 2**64)
    cached_rdds = []
    try:
        for iteration in range(estimator.getMaxIter()):
            cached_rdds.append(blocks.persist(UNCOMPRESSED))
            if iteration and iteration % _TREES_PER_CHECKPOINT == 0:
                blocks.checkpoint()
            tree_histogram_fn = partial(
                _compute_histograms,
                multiplier=rng.integers(2**32, dtype=np.uint32) | np.uint32(1),
                last_drawn=np.uint32(
                    math.ceil(estimator.getSubsamplingRate() * 2**32) - 1
                ),
                # The first tree fits the label, which equals half the gradient at a margin of 0.
                scale=4 if iteration else 2,
            )
            step_size = estimator.getStepSize() if iteration else 1.0
            tree = Tree(estimator.getMaxDepth(), estimator.getMaxBins(), step_size)
            while len(tree.wanted):
                shape = len(tree.wanted), n_features, tree.n_bins
                level_histogram_fn = partial(
                    tree_histogram_fn,
                    routes=tree.routes(),
                    nodes=tree.wanted,
                    shape=shape,
                )
                tree.grow(
                    summed(blocks, level_histogram_fn), estimator.getMinInfoGain()
                )
            yield tree
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
            blocks = blocks.map(
                partial(
                    _update_margins, routes=tree.routes(), by=step_size * tree.means()
                )
            )
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()


def _compute_histograms(
    blocks: Iterable[Block],
    *,
    routes: tuple,
    nodes: np.ndarray,
    shape: tuple[int, int, int],
    multiplier: np.uint32,
    last_drawn: np.uint32,
    scale: int,
) -> Iterator[np.ndarray]:
    """Sum the sampled rows' weights and weighted residuals by node, feature and bin."""
    n_nodes, n_features, n_bins = shape
    node_to_slot = np.full(len(routes[0]), n_nodes, np.min_scalar_type(n_nodes))
    node_to_slot[nodes] = np.arange(n_nodes)
    # Pair features in a joint histogram when it fits in cache, halving the updates per row.
    feature_groups = list(
        batched(range(n_features), 2 if n_nodes * n_bins**2 <= _CACHED_CELLS else 1)
    )
    # Pack both sums into a complex number so that one update per cell accumulates both.
    histograms = [
        np.zeros(n_nodes * n_bins ** len(group), np.complex128)
        for group in feature_groups
    ]
    for bins, keys, signed_weights, margins in blocks:
        row_slots = reached(bins, *routes, node_to_slot)
        sampled_indices = np.flatnonzero(
            (row_slots < n_nodes) & (keys * multiplier <= last_drawn)
        )
        signed_weights = signed_weights.take(sampled_indices).astype(np.float64)
        odds = np.exp(2 * np.sign(signed_weights) * margins.take(sampled_indices))
        row_stats = np.empty(len(sampled_indices), np.complex128)
        row_stats.real, row_stats.imag = abs(signed_weights), np.rint(
            scale * signed_weights / (1 + odds)
        )
        row_slots = np.full(
            len(keys), row_slots, np.min_scalar_type(len(histograms[0]))
        )
        for histogram, group in zip(histograms, feature_groups, strict=True):
            cell_indices = row_slots
            for feature in group:
                cell_indices = cell_indices * n_bins + bins[feature]
            np.add.at(
                histogram, cell_indices.take(sampled_indices).astype(np.intp), row_stats
            )
    feature_histograms = []
    for histogram, group in zip(histograms, feature_groups, strict=True):
        feature_histograms += [
            histogram.reshape(n_nodes, n_bins, -1).sum(axis)
            for axis in (2, 1)[: len(group)]
        ]
    sums = np.stack(feature_histograms, axis=1)
    yield np.array([sums.real, sums.imag])


def _update_margins(block: Block, *, routes: tuple, by: np.ndarray) -> Block:
    bins, keys, signed_weights, margins = block
    leaf_indices = reached(
        bins, *routes, np.arange(len(by), dtype=np.min_scalar_type(len(by) - 1))
    )
    return (
        bins,
        keys,
        signed_weights,
        margins + by.astype(np.float32).take(leaf_indices),
    )
