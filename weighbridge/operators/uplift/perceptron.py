"""A multilayer perceptron trainer for large datasets, using columnar blocks.

The architecture, initial weights, loss and optimiser match Spark ML's
``MultilayerPerceptronClassifier``. That trainer applies activations one element at a time, whereas
here each task sums the loss and its gradient with vectorised operations. The two models differ only
by floating-point rounding, which is amplified over many iterations.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
from pyspark.ml.classification import (
    MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier,
)
from pyspark.ml.feature import StandardScalerModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import DenseVector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weighbridge.functions.columns import named
from weighbridge.functions.lbfgs import minimise
from weighbridge.operators.uplift.blocks import UNCOMPRESSED, as_blocks, n_tasks, summed
from weighbridge.session import IntSetting

# Below this row count, Spark ML's trainer finishes a pass faster than Python tasks can start.
MIN_ROWS = IntSetting("spark.weighbridge.columnarPerceptronRows", 100_000)

# Starting a Python task takes about as long as a pass over this many rows.
_FEWEST_ROWS_PER_TASK = 1_000_000

# Standardised inputs of shape (n_features, n_samples), labels, and the block's sample weight.
Block = tuple[np.ndarray, np.ndarray, float]


def suits(
    estimator: MultilayerPerceptronClassifier, df: DataFrame, n_rows: int
) -> bool:
    """Return whether ``fit`` supports the estimator's settings and is worthwhile for ``n_rows``."""
    return (
        n_rows >= MIN_ROWS.read(df.sparkSession)
        and estimator.getSolver() == "l-bfgs"
        and estimator.getLayers()[-1] == 2
    )


def fit(
    estimator: MultilayerPerceptronClassifier,
    scaler: StandardScalerModel,
    df: DataFrame,
    features: Sequence[str],
    n_rows: int,
) -> MultilayerPerceptronClassificationModel:
    """Train with the estimator's settings on ``n_rows`` rows standardised by ``scaler``."""
    means = scaler.mean.toArray()[:, None]
    stddevs = scaler.std.toArray()[:, None]
    scales = np.divide(1, stddevs, out=np.zeros_like(stddevs), where=stddevs != 0)

    def standardise(labels: np.ndarray, *columns: np.ndarray) -> np.ndarray:
        if not np.isin(labels, (0, 1)).all():
            raise ValueError("Labels must be 0 or 1.")
        return np.vstack([labels, (np.array(columns) - means) * scales]).astype(
            np.float32
        )

    initial_weights = _create_initial_model(
        df.sparkSession, estimator
    ).weights.toArray()
    numeric_df = df.select(
        *[named(n).cast("double") for n in (estimator.getLabelCol(), *features)]
    )
    numeric_df = numeric_df.toDF(
        "label", *[f"x{index}" for index in range(len(features))]
    )
    blocks = (
        as_blocks(numeric_df, standardise, n_batches=1)
        .mapPartitions(partial(_weight_rows_by_stack, size=estimator.getBlockSize()))
        .coalesce(n_tasks(df.sparkSession, n_rows, _FEWEST_ROWS_PER_TASK))
        .persist(UNCOMPRESSED)
    )

    def mean_loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        sums = summed(
            blocks,
            partial(
                _sum_loss_and_gradient, weights=weights, sizes=estimator.getLayers()
            ),
        )
        return sums[1] / sums[0], sums[2:] / sums[0]

    try:
        weights = minimise(
            mean_loss_and_gradient,
            initial_weights,
            estimator.getMaxIter(),
            estimator.getTol(),
        )
    finally:
        blocks.unpersist()
    return _create_initial_model(
        df.sparkSession, estimator.copy().setInitialWeights(DenseVector(weights))
    )


def _create_initial_model(
    spark: SparkSession, estimator: MultilayerPerceptronClassifier
) -> MultilayerPerceptronClassificationModel:
    """Build a model with its initial weights. Spark ML requires a fit, so run zero iterations."""
    zeros = array_to_vector(F.array_repeat(F.lit(0.0), estimator.getLayers()[0]))
    placeholder_df = spark.range(0, 1, 1, 1).select(
        zeros.alias(estimator.getFeaturesCol()), F.lit(0).alias(estimator.getLabelCol())
    )
    model = estimator.copy().setMaxIter(0).fit(placeholder_df)
    model.set(model.maxIter, estimator.getMaxIter())
    return model


def _weight_rows_by_stack(
    tables: Iterable[np.ndarray], *, size: int
) -> Iterator[Block]:
    """Weight a partition's samples as Spark ML does: each stack of ``size`` has total weight 1.

    This includes the final stack, even if it is partial. Each table's first row holds the labels.
    """

    def to_block(table: np.ndarray) -> Block:
        return (
            table[1:].copy(),
            table[0].astype(np.uint8),
            1 / min(size, table.shape[1]),
        )

    remainder = []
    for table in tables:
        table = np.hstack([*remainder, table])
        full_stacks, partial_stack = np.hsplit(table, [table.shape[1] // size * size])
        remainder = [partial_stack] if partial_stack.size else []
        if full_stacks.size:
            yield to_block(full_stacks)
    yield from map(to_block, remainder)


def _unpack_layer_weights(
    weights: np.ndarray, sizes: Sequence[int]
) -> list[np.ndarray]:
    """Split Spark ML's flat weights into per-layer views, with a row per input plus a bias row."""
    end_offsets = np.cumsum([(n_in + 1) * n_out for n_in, n_out in pairwise(sizes)])
    flat_layers = np.split(weights, end_offsets[:-1])
    return [
        layer.reshape(-1, n_out)
        for layer, n_out in zip(flat_layers, sizes[1:], strict=True)
    ]


def _sum_loss_and_gradient(
    blocks: Iterable[Block], *, weights: np.ndarray, sizes: Sequence[int]
) -> Iterator[np.ndarray]:
    """Yield one array holding the total sample weight, the weighted log loss and its gradient."""
    sums = np.zeros(2 + len(weights))
    (*hidden_layers, output_layer), gradients = _unpack_layer_weights(
        weights, sizes
    ), _unpack_layer_weights(sums[2:], sizes)
    # A two-class softmax depends only on the logit difference, and its two gradients are opposite.
    layers = [*hidden_layers, np.diff(output_layer)]
    layer_gradients = [*gradients[:-1], gradients[-1][:, 1:]]
    for inputs, labels, sample_weight in blocks:
        activations = [inputs.astype(np.float64)]
        for layer in layers:
            margins = layer[:-1].T @ activations[-1]
            margins += layer[-1:].T
            activations.append(_sigmoid(margins))
        losses = margins.clip(0) - margins * labels + np.log1p(np.exp(-abs(margins)))
        sums[:2] += sample_weight * len(labels), sample_weight * losses.sum()
        errors = activations.pop() - labels
        for layer, gradient in zip(layers[::-1], layer_gradients[::-1], strict=True):
            activation = activations.pop()
            gradient[:-1] += sample_weight * (activation @ errors.T)
            gradient[-1] += sample_weight * errors.sum(axis=1)
            if activations:
                errors = np.dot(layer[:-1], errors)
                errors *= activation
                errors *= np.subtract(1, activation, out=activation)
    gradients[-1][:, 0] = -gradients[-1][:, 1]
    yield sums


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    values = -margins
    with np.errstate(over="ignore"):
        np.exp(values, out=values)
    values += 1
    return np.reciprocal(values, out=values)
