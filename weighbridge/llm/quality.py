"""Score text quality by comparing compressed sizes under two zstandard dictionaries.

One dictionary is trained on good texts and the other on bad texts. A logistic regression, fitted on
held-out texts, converts the per-byte difference in compressed size into a probability. Neither
dictionary helps with highly repetitive text, so a second feature measures how much better a text
compresses than typical good text.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weighbridge.functions.columns import named
from weighbridge.llm.texts import map_texts, text_or_empty
from weighbridge.sources.tables import create_small_dataframe
from weighbridge.sources.workspace import checkpoint_dataframe

log = logging.getLogger(__name__)

DEFAULT_THRESHOLD = 0.7

_DICTIONARY_BYTES = 256 << 10
_COMPRESSION_LEVEL = 3
_N_FOLDS = 4
# Compress in chunks of this size; in a long text, back-references would outweigh the dictionary.
_CHUNK_BYTES = 1024
# Smooth compression ratios with this many bytes of typical good text to stabilise short texts.
_PRIOR_BYTES = 200


@dataclass(frozen=True)
class QualityModel:
    """The (bad, good) dictionaries, their compression ratios on good text, and regression weights."""

    dictionaries: tuple[bytes, bytes]
    typical: np.ndarray
    weights: np.ndarray

    def scores(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the probability that each text is good."""
        return _sigmoid(
            _build_features(_compressed_sizes(texts, self.dictionaries), self.typical)
            @ self.weights
        )


def train(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_rows: int = 4_000,
    max_bytes: int = 16 << 20,
) -> QualityModel:
    """Train a model on the documents whose ``label_col`` in ``labels`` is 1 (good) or 0 (bad).

    The model is fitted on a random sample of distinct, untruncated texts, limited per label to
    ``max_rows`` texts and ``max_bytes`` in total. Cross-validation on the sample calibrates scores
    to the class proportions of all labelled texts. Rows with a null id or any other label are
    ignored. Unless both labels are present, the score is constant (0.5 if neither is present).
    """
    keyed_docs = docs.select(
        "doc_id",
        text_or_empty().alias("text"),
        F.xxhash64(text_or_empty()).alias("key"),
    )
    valid_labels = labels.filter(named(label_col).isin(0, 1)).select(
        "doc_id", named(label_col).alias("label")
    )
    text_metadata = checkpoint_dataframe(
        keyed_docs.select("doc_id", "key", F.octet_length("text").alias("size"))
        .join(valid_labels.distinct(), "doc_id")
        .groupBy("label", "key", "size")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    label_counts = dict(text_metadata.groupBy("label").count().collect())
    if len(label_counts) < 2:
        log.warning(
            "The labelled texts aren't of both kinds, so all scores will be alike."
        )
    samples = _sample_training_texts(keyed_docs, text_metadata, max_rows, max_bytes)

    bad_sizes, good_sizes = map(
        np.vstack, zip(*[_out_of_fold_sizes(samples, fold) for fold in range(_N_FOLDS)])
    )
    baseline_ratios = good_sizes[:, :2].sum(axis=0) / max(good_sizes[:, 2].sum(), 1)
    is_good = np.repeat([0, 1], [len(bad_sizes), len(good_sizes)])
    class_weights = [
        label_counts.get(0, 0) / max(len(bad_sizes), 1),
        label_counts.get(1, 0) / max(len(good_sizes), 1),
    ]
    features = _build_features(np.vstack([bad_sizes, good_sizes]), baseline_ratios)
    weights = _calibrate(features, is_good, np.take(class_weights, is_good))
    return QualityModel(
        tuple(map(_train_dictionary, samples)), baseline_ratios, weights
    )


def with_score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability that the whole text is good. It depends only on ``text``.

    Null and empty texts fall back to the prior and score like a typical good text.
    """
    return docs.withColumn("score", _score_column(model))


def filter_by_score(
    docs: DataFrame, model: QualityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the rows that score at least ``threshold``, without adding a score column."""
    return docs.filter(_score_column(model) >= threshold)


def _score_column(model: QualityModel) -> Column:
    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts.cast(pa.large_binary()).to_pylist()))

    return map_texts(lambda: score_batch, "double", text_or_empty())


def _sample_training_texts(
    keyed_docs: DataFrame, text_metadata: DataFrame, max_rows: int, max_bytes: int
) -> list[list[bytes]]:
    """Sample bad and good texts by lowest hash, applying the byte limit before collecting any text."""
    bad_df, good_df = (
        text_metadata.filter(f"label = {x}").orderBy("key").limit(max_rows)
        for x in (0, 1)
    )
    selected = ([], [])
    remaining_bytes = [max_bytes, max_bytes]
    for label, key, size, doc_id in sorted(bad_df.union(good_df).collect()):
        if size <= remaining_bytes[int(label)]:
            remaining_bytes[int(label)] -= size
            selected[int(label)].append((doc_id, key))
    sample_keys = create_small_dataframe(
        keyed_docs.sparkSession, selected[0] + selected[1], "doc_id long, key long"
    )
    sampled_docs = keyed_docs.join(F.broadcast(sample_keys), ["doc_id", "key"], "semi")
    text_by_key = dict(
        sampled_docs.select("key", F.col("text").cast("binary")).distinct().collect()
    )
    return [[bytes(text_by_key[key]) for _, key in pairs] for pairs in selected]


def _split_into_chunks(text: bytes) -> list[bytes]:
    return [
        text[start : start + _CHUNK_BYTES]
        for start in range(0, len(text), _CHUNK_BYTES)
    ]


def _train_dictionary(texts: Sequence[bytes]) -> bytes:
    """Train a zstandard dictionary, falling back to the raw text if there is too little to train on."""
    chunks = [chunk for text in texts for chunk in _split_into_chunks(text)]
    try:
        dictionary = zstandard.train_dictionary(
            _DICTIONARY_BYTES, chunks, k=256, d=8, level=_COMPRESSION_LEVEL
        )
    except zstandard.ZstdError:
        return b"".join(chunks)[:_DICTIONARY_BYTES]
    return dictionary.as_bytes()


def _compressed_sizes(
    texts: Sequence[bytes], dictionaries: Sequence[bytes]
) -> np.ndarray:
    """Return one row per text: its compressed size under each dictionary, then its raw size."""
    sizes = []
    for dictionary in map(zstandard.ZstdCompressionDict, dictionaries):
        compress = zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL, dictionary, write_dict_id=False
        ).compress
        sizes.append(
            [
                sum(len(compress(chunk)) for chunk in _split_into_chunks(text))
                for text in texts
            ]
        )
    return np.array([*sizes, list(map(len, texts))], float).T


def _out_of_fold_sizes(
    samples: Sequence[Sequence[bytes]], fold: int
) -> list[np.ndarray]:
    """Return ``_compressed_sizes`` for one fold of each sample, training on the remaining folds."""
    train_samples = [
        [t for index, t in enumerate(texts) if index % _N_FOLDS != fold]
        for texts in samples
    ]
    dictionaries = list(map(_train_dictionary, train_samples))
    return [_compressed_sizes(texts[fold::_N_FOLDS], dictionaries) for texts in samples]


def _build_features(sizes: np.ndarray, baseline_ratios: np.ndarray) -> np.ndarray:
    bad_ratio, good_ratio = (
        (sizes[:, :2] + _PRIOR_BYTES * baseline_ratios) / (sizes[:, 2:] + _PRIOR_BYTES)
    ).T
    return np.column_stack(
        [
            np.ones(len(sizes)),
            bad_ratio - good_ratio,
            np.minimum(good_ratio - baseline_ratios[1], 0),
        ]
    )


def _calibrate(
    features: np.ndarray, is_good: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit a weighted logistic regression, using Platt's smoothed targets to keep the fit finite."""
    weights = np.zeros(features.shape[1])
    if is_good.all() or not is_good.any():
        weights[0] = np.log((is_good.sum() + 1) / ((1 - is_good).sum() + 1))
        return weights
    effective_counts = sample_weights / sample_weights.mean()
    n_good = effective_counts @ is_good
    n_bad = effective_counts @ (1 - is_good)
    targets = np.where(is_good, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))

    def loss(trial_weights: np.ndarray) -> float:
        return effective_counts @ (
            np.logaddexp(0, features @ trial_weights)
            - targets * (features @ trial_weights)
        )

    while True:
        probs = _sigmoid(features @ weights)
        hessian = (features.T * effective_counts * probs * (1 - probs)) @ features
        step = np.linalg.lstsq(
            hessian, features.T @ (effective_counts * (targets - probs)), 1e-12
        )[0]
        best_weights = min(
            (weights + step / 2**halvings for halvings in range(20)), key=loss
        )
        if loss(weights) - loss(best_weights) < 1e-9:
            return weights
        weights = best_weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
