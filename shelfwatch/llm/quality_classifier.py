"""Score texts with a logistic regression over hashed word n-grams.

The weights are learned with FTRL-Proximal (McMahan et al., "Ad Click Prediction: a View from the
Trenches", 2013). Shards of the examples are trained in parallel, with their states averaged after
each epoch (McDonald et al., "Distributed Training Strategies for the Structured Perceptron", 2010).

A word is a case-sensitive run of alphanumeric characters or a run of symbols. Feature values are
sublinear term frequencies, L2-normalised so that every text has unit norm regardless of its length.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.arrays import changes, offsets_to_row_indices
from shelfwatch.llm.batches import (
    iter_slices,
    release_memory,
    utf8_bytes,
    with_arrow_columns,
)
from shelfwatch.llm.tables import average_labels, releasing_shuffles
from shelfwatch.llm.words import WHITE_SPACE, hash_ngrams, split_words
from shelfwatch.session import limit_arrow_batches
from shelfwatch.storage.scratch import stage

_BYTE_CLASSES = bytes(
    0 if byte in WHITE_SPACE else 1 if byte > 0x7F or chr(byte).isalnum() else 2
    for byte in range(256)
)
# Sentinel hash for a word equal to the previous one, so that consecutive repeats share one feature.
_SAME_WORD = 1
# Raw counts let a few frequent words dominate, while square roots let a text's many rare words
# outweigh the features it shares with other texts, which causes overfitting.
_COUNT_EXPONENT = 0.75
_UPDATES_PER_BATCH = 2**16


@dataclass(frozen=True)
class ClassifierSettings:
    """Hyperparameters for feature extraction and training.

    Training uses at most ``max_examples`` labelled documents, sampled by a hash of their ids. Each
    shard holds about ``shard_examples`` of them and is iterated ``passes`` times in each of the
    ``epochs``; smaller shards get extra passes to reach a similar number of updates. ``alpha`` and
    ``beta`` set the learning rates, and ``l1`` and ``l2`` the regularisation strengths.
    """

    ngram: int = 2
    features: int = 2**20
    max_examples: int = 20_000
    shard_examples: int = 2_500
    epochs: int = 2
    passes: int = 3
    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 1e-4
    l2: float = 0.01


class _SparseVectors(NamedTuple):
    """Sparse rows in CSR format: text ``i`` spans ``bounds[i]`` to ``bounds[i + 1]``."""

    features: np.ndarray
    values: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    """A trained model with one weight per hashed feature, followed by the intercept."""

    weights: np.ndarray
    settings: ClassifierSettings

    def score(self, documents: DataFrame, threshold: float = 0.7) -> DataFrame:
        """Add ``score`` (probability of label 1) and ``predicted`` (1 if >= ``threshold``, else 0).

        Only ``text`` is read, without truncation. Null or empty texts are scored by the intercept
        alone. Identical texts get the same score, every row is kept, and existing columns with
        these names are replaced.
        """
        settings = self.settings
        weights = documents.sparkSession.sparkContext.broadcast(self.weights)

        def score_batch(texts: pa.Array) -> list[np.ndarray]:
            vectors = _vectorize(texts, settings)
            products = weights.value[vectors.features] * vectors.values
            margins = np.bincount(
                offsets_to_row_indices(vectors.bounds), products, len(texts)
            )
            return [_sigmoid(margins + weights.value[-1])]

        scored = with_arrow_columns(
            documents, utf8_bytes("text"), score_batch, score=pa.float64()
        )
        return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def train_classifier(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    settings: ClassifierSettings = ClassifierSettings(),
) -> QualityModel:
    """Train a classifier to predict the binary ``label_col`` of ``labels`` from document text.

    Labels with a null id or value, or with no matching document, are skipped. Multiple labels for
    one id are averaged. If several texts share an id, the first in byte order is used. With no
    training examples, every text gets the prior score of 0.9, so a filter keeps them all.
    """
    examples = stage(
        _sample_examples(documents, labels, label_col, settings.max_examples),
        "examples",
    )
    n_shards = math.ceil(examples.count() / settings.shard_examples)
    state = _initial_state(settings)
    for _ in range(settings.epochs if n_shards else 0):
        with releasing_shuffles(documents.sparkSession):
            updates = _run_epoch(examples, n_shards, state, settings)
        deltas = [updates[name].to_numpy() for name in ("z", "n")]
        state[:, updates["feature"].to_numpy()] += np.array(deltas) / n_shards
    return QualityModel(_compute_ftrl_weights(*state, settings), settings)


def _sample_examples(
    documents: DataFrame, labels: DataFrame, label_col: str, limit: int
) -> DataFrame:
    sampled_labels = (
        average_labels(labels, label_col)
        .join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
        .withColumn("draw", F.xxhash64("doc_id"))
        .orderBy("draw")
        .limit(limit)
    )
    return (
        documents.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("draw", "label")
        .agg(F.min(utf8_bytes("text")).alias("text"))
    )


def _initial_state(settings: ClassifierSettings) -> np.ndarray:
    """Initialise the FTRL accumulators ``z`` and ``n``, with the intercept at 9:1 prior odds."""
    state = np.zeros((2, settings.features + 1))
    state[0, -1] = (
        -math.log(9) * (settings.beta / settings.alpha + settings.l2) - settings.l1
    )
    return state


def _run_epoch(
    examples: DataFrame, n_shards: int, state: np.ndarray, settings: ClassifierSettings
) -> pa.Table:
    """Return one epoch's state deltas summed over shards, at most one row per hashed feature."""
    limit_arrow_batches(examples.sparkSession)
    broadcast_state = examples.sparkSession.sparkContext.broadcast(state)

    def compute_deltas(shard: pa.Table) -> pa.Table:
        release_memory()
        deltas = _train_shard(broadcast_state.value, shard.sort_by("draw"), settings)
        release_memory()
        deltas -= broadcast_state.value
        changed = np.flatnonzero(deltas.any(axis=0))
        result = pa.table(
            {"feature": changed, "z": deltas[0, changed], "n": deltas[1, changed]}
        )
        return pa.Table.from_batches(
            result.to_batches(_UPDATES_PER_BATCH), result.schema
        )

    summed_deltas = (
        examples.withColumn("shard", F.pmod("draw", F.lit(n_shards)))
        .groupBy("shard")
        .applyInArrow(compute_deltas, "feature long, z double, n double")
        .groupBy("feature")
        .agg(F.sum("z").alias("z"), F.sum("n").alias("n"))
        .toArrow()
    )
    broadcast_state.destroy()
    return summed_deltas


def _train_shard(
    start_state: np.ndarray, shard: pa.Table, settings: ClassifierSettings
) -> np.ndarray:
    rows = []
    for texts in iter_slices(shard["text"].combine_chunks()):
        features, values, bounds = _vectorize(texts, settings)
        for start, end in pairwise(bounds):
            rows.append(
                (np.append(features[start:end], -1), np.append(values[start:end], 1))
            )
    z, n = state = start_state.copy()
    passes = max(
        settings.passes * settings.shard_examples // len(rows), settings.passes
    )
    for (features, values), label in [*zip(rows, shard["label"].to_pylist())] * passes:
        z_prev, n_prev = z[features], n[features]
        weights = _compute_ftrl_weights(z_prev, n_prev, settings)
        gradient = (_sigmoid(weights @ values) - label) * values
        n[features] = n_new = n_prev + gradient**2
        sigma = (np.sqrt(n_new) - np.sqrt(n_prev)) / settings.alpha
        z[features] = z_prev + gradient - sigma * weights
    return state


def _compute_ftrl_weights(
    z: np.ndarray, n: np.ndarray, settings: ClassifierSettings
) -> np.ndarray:
    """Compute the weights that minimise the regularised FTRL objective over the examples so far."""
    thresholded = np.sign(z) * np.maximum(np.abs(z) - settings.l1, 0)
    return -thresholded / ((settings.beta + np.sqrt(n)) / settings.alpha + settings.l2)


def _vectorize(texts: pa.Array, settings: ClassifierSettings) -> _SparseVectors:
    words = split_words(texts, _BYTE_CLASSES)
    hashes = words.hashes()
    hashes[~(changes(words.codes) | changes(offsets_to_row_indices(words.bounds)))] = (
        _SAME_WORD
    )
    flat_indices = []
    for n in range(1, settings.ngram + 1):
        ngrams, rows = hash_ngrams(hashes, words.bounds, n)
        flat_indices.append(
            rows * settings.features + (ngrams % settings.features).view(np.int64)
        )
    flat_indices = np.sort(np.concatenate(flat_indices))
    run_starts = np.flatnonzero(changes(flat_indices))
    sublinear_tf = np.diff(run_starts, append=len(flat_indices)) ** _COUNT_EXPONENT
    rows, features = np.divmod(flat_indices[run_starts], settings.features)
    values = sublinear_tf / np.sqrt(np.bincount(rows, sublinear_tf**2))[rows]
    return _SparseVectors(
        features, values, np.searchsorted(rows, np.arange(len(texts) + 1))
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
