"""A toxicity classifier: logistic regression over hashed word n-grams and skip-grams.

Trained with FTRL-proximal (McMahan et al., "Ad Click Prediction: a View from the Trenches", 2013).
Per-feature learning rates let the model learn a rare insult from a few examples while the weights
of common words converge. The L1 penalty keeps nearly all weights at exactly zero.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, octet_length

from wardline.llm.arrays import (
    RaggedArray,
    distinct,
    find_in_sorted,
    find_hashes,
    lengths_to_offsets,
    concat_ranges,
)
from wardline.llm.frames import annotate, hash_fraction, settled, text_of
from wardline.llm.shingles import pair_hashes, split_words, hash_texts
from wardline.operators.lookups import lookup_join

# Distances between paired words: bigrams, and skip-grams that skip one or two words.
PAIR_DISTANCES = (1, 2, 3)
# Word prefixes of these lengths are also features, so inflections of a stem share a weight.
STEM_LETTERS = (4, 5, 6, 7)

# Sentinel feature id for the intercept. Word hashes are never negative.
_INTERCEPT = -1
# Bottom-k sketch size: examples whose k smallest hashes match are treated as duplicates.
_SKETCH_HASHES = 8
_FEATURE_DTYPE = np.dtype([("hash", np.uint32), ("value", np.float16)])


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse linear model: feature hashes in ascending order and their non-zero weights."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        matches = []
        for hashes in _hash_features(texts):
            match_idx, feature_idx = find_hashes(self.features, hashes.values)
            matches.append(hashes.rows_at(match_idx) << 32 | feature_idx)
        pairs, counts = np.unique(np.concatenate(matches), return_counts=True)
        terms = self.weights[pairs & 0xFFFFFFFF] * _log_scale_counts(counts)
        return _logistic(
            np.bincount(pairs >> 32, terms, minlength=len(texts)) + self.intercept
        )


class _Example(NamedTuple):
    label: int
    features: np.ndarray
    values: np.ndarray

    def among(self, vocabulary: np.ndarray) -> _Example:
        """Keep only features in the sorted `vocabulary`, replacing each with its index there."""
        match_idx, feature_idx = find_in_sorted(vocabulary, self.features)
        return _Example(
            self.label, feature_idx.astype(np.uint32), self.values[match_idx]
        )


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters. The per-feature learning rate is `alpha` / (`beta` + gradient norm)."""

    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 0.5
    l2: float = 0.01
    epochs: int = 10
    min_documents: int = 3
    max_weights: int = 1_000_000

    def fit(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Train on (label, features) batches and yield the largest weights as (feature, weight)."""
        examples = _deduplicate_examples(batches)
        vocabulary = self._common_features(examples)
        examples = [example.among(vocabulary) for example in examples]
        scales = _log_count_ratios(examples, len(vocabulary))
        informative_idx = np.flatnonzero(scales > 0).astype(np.uint32)
        examples = [example.among(informative_idx) for example in examples]
        weights = self._descend(examples, np.append(scales[informative_idx], 1))

        top_idx = np.argsort(-np.abs(weights[:-1]), kind="stable")[: self.max_weights]
        nonzero_idx = top_idx[weights[top_idx] != 0]
        yield pa.record_batch(
            {
                "feature": np.append(
                    _INTERCEPT,
                    vocabulary[informative_idx[nonzero_idx]].astype(np.int64),
                ),
                "weight": np.append(weights[-1], weights[nonzero_idx]),
            }
        )

    def _common_features(self, examples: list[_Example]) -> np.ndarray:
        hashes = np.concatenate(
            [np.empty(0, np.uint32), *(example.features for example in examples)]
        )
        hashes.sort()
        shifted = hashes[self.min_documents - 1 :]
        return distinct(shifted[shifted == hashes[: len(shifted)]])

    def _descend(self, examples: list[_Example], scales: np.ndarray) -> np.ndarray:
        """Run FTRL and return the feature weights, then the intercept, which has no L1 penalty."""
        z, grad_norm, l1_penalty = np.zeros((3, len(scales)))

        def compute_weights(indices: np.ndarray | slice) -> np.ndarray:
            z_values = z[indices]
            threshold = l1_penalty[indices]
            denominator = (self.beta + grad_norm[indices]) / self.alpha + self.l2
            return (np.clip(z_values, -threshold, threshold) - z_values) / denominator

        for _ in range(self.epochs):
            # Gradients accumulate across epochs, so the L1 penalty has to grow with them.
            l1_penalty[:-1] += self.l1
            for example in examples:
                indices = np.append(example.features, len(scales) - 1)
                values = np.append(example.values, 1) * scales[indices]
                weights = compute_weights(indices)
                old_norm = grad_norm[indices]
                gradient = (_logistic(weights @ values) - example.label) * values
                grad_norm[indices] = new_norm = np.hypot(old_norm, gradient)
                z[indices] += gradient - (new_norm - old_norm) / self.alpha * weights
        return compute_weights(slice(None)) * scales


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    config: FtrlConfig = FtrlConfig(),
    sample_rows: int = 50_000,
    sample_bytes: int = 24 << 20,
) -> ToxicityModel:
    """Train a model on the `docs` that have `labels` (doc_id, toxic), where 1 is toxic and 0 clean.

    Training is sequential, so it uses a deterministic sample of whole documents. The expected
    sample size is at most `sample_rows` rows and `sample_bytes` of text, regardless of duplicate
    ids or rows. Features are hashed in parallel, then a single task fits the model. Rows with a
    null id or any other label are ignored, null text is treated as empty, and duplicate texts count
    once. With no training examples, every text scores 0.
    """
    texts = docs.select("doc_id", text_of().alias("text"))
    texts = texts.withColumn("ticket", hash_fraction("text", "doc_id"))
    valid_labels = (
        labels.selectExpr("doc_id", "int(toxic) AS label")
        .filter("label IN (0, 1)")
        .distinct()
    )
    candidates = texts.select(
        "doc_id", "ticket", octet_length("text").alias("size")
    ).distinct()
    candidates = settled(
        lookup_join(candidates, valid_labels, ["doc_id"], "inner", spread_like=texts)
    )
    row_count, total_bytes = candidates.agg(count("*"), F.sum("size")).first()
    if not row_count:
        return ToxicityModel(np.empty(0, np.uint32), np.empty(0), -math.inf)
    fraction = min(sample_rows / row_count, sample_bytes / max(total_bytes, 1))
    sampled_keys = candidates.filter(col("ticket") < fraction).drop("size")
    sample = texts.join(broadcast(sampled_keys), ["doc_id", "ticket"]).distinct()
    coefficients = (
        annotate(sample, text_of(), "features binary", _distinct_features)
        .select(hash_fraction("doc_id", "text").alias("turn"), "label", "features")
        .repartition(1)
        .sortWithinPartitions("turn", "label")
        .mapInArrow(config.fit, "feature long, weight double")
        .toArrow()
        .sort_by("feature")
    )
    features = coefficients["feature"].to_numpy()
    weights = coefficients["weight"].to_numpy()
    return ToxicityModel(features[1:].astype(np.uint32), weights[1:], float(weights[0]))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, the probability that the whole `text` is toxic.

    Null, empty or wordless text is scored from the intercept alone. All rows, including duplicates,
    and all other columns are preserved; an existing `score` is replaced. The model is serialised to
    every task, at 12 bytes per weight for up to `FtrlConfig.max_weights` weights.
    """
    return annotate(
        docs, text_of(), "score double", lambda texts: [model.scores(texts)]
    )


def _logistic(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _log_scale_counts(counts: np.ndarray) -> np.ndarray:
    return np.log2(1 + counts)


def _hash_features(texts: pa.Array) -> Iterator[RaggedArray]:
    """Yield each text's 32-bit feature hashes by feature type, ignoring case and punctuation."""
    separator_pattern = r"[^\pL\pM\pN]{2,}|[^\pL\pM\pN ]"
    vocabulary, token_ids = split_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), separator_pattern, " ")
    )
    for stem_length in STEM_LETTERS:
        stems = (
            hash_texts(pc.utf8_slice_codeunits(vocabulary, 0, stem_length))
            + stem_length
        )
        yield RaggedArray(stems.astype(np.uint32)[token_ids.values], token_ids.offsets)
    words = RaggedArray(hash_texts(vocabulary)[token_ids.values], token_ids.offsets)
    yield RaggedArray(words.values.astype(np.uint32), words.offsets)
    for distance in PAIR_DISTANCES:
        lengths = np.maximum(words.lengths - distance, 0)
        starts = concat_ranges(words.offsets[:-1], lengths)
        pairs = pair_hashes(
            words.values[starts] + distance, words.values[starts + distance]
        )
        yield RaggedArray(pairs.astype(np.uint32), lengths_to_offsets(lengths))


def _distinct_features(texts: pa.Array) -> list[pa.Array]:
    packed = []
    for feature_groups in zip(*_hash_features(texts)):
        hashes, counts = np.unique(np.concatenate(feature_groups), return_counts=True)
        packed.append(
            np.rec.fromarrays(
                [hashes, _log_scale_counts(counts)], dtype=_FEATURE_DTYPE
            ).tobytes()
        )
    return [pa.array(packed)]


def _deduplicate_examples(batches: Iterator[pa.RecordBatch]) -> list[_Example]:
    """Deduplicate examples so that a widely copied insult does not make all its words look toxic."""
    unique_examples: dict[tuple[int, bytes], _Example] = {}
    for batch in batches:
        for label, packed in zip(
            batch["label"].to_pylist(), batch["features"].to_pylist()
        ):
            features = np.frombuffer(packed, _FEATURE_DTYPE)
            example = _Example(label, features["hash"], features["value"])
            unique_examples.setdefault(
                (label, example.features[:_SKETCH_HASHES].tobytes()), example
            )
    return list(unique_examples.values())


def _log_count_ratios(examples: list[_Example], num_features: int) -> np.ndarray:
    """Return each feature's toxic-to-clean log-count ratio, minus a margin for sampling error.

    Features are scaled by this ratio during training, so the least informative ones are penalised
    most (Wang and Manning, "Baselines and Bigrams", 2012).
    """
    counts = np.full((2, num_features), 0.5)
    for example in examples:
        counts[example.label, example.features] += 1
    clean_freq, toxic_freq = counts / counts.sum(axis=1, keepdims=True)
    return np.log(toxic_freq / clean_freq) - 1.5 * np.sqrt((1 / counts).sum(axis=0))
