"""Score document quality with a small byte-level convolutional neural network.

Each document is split into overlapping chunks. Convolution filters run over each chunk's byte embeddings, and their
activations are max-pooled into a few cells. A hidden layer takes each filter's maximum and its total variation across
cells, which is zero for repetitive text, and yields the chunk's logit. The score is the sigmoid of the mean logit.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, struct

from votemart.llm.training import sample_labelled_documents

CHUNK_BYTES, CHUNK_STRIDE = 256, 240
EMBEDDING = 8
FILTER_WIDTH = 5
FILTERS = 32
CELLS = 14
HIDDEN = 24

# This byte never occurs in UTF-8.
_PADDING = b"\xff"
_CHUNKS_PER_BATCH = 32
_BATCH_DOCUMENTS, _BATCH_CHUNKS = 24, 3
_LEARNING_RATE = 0.005
_WEIGHT_DECAY = 1e-4
_LEAST_DIFFICULTY = 0.005


def chunk_starts(length: int) -> np.ndarray:
    """Return the chunk start offsets for a text of ``length`` bytes. The last chunk is aligned to the text's end."""
    last_start = max(length - CHUNK_BYTES, 0)
    return np.append(np.arange(0, last_start, CHUNK_STRIDE), last_start)


def _padded_bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode().ljust(CHUNK_BYTES, _PADDING), np.uint8)


def _extract_chunks(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return data[starts[:, None] + np.arange(CHUNK_BYTES)]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass
class QualityNetwork:
    """A convolutional quality classifier with about 5,000 parameters."""

    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def initial(cls, rng: np.random.Generator, prior: float) -> QualityNetwork:
        """Initialise a network with random feature weights and an output layer that predicts ``prior`` for any text."""
        weights = (
            rng.normal(0, 0.5, (256, EMBEDDING)),
            rng.normal(
                0,
                (FILTER_WIDTH * EMBEDDING) ** -0.5,
                (FILTER_WIDTH * EMBEDDING, FILTERS),
            ),
            rng.normal(0, 0.5 * FILTERS**-0.5, (2 * FILTERS, HIDDEN)),
            np.zeros(HIDDEN),
            np.zeros(HIDDEN),
            np.array([np.log(prior / (1 - prior))]),
        )
        return cls(*(array.astype(np.float32) for array in weights))

    def _responses(self, chunks: np.ndarray) -> np.ndarray:
        """Return the convolution activations, indexed by (cell, position in cell, chunk, filter)."""
        windows = self.embedding.take(
            sliding_window_view(chunks.T, FILTER_WIDTH, axis=0), axis=0
        )
        return (windows.reshape(-1, len(self.filters)) @ self.filters).reshape(
            CELLS, -1, len(chunks), FILTERS
        )

    def _head(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the features, hidden activations and logit of each chunk."""
        features = np.hstack(
            [pooled.max(axis=0), np.abs(np.diff(pooled, axis=0)).sum(axis=0)]
        )
        hidden = np.maximum(features @ self.hidden + self.hidden_bias, 0)
        return features, hidden, hidden @ self.output + self.output_bias

    def score(self, text: str | None) -> float:
        """Return the probability that a text is high quality, without truncating it. Null is treated as empty."""
        data = _padded_bytes(text)
        starts, logit_sum = chunk_starts(len(data)), 0.0
        for offset in range(0, len(starts), _CHUNKS_PER_BATCH):
            pooled = self._responses(
                _extract_chunks(data, starts[offset : offset + _CHUNKS_PER_BATCH])
            ).max(axis=1)
            logit_sum += float(self._head(pooled)[-1].sum())
        return float(_sigmoid(logit_sum / len(starts)))

    def gradients(
        self, documents: np.ndarray, labels: np.ndarray
    ) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Return the gradients of the mean log loss and each document's prediction error.

        ``documents`` holds bytes indexed by (document, chunk, position).
        """
        chunks = documents.reshape(-1, CHUNK_BYTES)
        activations = self._responses(chunks)
        max_indices = activations.argmax(axis=1)
        pooled = activations.max(axis=1)
        features, hidden, logits = self._head(pooled)
        errors = _sigmoid(logits.reshape(len(labels), -1).mean(axis=1)) - labels

        d_logits = np.repeat(errors, documents.shape[1]) / len(chunks)
        d_hidden = np.outer(d_logits, self.output) * (hidden > 0)
        d_max, d_variation = np.hsplit(d_hidden @ self.hidden.T, 2)
        diff_signs = np.pad(np.sign(np.diff(pooled, axis=0)), [(1, 1), (0, 0), (0, 0)])
        is_max_cell = np.arange(CELLS)[:, None, None] == pooled.argmax(axis=0)
        d_pooled = (
            is_max_cell * d_max - np.diff(diff_signs, axis=0) * d_variation
        ).ravel()
        # Max pooling passes gradients only to the argmax window. Accumulate them by tap, byte value and filter.
        cell_starts = np.arange(CELLS)[:, None, None] * activations.shape[1]
        starts = (
            np.arange(len(chunks))[:, None] * CHUNK_BYTES + cell_starts + max_indices
        )
        tap_bins = (
            chunks.take(starts + tap) * np.int64(FILTERS) + np.arange(FILTERS)
            for tap in range(FILTER_WIDTH)
        )
        d_taps = np.stack(
            [
                np.bincount(bins.ravel(), d_pooled, 256 * FILTERS).reshape(256, -1)
                for bins in tap_bins
            ]
        )
        gradients = {
            "embedding": (
                d_taps @ self.filters.reshape(FILTER_WIDTH, EMBEDDING, FILTERS).mT
            ).sum(axis=0),
            "filters": (self.embedding.T @ d_taps).reshape(self.filters.shape),
            "hidden": features.T @ d_hidden,
            "hidden_bias": d_hidden.sum(axis=0),
            "output": hidden.T @ d_logits,
            "output_bias": d_logits.sum(keepdims=True),
        }
        return gradients, errors


def fit_network(
    documents: np.ndarray, labels: np.ndarray, steps: int, seed: int
) -> QualityNetwork:
    """Train with Adam on random chunks, decaying the learning rate linearly to 0.

    Documents are sampled more often the larger their latest error, so that rare kinds of low-quality text are learned.
    """
    rng = np.random.default_rng(seed)
    network = QualityNetwork.initial(rng, prior=(labels.sum() + 1) / (len(labels) + 2))
    if len(set(labels.tolist())) < 2:
        return network
    moment1, moment2 = (
        {name: np.zeros_like(weights) for name, weights in vars(network).items()}
        for _ in range(2)
    )
    min_priorities = _LEAST_DIFFICULTY / np.where(
        labels == 1, labels.mean(), 1 - labels.mean()
    )
    priorities = 10 * min_priorities.astype(float)
    for step in range(1, steps + 1):
        doc_indices = rng.choice(
            len(labels), _BATCH_DOCUMENTS, p=priorities / priorities.sum()
        )
        chunk_indices = rng.integers(
            documents.shape[1], size=(_BATCH_DOCUMENTS, _BATCH_CHUNKS)
        )
        step_size = (
            _LEARNING_RATE
            * (1 - step / (steps + 1))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        gradients, errors = network.gradients(
            documents[doc_indices[:, None], chunk_indices], labels[doc_indices]
        )
        priorities[doc_indices] = np.abs(errors) + min_priorities[doc_indices]
        for name, gradient in gradients.items():
            weights = getattr(network, name)
            gradient = gradient + _WEIGHT_DECAY * weights
            moment1[name] += 0.1 * (gradient - moment1[name])
            moment2[name] += 0.01 * (gradient**2 - moment2[name])
            weights -= step_size * moment1[name] / (np.sqrt(moment2[name]) + 1e-4)
    return network


def _sample_chunks_evenly(texts: Sequence[str], count: int) -> list[bytes]:
    """Return ``count`` evenly spaced chunks of each text, concatenated per text."""
    samples = []
    for data in map(_padded_bytes, texts):
        starts = chunk_starts(len(data))
        samples.append(
            _extract_chunks(
                data, starts[(2 * np.arange(count) + 1) * len(starts) // (2 * count)]
            ).tobytes()
        )
    return samples


def train_quality_network(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 8_000,
    chunks_per_document: int = 8,
    steps: int = 600,
    seed: int = 0,
) -> QualityNetwork:
    """Train the quality classifier on ``labels`` (doc_id, label), where 1 marks a high-quality document.

    Training uses at most ``chunks_per_document`` chunks of at most ``max_documents`` labelled documents: 16 MB by
    default. Unless both classes are present, the network always predicts the smoothed positive rate, which is 0.5
    when there are no labels.
    """

    @arrow_udf("binary")
    def sample_chunks(texts: pa.Array) -> pa.Array:
        return pa.array(
            _sample_chunks_evenly(texts.to_pylist(), chunks_per_document), pa.binary()
        )

    sample = sample_labelled_documents(docs, labels, max_documents, seed).select(
        sample_chunks("text"), "label"
    )
    rows = sorted(sample.collect())
    documents = np.frombuffer(b"".join(chunks for chunks, _ in rows), np.uint8)
    shape = (len(rows), chunks_per_document, CHUNK_BYTES)
    return fit_network(
        documents.reshape(shape),
        np.array([label for _, label in rows], np.float32),
        steps,
        seed,
    )


def with_quality(docs: DataFrame, network: QualityNetwork) -> DataFrame:
    """Add a quality ``score`` column between 0 and 1, replacing any existing column of that name.

    The score depends only on the text, so duplicates get the same score. Null text is treated as empty.
    """

    @arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.array([network.score(text.as_py()) for text in texts], pa.float64())

    # Mark the UDF nondeterministic so that Spark doesn't re-evaluate it for a filter on the score.
    return docs.withColumn(
        "score", score_texts.asNondeterministic()(col("text").cast("string"))
    )


def filter_by_quality(
    docs: DataFrame, network: QualityNetwork, threshold: float
) -> DataFrame:
    """Return the rows of ``docs`` that score at least ``threshold``, with all columns unchanged."""
    nested = docs.select(struct("*").alias("row"), "text")
    return (
        with_quality(nested, network).filter(col("score") >= threshold).select("row.*")
    )
