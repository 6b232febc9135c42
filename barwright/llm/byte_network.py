"""A small convolutional network over raw bytes, in numpy.

Each text is split into overlapping chunks. Learned filters are convolved with each chunk's one-hot
bytes and max-pooled; a hidden layer maps the pooled features to a chunk logit, and the mean logit
over all chunks gives the text's probability. Pooling per chunk lets the network detect features
missing from part of a text, and keeps a local outlier from dominating a long document's score.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from barwright.files import HadoopFileSystem
from barwright.llm.buffers import to_flat_bytes, lengths_to_offsets

_PADDING_ID = 256
_CHUNK_BATCH_SIZE = 16


@dataclass(frozen=True)
class NetworkConfig:
    """Network architecture and hyperparameters for training with Adam."""

    filters: int = 32
    filter_bytes: int = 5
    chunk_bytes: int = 256
    hidden: int = 16
    steps: int = 400
    chunks_per_text: int = 4
    texts_per_label: int = 12
    learning_rate: float = 0.02
    seed: int = 0


class Weights(NamedTuple):
    """Model parameters or their gradients. `filters` is indexed by (position, byte, filter)."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


class TextChunks:
    """Text chunks that overlap enough for every filter window to fit entirely within one.

    The last chunk is aligned to the end of its text, so only texts shorter than a chunk are padded.
    """

    def __init__(self, texts: pa.Array, design: NetworkConfig) -> None:
        data, self._offsets = to_flat_bytes(texts)
        self._data = np.append(data, np.uint8(0))
        self._size = design.chunk_bytes
        self._stride = design.chunk_bytes - design.filter_bytes + 1
        self._slack = (np.diff(self._offsets) - self._size).clip(min=0)
        self.counts = 1 - (-self._slack // self._stride)

    def symbols(self, text_idx: np.ndarray, chunk_idx: np.ndarray) -> np.ndarray:
        """Return the padded byte ids of the given chunks, indexed by (position, chunk)."""
        starts = self._offsets[text_idx] + np.minimum(
            chunk_idx * self._stride, self._slack[text_idx]
        )
        positions = starts + np.arange(self._size)[:, None]
        in_bounds = positions < self._offsets[text_idx + 1]
        return np.where(
            in_bounds, self._data.take(positions, mode="clip"), np.intp(_PADDING_ID)
        )


@dataclass(frozen=True)
class ByteNetwork:
    """A trained network. `prior` is the log-odds correction for class-balanced training."""

    design: NetworkConfig
    weights: Weights
    prior: float

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ByteNetwork:
        """Load a network written by `save`."""
        payload = json.loads(HadoopFileSystem(spark).read_text(path))
        arrays = {
            name: np.array(*array_args)
            for name, array_args in payload["weights"].items()
        }
        return cls(
            NetworkConfig(**payload["design"]), Weights(**arrays), payload["prior"]
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the network to a new JSON file, so that later runs give the same scores."""
        weights = {
            name: (a.tolist(), a.dtype.name)
            for name, a in self.weights._asdict().items()
        }
        payload = {
            "design": asdict(self.design),
            "weights": weights,
            "prior": self.prior,
        }
        HadoopFileSystem(spark).write_text(path, json.dumps(payload))

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text, using all of its chunks."""
        chunks = TextChunks(texts, self.design)
        chunk_offsets = lengths_to_offsets(chunks.counts)
        text_idx = np.repeat(np.arange(len(texts)), chunks.counts)
        chunk_idx = np.arange(len(text_idx)) - chunk_offsets[text_idx]
        pooled = np.empty((len(text_idx), self.design.filters))
        for start in range(0, len(text_idx), _CHUNK_BATCH_SIZE):
            batch = slice(start, start + _CHUNK_BATCH_SIZE)
            byte_ids = chunks.symbols(text_idx[batch], chunk_idx[batch])
            pooled[batch] = _convolve(self.weights.filters, byte_ids).max(axis=0)
        _, logits = _forward_head(self.weights, pooled)
        return _sigmoid(np.bincount(text_idx, logits) / chunks.counts + self.prior)


def train(texts: pa.Array, labels: np.ndarray, design: NetworkConfig) -> Weights:
    """Train on class-balanced batches. If either class is missing, all logits stay zero.

    Each step samples a few chunks per text and uses their mean logit to estimate the text's logit.
    """
    rng = np.random.default_rng(design.seed)
    weights = init_weights(design, rng)
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    if not all(map(len, class_indices)):
        return weights
    chunks = TextChunks(texts, design)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    for step in range(1, design.steps + 1):
        batch = np.hstack(
            [rng.choice(rows, design.texts_per_label) for rows in class_indices]
        )
        text_idx = np.repeat(batch, design.chunks_per_text)
        byte_ids = chunks.symbols(text_idx, rng.integers(chunks.counts[text_idx]))
        _, grads = loss_and_gradient(weights, byte_ids, labels[batch])
        lr = design.learning_rate * (1 - (step - 1) / design.steps)
        for param, grad, m, v in zip(weights, grads, first_moments, second_moments):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            param -= lr * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
    return weights


def init_weights(design: NetworkConfig, rng: np.random.Generator) -> Weights:
    """Initialize the filters and hidden weights randomly, and the output layer to zero."""
    filters = rng.normal(0, 0.1, (design.filter_bytes, _PADDING_ID + 1, design.filters))
    return Weights(
        filters=(filters - 0.1).astype(np.float32),
        hidden=rng.normal(0, design.filters**-0.5, (design.filters, design.hidden)),
        hidden_bias=np.zeros(design.hidden),
        output=np.zeros(design.hidden),
        output_bias=np.zeros(1),
    )


def loss_and_gradient(
    weights: Weights, byte_ids: np.ndarray, labels: np.ndarray
) -> tuple[float, Weights]:
    """Return the mean cross-entropy loss and its gradient.

    Every text must have the same number of consecutive chunks in `byte_ids`.
    """
    feature_maps = _convolve(weights.filters, byte_ids)
    max_idx = feature_maps.argmax(axis=0)
    pooled = np.take_along_axis(feature_maps, max_idx[None], axis=0)[0]
    hidden, logits = _forward_head(weights, pooled)
    text_logits = logits.reshape(len(labels), -1).mean(axis=1)
    loss = np.mean(np.logaddexp(0, text_logits) - labels * text_logits)

    d_logits = np.repeat(
        _sigmoid(text_logits) - labels, len(logits) // len(labels)
    ) / len(logits)
    d_hidden = d_logits[:, None] * weights.output * (1 - hidden**2)
    d_pooled = d_hidden @ weights.hidden.T
    d_filters = np.zeros(weights.filters.shape)
    chunk_idx, filter_idx = np.indices(max_idx.shape)
    for position, position_grad in enumerate(d_filters):
        np.add.at(
            position_grad,
            (byte_ids[max_idx + position, chunk_idx], filter_idx),
            d_pooled,
        )
    d_output = (hidden.T @ d_logits, d_logits.sum(keepdims=True))
    return loss, Weights(
        d_filters, pooled.T @ d_hidden, d_hidden.sum(axis=0), *d_output
    )


def _convolve(filters: np.ndarray, byte_ids: np.ndarray) -> np.ndarray:
    """Return feature maps indexed by (window, chunk, filter).

    The inputs are one-hot, so each product reduces to a table lookup.
    """
    num_windows = len(byte_ids) - len(filters) + 1
    feature_maps = filters[0].take(byte_ids[:num_windows], axis=0)
    for position in range(1, len(filters)):
        feature_maps += filters[position].take(
            byte_ids[position : position + num_windows], axis=0
        )
    return feature_maps


def _forward_head(
    weights: Weights, pooled: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.tanh(pooled @ weights.hidden + weights.hidden_bias)
    return hidden, hidden @ weights.output + weights.output_bias


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
