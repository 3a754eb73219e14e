"""A convolutional text classifier in numpy, after Kim, "Convolutional Neural Networks for Sentence Classification".

Each word and its prefixes are hashed into one embedding table, so inflected forms share parameters and a single
hash collision has little effect. Filters of several widths are convolved over the whole text. Max pooling keeps each
filter's top activations, and a logistic output layer turns them into a score. The output weights are non-negative,
so benign text around a passage cannot mask it, and no text scores lower than the empty text.

As in Kim's model, one embedding channel is static. Max pooling propagates gradients only to the words it selects,
so a randomly initialized model would seldom find a rare predictive word in a long text. The static channel supplies
that signal: it holds the log ratio of each hash's frequency in positive and negative training texts.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from pinkslip.llm.words import HashedWords

# Byte lengths of the prefixes that are embedded in addition to the whole word.
_PREFIX_LENGTHS = (4, 5, 7)
HASHES_PER_WORD = 1 + len(_PREFIX_LENGTHS)

# Padding index in the embedding table. Its embedding stays zero.
_PADDING = 0

_WINDOWS_AT_ONCE = 8192

# Smoothing for the static channel: the pseudocount added to each hash, split in proportion to the class sizes.
_PRIOR_PSEUDOCOUNT = 12.0

_BASELINE_LOGIT = -3.0


class TextCnnConfig(NamedTuple):
    """Architecture and training hyperparameters. ``maxima`` is the number of activations kept per filter."""

    table_bits: int = 20
    channels: int = 4
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    maxima: int = 3
    epochs: int = 1
    min_steps: int = 300
    batch_size: int = 32
    learning_rate: float = 0.01
    embedding_rate: float = 0.02
    seed: int = 0


def get_embedding_indices(words: HashedWords, table_bits: int) -> list[np.ndarray]:
    """Return one array per text with the embedding table indices of each word and its prefixes."""
    hashes = np.stack([words.hashes, *map(words.beginnings, _PREFIX_LENGTHS)], axis=1)
    indices = (hashes >> np.uint64(64 - table_bits)).astype(np.int32) + 1
    return [indices[start:end] for start, end in pairwise(words.bounds)]


def sigmoid(logit: np.ndarray | float) -> np.ndarray:
    """Compute the logistic function in a numerically stable form that cannot overflow."""
    return np.exp(-np.logaddexp(0.0, -np.asarray(logit, np.float64)))


@dataclass
class TextCnn:
    """Model weights. ``filters`` is indexed by filter, window position and input; narrow filters are zero-padded."""

    table: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def pool(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each filter's top-k ReLU activations in descending order, and their window start positions."""
        (num_filters, width, input_dim), k = self.filters.shape, self.output.shape[1]
        filter_indices = np.arange(num_filters)
        values = [np.zeros(num_filters, self.filters.dtype)] * k
        starts = [np.zeros(num_filters, np.int64)] * k
        for offset in range(0, len(text), _WINDOWS_AT_ONCE):
            embeddings = self.table.take(
                text[offset : offset + _WINDOWS_AT_ONCE + width - 1], axis=0
            ).reshape(-1, input_dim)
            windows = np.zeros(
                (min(len(embeddings), _WINDOWS_AT_ONCE), width, input_dim),
                embeddings.dtype,
            )
            for position in range(width):
                shifted = embeddings[position : position + len(windows)]
                windows[: len(shifted), position] = shifted
            activations = (
                self.filters.reshape(num_filters, -1)
                @ windows.reshape(len(windows), -1).T
            )
            for _ in range(k):
                max_positions = activations.argmax(axis=1)
                values.append(
                    activations[filter_indices, max_positions] + self.filter_bias
                )
                starts.append(offset + max_positions)
                activations[filter_indices, max_positions] = -np.inf
        values = np.array(values)
        starts = np.array(starts)
        top_k = (-values).argsort(axis=0, kind="stable")[:k]
        return values[top_k, filter_indices].T, starts[top_k, filter_indices].T

    def logit(self, text: np.ndarray) -> float:
        """Return the log odds that a text is positive."""
        return float(np.vdot(self.pool(text)[0], self.output) + self.output_bias[0])

    def gradients(
        self, text: np.ndarray, label: float
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Return log loss gradients for the :meth:`dense` weights, plus embedding indices and their gradients."""
        pooled, starts = self.pool(text)
        error = pooled.dtype.type(
            sigmoid(np.vdot(pooled, self.output) + self.output_bias[0]) - label
        )
        conv_grads = error * self.output * (pooled > 0)
        width = self.filters.shape[1]
        padded = np.concatenate(
            [text, np.full((width, HASHES_PER_WORD), _PADDING, text.dtype)]
        )
        indices = padded[starts[:, :, None] + np.arange(width)]
        windows = self.table[indices].reshape(*starts.shape, -1)
        filter_grads = (conv_grads[:, None, :] @ windows).reshape(self.filters.shape)
        embedding_grads = (
            conv_grads[:, :, None, None] * self.filters[:, None]
        ).reshape(indices.size, -1)
        return (
            [filter_grads, conv_grads.sum(axis=1), error * pooled, np.array([error])],
            indices.ravel(),
            embedding_grads,
        )

    def dense(self) -> list[np.ndarray]:
        """Return all weights except the embedding table."""
        return [self.filters, self.filter_bias, self.output, self.output_bias]


def _init_model(config: TextCnnConfig, rng: np.random.Generator) -> TextCnn:
    widths = np.repeat(config.widths, config.filters_per_width)
    table = 0.01 * rng.standard_normal(
        ((1 << config.table_bits) + 1, config.channels), np.float32
    )
    table[_PADDING] = 0
    filters = 0.1 * rng.standard_normal(
        (len(widths), widths.max(), HASHES_PER_WORD, config.channels), np.float32
    )
    filters[:, 0, :, 0] += 1 / HASHES_PER_WORD
    filters[np.arange(widths.max()) >= widths[:, None]] = 0
    output = np.full((len(widths), config.maxima), 0.02, np.float32)
    flat_filters = filters.reshape(len(widths), widths.max(), -1)
    output_bias = np.full(1, _BASELINE_LOGIT, np.float32)
    return TextCnn(
        table, flat_filters, np.zeros(len(widths), np.float32), output, output_bias
    )


def _log_count_ratio(counts: np.ndarray, class_sizes: np.ndarray) -> np.ndarray:
    """Return the smoothed log ratio of each hash's frequency in positive and negative texts."""
    pseudocounts = _PRIOR_PSEUDOCOUNT * (class_sizes + 1) / (class_sizes + 1).sum()
    negative, positive = (
        np.log1p(counts[:, label] / pseudocounts[label], dtype=np.float32)
        for label in (0, 1)
    )
    return positive - negative


def train(
    texts: Sequence[np.ndarray],
    labels: Sequence[int],
    config: TextCnnConfig = TextCnnConfig(),
) -> TextCnn:
    """Fit a model to texts from :func:`get_embedding_indices` with labels of 0 or 1. Training is deterministic.

    The filters and the output layer are optimized with Adam, the embeddings with plain SGD.
    """
    rng = np.random.default_rng(config.seed)
    model = _init_model(config, rng)
    filter_mask = model.filters != 0
    unique_indices = [np.unique(text) for text in texts]
    class_sizes = np.bincount(np.array(labels, int), minlength=2)
    counts = np.zeros((len(model.table), 2), np.int32)
    for indices, label in zip(unique_indices, labels, strict=True):
        counts[indices, label] += 1
    # Use leave-one-out counts during training. Counting a text's own words would leak its label.
    loo_ratios = [
        _log_count_ratio((counts - one_hot).clip(0), class_sizes)
        for one_hot in np.eye(2, dtype=np.int32)
    ]

    steps = (
        max(config.epochs * len(texts) // config.batch_size, config.min_steps)
        if texts
        else 0
    )
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in model.dense()] for _ in range(2)
    )
    for step in range(1, steps + 1):
        lr_scale, batch_grads = 1 - (step - 1) / steps, []
        for i in rng.integers(len(texts), size=config.batch_size):
            model.table[unique_indices[i], 0] = loo_ratios[labels[i]][unique_indices[i]]
            dense_grads, indices, embedding_grads = model.gradients(texts[i], labels[i])
            batch_grads.append(dense_grads)
            np.subtract.at(
                model.table, indices, config.embedding_rate * lr_scale * embedding_grads
            )
            model.table[_PADDING] = 0
        for weights, m, v, *grads in zip(
            model.dense(), first_moments, second_moments, *batch_grads, strict=True
        ):
            grad = np.mean(grads, axis=0)
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            direction = m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
            weights -= config.learning_rate * lr_scale * direction
        model.filters *= filter_mask
        np.maximum(model.output, 0, out=model.output)
    model.table[:, 0] = _log_count_ratio(counts, class_sizes)
    return model
