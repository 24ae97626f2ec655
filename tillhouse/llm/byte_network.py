"""A small byte-level CNN text classifier (based on Kim, 2014), implemented in NumPy.

The model embeds the bytes of a fixed-length window, convolves them with filters of several widths,
applies max-over-time pooling, and outputs class probabilities through a softmax layer.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillhouse.llm.arrays import lengths_to_offsets, concat_ranges

WINDOW_BYTES = 64
FILTER_WIDTHS = (2, 3, 5)
FILTERS_PER_WIDTH = 16
EMBEDDING_SIZE = 8

_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
_PADDED_WINDOW_BYTES = WINDOW_BYTES + _MAX_FILTER_WIDTH - 1
_PADDING = b"\xff"
_WINDOWS_PER_STEP = 96
_LEARNING_RATE = 0.02
_TRUNCATION_RATE = 0.3

# All filters share one matrix; weights beyond a filter's width are masked to zero.
_FILTER_MASK = (
    np.arange(_MAX_FILTER_WIDTH).repeat(EMBEDDING_SIZE)[:, None]
    < np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)
).astype(np.float32)


class ByteCNN(NamedTuple):
    embeddings: np.ndarray
    filters: np.ndarray
    filter_biases: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    def classify(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return each text's class probabilities from its length-weighted mean window logits."""
        windows, lengths, offsets = split_into_windows(texts)
        batches = np.split(
            windows, range(_WINDOWS_PER_STEP, len(windows), _WINDOWS_PER_STEP)
        )
        pooled = np.concatenate(
            [self._responses(batch).max(axis=0) for batch in batches]
        )
        logits = np.maximum(pooled + self.filter_biases, 0) @ self.weights + self.biases
        weighted_sums = np.add.reduceat(logits * lengths[:, None], offsets[:-1])
        return _softmax(weighted_sums / np.add.reduceat(lengths, offsets[:-1])[:, None])

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> ByteCNN:
        """Return the gradient of the mean cross-entropy with respect to every parameter."""
        row_indices = np.arange(len(windows))
        feature_maps = self._responses(windows)
        features = np.maximum(feature_maps.max(axis=0) + self.filter_biases, 0)
        grad_logits = _softmax(features @ self.weights + self.biases)
        grad_logits[row_indices, labels] -= 1
        grad_logits /= len(windows)
        grad_pooled = grad_logits @ self.weights.T * (features > 0)

        # Max pooling backpropagates only to the bytes in each filter's argmax patch.
        patch_bytes = sliding_window_view(windows, _MAX_FILTER_WIDTH, axis=1)[
            row_indices[:, None], feature_maps.argmax(0)
        ]
        patches = self.embeddings[patch_bytes].reshape(*grad_pooled.shape, -1)
        grad_patches = (grad_pooled[:, :, None] * self.filters.T).reshape(
            -1, EMBEDDING_SIZE
        )
        return ByteCNN(
            np.column_stack(
                [
                    np.bincount(patch_bytes.ravel(), grad_column, 256)
                    for grad_column in grad_patches.T
                ]
            ),
            np.einsum("wf,wfp->pf", grad_pooled, patches) * _FILTER_MASK,
            grad_pooled.sum(axis=0),
            features.T @ grad_logits,
            grad_logits.sum(axis=0),
        )

    def _responses(self, windows: np.ndarray) -> np.ndarray:
        """Return the convolution feature maps, with shape (position, window, filter)."""
        patches = self.embeddings.take(
            sliding_window_view(windows.T, _MAX_FILTER_WIDTH, axis=0), axis=0
        )
        feature_maps = patches.reshape(-1, len(self.filters)) @ self.filters
        return feature_maps.reshape(WINDOW_BYTES, len(windows), -1)


def split_into_windows(
    texts: Sequence[bytes],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split each text into windows that overlap so the filters cover every position.

    Returns the windows, their lengths excluding overlap and padding, and each text's window offsets.
    """
    normalised_texts = [b" " + text.lower() + b" " for text in texts]
    text_lengths = np.array([len(text) for text in normalised_texts])
    window_counts = -(-text_lengths // WINDOW_BYTES)
    padded = b"".join(
        t.ljust((n + 1) * WINDOW_BYTES, _PADDING)
        for t, n in zip(normalised_texts, window_counts.tolist())
    )
    starts = WINDOW_BYTES * concat_ranges(
        lengths_to_offsets(window_counts + 1)[:-1], window_counts
    )
    windows = sliding_window_view(
        np.frombuffer(padded, np.uint8), _PADDED_WINDOW_BYTES
    )[starts]
    remaining_bytes = np.repeat(
        text_lengths, window_counts
    ) - WINDOW_BYTES * concat_ranges(np.zeros_like(window_counts), window_counts)
    return (
        windows,
        np.minimum(remaining_bytes, WINDOW_BYTES),
        lengths_to_offsets(window_counts),
    )


def init_network(n_classes: int, rng: np.random.Generator) -> ByteCNN:
    def sample_normal(scale: float, *shape: int) -> np.ndarray:
        return rng.normal(0, scale, shape).astype(np.float32)

    n_filters = _FILTER_MASK.shape[1]
    return ByteCNN(
        sample_normal(0.5, 256, EMBEDDING_SIZE),
        sample_normal(0.2, *_FILTER_MASK.shape) * _FILTER_MASK,
        sample_normal(0, n_filters),
        sample_normal(0.1, n_filters, n_classes),
        sample_normal(0, n_classes),
    )


def train(
    texts: Sequence[bytes], labels: np.ndarray, steps: int, seed: int = 0
) -> ByteCNN:
    """Train a network on texts labelled 0, 1, ..., using Adam and class-balanced sampling."""
    rng = np.random.default_rng(seed)
    windows, lengths, offsets = split_into_windows(texts)
    labels = np.repeat(labels, np.diff(offsets))
    sample_weights = lengths / np.bincount(labels, lengths)[labels]
    batch_indices = rng.choice(
        len(windows),
        (steps, _WINDOWS_PER_STEP),
        p=sample_weights / sample_weights.sum(),
    )

    network = init_network(labels.max() + 1, rng)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    for step, indices in enumerate(batch_indices, 1):
        # Randomly truncate some windows so the network also learns to classify short texts.
        is_truncated = rng.random(len(indices)) < _TRUNCATION_RATE
        ends = np.where(
            is_truncated,
            rng.integers(_MAX_FILTER_WIDTH, WINDOW_BYTES // 2, len(indices)),
            _PADDED_WINDOW_BYTES,
        )
        batch = np.where(
            np.arange(_PADDED_WINDOW_BYTES) < ends[:, None],
            windows[indices],
            _PADDING[0],
        )
        step_size = (
            _LEARNING_RATE
            * (1 - step / (steps + 1))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        gradients = network.gradients(batch, labels[indices])
        for param, gradient, first_moment, second_moment in zip(
            network, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
