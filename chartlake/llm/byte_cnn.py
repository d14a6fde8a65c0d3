"""A small convolutional classifier over windows of raw bytes, implemented in NumPy."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from chartlake.llm.arrays import flatten_bytes, concat_ranges, iter_slices_by_size

FILTER_WIDTHS = (1, 2, 3, 4)
FILTERS_PER_WIDTH = 16
EMBEDDING_SIZE = 8
WINDOW_STRIDE = 128
# Windows overlap so that the widest filter starts at every byte exactly once.
WINDOW_BYTES = WINDOW_STRIDE + max(FILTER_WIDTHS) - 1

_PADDING = 256
_WINDOW_BATCH_SIZE = 32


def extract_windows(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return one row of `WINDOW_BYTES` tokens per start offset, padded from its stop offset on."""
    padded = np.append(data, np.zeros(WINDOW_BYTES, np.uint8))
    windows = sliding_window_view(padded, WINDOW_BYTES)[starts].astype(np.int16)
    windows[np.arange(WINDOW_BYTES) >= (stops - starts)[:, None]] = _PADDING
    return windows


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


class ByteCnn:
    """Byte-level CNN: embedding, multi-width convolution, ReLU, per-window max pooling, softmax."""

    def __init__(self, labels: Sequence[str], seed: int = 0):
        self.labels = list(labels)
        self._random = np.random.default_rng(seed)
        widths = np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)
        # All filters share one weight matrix, with each masked to zero beyond its own width.
        self._in_width = (
            np.arange(max(widths) * EMBEDDING_SIZE)[:, None] < widths * EMBEDDING_SIZE
        )
        normal = self._random.standard_normal
        weights = {
            "embedding": normal((_PADDING + 1, EMBEDDING_SIZE)),
            "filters": normal(self._in_width.shape)
            * self._in_width
            / self._in_width.sum(0) ** 0.5,
            "filter_bias": np.zeros(len(widths)),
            "output": normal((len(widths), len(labels))) / len(widths),
            "output_bias": np.zeros(len(labels)),
        }
        self.weights = {
            name: values.astype(np.float32) for name, values in weights.items()
        }

    def _convolve(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input patches and convolution outputs, both indexed by position and window."""
        embedded = (
            self.weights["embedding"].take(windows, axis=0).reshape(len(windows), -1)
        )
        patches = sliding_window_view(embedded, len(self._in_width), axis=1)[
            :, ::EMBEDDING_SIZE
        ]
        patches = np.ascontiguousarray(patches.transpose(1, 0, 2))
        conv_out = patches.reshape(-1, patches.shape[2]) @ self.weights["filters"]
        return patches, conv_out.reshape(WINDOW_STRIDE, len(windows), -1)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.weights["filter_bias"], 0)
        return features, _softmax(
            features @ self.weights["output"] + self.weights["output_bias"]
        )

    def window_probabilities(self, windows: np.ndarray) -> np.ndarray:
        pooled = np.empty((len(windows), self._in_width.shape[1]), np.float32)
        for start in range(0, len(windows), _WINDOW_BATCH_SIZE):
            batch = slice(start, start + _WINDOW_BATCH_SIZE)
            pooled[batch] = self._convolve(windows[batch])[1].max(axis=0)
        return self._classify(pooled)[1]

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Average each text's window probabilities, weighted by byte count. Empty texts get 0."""
        result = np.zeros((len(texts), len(self.labels)))
        for batch in iter_slices_by_size(texts):
            data, offsets = flatten_bytes(texts[batch])
            sizes = np.diff(offsets)
            window_counts = -(-sizes // WINDOW_STRIDE)
            text_idx = np.repeat(np.arange(len(sizes)), window_counts)
            starts = offsets[text_idx] + WINDOW_STRIDE * concat_ranges(0, window_counts)
            stops = offsets[text_idx + 1]
            window_weights = np.minimum(stops - starts, WINDOW_STRIDE) / sizes[text_idx]
            window_probs = self.window_probabilities(
                extract_windows(data, starts, stops)
            )
            np.add.at(result[batch], text_idx, window_probs * window_weights[:, None])
        return result

    def gradients(
        self, windows: np.ndarray, targets: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the gradient of the mean cross-entropy loss for each entry in `weights`."""
        patches, conv_out = self._convolve(windows)
        max_idx = conv_out.argmax(axis=0)
        window_idx = np.arange(len(windows))[:, None]
        features, d_logits = self._classify(conv_out.max(axis=0))
        d_logits[window_idx[:, 0], targets] -= 1
        d_logits /= len(windows)
        d_pooled = (d_logits @ self.weights["output"].T) * (features > 0)

        tokens = windows[
            window_idx[:, :, None], max_idx[:, :, None] + np.arange(max(FILTER_WIDTHS))
        ]
        d_embedded = (d_pooled[:, :, None] * self.weights["filters"].T).reshape(
            -1, EMBEDDING_SIZE
        )
        d_embedding = [
            np.bincount(tokens.ravel(), grad, _PADDING + 1) for grad in d_embedded.T
        ]
        return {
            "embedding": np.transpose(d_embedding),
            "filters": np.einsum("wfi,wf->if", patches[max_idx, window_idx], d_pooled)
            * self._in_width,
            "filter_bias": d_pooled.sum(axis=0),
            "output": features.T @ d_logits,
            "output_bias": d_logits.sum(axis=0),
        }

    def fit(
        self, excerpts: pa.Array, targets: np.ndarray, steps: int, batch_size: int = 128
    ) -> None:
        """Train with Adam, using class-balanced sampling.

        A quarter of each batch is randomly truncated so that the network also learns short texts.
        """
        data, offsets = flatten_bytes(excerpts)
        examples = extract_windows(data, offsets[:-1], offsets[1:])
        sample_weights = 1 / np.bincount(targets)[targets]
        batches = self._random.choice(
            len(targets), (steps, batch_size), p=sample_weights / sample_weights.sum()
        )
        exp_avg, exp_avg_sq = (
            {n: np.zeros_like(w) for n, w in self.weights.items()} for _ in range(2)
        )
        for step, indices in enumerate(batches, 1):
            windows = examples[indices]
            lengths = self._random.integers(4, WINDOW_BYTES // 2, (batch_size // 4, 1))
            windows[: batch_size // 4][np.arange(WINDOW_BYTES) >= lengths] = _PADDING
            lr = (
                0.02
                * (1 - (step - 1) / steps)
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            for name, gradient in self.gradients(windows, targets[indices]).items():
                exp_avg[name] += 0.1 * (gradient - exp_avg[name])
                exp_avg_sq[name] += 0.01 * (gradient**2 - exp_avg_sq[name])
                self.weights[name] -= (
                    lr * exp_avg[name] / (np.sqrt(exp_avg_sq[name]) + 1e-8)
                )
