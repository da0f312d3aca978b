"""A bidirectional LSTM that labels each block of a page as main text or boilerplate (after Leonhardt et al., 2020).

A block's input concatenates the sum of its tag-path embeddings, the mean of its word embeddings, and its dense
features. One LSTM runs forwards and one backwards, so every label depends on the whole page. Pages are batched as
packed sequences, longest first, so no padding or truncation is needed.
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from pulselake.llm.adam import Adam, sigmoid
from pulselake.llm.block_features import (
    NUM_HASH_BUCKETS,
    NUM_DENSE_FEATURES,
    HashedBags,
    BlockFeatures,
    PathFeatures,
    concat_features,
)

_PATH_WIDTH, _WORD_WIDTH, _HIDDEN = 16, 4, 24
_INPUT_DIM = _PATH_WIDTH + _WORD_WIDTH + NUM_DENSE_FEATURES + 1
_PAGES_PER_STEP, _RATE = 32, 0.02
# Word embeddings use a lower learning rate, so that only frequent words gain significant weight.
_WORD_LEARNING_RATE = 0.004


class BlockLabeller:
    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)

        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.15, shape).astype(np.float32)

        # Embeddings start at zero, so words unseen in training have no effect. Axis 0 of other weights is the direction.
        self.weights = {
            "paths": np.zeros((NUM_HASH_BUCKETS, _PATH_WIDTH), np.float32),
            "words": np.zeros((NUM_HASH_BUCKETS, _WORD_WIDTH), np.float32),
            "input": init_weights(2, _INPUT_DIM, 4 * _HIDDEN),
            "recurrent": init_weights(2, _HIDDEN, 4 * _HIDDEN),
            "output": init_weights(2, _HIDDEN, 1),
        }
        # The last input is a constant 1, so its weights are the biases. Start with the forget gates biased open.
        self.weights["input"][:, -1, _HIDDEN : 2 * _HIDDEN] = 1

    def fit(
        self,
        pages: Sequence[tuple[BlockFeatures, np.ndarray]],
        steps: int,
        seed: int = 0,
    ) -> "BlockLabeller":
        """Train on `pages`, each given as a (features, block labels) pair."""
        rng = np.random.default_rng(seed)
        optimizers = {
            name: Adam(values, _RATE, steps) for name, values in self.weights.items()
        }
        optimizers["words"] = Adam(self.weights["words"], _WORD_LEARNING_RATE, steps)
        for _ in range(steps):
            features, labels = zip(
                *(pages[i] for i in rng.integers(len(pages), size=_PAGES_PER_STEP))
            )
            for name, grad in self.gradients(
                concat_features(features), np.concatenate(labels)
            ).items():
                optimizers[name].step(*grad)
        return self

    def logits(self, features: BlockFeatures) -> np.ndarray:
        """Return one logit per block. Positive values indicate main text."""
        return _ForwardPass(self.weights, features).logits

    def gradients(
        self, features: BlockFeatures, labels: np.ndarray
    ) -> dict[str, tuple]:
        """Return mean cross-entropy gradients by weight name: (gradient,), or (gradient, row indices) for embeddings."""
        return _ForwardPass(self.weights, features).backward(labels)


class _ForwardPass:
    """A forward pass with activations cached for backpropagation. Arrays are indexed by direction and packed position."""

    def __init__(self, weights: dict[str, np.ndarray], features: BlockFeatures):
        self._weights, self._features = weights, features
        self._order, self._steps = _build_bidirectional_order(features.block_counts)
        path_sums = _compute_path_embeddings(
            weights["paths"], features.paths, len(features.measures)
        )
        word_sums = _sum_bag_embeddings(weights["words"], features.words)
        columns = [
            path_sums,
            word_sums / features.words.sizes[:, None],
            features.measures,
            np.ones((len(path_sums), 1)),
        ]
        self._inputs = np.concatenate(columns, axis=1, dtype=path_sums.dtype)[
            self._order
        ]

        self._gates = self._inputs @ weights["input"]
        self._cells, self._states = np.zeros(
            (2, 2, len(path_sums), _HIDDEN), path_sums.dtype
        )
        for curr, prev in self._steps:
            gates = self._gates[:, curr]
            gates[:] = sigmoid(
                gates + self._states[:, prev] @ weights["recurrent"] if prev else gates
            )
            input_gate, forget_gate, output_gate, candidate = _split_gates(gates)
            cells = input_gate * (2 * candidate - 1) + (
                forget_gate * self._cells[:, prev] if prev else 0
            )
            self._cells[:, curr], self._states[:, curr] = cells, output_gate * np.tanh(
                cells
            )
        self.logits = np.bincount(
            self._order.ravel(), (self._states @ weights["output"]).ravel()
        )

    def backward(self, labels: np.ndarray) -> dict[str, tuple]:
        weights, features = self._weights, self._features
        d_logits = ((sigmoid(self.logits) - labels) / len(labels)).astype(
            self._gates.dtype
        )[self._order, None]
        d_states = d_logits @ weights["output"].mT
        d_cells = np.zeros_like(self._cells)
        d_gates = self._gates * (1 - self._gates)
        prev_states = np.zeros_like(self._states)
        tanh_cells = np.tanh(self._cells)
        for curr, prev in reversed(self._steps):
            input_gate, forget_gate, output_gate, candidate = _split_gates(
                self._gates[:, curr]
            )
            d_cell = d_cells[:, curr] + d_states[:, curr] * output_gate * (
                1 - tanh_cells[:, curr] ** 2
            )
            d_forget = d_cell * (self._cells[:, prev] if prev else 0)
            d_output = d_states[:, curr] * tanh_cells[:, curr]
            d_gates[:, curr] *= np.concatenate(
                [
                    d_cell * (2 * candidate - 1),
                    d_forget,
                    d_output,
                    2 * d_cell * input_gate,
                ],
                axis=2,
            )
            if prev:
                d_cells[:, prev] = d_cell * forget_gate
                d_states[:, prev] += d_gates[:, curr] @ weights["recurrent"].mT
                prev_states[:, curr] = self._states[:, prev]

        d_blocks = np.zeros_like(self._inputs[0])
        for order, d_inputs in zip(self._order, d_gates @ weights["input"].mT):
            d_blocks[order] += d_inputs
        d_words = (
            d_blocks[:, _PATH_WIDTH : _PATH_WIDTH + _WORD_WIDTH]
            / features.words.sizes[:, None]
        )
        return {
            "paths": _sum_by_path_bucket(d_blocks[:, :_PATH_WIDTH], features.paths),
            "words": _sum_by_bucket(d_words, features.words),
            "input": (self._inputs.mT @ d_gates,),
            "recurrent": (prev_states.mT @ d_gates,),
            "output": (self._states.mT @ d_logits,),
        }


def _build_bidirectional_order(
    block_counts: np.ndarray,
) -> tuple[np.ndarray, list[tuple[slice, slice | None]]]:
    """Return the packed block order per direction, and per time step the (current, previous) slices of its pages."""
    page_ids = np.repeat(np.arange(len(block_counts)), block_counts)
    page_ends = np.cumsum(block_counts)[page_ids]
    time_steps = np.arange(len(page_ids)) - (page_ends - block_counts[page_ids])
    forward_order = np.lexsort((-block_counts[page_ids], time_steps))
    spans = list(pairwise([0, *np.cumsum(np.bincount(time_steps)).tolist()]))
    prev_slices = [
        None,
        *(
            slice(prev_start, prev_start + stop - start)
            for (prev_start, _), (start, stop) in pairwise(spans)
        ),
    ]
    return np.stack([forward_order, (page_ends - 1 - time_steps)[forward_order]]), [
        (slice(*span), prev) for span, prev in zip(spans, prev_slices)
    ]


def _split_gates(gates: np.ndarray) -> list[np.ndarray]:
    return [
        gates[..., start : start + _HIDDEN] for start in range(0, 4 * _HIDDEN, _HIDDEN)
    ]


def _sum_bag_embeddings(embeddings: np.ndarray, bags: HashedBags) -> np.ndarray:
    return np.add.reduceat(
        embeddings.take(bags.buckets, axis=0), np.cumsum(bags.sizes) - bags.sizes
    )


def _compute_path_embeddings(
    embeddings: np.ndarray, paths: PathFeatures, block_count: int
) -> np.ndarray:
    """Sum each block's path embeddings, using a double-precision prefix sum over a difference array of the spans."""
    bag_ids, starts, stops = paths.spans.T
    sums = _sum_bag_embeddings(embeddings, paths.bags)[bag_ids]
    deltas = _scatter_add(starts, sums, block_count + 1) - _scatter_add(
        stops, sums, block_count + 1
    )
    return np.cumsum(deltas[:-1], axis=0).astype(embeddings.dtype)


def _sum_by_path_bucket(
    block_grads: np.ndarray, paths: PathFeatures
) -> tuple[np.ndarray, np.ndarray]:
    bag_ids, starts, stops = paths.spans.T
    prefix_sums = np.pad(
        np.cumsum(block_grads, axis=0, dtype=np.float64), ((1, 0), (0, 0))
    )
    return _sum_by_bucket(
        _scatter_add(
            bag_ids, prefix_sums[stops] - prefix_sums[starts], len(paths.bags.sizes)
        ),
        paths.bags,
    )


def _scatter_add(indices: np.ndarray, rows: np.ndarray, output_size: int) -> np.ndarray:
    return np.stack(
        [np.bincount(indices, column, output_size) for column in rows.T], axis=1
    )


def _sum_by_bucket(
    bag_grads: np.ndarray, bags: HashedBags
) -> tuple[np.ndarray, np.ndarray]:
    is_used = np.bincount(bags.buckets) > 0
    compact_indices = (np.cumsum(is_used) - 1)[bags.buckets]
    sums = [
        np.bincount(compact_indices, np.repeat(column, bags.sizes))
        for column in bag_grads.T
    ]
    return np.stack(sums, axis=1), np.flatnonzero(is_used)
