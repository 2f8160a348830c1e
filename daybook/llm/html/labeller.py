"""A bidirectional LSTM in NumPy that classifies each block of a page as main text or boilerplate.

Each block is represented by its tag path embedding, mean word embedding and numeric features. One
LSTM runs forwards over the blocks and one backwards, so every prediction has full-page context.
Pages are processed as packed sequences, longest first, which avoids padding. Arrays with a leading
axis of size 2 hold both directions.
"""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from daybook.llm import arrays
from daybook.llm.html.features import (
    NUM_NUMERIC_FEATURES,
    PATH_BUCKETS,
    PATH_SLOTS,
    WORD_BITS,
    Features,
)

PATH_SIZE, WORD_SIZE, HIDDEN = 12, 6, 24
PAGES_PER_STEP = 24
LEARNING_RATE = 0.02

Weights = dict[str, np.ndarray]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _split_gates(gates: np.ndarray) -> list[np.ndarray]:
    """Split ``gates`` into the input, forget and output gates and the candidate cell state."""
    return [gates[..., i * HIDDEN : (i + 1) * HIDDEN] for i in range(4)]


class _Schedule(NamedTuple):
    """Packed sequence layout: block ``order`` per direction and the ``offsets`` of time steps."""

    order: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, n_blocks: np.ndarray) -> "_Schedule":
        """Build the schedule for pages with the given block counts."""
        batch_sizes = len(n_blocks) - np.cumsum(np.bincount(n_blocks))[:-1]
        offsets = arrays.lengths_to_offsets(batch_sizes)
        step = arrays.offsets_to_row_indices(offsets)
        page = np.argsort(-n_blocks, kind="stable")[
            np.arange(len(step)) - offsets[step]
        ]
        starts = arrays.lengths_to_offsets(n_blocks)
        return cls(
            np.stack([starts[page] + step, starts[page + 1] - 1 - step]), offsets
        )

    def in_page_order(self, values: np.ndarray) -> np.ndarray:
        """Unpack ``values`` into page order, summing both directions for each block."""
        summed = np.zeros_like(values[0])
        for order, direction_values in zip(self.order, values):
            summed[order] += direction_values
        return summed

    def one_step_earlier(self, states: np.ndarray) -> np.ndarray:
        """Return the state at each previous time step, using zeros at the start of a sequence."""
        batch_sizes = np.diff(self.offsets)
        shifted = np.zeros_like(states)
        shifted[:, batch_sizes[0] :] = states[
            :, arrays.ranges(self.offsets[:-2], batch_sizes[1:])
        ]
        return shifted


class _ForwardCache(NamedTuple):
    """Forward pass activations cached for backpropagation, in schedule order."""

    schedule: _Schedule
    inputs: np.ndarray
    gates: np.ndarray
    cells: np.ndarray
    hidden: np.ndarray


def _embedding_gradient(
    table: np.ndarray, indices: np.ndarray, grads: np.ndarray
) -> np.ndarray:
    return np.stack(
        [np.bincount(indices, grad, len(table)) for grad in grads.T], axis=1
    )


class BlockLabeller:
    """BiLSTM block classifier. Its weights take about 0.5 MB regardless of the training data."""

    def __init__(self, rng: np.random.Generator):
        input_size = PATH_SIZE + WORD_SIZE + NUM_NUMERIC_FEATURES
        weights = {
            # Embeddings start at zero so that paths and words unseen in training add no signal.
            "paths": np.zeros((PATH_BUCKETS, PATH_SIZE)),
            "words": np.zeros((1 << WORD_BITS, WORD_SIZE)),
            "input": rng.normal(0, input_size**-0.5, (2, input_size, 4 * HIDDEN)),
            "recurrent": rng.normal(0, HIDDEN**-0.5, (2, HIDDEN, 4 * HIDDEN)),
            "bias": np.tile(np.repeat([0.0, 1.0, 0.0, 0.0], HIDDEN), (2, 1, 1)),
            "output": rng.normal(0, HIDDEN**-0.5, (2, HIDDEN, 1)),
            "output_bias": np.zeros(1),
        }
        self.weights: Weights = {
            name: w.astype(np.float32) for name, w in weights.items()
        }

    def _embed(self, features: Features) -> np.ndarray:
        offsets = arrays.lengths_to_offsets(features.n_words)
        columns = self.weights["words"].T
        sums = [
            arrays.row_sums(col.take(features.words), offsets, col.dtype)
            for col in columns
        ]
        words = np.stack(sums, axis=1) / np.maximum(features.n_words, 1)[:, None]
        paths = self.weights["paths"][features.paths].sum(axis=1)
        return np.hstack([paths, words, features.measures], dtype=paths.dtype)

    def _forward(self, features: Features) -> tuple[np.ndarray, _ForwardCache]:
        weights = self.weights
        schedule = _Schedule.of(features.n_blocks)
        inputs = self._embed(features)[schedule.order]
        gates = inputs @ weights["input"] + weights["bias"]
        cells, hidden = np.empty((2, 2, inputs.shape[1], HIDDEN), gates.dtype)
        cell = state = np.zeros((2, len(features.n_blocks), HIDDEN), gates.dtype)
        for start, stop in pairwise(schedule.offsets.tolist()):
            step_gates = gates[:, start:stop]
            step_gates += state[:, : stop - start] @ weights["recurrent"]
            step_gates[..., :-HIDDEN] = _sigmoid(step_gates[..., :-HIDDEN])
            step_gates[..., -HIDDEN:] = np.tanh(step_gates[..., -HIDDEN:])
            i_gate, f_gate, o_gate, candidate = _split_gates(step_gates)
            cell = cells[:, start:stop] = (
                f_gate * cell[:, : stop - start] + i_gate * candidate
            )
            state = hidden[:, start:stop] = o_gate * np.tanh(cell)
        logits = (
            schedule.in_page_order(hidden @ weights["output"])[:, 0]
            + weights["output_bias"]
        )
        return logits, _ForwardCache(schedule, inputs, gates, cells, hidden)

    def logits(self, features: Features) -> np.ndarray:
        """Return the log-odds that each block is main text."""
        return self._forward(features)[0]

    def _gate_errors(self, cache: _ForwardCache, d_hidden: np.ndarray) -> np.ndarray:
        """Backpropagate hidden state gradients through time to the gate pre-activations."""
        i_gate, f_gate, o_gate, candidate = _split_gates(cache.gates)
        tanh_cells = np.tanh(cache.cells)
        dh_dc = o_gate * (1 - tanh_cells**2)
        local_grads = [
            candidate * i_gate * (1 - i_gate),
            cache.schedule.one_step_earlier(cache.cells) * f_gate * (1 - f_gate),
            tanh_cells * o_gate * (1 - o_gate),
            i_gate * (1 - candidate**2),
        ]
        d_gates = np.concatenate(local_grads, axis=2)
        d_state_next = d_cell_next = d_hidden[:, :0]
        for stop, start in pairwise(reversed(cache.schedule.offsets.tolist())):
            d_state = d_hidden[:, start:stop]
            d_state[:, : d_state_next.shape[1]] += d_state_next
            d_cell = d_state * dh_dc[:, start:stop]
            d_cell[:, : d_cell_next.shape[1]] += d_cell_next
            d_gates[:, start:stop] *= np.concatenate(
                [d_cell, d_cell, d_state, d_cell], axis=2
            )
            d_state_next = d_gates[:, start:stop] @ self.weights["recurrent"].mT
            d_cell_next = d_cell * f_gate[:, start:stop]
        return d_gates

    def gradients(self, features: Features, labels: np.ndarray) -> Weights:
        """Compute the weight gradients of the mean cross-entropy loss over all blocks."""
        weights = self.weights
        logits, cache = self._forward(features)
        d_logits = ((_sigmoid(logits) - labels) / len(labels))[cache.schedule.order][
            ..., None
        ]
        d_gates = self._gate_errors(cache, d_logits @ weights["output"].mT)
        d_inputs = cache.schedule.in_page_order(d_gates @ weights["input"].mT)
        d_paths, d_words, _ = np.split(
            d_inputs, [PATH_SIZE, PATH_SIZE + WORD_SIZE], axis=1
        )
        d_paths = d_paths.repeat(PATH_SLOTS, axis=0)
        d_words = (d_words / np.maximum(features.n_words, 1)[:, None]).repeat(
            features.n_words, axis=0
        )
        return {
            "paths": _embedding_gradient(
                weights["paths"], features.paths.ravel(), d_paths
            ),
            "words": _embedding_gradient(weights["words"], features.words, d_words),
            "input": cache.inputs.mT @ d_gates,
            "recurrent": cache.schedule.one_step_earlier(cache.hidden).mT @ d_gates,
            "bias": d_gates.sum(axis=1, keepdims=True),
            "output": cache.hidden.mT @ d_logits,
            "output_bias": d_logits[0].sum(axis=0),
        }


def train_labeller(
    examples: Sequence[tuple[Features, np.ndarray]], steps: int, seed: int = 0
) -> BlockLabeller:
    """Train a labeller with Adam on pairs of page features and per-block labels."""
    rng = np.random.default_rng(seed)
    labeller = BlockLabeller(rng)
    exp_avg = {name: np.zeros_like(w) for name, w in labeller.weights.items()}
    exp_avg_sq = {name: np.zeros_like(w) for name, w in labeller.weights.items()}
    for step in range(1, steps + 1):
        features, labels = zip(
            *(examples[i] for i in rng.choice(len(examples), PAGES_PER_STEP))
        )
        gradients = labeller.gradients(Features.join(features), np.concatenate(labels))
        lr = LEARNING_RATE * min(1, 2 * (1 - (step - 1) / steps))
        lr *= (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        for name, gradient in gradients.items():
            exp_avg[name] += 0.1 * (gradient - exp_avg[name])
            exp_avg_sq[name] += 0.01 * (gradient**2 - exp_avg_sq[name])
            # A large epsilon prevents full-size updates to the embeddings of rare words and paths.
            labeller.weights[name] -= (
                lr * exp_avg[name] / (np.sqrt(exp_avg_sq[name]) + 1e-4)
            )
    return labeller
