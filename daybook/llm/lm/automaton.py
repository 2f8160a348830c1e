"""An interpolated Kneser-Ney model as a weighted automaton with failure arcs.

A state is a history of fewer than ``order`` tokens. Each n-gram seen in training is an arc from
its history, weighted with its smoothed probability. A failure arc leads to the history without its
oldest token and carries the backoff weight: the probability mass reserved for unseen tokens. It is
taken only when the state has no arc for the next token.

The full corpus automaton is far too large for a single task. Each block of documents gets only the
part reachable from its own tokens, with weights computed from corpus-wide counts.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from daybook.llm import arrays

# Start-of-document and end-of-document tokens. BEGIN is never predicted.
BEGIN, END = 0, 1

# A block is split into lanes of this many tokens, which are scored together in vectorised steps.
LANE_TOKENS = 64


class NGrams(NamedTuple):
    """The distinct n-grams of one order in a block, sorted by context and word.

    ``context`` and ``suffix`` index into the next lower order, giving the n-gram without its last
    and first token respectively. ``at`` maps each block position to the n-gram that ends there.
    """

    hashes: np.ndarray
    context: np.ndarray
    suffix: np.ndarray
    word: np.ndarray
    at: np.ndarray


def extract_block_ngrams(
    tokens: np.ndarray, word_hashes: np.ndarray, order: int
) -> list[NGrams]:
    """Extract a block's n-grams of orders 1 to ``order``. Hashes are consistent across blocks."""
    vocab_size = len(word_hashes)
    empty_context = np.zeros(vocab_size, np.int32)
    ngrams_by_order = [
        NGrams(
            word_hashes,
            empty_context,
            empty_context,
            np.arange(vocab_size, dtype=np.int32),
            tokens,
        )
    ]
    while len(ngrams_by_order) < order:
        lower_order = ngrams_by_order[-1]
        preceding_ids = np.concatenate(
            [lower_order.at[:1], lower_order.at[:-1]]
        ).astype(np.int64)
        keys, ngram_ids = np.unique((preceding_ids << 32) | tokens, return_inverse=True)
        context = (keys >> 32).astype(np.int32)
        word = keys.astype(np.int32)
        suffix = np.empty(len(keys), np.int32)
        suffix[ngram_ids] = lower_order.at
        hashes = arrays.mix_hashes(
            lower_order.hashes[context] * arrays.GOLDEN_RATIO_64 + word_hashes[word]
        )
        ngrams_by_order.append(
            NGrams(hashes, context, suffix, word, ngram_ids.astype(np.int32))
        )
    return ngrams_by_order


class HistoryStats(NamedTuple):
    """The total count and number of distinct n-grams for each history of a given length."""

    totals: np.ndarray
    followers: np.ndarray


class BackoffAutomaton:
    """The states and arcs needed to score one block.

    For each order, ``counts`` holds the n-gram counts and ``histories`` their context statistics.
    The empty history backs off to a uniform distribution over the training vocabulary plus one
    unknown word.
    """

    def __init__(
        self,
        ngrams_by_order: Sequence[NGrams],
        counts: Sequence[np.ndarray],
        histories: Sequence[HistoryStats],
        discount: float,
    ):
        self._order = len(ngrams_by_order)
        state_offsets = arrays.lengths_to_offsets(
            [len(history.totals) for history in histories]
        )
        self._start = state_offsets[-2] + ngrams_by_order[-2].at[0]

        labels = []
        targets = []
        weights = []
        failure_targets = [[0]]
        failure_weights = []
        probs = 1 / (histories[0].followers + 1)
        for history_length, (ngrams, count, history) in enumerate(
            zip(ngrams_by_order, counts, histories)
        ):
            totals = np.maximum(history.totals, 1)
            backoff_mass = np.where(
                history.totals > 0, discount * history.followers / totals, 1
            )
            probs = backoff_mass[ngrams.context] * probs[ngrams.suffix]
            probs += np.maximum(count - discount, 0) / totals[ngrams.context]
            failure_weights.append(np.log10(backoff_mass))

            # The empty history has an arc for every word, so backoff always terminates.
            arcs = np.flatnonzero((count > 0) | (history_length == 0))
            labels.append(
                ((state_offsets[history_length] + ngrams.context[arcs]) << 32)
                | ngrams.word[arcs]
            )
            weights.append(np.log10(probs[arcs]))
            if history_length + 1 < self._order:
                targets.append(state_offsets[history_length + 1] + arcs)
                failure_targets.append(state_offsets[history_length] + ngrams.suffix)
            else:
                targets.append(state_offsets[history_length] + ngrams.suffix[arcs])

        self._labels = np.concatenate(labels)
        self._weights = np.concatenate(weights)
        self._targets = np.concatenate(targets)
        self._failures = np.concatenate(failure_targets)
        self._failure_weights = np.concatenate(failure_weights)

    def step(
        self, states: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one token per state and return the next states and log10 probabilities."""
        next_states = np.full(len(states), self._start)
        log_probs = np.zeros(len(states))
        active_lanes = np.flatnonzero(tokens != BEGIN)
        states = states[active_lanes]
        while len(active_lanes):
            labels = (states << 32) | tokens[active_lanes]
            arcs = np.searchsorted(self._labels[:-1], labels)
            has_arc = self._labels[arcs] == labels
            log_probs[active_lanes] += np.where(
                has_arc, self._weights[arcs], self._failure_weights[states]
            )
            next_states[active_lanes] = self._targets[arcs]
            active_lanes = active_lanes[~has_arc]
            states = self._failures[states[~has_arc]]
        return next_states, log_probs

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token, computed in one left-to-right pass.

        A state depends only on the last ``order - 1`` tokens, so each lane recovers its initial
        state by first reading that many preceding tokens.
        """
        lane_starts = np.arange(0, len(tokens), LANE_TOKENS)
        states = np.zeros(len(lane_starts), np.int64)
        log_probs = np.empty((len(lane_starts), LANE_TOKENS))
        for offset in range(1 - self._order, LANE_TOKENS):
            states, step_log_probs = self.step(
                states, tokens.take(lane_starts + offset, mode="clip")
            )
            if offset >= 0:
                log_probs[:, offset] = step_log_probs
        return log_probs.ravel()[: len(tokens)]
