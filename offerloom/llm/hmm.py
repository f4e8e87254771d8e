"""Forward-backward algorithm for a hidden Markov model, vectorised over a batch of sequences.

Forward probabilities are scaled to sum to 1 at every step. The product of the scale factors is
the exact likelihood of a sequence of any length, which avoids underflow (Rabiner, 1989).
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_INITIAL_SELF_TRANSITION_PROB = 0.8
# Pseudo-counts: a constant for every outcome, and a fraction of each symbol's count per state.
_PRIOR_COUNT = 0.01
_PRIOR_FRACTION = 0.002


class ExpectedCounts(NamedTuple):
    """Expected start, transition and emission counts for a set of sequences under a model."""

    starts: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray
    log10_likelihood: float


class _PackedSequences:
    """Sequences packed in time-major order, longest first, so each time step is one slice."""

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray):
        self.starts = np.cumsum(lengths) - lengths
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        offsets = np.concatenate([[0], np.cumsum(batch_sizes)])
        length_rank = np.argsort(np.argsort(-lengths))
        time_step = np.arange(len(symbols)) - np.repeat(self.starts, lengths)
        self.place = offsets[time_step] + np.repeat(length_rank, lengths)
        self.symbols = np.empty(len(symbols), np.int64)
        self.symbols[self.place] = symbols
        self.steps = list(map(slice, offsets[:-1].tolist(), offsets[1:].tolist()))


@dataclass(frozen=True)
class HiddenMarkovModel:
    """Start, transition (one row per state) and emission (one column per state) probabilities."""

    starts: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    @classmethod
    def initial(
        cls, frequencies: np.ndarray, n_states: int, seed: int
    ) -> "HiddenMarkovModel":
        """Initialise with likely self-transitions and randomly weighted symbol frequencies."""
        weights = np.random.default_rng(seed).dirichlet(
            np.full(n_states, 0.5), len(frequencies)
        )
        transitions = (
            _INITIAL_SELF_TRANSITION_PROB * np.eye(n_states)
            + (1 - _INITIAL_SELF_TRANSITION_PROB) / n_states
        )
        return cls.estimate(
            ExpectedCounts(
                np.ones(n_states), transitions, weights * frequencies[:, None], 0.0
            )
        )

    @classmethod
    def estimate(cls, counts: ExpectedCounts) -> "HiddenMarkovModel":
        """Run the Baum-Welch M-step, with smoothing to avoid zero probabilities."""
        emission_prior = _PRIOR_FRACTION * counts.emissions.sum(axis=1, keepdims=True)
        starts, transitions, emissions = (
            table + _PRIOR_COUNT
            for table in (
                counts.starts,
                counts.transitions,
                counts.emissions + emission_prior,
            )
        )
        return cls(
            starts / starts.sum(),
            transitions / transitions.sum(axis=1, keepdims=True),
            emissions / emissions.sum(axis=0),
        )

    def log10_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return log10 likelihoods of the concatenated sequences, which must be non-empty."""
        batch = _PackedSequences(symbols, lengths)
        _, scales = self._forward(batch)
        return np.add.reduceat(np.log10(scales[batch.place, 0]), batch.starts)

    def expected_counts(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> ExpectedCounts:
        """Run the Baum-Welch E-step."""
        batch = _PackedSequences(symbols, lengths)
        posterior, scales = self._forward(batch)
        evidence = self.emissions.take(batch.symbols, axis=0)
        evidence /= scales
        transition_weights = np.zeros_like(self.transitions)
        transitions_transposed = self.transitions.T.copy()
        for step, next_step in zip(batch.steps[-2::-1], batch.steps[:0:-1]):
            next_evidence = evidence[next_step]
            active_rows = slice(step.start, step.start + len(next_evidence))
            forward = posterior[active_rows]
            backward = next_evidence.dot(transitions_transposed)
            transition_weights += forward.T.dot(next_evidence)
            forward *= backward
            evidence[active_rows] *= backward
        emission_counts = [
            np.bincount(batch.symbols, state_probs, len(self.emissions))
            for state_probs in posterior.T
        ]
        return ExpectedCounts(
            posterior[batch.steps[0]].sum(axis=0),
            transition_weights * self.transitions,
            np.stack(emission_counts, axis=1),
            float(np.log10(scales).sum()),
        )

    def _forward(self, batch: _PackedSequences) -> tuple[np.ndarray, np.ndarray]:
        forward = self.emissions.take(batch.symbols, axis=0)
        scales = np.empty((len(forward), 1))
        ones = np.ones((len(self.starts), 1))
        predicted = self.starts[None, :]
        for step in batch.steps:
            current = forward[step]
            current *= predicted[: len(current)]
            current /= current.dot(ones, scales[step])
            predicted = current.dot(self.transitions)
        return forward, scales
