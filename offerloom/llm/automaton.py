"""An Aho-Corasick automaton over word ids, stored in flat arrays at 16 bytes per state.

States are numbered breadth-first, and within a level by parent and symbol. This keeps their
incoming edges sorted, so the goto function is a binary search and needs no child table.
Construction and scanning are both vectorized across states.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Symbol for out-of-vocabulary words. It always transitions to the root, state 0.
UNKNOWN = 0

_SYMBOLS_PER_LANE = 256
_STATE_BATCH_SIZE = 1 << 18


class Automaton:
    """Matches the patterns ``symbols[start:start + length]`` against a stream of symbols.

    Identical patterns are deduplicated. ``pattern_of`` maps each input pattern to its pattern id,
    and ``lengths`` maps each pattern id to its length.
    """

    def __init__(self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        self._alphabet = np.int64(symbols.max(initial=UNKNOWN)) + 1
        self._depth = int(lengths.max(initial=1))
        states = np.zeros(len(starts), np.int64)
        levels = [np.array([-1])]
        for depth in range(self._depth):
            active = lengths > depth
            edge_keys = (
                states[active] * self._alphabet + symbols[starts[active] + depth]
            )
            edges, child_idx = np.unique(edge_keys, return_inverse=True)
            states[active] = sum(map(len, levels)) + child_idx
            levels.append(edges)
        self._from_root = np.zeros(self._alphabet, np.int32)
        self._from_root[levels[1]] = 1 + np.arange(len(levels[1]))
        level_ends = np.cumsum(list(map(len, levels))).tolist()
        self._edges = np.concatenate(levels)
        del levels

        terminals, first_idx, pattern_of = np.unique(
            states, return_index=True, return_inverse=True
        )
        self.pattern_of = pattern_of.astype(np.int32)
        self.lengths = lengths[first_idx].astype(np.int32)
        self._longest_match = np.full(len(self._edges), -1, np.int32)
        self._longest_match[terminals] = np.arange(len(terminals))
        self._link_states(level_ends)
        self._next_shorter = self._longest_match[self._failure[terminals]]

    def _link_states(self, level_ends: list[int]) -> None:
        """Build failure links to each state's longest proper suffix, and inherit its matches."""
        self._failure = np.zeros(len(self._edges), np.int32)
        for level_start, level_end in pairwise(level_ends[1:]):
            for start in range(level_start, level_end, _STATE_BATCH_SIZE):
                states = slice(start, min(start + _STATE_BATCH_SIZE, level_end))
                parents, symbols = np.divmod(self._edges[states], self._alphabet)
                suffixes = self._failure[states] = self._step(
                    self._failure[parents], symbols
                )
                matches = self._longest_match[states]
                self._longest_match[states] = np.where(
                    matches < 0, self._longest_match[suffixes], matches
                )

    def _step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return the next state for each symbol, following failure links where no edge exists."""
        next_states = self._from_root[symbols]
        lanes = np.flatnonzero((states != 0) & (symbols != UNKNOWN))
        states = states[lanes]
        while len(lanes):
            edge_keys = states * self._alphabet + symbols[lanes]
            children = np.searchsorted(self._edges, edge_keys, "right") - 1
            found = self._edges[children] == edge_keys
            next_states[lanes[found]] = children[found]
            states = self._failure[states]
            pending = ~found & (states != 0)
            lanes, states = lanes[pending], states[pending]
        return next_states

    def matches(self, stream: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield exclusive end offsets and pattern ids of matches, longest first at each offset.

        The stream is split into lanes that are scanned in parallel. A state depends on at most as
        many symbols as the longest pattern, so lanes overlap just enough to cover that length.
        """
        overlap = self._depth - 1
        n_lanes = len(stream) // _SYMBOLS_PER_LANE + 1
        padded = np.pad(stream, (overlap, n_lanes * _SYMBOLS_PER_LANE - len(stream)))
        lanes = sliding_window_view(padded, overlap + _SYMBOLS_PER_LANE)[
            ::_SYMBOLS_PER_LANE
        ]
        state_history = [np.zeros(n_lanes, np.int32)]
        for symbols in np.ascontiguousarray(lanes.T):
            state_history.append(self._step(state_history[-1], symbols))
        states = np.stack(state_history[-_SYMBOLS_PER_LANE:]).T.ravel()[: len(stream)]

        ends = np.arange(1, len(stream) + 1)
        patterns = self._longest_match[states]
        while (found := patterns >= 0).any():
            ends, patterns = ends[found], patterns[found]
            yield ends, patterns
            patterns = self._next_shorter[patterns]
