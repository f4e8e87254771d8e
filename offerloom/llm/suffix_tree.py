"""Constant-time longest common extension (LCE) queries using the suffix tree of a sequence.

The length of the longest common prefix of two suffixes is the string depth of their leaves' lowest
common ancestor. That ancestor is the minimum-depth node between the two leaves in the Euler tour,
a range minimum query that a sparse table answers in two lookups (Bender and Farach-Colton,
"The LCA problem revisited", 2000).
"""

from collections.abc import Sequence

import numpy as np

_ROOT = 0
_END = -1


def build_suffix_tree(symbols: Sequence[int]) -> tuple[list[dict[int, int]], list[int]]:
    """Build a suffix tree and return each internal node's children and string depth.

    Children are keyed by the first symbol of their edge. The last symbol must be a unique sentinel.
    Node 0 is the root, and the leaf for the suffix at index i is ``~i``. Uses Ukkonen's algorithm,
    which adds one symbol at a time and runs in linear time overall (Ukkonen, "On-line construction
    of suffix trees", 1995).
    """
    children = [{}]
    depth = [0]
    label_start = [0]
    suffix_link = [_ROOT]
    # The active point has path label symbols[start:end] and lies at or below ``node``.
    node = start = 0
    for end, symbol in enumerate(symbols):
        unlinked_node = _ROOT
        while start <= end:
            edges = children[node]
            first_symbol = symbols[start + depth[node]]
            match_length = end - start
            child = edges.get(first_symbol)
            if child is None:
                edges[first_symbol] = ~start
                suffix_link[unlinked_node], unlinked_node = node, _ROOT
            elif child > 0 and depth[child] <= match_length:
                node = child
                continue
            else:
                next_symbol = symbols[
                    (label_start[child] if child > 0 else ~child) + match_length
                ]
                if next_symbol == symbol:
                    suffix_link[unlinked_node] = node
                    break
                split_node = edges[first_symbol] = suffix_link[unlinked_node] = len(
                    children
                )
                children.append({next_symbol: child, symbol: ~start})
                depth.append(match_length)
                label_start.append(start)
                suffix_link.append(_ROOT)
                unlinked_node = split_node
            start += 1
            if node != _ROOT:
                node = suffix_link[node]
    return children, depth


def euler_tour(children: list[dict[int, int]]) -> np.ndarray:
    """Return the tree's Euler tour in symbol order. Clears the entries of ``children`` in place."""
    tour, stack = [], [_ROOT]
    while stack:
        node = stack.pop()
        tour.append(node)
        if node >= 0 and (edges := children[node]):
            children[node] = None
            for first_symbol in sorted(edges, reverse=True):
                stack += (node, edges[first_symbol])
    return np.array(tour)


class LongestCommonExtensions:
    """Index for common prefix lengths and suffix order in a sequence of non-negative integers.

    ``order`` holds a lexicographic sort key for each suffix, including the empty suffix.
    """

    def __init__(self, symbols: Sequence[int]):
        children, depth = build_suffix_tree([*symbols, _END])
        tour = euler_tour(children)
        leaf_positions = np.flatnonzero(tour < 0)
        self.order = np.empty_like(leaf_positions)
        self.order[~tour[leaf_positions]] = leaf_positions

        # Sparse table: row k holds the minimum depth in each range of 2**k tour positions.
        self._shallowest = np.empty((len(tour).bit_length(), len(tour)), np.int32)
        self._shallowest[0] = np.array(depth)[tour.clip(0)]
        self._shallowest[0, leaf_positions] = len(symbols) - ~tour[leaf_positions]
        for level, (prev_row, row) in enumerate(
            zip(self._shallowest, self._shallowest[1:])
        ):
            half = 1 << level
            n_ranges = len(tour) - (2 << level) + 1
            np.minimum(
                prev_row[:n_ranges], prev_row[half:][:n_ranges], out=row[:n_ranges]
            )

    def between(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the common prefix length of each pair of suffixes at ``left`` and ``right``."""
        left_pos = self.order[left]
        right_pos = self.order[right]
        start = np.minimum(left_pos, right_pos)
        end = np.maximum(left_pos, right_pos) + 1
        level = np.log2(end - start).astype(np.int64)
        return np.minimum(
            self._shallowest[level, start], self._shallowest[level, end - (1 << level)]
        )
