"""Prefix-free parsing and suffix sorting on NumPy arrays.

A *trigger* is a fixed-length window selected by a rolling hash. A *phrase* runs from one trigger
to the end of the next. No phrase suffix that contains its closing trigger is a proper prefix of
another, so corpus suffixes can be ordered by their phrase suffixes, with ties broken by the rest
of their parses (Boucher et al., "Prefix-free parsing for building big BWTs", 2019).
"""

from collections.abc import Sequence
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_CHUNK_BYTES = 1 << 16


def find_triggers(text: bytes, window: int) -> np.ndarray:
    """Return the start offsets of windows whose minimum rolling hash is their first or last.

    The rule depends only on the window's contents and matches at least one of any ``window``
    consecutive offsets. Phrase length is therefore bounded, even in periodic text.
    """
    chunk_triggers = [
        start
        + _find_chunk_triggers(text[start : start + _CHUNK_BYTES + window - 1], window)
        for start in range(0, len(text) - window + 1, _CHUNK_BYTES)
    ]
    return np.concatenate(chunk_triggers) if chunk_triggers else np.empty(0, np.int64)


def _find_chunk_triggers(text: bytes, window: int) -> np.ndarray:
    ngram_size = min(8, window // 2)
    ngrams_per_window = window - ngram_size + 1
    words = np.ndarray(len(text) - ngram_size + 1, "<u8", text + bytes(8), strides=1)
    hashes = (
        (words << np.uint64(64 - 8 * ngram_size)) * _HASH_MULTIPLIER >> np.uint64(32)
    ).astype(np.uint32)
    rolling_min, width = hashes, 1
    while width < ngrams_per_window:
        step = min(width, ngrams_per_window - width)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width = width + step
    return np.flatnonzero(
        np.minimum(hashes[: len(rolling_min)], hashes[ngrams_per_window - 1 :])
        == rolling_min
    )


class Parse(NamedTuple):
    """Phrases from a batch of texts, limited to those where a substring of a given length starts.

    Offsets index into ``joined``, the concatenation of the texts.
    """

    joined: bytes
    text: np.ndarray
    text_start: np.ndarray
    text_end: np.ndarray
    first_start: np.ndarray
    closing_trigger: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes], substring_bytes: int, window: int) -> "Parse":
        joined = b"".join(texts)
        offsets = np.cumsum([0, *map(len, texts)])
        triggers = find_triggers(joined, window)
        text_ids = np.searchsorted(offsets, triggers, "right") - 1
        first_starts = np.maximum(np.r_[0, triggers + 1][:-1], offsets[text_ids])
        # This also drops triggers that cross into the next text, as no full substring fits there.
        is_valid = first_starts + substring_bytes <= offsets[text_ids + 1]
        text_ids = text_ids[is_valid]
        return cls(
            joined,
            text_ids,
            offsets[text_ids],
            offsets[text_ids + 1],
            first_starts[is_valid],
            triggers[is_valid],
        )

    def trigger_hashes(self, window: int) -> np.ndarray:
        """Hash each closing trigger by sampling up to eight of its 64-bit words."""
        word_bytes = min(8, window)
        words = np.ndarray(len(self.joined), "<u8", self.joined + bytes(8), strides=1)
        hashes = np.zeros(len(self.text), np.uint64)
        for offset in np.unique(np.linspace(0, window - word_bytes, 8, dtype=int)):
            hashes += words[self.closing_trigger + offset] << np.uint64(
                64 - 8 * word_bytes
            )
            hashes *= _HASH_MULTIPLIER
            hashes ^= hashes >> np.uint64(32)
        return hashes.view(np.int64)


def _to_padded_matrix(strings: Sequence[bytes], width: int) -> np.ndarray:
    return np.array(strings, f"S{width}").view(np.uint8).reshape(-1, width)


def split_phrases(texts: Sequence[bytes], window: int) -> list[list[bytes]]:
    """Split texts that start at a trigger into phrases. The last runs to the end of its text."""
    joined = b"".join(texts)
    offsets = np.cumsum([0, *map(len, texts)])
    triggers = find_triggers(joined, window)
    lower_bounds = np.searchsorted(triggers, offsets[:-1]).tolist()
    upper_bounds = np.searchsorted(
        triggers, offsets[1:] - window, side="right"
    ).tolist()
    parses = []
    for low, high, end in zip(lower_bounds, upper_bounds, offsets[1:].tolist()):
        starts = [*triggers[low:high].tolist(), end - window]
        parses.append(
            [
                joined[start : next_start + window]
                for start, next_start in pairwise(starts)
            ]
        )
    return parses


class ParseSuffixArray:
    """Suffix array over the parse, with longest common prefix (LCP) queries.

    Each suffix is passed as the text starting at its trigger and is sorted by the dictionary
    ranks of its phrases. LCP lengths are in bytes, since a common prefix can end mid-phrase.
    """

    def __init__(self, suffixes: Sequence[bytes], window: int):
        parses = split_phrases(suffixes, window)
        dictionary = {
            phrase: rank for rank, phrase in enumerate(sorted(set(chain(*parses))))
        }
        sequences = [[dictionary[phrase] for phrase in parse] for parse in parses]
        order = sorted(range(len(sequences)), key=sequences.__getitem__)
        self.rank = np.argsort(order)

        lengths = np.fromiter(map(len, suffixes), np.int64, len(suffixes))[order]
        rows = _to_padded_matrix(suffixes, lengths.max() + 1)[order]
        mismatches = rows[1:] != rows[:-1]
        mismatches[:, -1] = True
        lcp = np.minimum(
            mismatches.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1])
        )
        self.longest_match = np.maximum(np.r_[0, lcp], np.r_[lcp, 0])[self.rank]

        # Sparse table for range minimum queries: row k covers runs of 2**k adjacent LCP values.
        sparse_table = [lcp]
        for level in range(len(lcp).bit_length() - 1):
            sparse_table.append(
                np.minimum(sparse_table[-1], np.roll(sparse_table[-1], -(1 << level)))
            )
        self._minima = np.stack(sparse_table)

    def common_prefix(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each suffix pair's LCP length in bytes. ``left`` must sort before ``right``."""
        low, high = self.rank[left], self.rank[right]
        level = np.log2(high - low).astype(np.int64)
        return np.minimum(
            self._minima[level, low], self._minima[level, high - (1 << level)]
        )


def dictionary_suffix_ranks(
    phrases: Sequence[bytes], phrase_idx: np.ndarray, offset: np.ndarray
) -> np.ndarray:
    """Return the rank of each ``phrases[phrase_idx][offset:]`` in the dictionary's suffix array.

    Phrases are deduplicated first, so a repeated phrase is sorted only once. Equal suffixes of
    different phrases share a rank.
    """
    dictionary: dict[bytes, int] = {}
    dictionary_ids = np.array(
        [dictionary.setdefault(text, len(dictionary)) for text in phrases]
    )
    width = max(map(len, dictionary))
    positions, inverse = np.unique(
        dictionary_ids[phrase_idx] * 2 * width + offset, return_inverse=True
    )
    suffix_bytes = sliding_window_view(
        _to_padded_matrix(list(dictionary), 2 * width).ravel(), width
    )[positions]
    return np.unique(suffix_bytes.view(f"S{width}")[:, 0], return_inverse=True)[1][
        inverse
    ]


def sort_corpus_suffixes(
    phrases: Sequence[bytes],
    parse: ParseSuffixArray,
    phrase_idx: np.ndarray,
    offset: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the corpus suffixes that start at ``offset`` in the occurrences at ``phrase_idx``.

    ``parse`` holds the text after each of ``phrases``, starting at its closing trigger. Returns the
    sort order and, for each suffix after the first, whether its phrase suffix equals the previous.
    """
    ranks = dictionary_suffix_ranks(phrases, phrase_idx, offset)
    order = np.argsort(ranks * len(phrases) + parse.rank[phrase_idx])
    return order, np.diff(ranks[order]) == 0
