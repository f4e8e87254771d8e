"""Byte-pair encoding (BPE) by dynamic programming over prefixes.

A token sequence is a valid BPE encoding if and only if every adjacent pair is a valid encoding of
its own bytes. Of the tokens that are suffixes of a given prefix, exactly one is therefore
compatible with the last token of the preceding prefix. A table of these last tokens represents
the encoding of every prefix: it is read by backtracking, and is append-only as the text grows.
"""

import base64
import re
from array import array
from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
import regex

from offerloom.llm.tasks import BoundedCache

# Pre-tokenization pattern for GPT-2-style byte-level BPE. Each piece is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and numbers that were assigned after Unicode 16. tiktoken splits them off as symbols.
_AFTER_UNICODE_16 = (
    r"\u0558\u058B-\u058C\u088F\u0C5C\u0CDC\u208F\u209D-\u209F\uA7CE-\uA7CF\uA7D2\uA7D4"
    r"\uA7DD\uA7E2\uA7F1\uAB6C-\uAB6D\U000107BB-\U000107BF\U00010940-\U00010959"
    r"\U00010EC5-\U00010EC7\U00010ED9-\U00010EEE\U00011B0A\U00011DB0-\U00011DDB"
    r"\U00011DE0-\U00011DE9\U00011DF1\U0001246F\U00012475-\U0001247F\U00012550-\U00012686"
    r"\U00016EA0-\U00016EB8\U00016EBB-\U00016ED3\U00016FF2-\U00016FF6\U000187F8-\U000187FF"
    r"\U00018CD6-\U00018CDA\U00018D09-\U00018D20\U00018D80-\U00018DF2\U00018E00-\U00019191"
    r"\U000191A0-\U000191D2\U0001B123-\U0001B128\U0001B168\U0001D6A6\U0001DF1F-\U0001DF24"
    r"\U0001DF2B-\U0001DF81\U0001DF90-\U0001DF96\U0001DFCD-\U0001DFFF\U0001E6C0-\U0001E6DE"
    r"\U0001E6E0-\U0001E6E2\U0001E6E4-\U0001E6E5\U0001E6E7-\U0001E6ED\U0001E6F0-\U0001E6F4"
    r"\U0001E6FE-\U0001E6FF\U0002B73A-\U0002B73F\U0002B81E\U0002CEA2-\U0002CEAD"
    r"\U000323B0-\U00033479\U0003D000-\U0003FC3F"
)

_AFTER_UNICODE_16_RE = re.compile(rf"[\u0558-\U0010FFFF](?<=[{_AFTER_UNICODE_16}])")
_SPLIT_RE = regex.compile(SPLIT_PATTERN)
# The start of a whitespace run is always a piece boundary, regardless of the surrounding text.
_NEXT_SAFE_BOUNDARY_RE = regex.compile(r"(?<=\S)\s")
_LAST_SAFE_BOUNDARY_RE = regex.compile(r"(?<=\S)\s", regex.REVERSE)

_CACHE_SIZE = 680_000
_PREFIX_BYTES = 7


def pretokenize(text: str) -> list[str]:
    """Split text into :data:`SPLIT_PATTERN` matches using Unicode 16 character classes."""
    if not _AFTER_UNICODE_16_RE.search(text):
        return _SPLIT_RE.findall(text)
    return [
        text[slice(*match.span())]
        for match in _SPLIT_RE.finditer(_AFTER_UNICODE_16_RE.sub("?", text))
    ]


class PrefixEncoder:
    """BPE encoder and decoder for a rank file with one base64 token and its rank per line."""

    def __init__(self, rank_file: str):
        lines = (line.split() for line in rank_file.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary needs a token for every byte.")
        self._stride = max(self.tokens) + 1
        self._lengths = [
            len(self.tokens.get(rank, b"")) for rank in range(self._stride)
        ]
        self._spellings = pa.array(
            map(self.tokens.get, range(self._stride)), pa.large_binary()
        )

        # The matcher state is the longest suffix of the text that is a prefix of some token.
        token_prefixes = {
            token[:n] for token in self.ranks for n in range(len(token) + 1)
        }
        self._beginnings = sorted(token_prefixes)
        self._steps = BoundedCache(self._step, _CACHE_SIZE)
        self._endings = BoundedCache(self._tokens_ending, _CACHE_SIZE)
        self._pairs = BoundedCache(self._compatible, _CACHE_SIZE)
        self._openings = BoundedCache(self._open_piece, _CACHE_SIZE // 4)
        self._encoded = BoundedCache(self._encode_piece, _CACHE_SIZE)

    def encode(self, text: str) -> np.ndarray:
        """Encode text as token ids."""
        pieces = pretokenize(text)
        return np.frombuffer(b"".join(map(self._encoded.__getitem__, pieces)), np.int32)

    def decode(self, ids: Sequence[int]) -> bytes:
        """Decode token ids to bytes. Raises IndexError for an out-of-vocabulary id."""
        token_bytes = self._spellings.take(pa.array(ids, pa.int32()))
        if token_bytes.null_count:
            raise IndexError("A token id is not in the vocabulary.")
        return token_bytes.buffers()[2].to_pybytes()

    def last_tokens(self, piece: bytes, cached: Sequence[int] = ()) -> list[int]:
        """Return the last token of every prefix of a piece, resuming after ``cached`` entries."""
        table, state = list(cached), 0
        for byte in piece[: len(table)]:
            state = self._steps[state << 8 | byte]
        self._extend(table, state, piece[len(table) :])
        return table

    def read_table(self, table: Sequence[int]) -> list[int]:
        """Backtrack through a last-token table to recover the token ids."""
        ids, end, lengths = [], len(table), self._lengths
        while end:
            ids.append(token := table[end - 1])
            end -= lengths[token]
        return ids[::-1]

    def edit(
        self, text: str, table: Sequence[int], start: int, end: int, replacement: str
    ) -> tuple[str, list[int], int]:
        """Replace ``text[start:end]`` and incrementally update its per-byte last-token table.

        Returns the new text, its table, and the number of recomputed entries. Recomputation runs
        from the edit, or the start of a piece whose boundaries change, to the next whitespace.
        """
        prev_boundary = _LAST_SAFE_BOUNDARY_RE.search(text, 0, start)
        next_boundary = _NEXT_SAFE_BOUNDARY_RE.search(text, end + 1)
        left = prev_boundary.start() if prev_boundary else 0
        right = next_boundary.start() if next_boundary else len(text)
        offset = len(text[:left].encode())
        edit_offset = len(text[:start].encode())
        old_sizes = (len(piece.encode()) for piece in pretokenize(text[left:right]))
        old_boundaries = list(accumulate(old_sizes, initial=offset))
        old_ends = dict(zip(old_boundaries, old_boundaries[1:]))

        new_table, n_recomputed = list(table[:offset]), 0
        for piece in pretokenize(text[left:start] + replacement + text[end:right]):
            pos, piece_bytes = len(new_table), piece.encode()
            cached = table[
                pos : min(old_ends.get(pos, pos), edit_offset, pos + len(piece_bytes))
            ]
            new_table += self.last_tokens(piece_bytes, cached)
            n_recomputed += len(piece_bytes) - len(cached)
        new_table += table[old_boundaries[-1] :]
        return text[:start] + replacement + text[end:], new_table, n_recomputed

    def _extend(self, table: list[int], state: int, new_bytes: bytes) -> int:
        """Append entries for ``new_bytes`` to a piece's table and return the new matcher state."""
        transitions = self._steps
        suffix_tokens = self._endings
        compatible = self._pairs
        stride = self._stride
        for prefix_length, byte in enumerate(new_bytes, len(table) + 1):
            state = transitions[state << 8 | byte]
            for token, length in suffix_tokens[state]:
                if (
                    length == prefix_length
                    or compatible[table[-length] * stride + token]
                ):
                    table.append(token)
                    break
        return state

    def _open_piece(self, prefix: bytes) -> tuple[int, ...]:
        """Return the matcher state and table for a short prefix, which many pieces share."""
        table = []
        return self._extend(table, 0, prefix), *table

    def _encode_piece(self, piece: str) -> bytes:
        piece_bytes = piece.encode()
        if piece_bytes in self.ranks:
            return array("i", [self.ranks[piece_bytes]]).tobytes()
        state, *table = self._openings[piece_bytes[:_PREFIX_BYTES]]
        self._extend(table, state, piece_bytes[_PREFIX_BYTES:])
        return array("i", self.read_table(table)).tobytes()

    def _step(self, state_and_byte: int) -> int:
        suffix = self._beginnings[state_and_byte >> 8] + bytes([state_and_byte & 255])
        while (
            self._beginnings[state := bisect_right(self._beginnings, suffix) - 1]
            != suffix
        ):
            suffix = suffix[1:]
        return state

    def _tokens_ending(self, state: int) -> tuple[tuple[int, int], ...]:
        """Return (id, length) for a state's suffix tokens reachable by merges, longest first."""
        matched = self._beginnings[state]
        suffixes = (
            matched[start:]
            for start in range(len(matched))
            if matched[start:] in self.ranks
        )
        return tuple(
            (self.ranks[s], len(s)) for s in suffixes if self._merges_into([s])
        )

    def _compatible(self, pair: int) -> bool:
        return self._merges_into(
            [self.tokens[token] for token in divmod(pair, self._stride)]
        )

    def _merges_into(self, tokens: list[bytes]) -> bool:
        """Check whether running BPE on the bytes of one or two tokens reproduces those tokens."""
        token_bytes = b"".join(tokens)
        get_rank = self.ranks.get
        no_merge = self._stride
        parts = [token_bytes[i : i + 1] for i in range(len(token_bytes))]
        merge_ranks = [
            get_rank(left + right, no_merge) for left, right in zip(parts, parts[1:])
        ]
        while merge_ranks and (min_rank := min(merge_ranks)) != no_merge:
            i = merge_ranks.index(min_rank)
            parts[i] += parts.pop(i + 1)
            del merge_ranks[i]
            if i:
                merge_ranks[i - 1] = get_rank(parts[i - 1] + parts[i], no_merge)
            if i < len(merge_ranks):
                merge_ranks[i] = get_rank(parts[i] + parts[i + 1], no_merge)
        return parts == tokens
