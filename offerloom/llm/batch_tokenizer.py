"""Batch wrapper for a ``tokenizers`` tokenizer that caches the token ids of each distinct word."""

import json
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Configuration of a lowercasing word tokenizer. It guarantees that no token spans whitespace or
# a letter-to-punctuation boundary, and that encoding is case-insensitive for ASCII letters.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_SPLITTER = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}

_LETTER, _STOP, _SPACE = 1, 2, 3
_BYTE_CLASSES = bytes(
    _LETTER * char.isalpha() + _STOP * (char in b".,;:!?") + _SPACE * char.isspace()
    for char in (bytes([byte]) for byte in range(256))
)

_CACHE_SIZE = 680_000


def _supports_per_word_encoding(config: dict) -> bool:
    added_tokens = [token["content"] for token in config["added_tokens"]]
    return (
        (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers", [])[:1]
        == [_WORD_SPLITTER]
        and all(
            name == f"<|{name[2:-2]}|>" and name[2:-2].isalpha()
            for name in added_tokens
        )
    )


def _lowercase_if_safe(text: bytes) -> bytes:
    """Lowercase ASCII, unless that could create a special token or affect accent composition."""
    return text if b"<|" in text or b"\xcc" in text or b"\xcd" in text else text.lower()


class BatchTokenizer:
    """Encodes texts as ``tokenizers`` does, without added special tokens, truncation or padding.

    If the tokenizer is known to encode words independently, only uncached words are passed to it.
    Otherwise, each text is encoded in full.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_words = _supports_per_word_encoding(json.loads(tokenizer_json))
        self._known: dict[str, bytes] = {}
        max_id = max(self._tokenizer.get_vocab().values())
        self.id_type = np.dtype("<u2" if max_id < 2**16 else "<u4")

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        """Return each text's token ids, packed as ``id_type``. Invalid UTF-8 is read as U+FFFD."""
        decoded = (text.decode(errors="replace") for text in texts)
        if self._by_words:
            return self._encode_by_words(
                [_lowercase_if_safe(text.encode()) for text in decoded]
            )
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False) for text in decoded
        )
        return [
            np.array(encoding.ids, self.id_type).tobytes() for encoding in encodings
        ]

    def _encode_by_words(self, texts: list[bytes]) -> list[bytes]:
        joined = b"".join(texts)
        text_offsets = np.cumsum([0, *map(len, texts)])
        classes = np.frombuffer(joined.translate(_BYTE_CLASSES), np.uint8)
        is_boundary = np.zeros(len(joined) + 1, bool)
        is_boundary[1:-1] = (classes[1:] == _SPACE) | (classes[1:] == _STOP) & (
            classes[:-1] == _LETTER
        )
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)

        buffers = pa.py_buffer(word_offsets), pa.py_buffer(joined)
        words = pa.LargeStringArray.from_buffers(len(word_offsets) - 1, *buffers)
        words = pc.ascii_ltrim_whitespace(words).dictionary_encode()
        packed = pa.array(
            self._look_up(words.dictionary.to_pylist()), pa.large_binary()
        )
        _, offsets, ids = packed.take(words.indices).buffers()
        id_offsets = np.frombuffer(offsets, np.int64)[
            np.searchsorted(word_offsets, text_offsets)
        ].tolist()
        return [
            ids[start:end].to_pybytes()
            for start, end in zip(id_offsets, id_offsets[1:])
        ]

    def _look_up(self, words: list[str]) -> list[bytes]:
        results = list(map(self._known.get, words))
        cache_misses = [i for i, ids in enumerate(results) if ids is None]
        encoding = self._tokenizer.encode(
            [words[i] for i in cache_misses],
            is_pretokenized=True,
            add_special_tokens=False,
        )
        ids = np.array(encoding.ids, self.id_type).tobytes()
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(cache_misses) + 1))
        offsets = (offsets * self.id_type.itemsize).tolist()
        # Evict the newest entries first, since frequent words tend to be cached early.
        for _ in range(
            min(len(self._known), len(self._known) + len(cache_misses) - _CACHE_SIZE)
        ):
            self._known.popitem()
        for i, start, end in zip(cache_misses, offsets, offsets[1:]):
            results[i] = self._known[words[i]] = ids[start:end]
        return results
