"""Length-delimited records with masked CRC-32C checksums, using TFRecord framing.

A frame consists of an 8-byte payload length, the length checksum, the payload and the payload
checksum. Integers are little-endian. Checksums are masked (rotated, then offset by a constant)
because a plain CRC is weak over data that itself contains CRCs.
"""

from collections.abc import Iterator, Sequence
from functools import cache
from typing import BinaryIO

import numpy as np

HEADER_BYTES, FOOTER_BYTES = 12, 4

# The reflected Castagnoli polynomial, and the constant added to a rotated checksum to mask it.
POLYNOMIAL = 0x82F63B78
MASK_DELTA = 0xA282EAD8

_BLOCK_BYTES = 128
_ALL_ONES = np.uint32(0xFFFFFFFF)


class CorruptRecord(ValueError):
    """Raised when a frame is truncated or fails length or checksum validation."""


@cache
def _zero_shift_table(level: int) -> np.ndarray:
    """Build the per-byte lookup table that advances a CRC register over 2**level zero bytes."""
    table = (
        np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    )
    if level:
        return _apply_zero_shift(_apply_zero_shift(table, level - 1), level - 1)
    for _ in range(8):
        table = (table >> 1) ^ (table & 1) * np.uint32(POLYNOMIAL)
    return table


def _apply_zero_shift(registers: np.ndarray, level: int) -> np.ndarray:
    a, b, c, d = (
        row.take(registers >> 8 * i & 255)
        for i, row in enumerate(_zero_shift_table(level))
    )
    return a ^ b ^ c ^ d


def _advance_registers(registers: np.ndarray, n_zeros: np.ndarray) -> np.ndarray:
    for level in range(int(n_zeros.max()).bit_length()):
        indices = np.flatnonzero(n_zeros >> level & 1)
        registers[indices] = _apply_zero_shift(registers[indices], level)
    return registers


def crc32c(messages: Sequence[bytes]) -> np.ndarray:
    """Compute the CRC-32C of each message.

    A CRC is linear and ignores leading zeros, so the blocks of all messages are checksummed in
    one vectorised pass. Each block's CRC is then advanced over the bytes that follow it.
    """
    lengths = np.fromiter(map(len, messages), np.int64, len(messages))
    padded = b"".join(
        bytes(_BLOCK_BYTES - len(message) % _BLOCK_BYTES) + message
        for message in messages
    )
    blocks = np.frombuffer(padded, "<u4").reshape(-1, _BLOCK_BYTES // 4)
    block_crcs = np.zeros(len(blocks), np.uint32)
    for words in np.ascontiguousarray(blocks.T):
        block_crcs = _apply_zero_shift(block_crcs ^ words, 2)
    n_blocks = lengths // _BLOCK_BYTES + 1
    ends = np.cumsum(n_blocks)
    trailing_bytes = (
        np.repeat(ends, n_blocks) - 1 - np.arange(len(blocks))
    ) * _BLOCK_BYTES
    message_crcs = np.bitwise_xor.reduceat(
        _advance_registers(block_crcs, trailing_bytes), ends - n_blocks
    )
    return (
        message_crcs
        ^ _advance_registers(np.full(len(messages), _ALL_ONES), lengths)
        ^ _ALL_ONES
    )


def masked_checksums(messages: Sequence[bytes]) -> list[bytes]:
    """Return the 4-byte masked CRC-32C of each message."""
    crcs = crc32c(messages)
    masked = (crcs >> 15 | crcs << 17) + np.uint32(MASK_DELTA)
    return [value.to_bytes(4, "little") for value in masked.tolist()]


def encode_frames(payloads: Sequence[bytes]) -> list[bytes]:
    """Encode each payload as a frame."""
    lengths = [len(payload).to_bytes(8, "little") for payload in payloads]
    frame_fields = zip(
        lengths, masked_checksums(lengths), payloads, masked_checksums(payloads)
    )
    return [b"".join(fields) for fields in frame_fields]


def decode_frames(frames: Sequence[bytes]) -> list[bytes]:
    """Return each frame's payload after validating its length and both checksums."""
    payloads = [frame[HEADER_BYTES:-FOOTER_BYTES] for frame in frames]
    if encode_frames(payloads) != list(frames):
        raise CorruptRecord("A record does not match its length or its checksums.")
    return payloads


def split_frames(stream: BinaryIO, n_bytes: int) -> Iterator[bytes]:
    """Split a stream of ``n_bytes`` into frames by length prefix, without validating checksums."""
    while n_bytes:
        header = stream.read(HEADER_BYTES)
        size = HEADER_BYTES + int.from_bytes(header[:8], "little") + FOOTER_BYTES
        if size > n_bytes:
            raise CorruptRecord("A record runs past the end of its file.")
        n_bytes -= size
        yield header + stream.read(size - HEADER_BYTES)
