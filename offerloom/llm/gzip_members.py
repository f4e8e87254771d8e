"""Read a gzip file member by member, so that members after a corrupt one can be recovered."""

import io
import zlib
from collections.abc import Iterator
from typing import BinaryIO

CUT_OFF, CORRUPT = "cut off", "corrupt"

_MAGIC = b"\x1f\x8b\x08"
_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_BLOCK_BYTES = 16 * 1024
_RECOVERY_STEP_BYTES = 16


class GzipMember(io.RawIOBase):
    """Decompressed stream of the member at ``offset``. Bad data ends the stream without raising.

    After reading to EOF, ``damage`` indicates whether the member was truncated or corrupt.
    """

    def __init__(self, file: BinaryIO, offset: int):
        self.offset, self.damage = offset, None
        self._file, self._fetched = file, offset
        self._inflater = zlib.decompressobj(_GZIP_WINDOW)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while not (self._inflater.eof or self.damage):
            compressed = self._inflater.unconsumed_tail or self._fetch()
            try:
                content = self._inflater.decompress(compressed, len(buffer))
            except zlib.error:
                self.damage = CORRUPT
            else:
                if content:
                    buffer[: len(content)] = content
                    return len(content)
                if not compressed:
                    self.damage = CUT_OFF
        return 0

    @property
    def end(self) -> int:
        """The offset just past this member, valid once it has been fully read."""
        return self._fetched - len(self._inflater.unused_data)

    def opening(self) -> bytes:
        """Peek at the first few decompressed kilobytes, stopping early on bad data."""
        compressed = _read_block(self._file, self.offset)
        content = b""
        inflater = zlib.decompressobj(_GZIP_WINDOW)
        for start in range(0, len(compressed), _RECOVERY_STEP_BYTES):
            try:
                content += inflater.decompress(
                    compressed[start : start + _RECOVERY_STEP_BYTES]
                )
            except zlib.error:
                break
            if inflater.eof or len(content) >= _BLOCK_BYTES:
                break
        return content

    def _fetch(self) -> bytes:
        compressed = _read_block(self._file, self._fetched)
        self._fetched += len(compressed)
        return compressed


def _read_block(file: BinaryIO, offset: int) -> bytes:
    file.seek(offset)
    return file.read(_BLOCK_BYTES)


def _find_next_member(file: BinaryIO, offset: int, signature: bytes) -> int:
    """Return the offset of the next member whose content starts with ``signature``, or of EOF."""
    while len(block := _read_block(file, offset)) >= len(_MAGIC):
        magic_index = block.find(_MAGIC)
        if magic_index >= 0 and GzipMember(
            file, offset + magic_index
        ).opening().startswith(signature):
            return offset + magic_index
        offset += magic_index + 1 if magic_index >= 0 else len(block) - len(_MAGIC) + 1
    return offset + len(block)


def iter_members(file: BinaryIO, signature: bytes) -> Iterator[GzipMember]:
    """Yield the members of a seekable file. Read each one to EOF before requesting the next.

    Decompressing a damaged member may overrun into later members, so the search for the next one
    resumes one byte after the damaged member's start. The recovered member's content must start
    with ``signature``. Zero bytes between members are skipped as padding.
    """
    offset = 0
    while block := _read_block(file, offset):
        if padding := len(block) - len(block.lstrip(b"\0")):
            offset += padding
        else:
            yield (member := GzipMember(file, offset))
            offset = (
                _find_next_member(file, offset + 1, signature)
                if member.damage
                else member.end
            )
