"""The `.warc.zst` container format (IIPC, Zstandard Compression for WARC Files 1.0).

Each record is a separate Zstandard frame. The frames share a dictionary, stored raw or compressed
in a skippable frame at the start of the file. Other skippable frames are ignored.
"""

import struct
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import zstandard

# Magic numbers in on-disk byte order. Skippable frames have 0x50 to 0x5F as their first byte.
FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
DICTIONARY_FRAME_MAGIC = b"\x5d\x2a\x4d\x18"
EMPTY_SKIPPABLE_FRAME = b"\x50\x2a\x4d\x18\x00\x00\x00\x00"

_DICTIONARY_BYTES = 64 << 10
_SEARCH_BYTES = 1 << 20
_RUN_LENGTH_BLOCK, _CHECKSUM_FLAG = 1, 0b100


class WarcError(ValueError):
    """Raised when part of an archive is malformed."""


class Frame(NamedTuple):
    """A byte range of an archive, with either its decompressed content or an error message."""

    offset: int
    size: int
    content: bytes | None
    error: str | None


def start_archive(
    samples: list[bytes], level: int
) -> tuple[bytes, zstandard.ZstdCompressor]:
    """Return an archive's dictionary frame (empty if there are too few samples) and compressor."""
    try:
        dictionary = zstandard.train_dictionary(_DICTIONARY_BYTES, samples, k=256, d=8)
    except zstandard.ZstdError:
        return b"", zstandard.ZstdCompressor(level, write_checksum=True)
    compressed = zstandard.ZstdCompressor(level, write_checksum=True).compress(
        dictionary.as_bytes()
    )
    frame = DICTIONARY_FRAME_MAGIC + struct.pack("<I", len(compressed)) + compressed
    return frame, zstandard.ZstdCompressor(level, dictionary, write_checksum=True)


class FrameReader:
    """Iterate over an archive's frames, reporting corrupt ones and resuming at the next frame."""

    def __init__(self, stream: BinaryIO, max_bytes: int):
        self._stream, self._max_bytes = stream, max_bytes
        self._decompressor = zstandard.ZstdDecompressor()

    def __iter__(self) -> Iterator[Frame]:
        while magic := self._stream.read(4):
            offset = self._stream.tell() - len(magic)
            try:
                if magic == FRAME_MAGIC:
                    frame = self._rest_of_frame()
                    yield Frame(offset, len(frame), self._decode(frame), None)
                elif magic == DICTIONARY_FRAME_MAGIC and offset == 0:
                    self._load_dictionary(self._skippable_content())
                elif magic[1:] == DICTIONARY_FRAME_MAGIC[1:] and magic[0] >> 4 == 5:
                    self._skippable_content()
                else:
                    raise WarcError("no Zstandard frame starts here")
            except (WarcError, zstandard.ZstdError) as error:
                yield Frame(
                    offset, self._seek_frame(offset + 1) - offset, None, str(error)
                )

    def _require_within_limit(self, size: int) -> None:
        if size > self._max_bytes:
            raise WarcError(f"frame holds more than {self._max_bytes} bytes")

    def _read(self, size: int) -> bytes:
        self._require_within_limit(size)
        if len(data := self._stream.read(size)) < size:
            raise WarcError("archive ends within a frame")
        return data

    def _skippable_content(self) -> bytes:
        return self._read(*struct.unpack("<I", self._read(4)))

    def _rest_of_frame(self) -> bytearray:
        """Read the current frame block by block, since frames don't store their compressed size."""
        frame = bytearray(FRAME_MAGIC + self._read(1))
        frame += self._read(zstandard.frame_header_size(frame) - len(frame))
        is_last_block = False
        while not is_last_block:
            frame += self._read(3)
            header = int.from_bytes(frame[-3:], "little")
            is_last_block = header & 1
            block_type = header >> 1 & 3
            block_size = header >> 3
            frame += self._read(1 if block_type == _RUN_LENGTH_BLOCK else block_size)
            self._require_within_limit(len(frame))
        return frame + self._read(4 if frame[4] & _CHECKSUM_FLAG else 0)

    def _decode(self, frame: bytes) -> bytes:
        self._require_within_limit(zstandard.frame_content_size(frame))
        return self._decompressor.decompress(frame, max_output_size=self._max_bytes)

    def _load_dictionary(self, content: bytes) -> None:
        dictionary_bytes = (
            self._decode(content) if content.startswith(FRAME_MAGIC) else content
        )
        dictionary = zstandard.ZstdCompressionDict(
            dictionary_bytes, zstandard.DICT_TYPE_FULLDICT
        )
        self._decompressor = zstandard.ZstdDecompressor(dictionary)

    def _seek_frame(self, position: int) -> int:
        """Seek to the next frame magic at or after `position`, or to EOF, and return the offset."""
        while True:
            self._stream.seek(position)
            data = self._stream.read(_SEARCH_BYTES + len(FRAME_MAGIC))
            if (magic_offset := data.find(FRAME_MAGIC)) >= 0:
                return self._stream.seek(position + magic_offset)
            if len(data) <= _SEARCH_BYTES:
                return position + len(data)
            position += _SEARCH_BYTES
