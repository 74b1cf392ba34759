"""Seekable token file format: one zstandard frame per document, indexed by a seek table at the end of the file.

    document frames   independent zstandard frames of little-endian token ids, 2 or 4 bytes each
    document index    a skippable frame: the token id width, then each document's id and a non-null flag
    seek table        a skippable frame: compressed size, uncompressed size and checksum per prior frame; a footer

The seek table follows the public zstandard seekable format, and any zstandard tool can decompress a file into
the raw stream of token ids.
"""

from __future__ import annotations

import struct
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

from roomnights.llm.batches import lengths_to_offsets

# Magic numbers for the two skippable frames and the footer, plus the footer's checksum flag.
_INDEX_MAGIC = 0x184D2A50
_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80

_SKIPPABLE_HEADER = struct.Struct("<II")
_FOOTER = struct.Struct("<IBI")
_FRAME_ENTRY_DTYPE = np.dtype(
    [("stored", "<u4"), ("plain", "<u4"), ("checksum", "<u4")]
)
_DOCUMENT_ENTRY_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?")])


class CorruptTokenFile(ValueError):
    """Raised when a token file is truncated or fails checksum validation."""


class TokenFileWriter:
    """Streams documents to ``sink``, keeping only their index and seek table entries in memory."""

    def __init__(self, sink: BinaryIO, id_bytes: int, level: int = 3) -> None:
        self._sink, self._id_bytes = sink, id_bytes
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._frames: list[tuple[int, int, int]] = []
        self.doc_ids: list[int | None] = []
        self.n_tokens = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        uncompressed = ids.astype(f"<u{self._id_bytes}").tobytes()
        self._write_frame(self._compressor.compress(uncompressed), uncompressed)
        self.doc_ids.append(doc_id)
        self.n_tokens += len(ids)

    def finish(self) -> None:
        documents = np.array(
            [(doc_id or 0, doc_id is not None) for doc_id in self.doc_ids],
            _DOCUMENT_ENTRY_DTYPE,
        )
        index = bytes([self._id_bytes]) + documents.tobytes()
        self._write_frame(
            _pack_skippable_frame(
                _INDEX_MAGIC, index + _checksum(index).to_bytes(4, "little")
            ),
            b"",
        )
        footer = _FOOTER.pack(len(self._frames), _HAS_CHECKSUMS, _FOOTER_MAGIC)
        self._sink.write(
            _pack_skippable_frame(
                _TABLE_MAGIC,
                np.array(self._frames, _FRAME_ENTRY_DTYPE).tobytes() + footer,
            )
        )

    def _write_frame(self, frame: bytes, uncompressed: bytes) -> None:
        self._sink.write(frame)
        self._frames.append((len(frame), len(uncompressed), _checksum(uncompressed)))


class TokenFileReader:
    """Loads a file's seek table and document index eagerly, and reads document frames on demand."""

    def __init__(self, source: BinaryIO, size: int) -> None:
        self._source = source
        self._decompressor = zstandard.ZstdDecompressor()
        n_frames, flags, magic = _FOOTER.unpack(
            self._read(size - _FOOTER.size, _FOOTER.size)
        )
        if (flags, magic) != (_HAS_CHECKSUMS, _FOOTER_MAGIC) or not n_frames:
            raise CorruptTokenFile("The file does not end with a seek table.")
        table_bytes = n_frames * _FRAME_ENTRY_DTYPE.itemsize
        self._frames = np.frombuffer(
            self._read(size - _FOOTER.size - table_bytes, table_bytes),
            _FRAME_ENTRY_DTYPE,
        )
        self._offsets = lengths_to_offsets(self._frames["stored"])

        index_frame = self._stored(n_frames - 1)
        index = index_frame[_SKIPPABLE_HEADER.size : -4]
        checksum = int.from_bytes(index_frame[-4:], "little")
        if _checksum(index) != checksum:
            raise CorruptTokenFile("The document index fails its checksum.")
        self._id_type = np.dtype(f"<u{index[0]}")
        self.documents = np.frombuffer(index[1:], _DOCUMENT_ENTRY_DTYPE)
        self.token_bounds = lengths_to_offsets(
            self._frames["plain"][:-1] // self._id_type.itemsize
        )

    def ids(self, frame_index: int) -> np.ndarray:
        """Return the token ids of the document at ``frame_index``."""
        try:
            uncompressed = self._decompressor.decompress(self._stored(frame_index))
        except zstandard.ZstdError as error:
            raise CorruptTokenFile(
                f"Frame {frame_index} cannot be decompressed."
            ) from error
        if _checksum(uncompressed) != self._frames["checksum"][frame_index]:
            raise CorruptTokenFile(f"Frame {frame_index} fails its checksum.")
        return np.frombuffer(uncompressed, self._id_type)

    def _stored(self, frame_index: int) -> bytes:
        return self._read(
            int(self._offsets[frame_index]), int(self._frames["stored"][frame_index])
        )

    def _read(self, offset: int, length: int) -> bytes:
        if offset < 0:
            raise CorruptTokenFile("The file is shorter than its seek table.")
        self._source.seek(offset)
        return self._source.read(length)


def _pack_skippable_frame(magic: int, content: bytes) -> bytes:
    return _SKIPPABLE_HEADER.pack(magic, len(content)) + content


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
