"""Binary file format that stores token ids as compressed bit or byte planes.

Token ids are split into fixed-size blocks. Each block is transposed into planes, each holding the same
bit or byte of every id in the block, and each plane is compressed independently with Zstandard. With a
small vocabulary, the high-order planes compress to almost nothing. All numbers are little-endian:

    planes       block by block, lowest plane first, each a Zstandard frame with a checksum
    chunk index  int64 start offset of each plane, followed by the end offset of the last
    documents    int64 id, int64 token count, and a validity byte that is 0 if the id is null
    footer       int64 token count, int64 document count, int32 ids per block, int32 bits per plane, "IDPLANE1"
"""

import struct
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard

from orderloom.llm.tokenizing import TOKEN_ID_DTYPE

_MAGIC = b"IDPLANE1"
_FOOTER = struct.Struct("<qqii8s")
_OFFSET_DTYPE = np.dtype("<i8")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("n_tokens", "<i8"), ("named", "?")])


@dataclass(frozen=True)
class PlaneLayout:
    """Block size in token ids and plane width in bits (1 or 8)."""

    block_ids: int = 2**16
    plane_bits: int = 8

    def __post_init__(self):
        if self.block_ids < 1 or self.plane_bits not in (1, 8):
            raise ValueError("block_ids must be positive, and plane_bits 1 or 8")

    @property
    def planes(self) -> int:
        return 8 * TOKEN_ID_DTYPE.itemsize // self.plane_bits

    def split(self, token_ids: np.ndarray) -> np.ndarray:
        """Transpose a block of token ids into planes, one per row."""
        planes = token_ids.view(np.uint8).reshape(-1, TOKEN_ID_DTYPE.itemsize).T
        if self.plane_bits == 1:
            planes = np.packbits(
                np.unpackbits(planes, axis=0, bitorder="little"), axis=1
            )
        return np.ascontiguousarray(planes)

    def merge(self, planes: np.ndarray) -> np.ndarray:
        """Reconstruct a block's token ids. Bit planes pad a file's last block with up to seven zeros."""
        if self.plane_bits == 1:
            planes = np.packbits(
                np.unpackbits(planes, axis=1), axis=0, bitorder="little"
            )
        return np.stack(planes, axis=1).view(TOKEN_ID_DTYPE).ravel()[: self.block_ids]


class PlaneWriter:
    """Writes documents to a stream, buffering less than one block of token ids between calls."""

    def __init__(self, stream: pa.NativeFile, layout: PlaneLayout):
        self.n_tokens = 0
        self.n_documents = 0
        self._stream = stream
        self._layout = layout
        self._compressor = zstandard.ZstdCompressor(level=3, write_checksum=True)
        self._waiting = np.empty(0, TOKEN_ID_DTYPE)
        self._offsets = [0]
        self._documents = bytearray()

    def add(self, doc_ids: pa.Array, token_ids: np.ndarray, bounds: np.ndarray) -> None:
        """Append documents, where document ``i`` consists of ``token_ids[bounds[i]:bounds[i + 1]]``."""
        columns = [doc_ids.fill_null(0), np.diff(bounds), doc_ids.is_valid()]
        self._documents += np.rec.fromarrays(
            list(map(np.asarray, columns)), _DOCUMENT_DTYPE
        ).tobytes()
        self.n_documents += len(doc_ids)
        self.n_tokens += len(token_ids)
        self._waiting = np.concatenate([self._waiting, token_ids])
        while len(self._waiting) >= self._layout.block_ids:
            self._write_block()

    def finish(self) -> None:
        """Flush the last block, then write the indexes and the footer."""
        if len(self._waiting):
            self._write_block()
        layout = self._layout
        footer = _FOOTER.pack(
            self.n_tokens, self.n_documents, layout.block_ids, layout.plane_bits, _MAGIC
        )
        self._stream.write(
            np.array(self._offsets, _OFFSET_DTYPE).tobytes() + self._documents + footer
        )

    def _write_block(self) -> None:
        block, self._waiting = np.split(self._waiting, [self._layout.block_ids])
        for plane in self._layout.split(block):
            self._offsets.append(
                self._offsets[-1] + self._stream.write(self._compressor.compress(plane))
            )


class PlaneReader:
    """Random-access reader for a token file. Document ``i`` spans tokens ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        footer_offset = file.size() - _FOOTER.size
        footer = file.read_at(_FOOTER.size, max(0, footer_offset))
        if footer_offset < 0 or not footer.endswith(_MAGIC):
            raise ValueError("not a complete token file")
        n_tokens, n_documents, block_size, plane_bits, _ = _FOOTER.unpack(footer)
        self.layout = PlaneLayout(block_size, plane_bits)

        n_offsets = -(-n_tokens // block_size) * self.layout.planes + 1
        index_size = (
            n_offsets * _OFFSET_DTYPE.itemsize + n_documents * _DOCUMENT_DTYPE.itemsize
        )
        indexes = file.read_at(index_size, footer_offset - index_size)
        self._offsets = np.frombuffer(indexes, _OFFSET_DTYPE, n_offsets)
        documents = np.frombuffer(
            indexes, _DOCUMENT_DTYPE, n_documents, self._offsets.nbytes
        )
        self.doc_ids = pa.array(documents["doc_id"].copy(), mask=~documents["named"])
        self.bounds = np.append(0, np.cumsum(documents["n_tokens"]))

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``[start, stop)``, reading only the blocks that contain them."""
        block_size = self.layout.block_ids
        n_planes = self.layout.planes
        start_block = start // block_size
        stop_block = -(-stop // block_size)
        offsets = self._offsets[
            start_block * n_planes : stop_block * n_planes + 1
        ].tolist()
        compressed = memoryview(
            self._file.read_at(offsets[-1] - offsets[0], offsets[0])
        )
        decompress = zstandard.ZstdDecompressor().decompress
        planes = [
            np.frombuffer(
                decompress(compressed[begin - offsets[0] : end - offsets[0]]), np.uint8
            )
            for begin, end in zip(offsets, offsets[1:])
        ]
        blocks = [
            self.layout.merge(np.array(planes[i : i + n_planes]))
            for i in range(0, len(planes), n_planes)
        ]
        base_offset = start_block * block_size
        return np.concatenate([np.empty(0, TOKEN_ID_DTYPE), *blocks])[
            start - base_offset : stop - base_offset
        ]
