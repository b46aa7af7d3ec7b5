"""The binary token file format, which requires only numpy to read.

A file is a sequence of blocks of whole documents. All integers are little-endian. Block layout:

=========  ==========================================================================
header     ``HFT1``, then three uint32: document count, data bytes, CRC-32 of the body
index      per document: int64 id, uint8 null flag (1 if null), uint32 token count
control    one byte per four tokens: two bits each, lowest first, for 1 to 4 data bytes
data       each token's frequency rank as a variable-length integer
=========  ==========================================================================

The control and data sections use Stream VByte (Lemire, Kurz and Rupp, 2018), with the last group of
four zero-padded. The 256 most frequent tokens in the corpus take one data byte each.
"""

import struct
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np

from holdfast.errors import DataError

INDEX_ENTRY_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("lacks_id", "?"), ("n_tokens", "<u4")]
)

_MAGIC = b"HFT1"
_HEADER_FORMAT = "<4sIII"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)

# Lookup table from each control byte to a mask of which bytes of its four uint32s are stored.
_EXTRA_BYTES = np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3
_STORED_BYTE_MASKS = (np.arange(4) <= _EXTRA_BYTES[:, :, None]).reshape(256, 16)


def pack_uint32(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode uint32 values as Stream VByte control bytes and data bytes."""
    padded = np.pad(values.astype("<u4", copy=False), (0, -len(values) % 4))
    extra_bytes = sum((padded >= 256**size).view(np.uint8) for size in (1, 2, 3))
    control = (
        extra_bytes[::4]
        | extra_bytes[1::4] << 2
        | extra_bytes[2::4] << 4
        | extra_bytes[3::4] << 6
    )
    return control, padded.view(np.uint8)[_data_byte_indices(control)]


def unpack_uint32(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """Decode ``count`` values encoded by :func:`pack_uint32`."""
    unpacked = np.zeros(16 * len(control), np.uint8)
    unpacked[_data_byte_indices(control)] = data
    return unpacked.view("<u4")[:count]


def _data_byte_indices(control: np.ndarray) -> np.ndarray:
    return np.flatnonzero(_STORED_BYTE_MASKS.take(control, axis=0))


def write_block(file: BinaryIO, index: np.ndarray, ranks: np.ndarray) -> None:
    """Append a block containing the document ``index`` and token ``ranks`` to a file."""
    control, data = pack_uint32(ranks)
    body = b"".join(section.tobytes() for section in (index, control, data))
    file.write(
        struct.pack(_HEADER_FORMAT, _MAGIC, len(index), len(data), zlib.crc32(body))
        + body
    )


def read_blocks(file: BinaryIO) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each block's index and ranks. Raise ``DataError`` on a truncated or corrupt block."""
    while header := file.read(_HEADER_BYTES):
        if len(header) < _HEADER_BYTES or not header.startswith(_MAGIC):
            raise DataError("A token file has a damaged block header.")
        _, n_docs, n_data_bytes, checksum = struct.unpack(_HEADER_FORMAT, header)
        index_bytes = _read_exactly(file, n_docs * INDEX_ENTRY_DTYPE.itemsize)
        index = np.frombuffer(index_bytes, INDEX_ENTRY_DTYPE)
        n_tokens = int(index["n_tokens"].sum())
        n_control_bytes = (n_tokens + 3) // 4
        packed = _read_exactly(file, n_control_bytes + n_data_bytes)
        if zlib.crc32(packed, zlib.crc32(index_bytes)) != checksum:
            raise DataError("A token file has a damaged block.")
        control, data = np.split(np.frombuffer(packed, np.uint8), [n_control_bytes])
        yield index, unpack_uint32(control, data, n_tokens)


def _read_exactly(file: BinaryIO, size: int) -> bytes:
    if len(content := file.read(size)) < size:
        raise DataError("A token file ends inside a block.")
    return content
