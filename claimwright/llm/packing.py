"""Serialize multiple columns into one compressed binary value that can be stored in a Spark row."""

import json
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from claimwright.llm.words import counts_to_offsets


def pack(columns: Mapping[str, np.ndarray | pa.BinaryArray]) -> bytes:
    """Serialize and compress columns. Values are byte-shuffled first so that unused bytes compress away."""
    arrays = []
    for name, column in columns.items():
        parts = split_strings(column) if isinstance(column, pa.Array) else [column]
        arrays += [(name, part) for part in parts]
    header = json.dumps(
        [(name, array.dtype.str, array.shape) for name, array in arrays]
    )
    byte_planes = [
        plane.copy()
        for _, array in arrays
        for plane in _shuffle_bytes(np.ascontiguousarray(array))
    ]
    return zstandard.compress(b"".join([header.encode(), b"\n", *byte_planes]), 1)


def unpack(payload: bytes) -> dict[str, np.ndarray | pa.BinaryArray]:
    """Deserialize a payload produced by ``pack`` into its original columns."""
    raw = zstandard.decompress(payload)
    offset = raw.index(b"\n") + 1
    columns = {}
    for name, dtype, shape in json.loads(raw[:offset]):
        array = np.empty(shape, dtype)
        for plane in _shuffle_bytes(array):
            plane[:] = np.frombuffer(raw, np.uint8, array.size, offset)
            offset += array.size
        columns[name] = join_strings(columns[name], array) if name in columns else array
    return columns


def split_strings(strings: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the lengths of the byte strings and their concatenated bytes."""
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(strings)], strings), b"")[
        0
    ]
    return pc.binary_length(strings).to_numpy(), np.frombuffer(
        joined.as_buffer(), np.uint8
    )


def join_strings(lengths: np.ndarray, data: np.ndarray) -> pa.BinaryArray:
    """Rebuild a binary array from lengths and concatenated bytes. Inverse of ``split_strings``."""
    offsets = counts_to_offsets(lengths).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def _shuffle_bytes(array: np.ndarray) -> np.ndarray:
    return array.reshape(-1).view(np.uint8).reshape(-1, array.itemsize).T
