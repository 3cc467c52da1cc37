"""Serialize large numeric arrays as binary values that Spark can transfer in a single copy.

Spark processes array columns element by element, at eight bytes each. A *packed* column instead
stores the values as little-endian bytes, truncated to the width needed for the largest value.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillwise.llm import arrays


def schema(*names: str) -> str:
    """Return the Spark DDL schema for packed columns with the given names."""
    return ", ".join(f"{name} struct<width: tinyint, data: binary>" for name in names)


def pack(values: np.ndarray, lengths: np.ndarray | None = None) -> pa.StructArray:
    """Pack integers or 32-bit floats into a single row, or into one row per entry in ``lengths``."""
    lengths = np.array([len(values)]) if lengths is None else lengths
    bits = values.view(np.uint32) if values.dtype == np.float32 else values
    uint64_values = np.ascontiguousarray(bits, "<i8").view("<u8")
    width = (int(uint64_values.max(initial=1)).bit_length() + 7) // 8
    data = (
        np.ndarray(len(uint64_values), f"V{width}", uint64_values, strides=8)
        .copy()
        .view(np.uint8)
    )
    widths = pa.array(np.full(len(lengths), width, np.int8))
    fields = [widths, arrays.to_binary(data, lengths * width)]
    return pa.StructArray.from_arrays(fields, ["width", "data"])


def sizes(packed: pa.ChunkedArray) -> np.ndarray:
    """Return the number of elements in each packed row."""
    widths = pc.struct_field(packed, "width").to_numpy()
    return arrays.byte_lengths(pc.struct_field(packed, "data")) // widths


def unpack(packed: pa.ChunkedArray) -> np.ndarray:
    """Unpack all rows into one flat integer array, preserving their order."""
    widths = pc.struct_field(packed, "width").to_numpy()
    lengths = sizes(packed)
    values = np.empty(lengths.sum(), np.uint64)
    for width in set(widths.tolist()):
        payloads = (
            pc.struct_field(packed, "data").filter(widths == width).combine_chunks()
        )
        # Read eight bytes per element, then mask off the bytes that belong to later elements.
        data = np.append(arrays.flatten_bytes(payloads), np.zeros(8, np.uint8))
        strided_view = np.ndarray((len(data) - 8) // width, "<u8", data, strides=width)
        values[np.repeat(widths == width, lengths)] = strided_view & np.uint64(
            256**width - 1
        )
    return values.view(np.int64)


def unpack_floats(packed: pa.ChunkedArray) -> np.ndarray:
    """Unpack rows that were packed from 32-bit floats. See :func:`unpack`."""
    return unpack(packed).astype(np.uint32).view(np.float32)
