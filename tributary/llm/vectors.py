"""Vectors of numbers as exact integers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tributary.llm.words import sums_by_text

#: Components beyond this size after scaling can't be multiplied exactly in 64 bits.
LARGEST = 1 << 26


def integer_vectors(column: pa.Array, scale: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """floor(scale * x) of all components one after the other, the length of each vector, and which vectors are usable.

    A vector is not usable if it is null or has a component that is null, not finite or larger than ``LARGEST``.
    """
    sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    values = np.floor(column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False) * scale)
    with np.errstate(invalid="ignore"):
        bad = ~(np.abs(values) <= LARGEST)
    usable = column.is_valid().to_numpy(zero_copy_only=False) & (sums_by_text(bad, np.concatenate(([0], np.cumsum(sizes)))) == 0)
    return np.where(bad, 0, values).astype(np.int64), sizes, usable


def exact_kind(dims: int, *largest: int) -> type:
    """The faster type in which products of vectors with components up to ``largest`` are still exact."""
    return np.float64 if dims * int(largest[0]) * int(largest[-1]) < 1 << 53 else np.int64


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of ``a`` with the rows of ``b``."""
    kind = exact_kind(a.shape[1], np.abs(a).max(initial=0), np.abs(b).max(initial=0))
    return (a.astype(kind) @ b.astype(kind).T).astype(np.int64)


def int_lists(rows: np.ndarray, kind: pa.DataType) -> pa.Array:
    """A matrix as an Arrow column with one list for each row."""
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(rows.ravel(), kind))
