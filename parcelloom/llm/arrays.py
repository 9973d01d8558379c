"""NumPy helpers for ragged data stored as flat arrays of variable-length runs."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def run_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the sizes of consecutive runs."""
    return np.repeat(np.arange(len(sizes)), sizes)


def ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    return np.repeat(starts + sizes - np.cumsum(sizes), sizes) + np.arange(sizes.sum())


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def distinct_pairs(
    rows: np.ndarray, columns: np.ndarray, num_columns: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (row, column) pairs. Columns must be less than `num_columns`."""
    column_bits = num_columns.bit_length()
    packed_pairs = np.sort(rows << column_bits | columns)
    packed_pairs = packed_pairs[run_starts(packed_pairs)]
    return packed_pairs >> column_bits, packed_pairs & ((1 << column_bits) - 1)


def lookup_indices(values: np.ndarray, unique_keys: np.ndarray) -> np.ndarray:
    """Return the index of each value in `unique_keys`, or -1 if it is not found."""
    return (
        pc.index_in(values, pa.array(unique_keys))
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )


def slice_by_cost(costs: np.ndarray, limit: int) -> list[slice]:
    """Return consecutive slices, each costing less than `limit` excluding its last element."""
    starts = run_starts((np.cumsum(costs) - costs) // limit)
    return [
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(costs)])
    ]


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the SplitMix64 finalizer."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31
