"""Array utilities shared by the executor-side helpers."""

import numpy as np
import pyarrow as pa


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into parallel arrays of (range index, value)."""
    lengths = stops - starts
    range_ids = np.arange(len(starts)).repeat(lengths)
    return range_ids, np.arange(len(range_ids)) + (stops - lengths.cumsum())[range_ids]


def to_list_array(
    list_ids: np.ndarray, n_lists: int, values: pa.Array | np.ndarray
) -> pa.ListArray:
    """Group ``values`` into lists by ``list_ids``, which must be sorted."""
    return pa.ListArray.from_arrays(
        np.searchsorted(list_ids, np.arange(n_lists + 1)), values
    )


def deduplicate_points(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct columns of a matrix and the inverse index of each input column."""
    order = np.lexsort(points[::-1])
    sorted_points = points.take(order, 1)
    is_first = np.ones(len(order), bool)
    is_first[1:] = (sorted_points[:, 1:] != sorted_points[:, :-1]).any(0)
    return sorted_points.compress(is_first, 1), (is_first.cumsum() - 1)[order.argsort()]
