"""Conversion helpers between Arrow batches and NumPy, for functions that run on executors."""

from collections.abc import Callable

import pyarrow as pa

DOUBLE_LIST_TYPE = pa.list_(pa.float64())


def map_rows(func: Callable, *columns: pa.Array) -> list:
    """Apply ``func`` to each row of a batch of blocks. Array values are passed as NumPy arrays."""
    return list(
        map(func, *[c.to_numpy(zero_copy_only=False).tolist() for c in columns])
    )
