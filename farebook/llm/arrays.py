"""Helpers for processing text batches on executors as flat NumPy arrays with offsets."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

MIB = 1024 * 1024


def iter_text_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield consecutive slices of ``texts``, each at most ``max_bytes`` plus its first text."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    boundaries = np.flatnonzero(np.diff(ends // max_bytes)) + 1
    return (
        slice(*bounds) for bounds in pairwise([0, *boundaries.tolist(), len(texts)])
    )


def batched_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, max_bytes: int = 4 * MIB
) -> Callable[[Column], Column]:
    """Build an Arrow UDF that applies ``func`` to batches of whole texts, which must be non-null.

    Task memory scales with ``max_bytes`` and the longest text rather than with partition size.
    """

    @F.arrow_udf(return_type)
    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in iter_text_slices(texts, max_bytes)]
        )

    # Prevent Spark from inlining the UDF into a filter on its result and evaluating it twice.
    return apply.asNondeterministic()


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], list(fields)
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``texts`` and their offsets."""
    texts = texts.cast(pa.large_binary())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Rebuild a binary array from the output of :func:`flatten_bytes`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def decode_code_points(utf8: np.ndarray) -> np.ndarray:
    """Decode UTF-8 bytes into Unicode code points."""
    return np.frombuffer(utf8.tobytes().decode().encode("utf-32-le"), np.uint32)


def to_list_array(
    values: pa.Array | np.ndarray, offsets: np.ndarray
) -> pa.LargeListArray:
    """Split ``values`` into lists at ``offsets``."""
    return pa.LargeListArray.from_arrays(pa.array(offsets, pa.int64()), values)


def concat_lists(lists: pa.Array, group_offsets: np.ndarray) -> pa.LargeListArray:
    """Concatenate the lists within each group delimited by ``group_offsets``."""
    return to_list_array(lists.values, lists.offsets.to_numpy()[group_offsets])


def map_distinct(func: Callable[[pa.Array], pa.Array], values: pa.Array) -> pa.Array:
    """Apply an elementwise function to ``values``, computing each distinct value only once."""
    encoded = values.dictionary_encode()
    return func(encoded.dictionary).take(encoded.indices)
