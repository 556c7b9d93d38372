"""Executor-side conversions between Arrow string or list arrays and flat NumPy arrays."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

# Limit the input per kernel call, since a kernel's working memory is about 20 times its input size.
VALUES_PER_SLICE = 4_000_000


def clean_text(text: Column | str) -> Column:
    """Sanitize text for kernels: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def make_batched_udf(
    kernel: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies a kernel to size-bounded slices of a string or list column.

    The kernel's closure is serialized with it; Spark broadcasts it automatically if it is large.
    """

    def apply_in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in slices(batch):
                yield kernel(batch[row_slice])

    return arrow_udf(apply_in_slices, return_type)


def slices(column: pa.Array) -> Iterator[slice]:
    """Yield row slices of about ``VALUES_PER_SLICE`` bytes or list elements each. Rows are never split."""
    offsets, start = get_offsets(column), 0
    while start < len(column):
        end = min(
            int(np.searchsorted(offsets, offsets[start] + VALUES_PER_SLICE)),
            len(column),
        )
        yield slice(start, end)
        start = end


def get_offsets(column: pa.Array) -> np.ndarray:
    """Return the start offset of each string or list in the flattened values, followed by the final end offset."""
    if pa.types.is_nested(column.type):
        lengths = column.value_lengths()
    else:
        lengths = pc.binary_length(column)
    return np.append(0, np.cumsum(lengths.fill_null(0).to_numpy(), dtype=np.int64))


def flatten_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null strings and their offsets (see ``get_offsets``)."""
    concatenated = pc.binary_join(
        to_list_array(strings.cast(pa.binary()), [0, len(strings)]), b""
    )
    return np.frombuffer(concatenated[0].as_py(), dtype=np.uint8), get_offsets(strings)


def to_list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray | list[int]
) -> pa.ListArray:
    """Build a list array from flat values; list ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flat_map(
    lists: pa.ListArray, kernel: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Flat-map a kernel over the elements of each list. Each distinct element is evaluated only once."""
    encoded = lists.flatten().dictionary_encode()
    mapped = kernel(encoded.dictionary).take(encoded.indices)
    return to_list_array(mapped.flatten(), get_offsets(mapped)[get_offsets(lists)])


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    values = pc.list_flatten(vectors).to_numpy()
    return values.astype(dtype, copy=False).reshape(len(vectors), -1)
