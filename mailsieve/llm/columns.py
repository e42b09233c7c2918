"""Column helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Target bytes of text that a task converts to Python objects at a time. A single text is never split.
SLICE_BYTES = 1 << 20

# Maps a batch of UTF-8 encoded texts to one result per text.
Kernel = Callable[[list[bytes]], Sequence]


def map_texts(
    text: Column | str, make_kernel: Callable[[], Kernel], return_type: str
) -> Column:
    """Apply a kernel to slices of a text column, treating null as empty.

    Each task calls ``make_kernel`` once, so the kernel can reuse lookup tables and caches across batches.
    """
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    def text_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = make_kernel()
        for batch in batches:
            for texts in slice_by_size(batch, pc.binary_length(batch)):
                yield pa.array(kernel(texts.to_pylist()), arrow_type)

    return arrow_udf(text_kernel, data_type)(encode_utf8(text))


def slice_by_size(values: pa.Array, sizes: pa.Array) -> Iterator[pa.Array]:
    """Split ``values`` into consecutive slices, each with a total size of about ``SLICE_BYTES``."""
    slice_ids = np.cumsum(sizes.to_numpy(), dtype=np.int64) // SLICE_BYTES
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(values)]
    return (
        values[start:end]
        for start, end in zip(boundaries, boundaries[1:])
        if start < end
    )


def encode_utf8(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def row_as_struct() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with an operator's temporary columns."""
    return struct("*").alias("row")
