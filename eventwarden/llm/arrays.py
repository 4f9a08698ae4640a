"""NumPy and Arrow helpers for use inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20
SLICE_BYTES = 1 << 19

Batches = Iterator[pa.RecordBatch]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= FIRST_MULTIPLIER
    values ^= values >> 27
    values *= SECOND_MULTIPLIER
    values ^= values >> 31
    return values


def salt_hashes(hashes: np.ndarray, salts: np.ndarray) -> np.ndarray:
    """Salt hashes, e.g. with row numbers, so equal hashes match only if their salts also match."""
    return hashes + salts.astype(np.uint64) * GOLDEN_GAMMA


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def expand_group_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each element's group index and position within its group."""
    groups = np.repeat(np.arange(len(counts)), counts)
    return groups, np.arange(len(groups)) - counts_to_offsets(counts)[groups]


def find_runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_start = np.ones(len(sorted_values), bool)
    is_start[1:] = sorted_values[1:] != sorted_values[:-1]
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(sorted_values))


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one index and the occurrence count for each distinct key."""
    order = np.argsort(keys)
    starts, lengths = find_runs(keys[order])
    return order[starts], lengths


def pack(values: np.ndarray) -> bytes:
    """Serialize and compress non-negative integers to reduce shuffle size."""
    downcast = values.astype(np.min_scalar_type(int(values.max(initial=0))))
    byte_planes = downcast.view(np.uint8).reshape(-1, downcast.itemsize).T
    return bytes([downcast.itemsize]) + zstandard.compress(byte_planes.tobytes(), 1)


def unpack_integers(packed: bytes) -> np.ndarray:
    """Decode integers serialized by :func:`pack`."""
    itemsize = packed[0]
    byte_planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        itemsize, -1
    )
    return np.stack(byte_planes, axis=1).view(f"u{itemsize}").ravel().astype(np.int64)


def slice_by_bytes(*texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split rows into slices of about ``max_bytes`` of text to bound a task's memory usage.

    Individual strings are never split, and at least one slice is always returned.
    """
    sizes = sum(
        pc.binary_length(column).fill_null(0).to_numpy() + 1 for column in texts
    )
    starts, _ = find_runs(counts_to_offsets(sizes)[:-1] // max_bytes)
    return (
        slice(*bounds) for bounds in pairwise([0, *starts[1:].tolist(), len(sizes)])
    )


def rebatch(batches: Batches, max_bytes: int) -> Batches:
    """Split or merge batches so that each holds about ``max_bytes`` of ``text``."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        for row_slice in slice_by_bytes(
            batch["text"], max_bytes=min(max_bytes, SLICE_BYTES)
        ):
            buffer.append(batch[row_slice])
            if (buffered_bytes := buffered_bytes + buffer[-1].nbytes) >= max_bytes:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already sets a limit.

    The JVM holds several off-heap copies of each batch, which can exceed an executor's memory
    overhead at Spark's default of 64 MB.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def map_batches(
    df: DataFrame, transform: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``mapInArrow`` with memory settings suited to wide rows, such as full documents."""

    def transform_partition(batches: Batches) -> Batches:
        # Python workers are reused and would retain freed memory through later stages. Sharing
        # NumPy's allocator lets both libraries reuse freed memory, and one call releases it all.
        pa.set_memory_pool(pa.system_memory_pool())
        yield from transform(batches)
        pa.default_memory_pool().release_unused()

    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(transform_partition, schema)


def as_text(column: Column | str) -> Column:
    """Cast to string, mapping null to an empty string and invalid UTF-8 to replacement characters."""
    text = (F.col(column) if isinstance(column, str) else column).cast("string")
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Build an Arrow UDF from a function that maps string arrays to an array of the same length.

    Inputs are normalized with :func:`as_text` and passed to ``func`` in slices of bounded size.
    """

    def apply(*texts):
        return pa.concat_arrays(
            [
                func(*(t[row_slice] for t in texts))
                for row_slice in slice_by_bytes(*texts)
            ]
        )

    _limit_arrow_batch_size(SparkSession.active())
    return lambda *columns: F.arrow_udf(apply, return_type)(*map(as_text, columns))
