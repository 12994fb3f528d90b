"""Helpers for processing Arrow batches in Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

CHUNK_BYTES = 2 * 1024 * 1024

ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 * 1024 * 1024


class TextParts(NamedTuple):
    """Dictionary-encoded words or lines from a batch of texts, in their original order.

    For each part, ``owner`` holds the index of its source text and ``code`` holds its index into ``distinct``.
    """

    owner: np.ndarray
    code: np.ndarray
    distinct: pa.Array


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batch size to `ARROW_BATCH_BYTES`, unless a limit is already configured.

    Each batch is copied off-heap several times on its way to Python, and text data can fill a batch of any size.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, ARROW_BATCH_BYTES)


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[[str], T], definition: str
) -> Callable[[], T]:
    """Return a getter that caches ``factory(definition)`` per Python worker, so its state persists across tasks."""
    broadcast_cache = spark.sparkContext.broadcast({"definition": definition})

    def get_or_create() -> T:
        if "made" not in broadcast_cache.value:
            broadcast_cache.value["made"] = factory(broadcast_cache.value["definition"])
        return broadcast_cache.value["made"]

    return get_or_create


def iter_text_chunks(
    batches: Iterable[pa.Array], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Yield texts in chunks of roughly ``max_bytes`` to bound memory usage.

    Individual texts are never split, and nulls become empty strings.
    """
    for batch in batches:
        texts = batch.fill_null("")
        byte_lengths = pc.binary_length(texts).to_numpy().astype(np.int64)
        _, starts = np.unique(
            (np.cumsum(byte_lengths) - byte_lengths) // max_bytes, return_index=True
        )
        for start, stop in zip(starts, [*starts[1:], len(texts)]):
            yield texts[start:stop]
        # Workers are reused, so release unused memory or they retain the peak allocation of every operator they run.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()


def dictionary_encode_parts(lists: pa.ListArray) -> TextParts:
    """Flatten and dictionary-encode lists of strings, dropping empty strings.

    This lets expensive operations run once per distinct value.
    """
    values = lists.flatten()
    encoded = values.dictionary_encode()
    is_non_empty = pc.binary_length(values).to_numpy() > 0
    parent_indices = np.repeat(
        np.arange(len(lists), dtype=np.int32), lists.value_lengths().to_numpy()
    )
    return TextParts(
        parent_indices[is_non_empty],
        encoded.indices.to_numpy()[is_non_empty],
        encoded.dictionary,
    )


def split_words(texts: pa.Array) -> TextParts:
    """Split texts into words on ASCII whitespace (space, and tab through carriage return)."""
    return dictionary_encode_parts(pc.ascii_split_whitespace(texts))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into a single array."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def list_column_to_matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length lists to a 2D NumPy array with one row per list."""
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1)


def matrix_to_list_column(matrix: np.ndarray) -> pa.ListArray:
    """Convert a 2D NumPy array to an Arrow list array. Inverse of `list_column_to_matrix`."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )
