"""Best-fit packing of documents into training sequences (Ding et al., "Fewer Truncations Improve Language Modeling",
2024), distributed as a tree reduction.

Pieces are hash-partitioned into groups of bounded size, and each group is packed independently. Nearly full bins are
finalized. The rest become the items of the next level, which merges several groups, until one group remains. Only
lengths are shuffled between levels, not token ids.
"""

from __future__ import annotations

import math
import os
from bisect import bisect_left, insort
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, posexplode, struct
from tokenizers import AddedToken, Tokenizer

from quotemill.functions.sql import aliased_columns, with_columns
from quotemill.llm.batches import (
    ARROW_BATCH_BYTES,
    cache_per_worker,
    concat_ranges,
    iter_text_chunks,
    limit_arrow_batch_size,
    split_words,
)
from quotemill.llm.frames import lookup_join, unwrap_doc
from quotemill.session import materialize, working_tables

# Token ids are stored in binary columns as little-endian uint32.
TOKEN_ID_DTYPE = np.dtype("<u4")

WORDS_PER_CALL = 100

# Size limit of the per-worker token id cache. It holds the first words seen, which include the frequent ones.
MAX_CACHE_BYTES = 20 * 1024 * 1024


class _CachingEncoder:
    """Tokenizer wrapper that caches token ids per word, provided the tokenizer uses whitespace only as a delimiter."""

    def __init__(self, definition: str):
        # Each task has a single core, and every extra thread would allocate its own memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._id_type = np.min_scalar_type(
            max(self._tokenizer.get_vocab().values()) + 1
        )
        self._is_wordwise = self._drops_white_space()
        if self._is_wordwise:
            self._tokenizer.add_tokens([AddedToken("\n", normalized=False)])
        # Cached words and their token ids, with a newline token terminating each word.
        self._words, self._ids = pa.array([], pa.string()), np.zeros(0, self._id_type)

    def _encode(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            self._id_type,
        )

    def _drops_white_space(self) -> bool:
        words = ["One", "two,", "(3)", "it's", "é", "!", "x"]
        text = (
            "".join(
                sep + word
                for sep, word in zip(
                    [" ", "  ", "\t", "\n\n", "\v", "\f", "\r\n"], words
                )
            )
            + " "
        )
        return np.array_equal(
            self._encode(text), np.concatenate([self._encode(word) for word in words])
        )

    def _wordwise(self, texts: pa.Array) -> Iterator[np.ndarray]:
        words = split_words(texts)
        distinct = words.distinct.cast(pa.string())
        batch_indices = pc.index_in(self._words, distinct).fill_null(-1).to_numpy()
        cache_indices = np.full(len(distinct), -1, np.int32)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        uncached = distinct.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(uncached))
        chunks = (
            uncached[i : i + WORDS_PER_CALL].to_pylist()
            for i in range(0, len(uncached), WORDS_PER_CALL)
        )
        ids = np.concatenate(
            [self._ids, *(self._encode("\n".join([*chunk, ""])) for chunk in chunks)]
        )
        if self._words.nbytes + uncached.nbytes + ids.nbytes <= MAX_CACHE_BYTES:
            self._words, self._ids = pa.concat_arrays([self._words, uncached]), ids
        ends = np.flatnonzero(ids == self._tokenizer.token_to_id("\n"))
        lengths = (np.diff(ends, prepend=-1) - 1)[cache_indices]
        starts = ends[cache_indices] - lengths
        for codes in np.split(
            words.code,
            np.searchsorted(words.owner, np.arange(1, len(texts), dtype=np.int32)),
        ):
            yield ids[concat_ranges(starts[codes], lengths[codes])]

    def encode_all(self, texts: pa.Array) -> Iterator[np.ndarray]:
        return (
            self._wordwise(texts)
            if self._is_wordwise
            else map(self._encode, texts.to_pylist())
        )


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, max_tokens: int, end_id: int
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and split the result only if it exceeds ``max_tokens``.

    Returns ``doc_id``, ``piece`` (0-based), ``start`` (token offset in the document), ``length`` and ``ids`` (see
    `TOKEN_ID_DTYPE`). A null or empty text yields one piece containing only ``end_id``. Duplicate rows and rows with a
    null id are tokenized normally, and other columns are ignored. Empty input returns an empty DataFrame.
    """
    limit_arrow_batch_size(docs.sparkSession)
    get_encoder = cache_per_worker(
        docs.sparkSession,
        _CachingEncoder,
        Path(tokenizer_path).read_text(encoding="utf-8"),
    )
    end_token = np.array([end_id], TOKEN_ID_DTYPE).tobytes()
    max_piece_bytes = max_tokens * TOKEN_ID_DTYPE.itemsize

    def split_into_pieces(ids: np.ndarray) -> list[bytes]:
        serialized = ids.astype(TOKEN_ID_DTYPE).tobytes() + end_token
        return [
            serialized[i : i + max_piece_bytes]
            for i in range(0, len(serialized), max_piece_bytes)
        ]

    @arrow_udf("array<binary>")
    def tokenize_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_chunks(batches, ARROW_BATCH_BYTES):
            yield pa.array(
                map(split_into_pieces, get_encoder().encode_all(texts)),
                pa.list_(pa.binary()),
            )

    pieces = docs.select(
        "doc_id", posexplode(tokenize_udf("text")).alias("piece", "ids")
    )
    position_cols = aliased_columns(
        start=f"piece * {max_tokens}L",
        length=f"length(ids) DIV {TOKEN_ID_DTYPE.itemsize}",
    )
    return pieces.select("doc_id", "piece", *position_cols, "ids")


def pack_best_fit(lengths: list[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack items in order using best fit. Return each item's bin (the index of the bin's first item) and offset."""
    open_bins: list[tuple[int, int]] = []
    bins = np.zeros(len(lengths), np.int64)
    offsets = np.zeros(len(lengths), np.int64)
    for item, length in enumerate(lengths):
        best_index = bisect_left(open_bins, (length, 0))
        remaining, bin_id = (
            open_bins.pop(best_index)
            if best_index < len(open_bins)
            else (capacity, item)
        )
        bins[item], offsets[item] = bin_id, capacity - remaining
        insort(open_bins, (remaining - length, bin_id))
    return bins, offsets


def _pack_level(
    items: DataFrame, capacity: int, min_fill_tokens: float, max_residual_bins: int
) -> DataFrame:
    """Pack each group by best-fit decreasing. Bins to be repacked store their size in their first item's ``residual``."""

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("item", "ascending")])
        lengths = group["length"].to_numpy()
        if lengths[0] > capacity or lengths[-1] < 0:
            raise ValueError(f"every piece must have 0 to {capacity} tokens")
        bins, offsets = pack_best_fit(lengths.tolist(), capacity)
        sizes = np.bincount(bins, lengths, len(bins)).astype(np.int64)
        underfull = np.flatnonzero(
            (bins == np.arange(len(bins))) & (sizes < min_fill_tokens)
        )
        is_final = np.ones(len(bins), bool)
        is_final[
            underfull[np.argsort(sizes[underfull], kind="stable")[:max_residual_bins]]
        ] = False
        bin_cols = {
            "bin": group["item"].take(bins),
            "offset": offsets,
            "residual": pa.array(sizes, mask=is_final),
        }
        return pa.table({"group": group["group"], "item": group["item"], **bin_cols})

    schema = "group bigint, item bigint, bin bigint, offset bigint, residual bigint"
    return items.groupBy("group").applyInArrow(pack_group, schema)


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    min_fill: float = 0.995,
    group_size: int = 16_384,
    fan_in: int = 16,
) -> DataFrame:
    """Pack rows by ``length`` into sequences of up to ``capacity`` tokens, adding ``sequence_id`` and ``offset``.

    Offsets are contiguous from 0. A bin is finalized once its fill ratio reaches ``min_fill``. To limit each task to
    roughly ``group_size`` items, each of the ``fan_in`` merged groups forwards at most ``group_size // fan_in`` bins to
    the next level, emptiest first; its remaining bins become sequences unchanged.

    Every row, including duplicates, is assigned exactly once, and other columns are preserved. A null length is treated
    as 0, and a length above ``capacity`` raises an error. Ties on length are broken by input order. Empty input returns
    an empty DataFrame.
    """
    if not 2 <= fan_in <= group_size:
        raise ValueError("fan_in must be between 2 and group_size")
    item_cols = aliased_columns(
        item="monotonically_increasing_id()", length="bigint(coalesce(length, 0))"
    )
    rows = materialize(pieces.select(*item_cols, struct("*").alias("doc")))
    num_groups = max(1, math.ceil(rows.count() / group_size))
    items = rows.selectExpr(
        f"pmod(xxhash64(item), {num_groups}) AS group", "item", "length"
    )
    with working_tables(pieces.sparkSession) as store:
        levels = []
        while num_groups > 1:
            levels.append(
                store(
                    _pack_level(
                        items, capacity, min_fill * capacity, group_size // fan_in
                    )
                )
            )
            residual_bins = levels[-1].filter("residual IS NOT NULL")
            items = residual_bins.selectExpr(
                f"group DIV {fan_in} AS group", "item", "residual AS length"
            )
            num_groups = math.ceil(num_groups / fan_in)
        assignments = store(_pack_level(items, capacity, 0, 0))
        for level in reversed(levels):
            parent_bins = assignments.selectExpr(
                "item AS bin", "bin AS outer_bin", "offset AS shift"
            )
            joined = lookup_join(level, parent_bins, "bin", "left")
            assignments = with_columns(
                joined,
                bin="coalesce(outer_bin, bin)",
                offset="offset + coalesce(shift, 0)",
            )
        assignments = materialize(assignments.select("item", "bin", "offset"))
    return unwrap_doc(
        rows.join(assignments, "item"), sequence_id="bin", offset="offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed `tokenize_into_pieces` output into one row per sequence, with its ``ids`` and ``pieces``."""
    grouped = packed.groupBy("sequence_id").agg(
        *aliased_columns(
            parts="sort_array(collect_list(struct(offset, length, doc_id, piece, ids)))"
        )
    )
    return grouped.selectExpr(
        "sequence_id",
        "aggregate(parts, X'', (ids, part) -> concat(ids, part.ids)) AS ids",
        "transform(parts, part -> struct(part.doc_id, part.piece, part.offset, part.length)) AS pieces",
    )
