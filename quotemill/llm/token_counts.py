"""Count byte-level BPE tokens without materializing them."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers.pre_tokenizers import ByteLevel

from quotemill.llm.batches import (
    cache_per_worker,
    iter_text_chunks,
    limit_arrow_batch_size,
)

# Limits for the per-worker token count cache: number of entries, and characters per segment.
MAX_CACHED_SEGMENTS = 690_000
MAX_CACHED_SEGMENT_LENGTH = 40

# Tokens never cross from an alphanumeric character into ASCII punctuation, or from non-whitespace into a space. Text
# can therefore be split at these boundaries and counted per segment. Most segments are single words.
SEGMENT_PATTERN = re.compile(
    r" ?[^\W_]++(?=[ -/:-@])|.+?(?:(?= )(?<=\S)|\Z)", re.DOTALL
)

POSITION_BITS = 32
POSITION_MASK = (1 << POSITION_BITS) - 1


class Vocabulary(NamedTuple):
    """A tokenizer's BPE merge rules. Symbols are integer IDs, and the first 256 are the raw bytes."""

    ranks: list[dict[int, int]]
    products: list[int]
    special: list[str]


def _byte_symbols() -> dict[str, int]:
    """Map the ByteLevel alphabet to bytes. Printable bytes keep their code point; the rest start at U+0100."""
    printable = {ord(char) for char in ByteLevel.alphabet() if ord(char) < 256}
    non_printable = sorted(set(range(256)) - printable)
    return {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(non_printable)
    }


def parse_vocabulary(definition: str) -> Vocabulary:
    """Parse a ``tokenizers`` JSON definition. Raise ``ValueError`` unless it describes plain byte-level BPE.

    ``ranks[left][right]`` is the rank of a merge, and ``products[rank]`` is the resulting symbol.
    """
    config = json.loads(definition)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        *map(
            model.get,
            (
                "dropout",
                "ignore_merges",
                "continuing_subword_prefix",
                "end_of_word_suffix",
            ),
        ),
        *(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (model["type"], pre_tokenizer.get("type"), pre_tokenizer.get("use_regex")) != (
        "BPE",
        "ByteLevel",
        True,
    ) or any(unsupported_options):
        raise ValueError("only plain byte-level BPE tokenizers can be counted for")
    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
    symbols = _byte_symbols()
    merged_symbols = [
        symbols.setdefault(left + right, len(symbols)) for left, right in merges
    ]
    # The extra entry is for the sentinel symbol -1, which marks pre-token boundaries and never merges.
    ranks: list[dict[int, int]] = [{} for _ in range(len(symbols) + 1)]
    for rank, (left, right) in enumerate(merges):
        ranks[symbols[left]][symbols[right]] = rank
    return Vocabulary(
        ranks,
        merged_symbols,
        sorted((token["content"] for token in added_tokens), key=len, reverse=True),
    )


def count_bpe_tokens(pre_token: bytes, vocabulary: Vocabulary) -> int:
    """Count the tokens in ``pre_token`` as its byte length minus the merges applied, in O(n log n) time.

    Symbols are stored in a doubly linked list, and a heap orders adjacent pairs by rank, then position. Entries made
    stale by an earlier merge are detected by a rank mismatch and skipped.
    """
    ranks, merged_symbols, _ = vocabulary
    heap = [
        rank << POSITION_BITS | pos
        for pos, (left, right) in enumerate(pairwise(pre_token))
        if (rank := ranks[left].get(right)) is not None
    ]
    heapify(heap)
    n_bytes, n_merges = len(pre_token), 0
    symbols = [*pre_token, -1]
    prev_pos = [*range(-1, n_bytes)]
    next_pos = [*range(1, n_bytes + 1)]
    while heap:
        entry = heappop(heap)
        pos = entry & POSITION_MASK
        second_pos = next_pos[pos]
        rank = ranks[symbols[pos]].get(symbols[second_pos])
        if rank != entry >> POSITION_BITS:
            continue
        n_merges += 1
        symbols[pos] = merged = merged_symbols[rank]
        symbols[second_pos] = -1
        left, right = prev_pos[pos], next_pos[second_pos]
        next_pos[pos], prev_pos[right] = right, pos
        if (rank := ranks[symbols[left]].get(merged)) is not None:
            heappush(heap, rank << POSITION_BITS | left)
        if (rank := ranks[merged].get(symbols[right])) is not None:
            heappush(heap, rank << POSITION_BITS | pos)
    return n_bytes - n_merges


class TokenCounter(dict):
    """Token counter that caches the counts of recent segments as its dictionary entries."""

    def __init__(self, definition: str):
        super().__init__()
        self._vocabulary = parse_vocabulary(definition)
        self._splitter = ByteLevel(add_prefix_space=False)
        self._special = re.compile(
            "|".join(map(re.escape, self._vocabulary.special)) or "(?!)"
        )

    def __missing__(self, stretch: str) -> int:
        if stretch.removeprefix(" ").isalpha():
            count = count_bpe_tokens(stretch.encode(), self._vocabulary)
        else:
            pre_tokens = (
                stretch[start:end]
                for _, (start, end) in self._splitter.pre_tokenize_str(stretch)
            )
            count = sum(
                count_bpe_tokens(pre_token.encode(), self._vocabulary)
                for pre_token in pre_tokens
            )
        if len(stretch) <= MAX_CACHED_SEGMENT_LENGTH:
            if len(self) >= MAX_CACHED_SEGMENTS:
                self.clear()
            self[stretch] = count
        return count

    def count(self, text: str) -> int:
        parts = self._special.split(text)
        return (
            len(parts)
            - 1
            + sum(
                sum(map(self.__getitem__, SEGMENT_PATTERN.findall(part)))
                for part in parts
            )
        )


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_tokens``, the token count of each full text, without adding BOS or EOS tokens.

    A special token within the text counts as one token. Null or empty text counts as zero. Rows are counted
    independently without a shuffle, so IDs, duplicate rows and other columns do not affect the result. Empty input
    yields empty output.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    # Validate on the driver so that an unsupported tokenizer fails before the job starts.
    parse_vocabulary(definition)
    limit_arrow_batch_size(docs.sparkSession)
    get_counter = cache_per_worker(docs.sparkSession, TokenCounter, definition)

    @arrow_udf("bigint")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_chunks(batches):
            yield pa.array(map(get_counter().count, texts.to_pylist()), pa.int64())

    return docs.withColumn("n_tokens", count_tokens_udf("text"))
