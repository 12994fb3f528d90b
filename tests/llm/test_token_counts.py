import random
from pathlib import Path

import pytest
from hypothesis import given as for_all
from hypothesis import settings, strategies
from tokenizers import Tokenizer

from quotemill.llm import queries
from quotemill.llm.tables import read_table, get_tokenizer_path
from quotemill.llm.token_counts import TokenCounter, count_tokens
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    by_id,
    make_corpus_df,
    generate_text,
    with_clashing_columns,
)

FRAGMENTS = [
    *" \n\t\x1c\x85\u00a0\u2028'_.,!0²é\u0558",
    "'s",
    "'ll",
    "the",
    "aaa",
    "<|endoftext|>",
    "<|end",
]


@pytest.fixture(scope="module")
def path():
    return get_tokenizer_path("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library_count(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def counter(path):
    return TokenCounter(Path(path).read_text(encoding="utf-8"))


@settings(max_examples=1500, deadline=None)
@for_all(
    parts=strategies.lists(
        strategies.sampled_from(FRAGMENTS) | strategies.text(max_size=3), max_size=25
    )
)
def test_token_count_matches_reference_tokenizer_for_any_text(
    counter, library_count, parts
):
    assert counter.count("".join(parts)) == library_count("".join(parts))


def test_query_matches_reference_tokenizer(spark, given, library_count):
    expected = [
        {
            "doc_id": doc["doc_id"],
            "n_bytes": len(doc["text"].encode()),
            "n_tokens": count,
            "over_limit": count > 512,
        }
        for doc in by_id(read_table(spark, given, "documents"))
        for count in [library_count(doc["text"])]
    ]
    assert by_id(queries.token_counts(spark, given)) == expected


def test_handles_edge_case_and_long_texts_duplicate_rows_and_column_collisions(
    spark, path, library_count
):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(random.Random(0), 100_000),
        "ab" * 100_000,
        " " * 50_000,
    ]
    result = count_tokens(
        with_clashing_columns(
            make_corpus_df(spark, texts, ids=[None] * len(texts)), "n_tokens"
        ),
        path,
    )
    assert result.select("text", "n_tokens").collect() == [
        (text, library_count(text)) for text in texts
    ]


def test_handles_empty_input(spark, path):
    assert count_tokens(make_corpus_df(spark, []), path).collect() == []


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(make_corpus_df(spark, []), get_tokenizer_path("word_bpe_49k.json"))
