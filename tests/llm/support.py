"""Small test corpora and brute-force reference helpers. All texts, names, addresses and credentials are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "Two words",
    "no\u00a0break\u2003or\u0085other\x1cspace \x00 parts words",
    "ÉCOLE Straße İstanbul ΟΔΟΣ 你好，世界 👩\u200d👩\u200d👧 e\u0301 \u0301",
    "it's  we'll\n\n\nthey'RE   'd 1,234.5 ½² x_y <|endoftext|><|endoftext|> end <|startoftext|> ",
    "line\r\nline\r\nline\n",
    "a" * 20_000,
]

# Intermediate and output column names that may collide with input columns.
CLASHING_COLUMNS = (
    "row",
    "doc",
    "id",
    "size",
    "count",
    "shard",
    "slot",
    "key",
    "place",
    "_row",
    "_slice",
    "Score",
    "a b.c",
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: random.Random, count: int) -> str:
    """Generate ``count`` random words from a vocabulary small enough that some repeat."""
    syllables = [
        "an",
        "ber",
        "ce",
        "dé",
        "en",
        "fa",
        "gü",
        "ho",
        "in",
        "ju",
        "ka",
        "le",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(count)
    )


def make_corpus_df(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Sequence[int | None] | None = None,
    **extra_columns,
) -> DataFrame:
    texts = list(texts)
    columns = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    }
    string_columns = {
        name: pa.array(values, pa.string())
        for name, values in {"text": texts, **extra_columns}.items()
    }
    return spark.createDataFrame(pa.table(columns | string_columns))


def with_clashing_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.select(
        "*", *(lit("given").alias(name) for name in (*CLASHING_COLUMNS, *extra_columns))
    )


def by_id(df: DataFrame, key: str = "doc_id") -> list[dict]:
    return df.toArrow().sort_by(key).to_pylist()


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def levenshtein(left: str, right: str, swaps: bool = False) -> int:
    distances = [
        [max(i, j) for j in range(len(right) + 1)] for i in range(len(left) + 1)
    ]
    for i, left_char in enumerate(left, 1):
        for j, right_char in enumerate(right, 1):
            costs = [
                distances[i - 1][j] + 1,
                distances[i][j - 1] + 1,
                distances[i - 1][j - 1] + (left_char != right_char),
            ]
            if (
                swaps
                and i > 1
                and j > 1
                and (left[i - 2], left_char) == (right_char, right[j - 2])
            ):
                costs.append(distances[i - 2][j - 2] + 1)
            distances[i][j] = min(costs)
    return distances[-1][-1]


def apply_random_edits(
    rng: random.Random, text: str, num_edits: int, alphabet: str = "abé 😀"
) -> str:
    for _ in range(num_edits):
        position = rng.randint(0, len(text))
        text = (
            text[:position]
            + rng.choice(["", rng.choice(alphabet)])
            + text[position + rng.randint(0, 1) :]
        )
    return text
