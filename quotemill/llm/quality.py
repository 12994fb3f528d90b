"""Document quality rules, with failures recorded in a bitmask.

Texts are scanned once to build a metrics table that includes one bit per failed rule. Policies are masks over those
bits, so evaluating another policy or running a rule ablation never rescans the texts. The rules follow the heuristics
of Rae et al., "Scaling Language Models" (2021).
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from quotemill.functions.sql import (
    literal,
    aliased_columns,
    explode_variants,
    with_columns,
)
from quotemill.llm.batches import (
    TextParts,
    dictionary_encode_parts,
    iter_text_chunks,
    limit_arrow_batch_size,
    split_words,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letter_words",
    "n_upper_words",
    "n_top_word",
)

# Failure condition per rule. A rule's position sets its bit, so append new rules to keep stored bitmasks valid.
RULES = {
    "too_short": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "100 * n_symbols > 10 * n_words",
    "shouting": "100 * n_upper_words > 50 * n_words",
    "few_letters": "100 * n_letter_words < 80 * n_words",
    "odd_word_length": "word_chars NOT BETWEEN 3 * n_words AND 12 * n_words",
    "one_word_dominates": "100 * n_top_word > 30 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "too_long": "n_words > 100000",
}


class QualityPolicy(NamedTuple):
    """The rules a document must pass. Published versions are immutable; any change requires a new version."""

    version: str
    rules: Sequence[str]


BASE_POLICY = QualityPolicy("base-1", ("too_short", "repeated_phrases"))
STANDARD_POLICY = QualityPolicy(
    "standard-1",
    (
        *BASE_POLICY.rules,
        "many_symbols",
        "shouting",
        "few_letters",
        "odd_word_length",
        "one_word_dominates",
    ),
)
STRICT_POLICY = QualityPolicy(
    "strict-1", (*STANDARD_POLICY.rules, "repeated_lines", "too_long")
)


def _factorize_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Assign an id to each distinct pair of codes. Return the id and occurrence count of every input pair."""
    _, pair_ids, counts = np.unique(
        first.astype(np.int64) << 32 | second, return_inverse=True, return_counts=True
    )
    return pair_ids, counts[pair_ids]


def _in_repeated_trigram(words: TextParts, doc_word_ids: np.ndarray) -> np.ndarray:
    """Return a mask of words in a trigram repeated within their text. Texts must not share ``doc_word_ids``."""
    bigram_ids, _ = _factorize_pairs(doc_word_ids[:-2], doc_word_ids[1:-1])
    _, occurrences = _factorize_pairs(bigram_ids, doc_word_ids[2:])
    is_repeated = np.zeros(len(words.owner), bool)
    is_repeated[np.flatnonzero(occurrences > 1)[:, None] + np.arange(3)] = True
    return is_repeated


def _compute_text_metrics(texts: pa.Array) -> pa.StructArray:
    def sum_by_doc(
        doc_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(doc_indices, weights, len(texts)).astype(np.int64)

    def take_by_code(parts: TextParts, values_by_code: pa.Array) -> np.ndarray:
        return values_by_code.to_numpy(zero_copy_only=False)[parts.code]

    words = split_words(texts)
    lines = dictionary_encode_parts(pc.split_pattern(texts, "\n"))
    doc_word_ids, occurrences = _factorize_pairs(words.owner, words.code)
    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_counts, words.owner, occurrences)
    has_word = ~take_by_code(lines, pc.ascii_is_space(lines.distinct))
    line_doc_indices = lines.owner[has_word]
    distinct_line_doc_indices = (
        np.unique(line_doc_indices.astype(np.int64) << 32 | lines.code[has_word]) >> 32
    )
    word_metrics = {
        "word_chars": pc.utf8_length(words.distinct),
        "n_symbols": pc.count_substring_regex(words.distinct, "[#*$%&|<>]"),
        "n_letter_words": pc.match_substring_regex(words.distinct, r"\pL"),
        "n_upper_words": pc.utf8_is_upper(words.distinct),
    }
    columns = {
        name: sum_by_doc(words.owner, take_by_code(words, values))
        for name, values in word_metrics.items()
    } | {
        "n_words": sum_by_doc(words.owner),
        "n_repeat_words": sum_by_doc(
            words.owner, _in_repeated_trigram(words, doc_word_ids)
        ),
        "n_top_word": top_word_counts,
        "n_lines": sum_by_doc(line_doc_indices),
        "n_dup_lines": sum_by_doc(line_doc_indices)
        - sum_by_doc(distinct_line_doc_indices),
    }
    return pa.StructArray.from_arrays(
        [columns[name] for name in METRIC_COLUMNS], METRIC_COLUMNS
    )


def _assign_rule_bits(rules: Mapping[str, str]) -> dict[str, int]:
    if not 0 < len(rules) < 64:
        raise ValueError("a ledger holds 1 to 63 rules")
    return {name: 1 << position for position, name in enumerate(rules)}


def policy_mask(policy: QualityPolicy, rules: Mapping[str, str] = RULES) -> int:
    """Return the mask of failure bits that cause ``policy`` to reject a document."""
    bits = _assign_rule_bits(rules)
    return sum(bits[name] for name in set(policy.rules))


def with_quality_metrics(
    docs: DataFrame, rules: Mapping[str, str] = RULES
) -> DataFrame:
    """Add the `METRIC_COLUMNS` for each full text, plus ``failure_bits`` with one bit set per failed rule.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, and ``n_symbols`` counts the characters
    ``#*$%&|<>``. ``n_lines`` counts non-blank lines, and ``n_dup_lines`` counts those that duplicate an earlier line.
    ``n_repeat_words`` counts words in trigrams that occur more than once, and ``n_top_word`` counts occurrences of the
    most frequent word.

    A null or empty text has all metrics equal to 0 and so fails ``too_short``. A value exactly at a rule's threshold
    passes. Rows are processed independently, so ids, duplicates and other columns do not affect the result. Empty input
    returns an empty DataFrame.
    """

    @arrow_udf(", ".join(f"{name} bigint" for name in METRIC_COLUMNS))
    def text_metrics_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(_compute_text_metrics, iter_text_chunks(batches))

    limit_arrow_batch_size(docs.sparkSession)
    metrics = text_metrics_udf("text")
    failure_expr = " | ".join(
        f"IF({rules[name]}, {bit}L, 0L)"
        for name, bit in _assign_rule_bits(rules).items()
    )
    return with_columns(
        docs.withColumns({name: metrics[name] for name in METRIC_COLUMNS}),
        failure_bits=failure_expr,
    )


def apply_policy(
    metrics: DataFrame,
    policy: QualityPolicy = STANDARD_POLICY,
    rules: Mapping[str, str] = RULES,
) -> DataFrame:
    """Add the ``kept`` flag and a ``policy`` column with the version of the applied policy."""
    return with_columns(
        metrics,
        kept=f"failure_bits & {policy_mask(policy, rules)}L = 0",
        policy=literal(policy.version),
    )


def compute_rule_ablations(
    metrics: DataFrame,
    policies: Sequence[QualityPolicy] = (BASE_POLICY, STANDARD_POLICY, STRICT_POLICY),
    rules: Mapping[str, str] = RULES,
) -> DataFrame:
    """For each policy and rule, compute the effect of disabling that rule (or enabling it, if not ``enforced``).

    Returns the number of documents failing the rule, and the documents and words kept before and after toggling it.
    The metrics are pre-aggregated to one row per ``failure_bits`` value. Empty input yields counts of 0.
    """
    bitmask_counts = metrics.groupBy("failure_bits").agg(
        *aliased_columns(documents="count(*)", words="sum(n_words)")
    )
    zero_row = metrics.sparkSession.sql("SELECT 0L, 0L, 0L")
    ablations_expr = explode_variants(
        {
            "policy": literal(policy.version),
            "rule": literal(name),
            "mask": f"{mask}L",
            "bit": f"{bit}L",
        }
        for policy in policies
        for mask in [policy_mask(policy, rules)]
        for name, bit in _assign_rule_bits(rules).items()
    )
    is_kept = "failure_bits & mask = 0"
    is_kept_if_toggled = "failure_bits & (mask ^ bit) = 0"
    agg_cols = aliased_columns(
        enforced="any(mask & bit <> 0)",
        documents_failing="sum(IF(failure_bits & bit <> 0, documents, 0))",
        documents_kept=f"sum(IF({is_kept}, documents, 0))",
        documents_kept_if_switched=f"sum(IF({is_kept_if_toggled}, documents, 0))",
        words_kept=f"sum(IF({is_kept}, words, 0))",
        words_kept_if_switched=f"sum(IF({is_kept_if_toggled}, words, 0))",
    )
    return (
        bitmask_counts.union(zero_row)
        .selectExpr("*", ablations_expr)
        .groupBy("policy", "rule")
        .agg(*agg_cols)
    )
