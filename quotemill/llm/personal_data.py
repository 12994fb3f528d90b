"""PII detection and redaction using weak supervision. All text and span processing runs in Spark SQL.

Detector patterns generate candidate spans, and regex, validity, gazetteer and context labelers vote on each one (see
`labelers`). Vote combinations are counted across the corpus. From those counts, expectation-maximisation estimates each
labeler's reliability, and the resulting soft labels train a classifier that also uses span shape features. The
classifier makes the final decision, except that base spans are always kept: well-formed emails, IPv4 addresses, card
numbers and international phone numbers.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from quotemill.functions.sql import (
    literal,
    aliased_columns,
    explode_variants,
    with_columns,
)
from quotemill.llm import label_model
from quotemill.llm.frames import wrap_with_row_id, lookup_join, unwrap_doc
from quotemill.llm.labelers import DETECTORS, LABELERS, SPAN_FEATURES, SpanDetector
from quotemill.session import materialize, working_tables

PII_KINDS = tuple(dict.fromkeys(detector.kind for detector in DETECTORS))
BASE_PII_KINDS = PII_KINDS[:4]

# Prior probability that a candidate span is PII.
PII_PRIOR = 0.3

# Context available to labelers on each side of a span, in code points.
CONTEXT_CHARS = 32


@dataclass(frozen=True)
class SpanModel:
    """Reliabilities of the `LABELERS` and classifier weights, keyed by detector name."""

    reliabilities: dict[str, list[float]]
    weights: dict[str, list[float]]


def _case_by_detector(build_expr: Callable[[SpanDetector], str]) -> str:
    cases = " ".join(
        f"WHEN {index} THEN {build_expr(detector)}"
        for index, detector in enumerate(DETECTORS)
    )
    return f"CASE finder {cases} END"


def find_candidate_spans(wrapped_docs: DataFrame) -> DataFrame:
    """Return all candidate spans in `wrap_with_row_id` output, with code point offsets, ``votes`` and ``traits``.

    Offsets are a cumulative sum of match and gap lengths, so each text is scanned at most twice per detector.
    """
    texts = with_columns(
        wrapped_docs.select("row", "doc.text"), has_digit="text RLIKE '[0-9]'"
    )
    matches_expr = explode_variants(
        {
            "finder": index,
            "found": f"IF({detector.needs}, regexp_extract_all(text, {literal(detector.pattern)}, 0), NULL)",
        }
        for index, detector in enumerate(DETECTORS)
    )
    matched = texts.selectExpr("row", "text", matches_expr).filter("size(found) > 0")
    with_gaps = with_columns(
        matched,
        gaps=_case_by_detector(
            lambda detector: f"split(text, {literal(detector.pattern)})"
        ),
    )
    exploded = with_gaps.selectExpr(
        "row",
        "finder",
        "posexplode(arrays_zip(gaps, found, slice(gaps, 2, size(found))))",
    )
    spans = exploded.filter("col.found IS NOT NULL").select(
        "row",
        "finder",
        "pos",
        *aliased_columns(
            value="col.found",
            digits="regexp_replace(col.found, '[^0-9]', '')",
            before=f"lower(right(col.gaps, {CONTEXT_CHARS}))",
            after=f"lower(left(col.`2`, {CONTEXT_CHARS}))",
            stride="length(col.gaps) + length(col.found)",
        ),
    )
    with_features = with_columns(
        spans,
        length="length(value)",
        is_base=_case_by_detector(lambda detector: detector.base),
        votes=_case_by_detector(
            lambda detector: f"array({', '.join(getattr(detector, name).sql() for name in LABELERS)})"
        ),
        traits=f"array({', '.join(f'int({feature})' for feature in SPAN_FEATURES.values())})",
    )
    with_offsets = with_columns(
        with_features,
        end="int(sum(stride) OVER (PARTITION BY row, finder ORDER BY pos))",
    )
    return with_offsets.selectExpr(
        "row",
        "finder",
        "`end` - length AS start",
        "`end`",
        "is_base",
        "votes",
        "traits",
    )


def fit_span_model(candidates: DataFrame) -> SpanModel:
    """Fit on all candidates, collecting only distinct feature combinations (at most 3^4 * 2^5 per detector)."""
    feature_counts = sorted(
        candidates.groupBy("finder", "votes", "traits").count().collect()
    )
    model = SpanModel({}, {})
    for index, detector in enumerate(DETECTORS):
        matrix = [
            [count, 1, *votes, *traits]
            for detector_id, votes, traits, count in feature_counts
            if detector_id == index
        ]
        matrix = np.array(matrix, float).reshape(
            -1, 2 + len(LABELERS) + len(SPAN_FEATURES)
        )
        counts, features, votes = (
            matrix[:, 0],
            matrix[:, 1:],
            matrix[:, 2 : 2 + len(LABELERS)],
        )
        reliabilities = label_model.estimate_reliabilities(votes, counts, PII_PRIOR)
        soft_labels = label_model.compute_posteriors(votes, reliabilities, PII_PRIOR)
        prior_weights = np.concatenate(
            [
                label_model.logit(np.r_[PII_PRIOR, reliabilities]),
                np.zeros(len(SPAN_FEATURES)),
            ]
        )
        model.reliabilities[detector.name] = reliabilities.tolist()
        model.weights[detector.name] = label_model.fit_classifier(
            features, soft_labels, counts, prior_weights
        ).tolist()
    return model


def _select_accepted_spans(candidates: DataFrame, model: SpanModel) -> DataFrame:
    """Return all base spans, plus classifier-accepted spans that overlap neither a base span nor an earlier span."""
    weights = _case_by_detector(
        lambda detector: f"array({', '.join(map(literal, model.weights[detector.name]))})"
    )
    terms = f"zip_with(concat(array(1), votes, traits), {weights}, (feature, weight) -> feature * weight)"
    scored = with_columns(
        candidates,
        kind=_case_by_detector(lambda detector: literal(detector.kind)),
        probability=f"1 / (1 + exp(-aggregate({terms}, 0D, (total, term) -> total + term)))",
    )
    preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    forward_window = (
        f"(PARTITION BY row ORDER BY start, `end` DESC, finder {preceding_frame})"
    )
    backward_window = (
        f"(PARTITION BY row ORDER BY start DESC, `end`, finder DESC {preceding_frame})"
    )
    with_bounds = with_columns(
        scored.filter("is_base OR probability >= 0.5"),
        covered=f"max(`end`) OVER {forward_window}",
        next_base=f"min(IF(is_base, start, NULL)) OVER {backward_window}",
    )
    return with_bounds.filter(
        "is_base OR (coalesce(covered, 0) <= start AND `end` <= coalesce(next_base, `end`))"
    )


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add the PII ``spans`` found in each full text: ``start``, ``end``, ``kind``, ``is_base`` and ``probability``.

    Offsets are 0-based, end-exclusive and in code points; spans are sorted by offset. Only base spans of different
    kinds can overlap. Among non-base spans with the same start, the longest is kept, with ties broken by detector order.

    A null or empty text has no spans. Duplicate rows and rows with a null id are scanned normally, and each contributes
    to model fitting. Other columns are preserved. Empty input returns an empty DataFrame.
    """
    wrapped_docs = wrap_with_row_id(docs)
    with working_tables(docs.sparkSession) as store:
        candidates = store(find_candidate_spans(wrapped_docs))
        accepted = _select_accepted_spans(candidates, fit_span_model(candidates))
        agg_cols = aliased_columns(
            spans="sort_array(collect_list(struct(start, `end`, kind, is_base, probability)))"
        )
        spans_by_row = materialize(accepted.groupBy("row").agg(*agg_cols))
    return unwrap_doc(
        lookup_join(wrapped_docs, spans_by_row, "row", "left"),
        spans="coalesce(spans, array())",
    )


def redact(docs_with_spans: DataFrame) -> DataFrame:
    """Replace the `find_personal_data` spans in ``text`` with tags such as ``<EMAIL>``. Null text stays null."""
    redacted_expr = (
        "aggregate(spans, struct('' AS done, 0 AS reached), (so_far, span) -> struct("
        " so_far.done || substr(text, so_far.reached + 1, span.start - so_far.reached)"
        " || '<' || upper(span.kind) || '>' AS done, greatest(so_far.reached, span.`end`) AS reached),"
        " so_far -> so_far.done || substr(text, so_far.reached + 1))"
    )
    return with_columns(docs_with_spans, text=redacted_expr).drop("spans")


def format_spans(spans: str) -> str:
    """Build SQL that formats a span array as ``kind:start:end,...``, ordered by `PII_KINDS` and then by start."""
    by_kind = ", ".join(
        f"filter({spans}, span -> span.kind = {literal(kind)})" for kind in PII_KINDS
    )
    return f"array_join(transform(concat({by_kind}), span -> concat_ws(':', span.kind, span.start, span.`end`)), ',')"
