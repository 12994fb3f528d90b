"""Lexicon-based toxicity scoring that matches misspellings and distinguishes quotation from abuse.

`learn_lexicon` selects the words and stems associated with toxic examples. `score_toxicity` matches every word of each
text against a `LexiconAutomaton` and weights each hit by its edit distance and context.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import lru_cache
from itertools import compress, count
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, desc, expr, struct, xxhash64
from pyspark.sql.pandas.types import from_arrow_type

from quotemill.functions.sql import literal, aliased_columns, with_columns
from quotemill.llm.batches import (
    ARROW_BATCH_BYTES,
    TextParts,
    iter_text_chunks,
    limit_arrow_batch_size,
)
from quotemill.llm.frames import unwrap_doc
from quotemill.llm.label_model import fit_classifier
from quotemill.llm.lexicon import (
    STEM_MARKER,
    WORD_PATTERN,
    LexiconAutomaton,
    Match,
    plain_form,
)
from quotemill.session import working_tables

STEM_LENGTHS = (4, 5, 6, 7)
# Cap on a term's count per text. A term is only tested for significance if its total count exceeds this cap.
MAX_OCCURRENCES_PER_TEXT = 3
MAX_CACHED_WORDS = 1 << 18

# Context window size, in words on each side of a hit.
WINDOW = 4

# Reported-speech and second-person markers in English, German, French and Spanish.
REPORTING_WORDS = frozenset(
    """said says wrote writes called calls calling quoted quote word words term slur insult
    sagte schrieb nannte zitat wort begriff beleidigung
    écrit traité appelé citation mot terme insulte
    dijo escribió llamó palabra término insulto""".split()
)
SECOND_PERSON_WORDS = frozenset(
    "you your yourself du dich dein deine ihr euch tu toi vous eres usted vosotros".split()
)

# Multipliers on a hit's weight: per edit, inside quotation marks, and after a reporting word.
EDIT_WEIGHT = 0.8
QUOTED_WEIGHT = 0.45
REPORTED_WEIGHT = 0.45

# Matches a short single-line quotation or an email-style quoted line.
QUOTATION = re.compile(
    r"""(?<!\w)(?:["“„«‘][^"“”„«»‘’\n]{1,300}["“”»’]|'[^'\n]{1,300}')(?!\w)|^>.*""",
    re.MULTILINE,
)
CLAUSE_END = re.compile(r"""[.,;!?\n]|\w["”»’']\W""")

# Calibration features for texts with hits: intercept, log evidence, and log length relative to a typical text.
FEATURES = ("1D", "ln(evidence)", "ln(n_words / 500)")

_HIT_TYPE = pa.struct(
    {"term": pa.string()}
    | dict.fromkeys(("start", "end", "edits"), pa.int32())
    | {"is_mention": pa.bool_(), "abuse": pa.float64()}
)
_MATCH_RESULT_TYPE = pa.struct(
    {"hits": pa.list_(_HIT_TYPE), "evidence": pa.float64(), "n_words": pa.int64()}
)


@dataclass(frozen=True)
class Lexicon:
    """Maps each term, normalized by `plain_form`, to the probability that a text containing it is toxic.

    ``lookalikes`` maps benign words to the similarly spelled term. They never match, and the more lookalikes a term
    has, the lower the weight of its other misspellings. ``calibration`` holds the coefficients of a logistic model over
    `FEATURES`, which lowers the score when clean texts of the same length show comparable evidence.
    """

    weights: Mapping[str, float]
    lookalikes: Mapping[str, str] = field(default_factory=dict)
    calibration: Sequence[float] = (2.0, 4.0, 0.0)


def _extract_normalized_words(texts: pa.Array) -> TextParts:
    word_ids: dict[str, int] = defaultdict(count().__next__)
    codes = [
        np.fromiter(
            map(word_ids.__getitem__, WORD_PATTERN.findall(text.as_py())), np.int32
        )
        for text in texts
    ]
    text_ids = np.repeat(np.arange(len(texts), dtype=np.int32), list(map(len, codes)))
    return TextParts(
        text_ids,
        np.concatenate(codes),
        pa.array(map(plain_form, word_ids), pa.string()),
    )


def _count_terms(words: TextParts, is_toxic: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Count each term in clean and toxic texts, and hash its left and right neighbours in toxic texts into bitmaps."""
    word_bits = 1 << np.fromiter(
        (crc32(word.encode()) % 63 for word in words.distinct.to_pylist()), np.int64
    )
    toxic_mask = is_toxic[words.owner]
    toxic_text_ids = words.owner[toxic_mask]
    toxic_codes = words.code[toxic_mask]
    neighbour_bits = {
        side: np.where(
            np.roll(toxic_text_ids, shift) == toxic_text_ids,
            np.roll(word_bits[toxic_codes], shift),
            1,
        )
        for side, shift in (("left", 1), ("right", -1))
    }
    for length in (0, *STEM_LENGTHS):
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words.distinct, 0, length), STEM_MARKER, ""
        )
        terms = (stems if length else words.distinct).dictionary_encode()
        term_ids = terms.indices.to_numpy()
        n_terms = len(terms.dictionary)
        pair_keys, occurrences = np.unique(
            words.owner * np.int64(n_terms) + term_ids[words.code], return_counts=True
        )
        columns = {"term": terms.dictionary}
        for label, label_mask in (("clean", ~is_toxic), ("toxic", is_toxic)):
            weights = (
                np.minimum(occurrences, MAX_OCCURRENCES_PER_TEXT)
                * label_mask[pair_keys // n_terms]
            )
            columns[label] = np.bincount(pair_keys % n_terms, weights, n_terms).astype(
                np.int64
            )
        for side, bits in neighbour_bits.items():
            columns[side] = np.zeros(n_terms, np.int64)
            np.bitwise_or.at(columns[side], term_ids[toxic_codes], bits)
        yield pa.record_batch(columns).filter(
            pc.greater(pc.utf8_length(terms.dictionary), length)
        )


def _count_terms_in_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        labels = batch["toxic"].to_numpy(zero_copy_only=False)
        for texts in iter_text_chunks([batch["text"]], ARROW_BATCH_BYTES):
            is_toxic, labels = np.split(labels, [len(texts)])
            yield from _count_terms(_extract_normalized_words(texts), is_toxic)


def _select_significant_terms(
    vocabulary: DataFrame, base_rate: float, min_precision: float, max_terms: int
) -> dict[str, float]:
    """Return weights for terms overrepresented in toxic texts, at a threshold none is expected to pass by chance.

    Rare words in a heavily duplicated toxic text would pass this test, so a term's support is capped at its number of
    distinct neighbours, estimated from its bitmaps by linear counting.
    """
    candidates = vocabulary.where(f"clean + toxic > {MAX_OCCURRENCES_PER_TEXT}")
    distinct_neighbours = (
        "-63 * ln(1 - least(bit_count(`left`), bit_count(`right`)) / 63)"
    )
    term_stats = with_columns(
        candidates, support=f"least(toxic, {distinct_neighbours})"
    )
    term_stats = with_columns(term_stats, rate="support / (support + clean)").where(
        f"rate >= {min_precision}"
    )
    toxic_llr = f"support * ln(rate / {literal(base_rate)})"
    clean_llr = f"coalesce(clean * ln((1 - rate) / {literal(1 - base_rate)}), 0)"
    significant = with_columns(
        term_stats.where(f"rate > {literal(base_rate)}"),
        evidence=f"{toxic_llr} + {clean_llr}",
    )
    significant = significant.where(
        f"evidence >= {literal(math.log(1 + candidates.count()))}"
    )
    top_terms = significant.orderBy(desc("evidence"), "term").limit(max_terms).collect()
    weights = {
        row.term: (row.support + 1) / (row.support + row.clean + 2) for row in top_terms
    }
    # Drop a stem if one longer term accounts for its significance and its remaining words are not predictive.
    by_term = {row.term: row for row in top_terms}
    for row in top_terms:
        for stem in filter(
            None,
            (by_term.get(row.term[:length] + STEM_MARKER) for length in STEM_LENGTHS),
        ):
            toxic = stem.toxic - row.toxic
            clean = stem.clean - row.clean
            if stem is not row and toxic <= max(
                MAX_OCCURRENCES_PER_TEXT, min_precision * (toxic + clean)
            ):
                weights.pop(stem.term, None)
    return weights


def _find_lookalikes(
    vocabulary: DataFrame, terms: list[str], max_terms: int
) -> dict[str, str]:
    @arrow_udf("string")
    def fuzzy_match_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = LexiconAutomaton(terms)
        for words in batches:
            matches = map(automaton.match, words.to_pylist())
            yield pa.array(
                [match.term if match and match.edits else None for match in matches],
                pa.string(),
            )

    benign = vocabulary.where(
        f"clean >= toxic AND NOT endswith(term, {literal(STEM_MARKER)})"
    )
    lookalikes = benign.withColumn(
        "resembles", fuzzy_match_udf.asNondeterministic()("term")
    ).where("resembles IS NOT NULL")
    return dict(
        lookalikes.orderBy(desc("clean"), "term")
        .limit(max_terms)
        .select("term", "resembles")
        .collect()
    )


def _calibrate_lexicon(lexicon: Lexicon, examples: DataFrame) -> Lexicon:
    """Fit the calibration model on examples with hits, aggregated by label and rounded feature values."""
    matched = (
        examples.select("toxic", _match_lexicon(lexicon))
        .select("toxic", "reading.*")
        .where("evidence > 0")
    )
    bin_counts = matched.groupBy(
        "toxic", *(expr(f"round({feature}, 1)") for feature in FEATURES)
    ).count()
    matrix = np.array(sorted(bin_counts.collect()), float).reshape(
        -1, len(FEATURES) + 2
    )
    weights = fit_classifier(
        matrix[:, 1:-1],
        matrix[:, 0],
        matrix[:, -1],
        np.array(lexicon.calibration),
        leeway=4,
    )
    return replace(lexicon, calibration=tuple(weights.tolist()))


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 200_000,
    max_terms: int = 50_000,
    min_precision: float = 0.5,
) -> Lexicon:
    """Learn a lexicon from the full texts of up to ``max_examples`` labelled IDs, sampled by a hash of ``doc_id``.

    ``labels.toxic`` is 0 or 1. The lexicon holds at most ``max_terms`` terms and ``max_terms`` lookalikes. Labels with
    a null value, a null ID or no matching document are ignored. An ID with duplicate labels is toxic if any of them is.
    Returns an empty lexicon unless both classes are present.
    """
    limit_arrow_batch_size(docs.sparkSession)
    valid_labels = (
        labels.select("doc_id", "toxic")
        .dropna()
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    sample = (
        valid_labels.groupBy("doc_id")
        .agg(*aliased_columns(toxic="max(toxic) > 0"))
        .orderBy(xxhash64("doc_id"), "doc_id")
    )
    with working_tables(docs.sparkSession) as materialize:
        sample = materialize(sample.limit(max_examples))
        base_rate = sample.selectExpr("avg(int(toxic))").first()[0]
        if base_rate in (None, 0, 1):
            return Lexicon({})
        examples = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
        partial_counts = examples.mapInArrow(
            _count_terms_in_batches,
            "term string, clean long, toxic long, left long, right long",
        )
        agg_exprs = aliased_columns(
            clean="sum(clean)",
            toxic="sum(toxic)",
            left="bit_or(`left`)",
            right="bit_or(`right`)",
        )
        vocabulary = materialize(partial_counts.groupBy("term").agg(*agg_exprs))
        weights = _select_significant_terms(
            vocabulary, base_rate, min_precision, max_terms
        )
        return _calibrate_lexicon(
            Lexicon(weights, _find_lookalikes(vocabulary, list(weights), max_terms)),
            examples,
        )


class _LexiconMatcher:
    """Finds and scores lexicon hits in text."""

    def __init__(self, lexicon: Lexicon):
        automaton = LexiconAutomaton(lexicon.weights)

        @lru_cache(MAX_CACHED_WORDS)
        def match_word(word: str) -> Match | None:
            normalized = plain_form(word)
            return (
                None
                if normalized in lexicon.lookalikes
                else automaton.match(normalized)
            )

        self._lexicon = lexicon
        self._match = match_word
        self._confusable = Counter(lexicon.lookalikes.values())

    def _weigh(self, words: list[re.Match], index: int, is_quoted: bool) -> dict:
        word = words[index]
        edits, term = self._match(word[0])
        left_context = {
            other[0].lower() for other in words[max(0, index - WINDOW) : index]
        }
        right_context = {
            other[0].lower() for other in words[index + 1 : index + 1 + WINDOW]
        }
        # A reporting word applies only to its own clause or the quotation it introduces.
        clause = CLAUSE_END.split(
            word.string[words[max(0, index - WINDOW)].start() : word.start()]
        )[-1]
        is_targeted = not is_quoted and bool(
            SECOND_PERSON_WORDS & (left_context | right_context)
        )
        is_reported = not is_targeted and not REPORTING_WORDS.isdisjoint(
            WORD_PATTERN.findall(clause.lower())
        )
        edit_factor = EDIT_WEIGHT**edits / (1 + self._confusable[term]) if edits else 1
        weight = (
            self._lexicon.weights[term]
            * edit_factor
            * QUOTED_WEIGHT**is_quoted
            * REPORTED_WEIGHT**is_reported
        )
        score_fields = {
            "is_mention": is_quoted or is_reported,
            "abuse": 1 - (1 - weight) ** (1 + is_targeted),
        }
        return {
            "term": term,
            "start": word.start(),
            "end": word.end(),
            "edits": edits,
            **score_fields,
        }

    def read(self, text: str) -> dict:
        matches = list(map(self._match, WORD_PATTERN.findall(text)))
        hits, max_abuse = [], defaultdict(float)
        if any(matches):
            words = list(WORD_PATTERN.finditer(text))
            quote_bounds = [
                offset
                for quotation in QUOTATION.finditer(text)
                for offset in quotation.span()
            ]
            for i in compress(range(len(words)), matches):
                hits.append(
                    hit := self._weigh(
                        words, i, bisect_right(quote_bounds, words[i].start()) % 2 == 1
                    )
                )
                dedup_key = (
                    None
                    if hit["is_mention"]
                    else hit["term"] if hit["edits"] else plain_form(words[i][0])
                )
                max_abuse[dedup_key] = max(max_abuse[dedup_key], hit["abuse"])
        evidence = -sum(math.log(max(1 - abuse, 1e-12)) for abuse in max_abuse.values())
        return {"hits": hits, "evidence": evidence, "n_words": len(matches)}


def _match_lexicon(lexicon: Lexicon) -> Column:
    @arrow_udf(from_arrow_type(_MATCH_RESULT_TYPE))
    def match_lexicon_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = _LexiconMatcher(lexicon)
        for texts in iter_text_chunks(batches):
            yield pa.array(map(matcher.read, texts.to_pylist()), _MATCH_RESULT_TYPE)

    # Mark the UDF nondeterministic so the optimizer does not copy it into a downstream filter and evaluate it twice.
    return match_lexicon_udf.asNondeterministic()("text").alias("reading")


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add ``hits``, a ``score`` from 0 to 1, and ``predicted`` (1 if the score is at least 0.5) for each full text.

    Each hit has a ``term``, ``start``, ``end`` and ``edits``. ``is_mention`` is true if the hit is quoted, or follows a
    reporting word with no second-person word nearby; mentions get a low ``abuse`` weight. An unquoted hit near a
    second-person word counts twice.

    Distinct words are treated as independent evidence, and a misspelling counts as the term it matches. Only the
    highest-weighted mention counts, so a report that quotes many insults is not classified as abuse.

    Null or empty text has no hits and scores 0. Only the text is used, so IDs, duplicate rows and other columns do not
    affect the result. Empty input yields empty output.
    """
    limit_arrow_batch_size(docs.sparkSession)
    matched = docs.select(struct("*").alias("doc"), _match_lexicon(lexicon)).select(
        "doc", "reading.*"
    )
    logit = " + ".join(
        f"{literal(float(coef))} * {feature}"
        for coef, feature in zip(lexicon.calibration, FEATURES)
    )
    scored = with_columns(
        matched,
        score=f"IF(evidence > 0, least(1 - exp(-evidence), 1 / (1 + exp(-({logit})))), 0)",
    )
    return unwrap_doc(scored, hits="hits", score="score", predicted="int(score >= 0.5)")


def drop_toxic(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Filter out the rows that `score_toxicity` predicts to be toxic, preserving the input schema."""
    scored = score_toxicity(docs.select("text", struct("*").alias("doc")), lexicon)
    return scored.where("predicted = 0").select("doc.*")
