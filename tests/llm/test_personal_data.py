"""Tests for PII detection and redaction. All names, addresses, numbers and credentials are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest

from quotemill.llm import label_model, queries
from quotemill.llm.personal_data import find_personal_data, redact
from quotemill.llm.tables import read_table
from tests.llm.support import (
    CLASHING_COLUMNS,
    EDGE_CASE_TEXTS,
    by_id,
    make_corpus_df,
    with_clashing_columns,
)


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


BASELINE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 13 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_baseline_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in BASELINE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


@pytest.mark.usefixtures("without_python")
def test_base_spans_match_reference_regexes_on_adversarial_text(spark):
    rng = random.Random(0)
    fragments = [
        "a",
        "b.c",
        "@",
        "_",
        ".",
        "-",
        " ",
        "+",
        "(",
        "0",
        "12",
        "256",
        "😀",
        "é",
        "\n",
        "1.2.3",
        "x@y.z",
        "+49 30",
    ]
    fragments += [
        "4111 1111 1111 1111",
        "4111111111111112",
        "0000000000255.0.0.1",
        "555-0100",
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(1500)]
    for row in by_id(find_personal_data(make_corpus_df(spark, texts))):
        base_spans = [
            (span["kind"], span["start"], span["end"])
            for span in row["spans"]
            if span["is_base"]
        ]
        assert sorted(base_spans) == sorted(find_baseline_spans(row["text"])), row[
            "text"
        ]
        for extra_span in (span for span in row["spans"] if not span["is_base"]):
            assert (
                sum(
                    span["start"] < extra_span["end"]
                    and extra_span["start"] < span["end"]
                    for span in row["spans"]
                )
                == 1
            )


def test_labelers_detect_pii_missed_by_base_patterns_without_false_positives(spark):
    cases = {
        "Write to jo.doe [at] example [dot] com today": "Write to <EMAIL> today",
        "Please call (202) 555-0143 or +1 202 555 0188.": "Please call <PHONE> or <PHONE>.",
        "Dear Maria Garcia, ask Dr. Quillfeather or John Q. Sample.": "Dear <NAME>, ask Dr. <NAME> or <NAME>.",
        "IBAN DE89 3704 0044 0532 0130 00 and SSN 123-45-6789": "IBAN <IBAN> and SSN <SSN>",
        "She was born 1980-02-03 and lives at 12 Example Street": "She was born <BIRTHDATE> and lives at <ADDRESS>",
        'password=made0up9 and token = "0123abcd4567ef"': 'password=<CREDENTIAL> and token = "<CREDENTIAL>"',
        "login from 2001:db8::17 and 192.0.2.1": "login from <IP> and <IP>",
    }
    non_pii_texts = [
        "Licensed under the Apache License, Version 2.0, in New York on 2024-06-27 at 12:30:45.",
        "Order 202-555-0143 of 1 200 000 parts, build 300.1.2.3, tracking 9111111111111112.",
        "Look at example.com, or set password=changeme at George Washington University.",
    ]
    texts = [*cases, *non_pii_texts]
    assert [
        row["text"]
        for row in by_id(redact(find_personal_data(make_corpus_df(spark, texts))))
    ] == [*cases.values(), *non_pii_texts]


def test_query_counts_and_hashes_base_spans(spark, given):
    texts = dict(
        read_table(spark, given, "documents").select("doc_id", "text").collect()
    )
    result = by_id(queries.personal_data_spans(spark, given))
    assert len(result) == len(texts) and any(row["n_card"] for row in result)
    for row in result:
        spans = find_baseline_spans(texts[row["doc_id"]])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [row[f"n_{kind}"] for kind in BASELINE_DETECTORS] == [
            sum(span[0] == kind for span in spans) for kind in BASELINE_DETECTORS
        ]
        assert [
            span for span in row["spans"].split(",") if span in serialized_spans
        ] == serialized_spans


@pytest.mark.usefixtures("as_if_large")
def test_handles_edge_case_and_long_texts_duplicate_rows_and_column_collisions(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "1 " * 100_000,
        "x" * 200_000 + "@",
        "a@" + "b." * 50_000,
        "a@b.org " * 20_000,
    ]
    docs = make_corpus_df(
        spark, [*texts, *["a@b.org"] * 3], ids=[*range(len(texts)), 99, 99, None]
    )
    result = by_id(find_personal_data(with_clashing_columns(docs, "spans", "value")))
    assert [len(row["spans"]) for row in result] == [
        *[0] * len(EDGE_CASE_TEXTS),
        0,
        0,
        1,
        20_000,
        1,
        1,
        1,
    ]
    assert {row[name] for row in result for name in (*CLASHING_COLUMNS, "value")} == {
        "given"
    }


def test_handles_empty_input_and_null_text(spark):
    assert find_personal_data(make_corpus_df(spark, [])).collect() == []
    assert redact(find_personal_data(make_corpus_df(spark, [None]))).collect() == [
        (0, None)
    ]


def test_label_model_recovers_reliabilities_unsupervised_and_classifier_beats_majority_vote():
    rng = np.random.default_rng(0)
    true_reliabilities = np.array([0.95, 0.85, 0.7, 0.6])
    true_labels = np.where(rng.random(40_000) < 0.3, 1, -1)
    is_correct = rng.random((40_000, 4)) < true_reliabilities
    votes = (
        true_labels[:, None]
        * np.where(is_correct, 1, -1)
        * (rng.random((40_000, 4)) < 0.7)
    )
    train = slice(30_000)
    held_out = slice(30_000, None)
    sample_weights = np.ones(30_000)
    estimated = label_model.estimate_reliabilities(votes[train], sample_weights, 0.3)
    assert estimated == pytest.approx(true_reliabilities, abs=0.02)
    features = np.column_stack([np.ones(40_000), votes])
    soft_labels = label_model.compute_posteriors(votes[train], estimated, 0.3)
    weights = label_model.fit_classifier(
        features[train], soft_labels, sample_weights, np.zeros(5)
    )
    classifier_accuracy = np.mean(
        (features[held_out] @ weights > 0) == (true_labels[held_out] > 0)
    )
    majority_vote_accuracy = np.mean(
        (votes[held_out].sum(axis=1) > 0) == (true_labels[held_out] > 0)
    )
    assert classifier_accuracy > majority_vote_accuracy + 0.02
