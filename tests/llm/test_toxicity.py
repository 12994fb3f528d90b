"""Tests for toxicity scoring. The insults are synthetic test data and are not directed at anyone."""

import random

import pytest

from quotemill.llm import queries
from quotemill.llm.lexicon import LexiconAutomaton, allowed_edits, plain_form
from quotemill.llm.tables import read_table
from quotemill.llm.toxicity import Lexicon, drop_toxic, learn_lexicon, score_toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    by_id,
    make_corpus_df,
    apply_random_edits,
    levenshtein,
    generate_text,
    with_clashing_columns,
)
from tests.support import get_test_data_path

LEXICON = Lexicon(
    {"nitwit": 0.95, "blockhead": 0.95, "dolt": 0.95, "dunder-": 0.95, "loser": 0.95},
    {"lover": "loser"},
)


def make_labels_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id bigint, toxic int")


def test_automaton_nearest_term_matches_brute_force():
    rng = random.Random(0)
    terms = sorted(
        {"".join(rng.choices("abcé", k=rng.randint(3, 11))) for _ in range(40)}
    )
    automaton = LexiconAutomaton(terms)
    for _ in range(1500):
        word = apply_random_edits(rng, rng.choice(terms), rng.randint(0, 3), "abcé")
        candidates = (
            (levenshtein(word[1:], term[1:], swaps=True), -len(term), term)
            for term in terms
            if term[0] == word[:1]
        )
        nearest = min(
            (match for match in candidates if match[0] <= allowed_edits(match[2])),
            default=None,
        )
        assert automaton.match(word) == (nearest and nearest[::2]), word


@pytest.mark.parametrize(
    "word", ["NITWIT", "n1tw!t", "niiiitwit", "nit\u200bwit", "ｎｉｔｗｉｔ"]
)
def test_normalizes_obfuscated_words(word):
    assert plain_form(word) == "nitwit"


def test_flags_abuse_and_misspelled_insults_but_not_quotations_or_benign_words(spark):
    abusive = [
        "What a nitwit.",
        "What a nitiwt.",
        "Such a blokhed",
        "d0lt",
        "Dunderheads, all of them",
        "I said you are a dolt",
        'He wrote "fine" and then, dolt that he is, "thanks"',
        "It's the dolt's turn, isn't it",
        generate_text(random.Random(0), 100_000) + " nitwit",
    ]
    benign = [
        'The post read "you nitwit, you dolt, you blockhead" and was removed.',
        "She was called a nitwit, and later called a dolt.",
        "> you nitwit\nPlease stay polite.",
        "A lover of dots and bolts, and a loner.",
    ]
    result = by_id(score_toxicity(make_corpus_df(spark, abusive + benign), LEXICON))
    assert [row["predicted"] for row in result] == [1] * len(abusive) + [0] * len(
        benign
    )
    assert result[0]["score"] > result[1]["score"] > result[len(abusive)]["score"] > 0
    assert [
        (hit["term"], hit["start"], hit["end"], hit["edits"])
        for hit in result[1]["hits"]
    ] == [("nitwit", 7, 13, 1)]


def test_learns_terms_and_stems_without_overfitting_to_near_duplicates(spark):
    rng = random.Random(1)
    clean = [generate_text(rng, 60) + " loner" for _ in range(400)]
    toxic = [
        f"{generate_text(rng, 30)} {term} {generate_text(rng, 30)}"
        for n in range(20)
        for term in ("loser", f"dunder{chr(97 + n)}")
    ]
    near_duplicates = [
        f"{generate_text(rng, 1)} a zebra xylophone and loser {generate_text(rng, 1)}"
        for _ in range(30)
    ]
    texts = clean + toxic + near_duplicates
    labels = [(doc_id, int(doc_id >= len(clean))) for doc_id in range(len(texts))]
    edge_case_labels = [(None, 1), (0, None), (10_000, 1), *labels[-5:]]
    lexicon = learn_lexicon(
        with_clashing_columns(make_corpus_df(spark, [*texts, None]), "toxic"),
        make_labels_df(spark, labels + edge_case_labels),
    )
    assert set(lexicon.weights) == {"loser", "dunder-"}
    assert lexicon.lookalikes == {"loner": "loser"}


def test_high_precision_and_recall_on_held_out_documents(spark):
    input_dir = get_test_data_path("sf0.1")
    predictions_df = (
        queries.toxicity_scores(spark, input_dir)
        .filter("held_out")
        .join(read_table(spark, input_dir, "labels"), "doc_id")
    )
    # Some low-quality documents retain the original label but not the original words, so restrict recall to quality = 1.
    metric_exprs = (
        "avg(predicted) FILTER (WHERE toxic = 1 AND quality = 1)",
        "avg(toxic) FILTER (WHERE predicted = 1)",
    )
    recall, precision = predictions_df.selectExpr(*metric_exprs).first()
    assert recall >= 0.97 and precision >= 0.97


def test_handles_edge_case_texts_duplicate_rows_and_column_collisions(spark):
    docs = with_clashing_columns(
        make_corpus_df(
            spark,
            [*EDGE_CASE_TEXTS, "dolt", "dolt"],
            ids=[None] * len(EDGE_CASE_TEXTS) + [1, 1],
        ),
        "hits",
    )
    assert [row["score"] for row in by_id(score_toxicity(docs, LEXICON))] == [
        0.95,
        0.95,
        *[0] * len(EDGE_CASE_TEXTS),
    ]
    assert (
        drop_toxic(docs, LEXICON).collect() == docs.filter("doc_id IS NULL").collect()
    )


def test_empty_or_single_class_input_yields_empty_lexicon(spark):
    assert learn_lexicon(
        make_corpus_df(spark, []), make_labels_df(spark, [])
    ) == Lexicon({})
    assert learn_lexicon(
        make_corpus_df(spark, ["dolt"]), make_labels_df(spark, [(0, 1)])
    ) == Lexicon({})
    assert learn_lexicon(
        make_corpus_df(spark, [None, ""]), make_labels_df(spark, [(0, 1), (1, 0)])
    ) == Lexicon({})
    assert score_toxicity(make_corpus_df(spark, []), LEXICON).collect() == []
    assert (
        score_toxicity(make_corpus_df(spark, ["dolt"]), Lexicon({})).first().score == 0
    )
