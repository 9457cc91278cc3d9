"""Tests for CRF inference against brute-force enumeration, and for the toxicity tagger on unseen texts."""

import itertools
import random

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hitscope.llm import queries
from hitscope.llm.crf import forward_backward
from hitscope.llm.toxicity import (
    drop_toxic,
    tag_toxicity,
    train_from_documents,
    train_from_spans,
)
from hitscope.operators.materialize import create_local_df
from tests.helpers import collect_sorted_tuples
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, make_documents_df, text_of

# Mock insults, made up for the tests.
INSULTS = ["utter nincompoop", "soggy turnip brain", "blockhead"]


def make_toxic_example(seed: int) -> tuple[str, list[tuple[int, int]]]:
    prefix = text_of(seed, 30) + ", "
    insult = random.Random(seed).choice(INSULTS)
    return f"{prefix}{insult}! {text_of(-seed, 20)}", [
        (len(prefix), len(prefix) + len(insult))
    ]


EXAMPLES = [
    make_toxic_example(seed) if seed % 3 == 0 else (text_of(seed, 50), [])
    for seed in range(2, 302)
]


@pytest.fixture(scope="module")
def model():
    return train_from_spans([*EXAMPLES, (None, []), ("", [(0, 5)])])


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.floats(-12, 12), st.booleans()), min_size=1, max_size=9),
    st.floats(-6, 6),
)
def test_marginals_match_brute_force_enumeration(words, transition):
    logits, linked = map(np.array, zip(*words))
    linked[0] = False
    tags = np.array(list(itertools.product((0, 1), repeat=len(words))))
    pairs = tags * np.roll(tags, 1, axis=1) * linked
    weights = np.exp(tags @ logits + transition * pairs.sum(axis=1))
    unary_marginals, pairwise_marginals = forward_backward(logits, transition, linked)
    np.testing.assert_allclose(
        unary_marginals, weights @ tags / weights.sum(), atol=1e-9
    )
    np.testing.assert_allclose(
        pairwise_marginals, weights @ pairs / weights.sum(), atol=1e-9
    )


def test_forward_backward_is_stable_on_long_sequences_with_extreme_logits():
    logits = np.repeat([900.0, -900.0], 100_000)
    unary_marginals, _ = forward_backward(logits, 5.0, np.arange(len(logits)) > 0)
    np.testing.assert_allclose(unary_marginals, logits > 0, atol=1e-9)


def test_span_offsets_match_toxic_phrases(spark, model):
    texts = [
        f"🎶 {text_of(1000, 20)} UTTER nincompoop — {text_of(1001, 9)} blockhead",
        text_of(1002, 60),
    ]
    texts.append(f"{LONG_TEXT} soggy turnip brain")
    tagged = sorted(
        tag_toxicity(make_documents_df(spark, enumerate(texts)), model).collect()
    )
    span_texts = [
        [texts[row.doc_id][span.start : span.end] for span in row.spans]
        for row in tagged
    ]
    assert span_texts == [["UTTER nincompoop", "blockhead"], [], ["soggy turnip brain"]]
    assert tagged[0].score > 0.9 > 0.1 > tagged[1].score
    assert tagged[0].toxic_words == pytest.approx(3, abs=0.5)
    assert model.tagger.transition > 0


def test_training_on_document_labels_recovers_spans(spark):
    # One toxic text has many near-duplicates; the model must not learn their benign words as toxic.
    near_duplicates = [f"{EXAMPLES[1][0]} {i}" for i in range(60)]
    docs_df = make_documents_df(
        spark, enumerate([text for text, _ in EXAMPLES] + near_duplicates)
    )
    labels_df = create_local_df(
        spark,
        enumerate([len(spans) for _, spans in EXAMPLES] + [1] * 60),
        "doc_id long, label int",
    )
    tagged = sorted(
        tag_toxicity(docs_df, train_from_documents(docs_df, labels_df)).collect()
    )[: len(EXAMPLES)]
    assert [[span[:2] for span in row.spans] for row in tagged] == [
        spans for _, spans in EXAMPLES
    ]


def test_classifies_held_out_documents(spark, data_dirs):
    scores = queries.toxicity_scores(spark, data_dirs["sf0.1"]).drop("spans").toPandas()
    assert list(scores.predicted) == list(scores.score >= 0.5)
    test_scores = scores[scores.held_out].merge(
        pd.read_parquet(f"{data_dirs['sf0.1']}/labels.parquet")
    )
    positive_rates = test_scores.groupby("toxic").predicted.mean()
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.01


def test_scores_every_edge_case_row(spark, model):
    tagged = tag_toxicity(make_documents_df(spark, EDGE_CASE_ROWS), model).collect()
    assert len(tagged) == len(EDGE_CASE_ROWS)
    assert all(0 <= row.score < 0.5 and row.spans == [] for row in tagged)
    assert tag_toxicity(make_documents_df(spark, []), model).collect() == []


def test_drop_toxic_preserves_non_toxic_rows(spark, model):
    filtered_df = drop_toxic(
        make_documents_df(spark, [(1, make_toxic_example(2000)[0]), *EDGE_CASE_ROWS]),
        model,
    )
    assert collect_sorted_tuples(filtered_df) == collect_sorted_tuples(
        make_documents_df(spark, EDGE_CASE_ROWS)
    )


@pytest.mark.parametrize(
    ("labels", "prior"), [([], 0.1), ([(-1, 0), (-2, None), (None, 1)], 0.05)]
)
def test_score_falls_back_to_prior_when_a_class_is_missing(spark, labels, prior):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    tagged = tag_toxicity(
        docs_df,
        train_from_documents(
            docs_df, create_local_df(spark, labels, "doc_id long, label int")
        ),
    ).collect()
    assert [(row.score, row.spans) for row in tagged] == [
        (pytest.approx(prior), [])
    ] * len(EDGE_CASE_ROWS)
