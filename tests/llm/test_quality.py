"""Tests for the compression-based quality classifier, evaluated on held-out documents."""

import zlib

import pandas as pd
import pytest
from pyspark.sql import functions as F

from hitscope.llm import queries
from hitscope.llm.corpus import read_table
from hitscope.llm.quality import score_quality, train_quality_model
from hitscope.llm.training import sample_labelled_documents
from hitscope.operators.materialize import create_local_df
from tests.helpers import get_physical_plan, collect_sorted_tuples
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, random_words, text_of


def junk(seed: int, count: int) -> str:
    # Synthetic, deliberately corrupted text.
    return "$$$ ".join(random_words(seed, count)).upper()


ROWS = [
    (doc_id, (text_of if doc_id % 3 else junk)(doc_id, 150)) for doc_id in range(150)
]
LABELS = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(150)]


def make_labels_df(spark, rows):
    return create_local_df(spark, rows, "doc_id long, label int")


@pytest.fixture(scope="module")
def model(spark):
    edge_case_labels = [
        (None, 1),
        (1, None),
        (2, 1),
        (4, 7),
        (-1, 0),
        (-4, 1),
        (9999, 0),
    ]
    return train_quality_model(
        make_documents_df(spark, ROWS + EDGE_CASE_ROWS),
        make_labels_df(spark, LABELS + edge_case_labels),
    )


def test_classifies_held_out_documents_accurately(spark, data_dirs):
    scores_pdf = queries.quality_scores(spark, data_dirs["sf0.1"]).toPandas()
    assert list(scores_pdf.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scores_pdf.doc_id
    ]
    assert list(scores_pdf.predicted) == list(scores_pdf.score >= 0.3)
    held_out_pdf = scores_pdf[scores_pdf.held_out].merge(
        pd.read_parquet(f"{data_dirs['sf0.1']}/labels.parquet")
    )
    assert (held_out_pdf.predicted == held_out_pdf.quality).groupby(
        held_out_pdf.quality
    ).mean().min() > 0.93
    assert (
        held_out_pdf.score - held_out_pdf.quality
    ).abs().max() < 0.99, "No wrong answer should be given with certainty."
    assert held_out_pdf.score.mean() == pytest.approx(
        held_out_pdf.quality.mean(), abs=0.03
    )


@pytest.mark.parametrize("query", [queries.quality_scores, queries.toxicity_scores])
def test_held_out_labels_do_not_leak_into_training(spark, data_dirs, tmp_path, query):
    read_table(spark, data_dirs["sf0.001"], "documents").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).cast("int")
    flipped_labels = {
        name: F.abs(F.col(name) - held_out) for name in ("quality", "toxic")
    }
    read_table(spark, data_dirs["sf0.001"], "labels").withColumns(
        flipped_labels
    ).write.parquet(f"{tmp_path}/labels.parquet")
    before, after = (
        dict(collect_sorted_tuples(query(spark, path), "doc_id", "score"))
        for path in (data_dirs["sf0.001"], tmp_path)
    )
    assert after == pytest.approx(before)


def test_score_reflects_full_text(spark, model):
    texts = [
        text_of(900, 30_000),
        text_of(901, 500) + junk(902, 30_000),
        junk(903, 500) + text_of(904, 30_000),
    ]
    scores = collect_sorted_tuples(
        score_quality(make_documents_df(spark, enumerate(texts)), model),
        "doc_id",
        "score",
    )
    assert [score > 0.5 for _, score in scores] == [True, False, True]


def test_scores_all_edge_case_rows_without_shuffle(spark, model):
    scored_rows = score_quality(
        make_documents_df(spark, EDGE_CASE_ROWS), model
    ).collect()
    assert len(scored_rows) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert [row.margin for row in scored_rows if row.doc_id in (-1, -2)] == [0, 0]
    assert "Exchange" not in get_physical_plan(
        score_quality(create_local_df(spark, ROWS, "doc_id long, text string"), model)
    )


def test_falls_back_to_prior_when_a_class_is_missing(spark):
    docs_df = make_documents_df(spark, ROWS[:4])
    single_class_model = train_quality_model(
        docs_df, make_labels_df(spark, [(doc_id, 1) for doc_id in range(4)])
    )
    assert [
        row.score for row in score_quality(docs_df, single_class_model).collect()
    ] == pytest.approx([0.9] * 4)
    untrained_model = train_quality_model(
        make_documents_df(spark, []), make_labels_df(spark, [])
    )
    assert [
        row.score for row in score_quality(docs_df, untrained_model).collect()
    ] == pytest.approx([0.5] * 4)
    assert score_quality(make_documents_df(spark, []), untrained_model).collect() == []


def test_sample_respects_row_and_byte_limits(spark):
    docs_df = make_documents_df(spark, ROWS)
    labels_df = make_labels_df(spark, LABELS)
    row_limited_sample = sample_labelled_documents(
        docs_df, labels_df, max_rows=7, max_bytes=10**6
    )
    assert (sorted(row_limited_sample.labels), row_limited_sample.class_sizes) == (
        [0] * 7 + [1] * 7,
        (50, 100),
    )
    byte_limited_sample = sample_labelled_documents(
        docs_df, labels_df, max_rows=1000, max_bytes=5000
    )
    assert (
        5000 < sum(len(text.encode()) for text in byte_limited_sample.texts) <= 10_000
    )
    assert set(byte_limited_sample.texts) <= {text for _, text in ROWS}
