"""Tests for fingerprint-based exact deduplication, checked against grouping by text."""

import hashlib
from collections import defaultdict

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hitscope.llm import exact_dedup, golomb, queries
from hitscope.llm.corpus import ship_package, select_texts
from tests.helpers import sort_rows, collect_sorted_tuples
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    texts_by_id,
    make_documents_df,
    text_of,
)


@settings(deadline=None, database=None)
@given(st.sets(st.integers(0, 2**62) | st.integers(0, 300), min_size=1))
def test_golomb_codes_round_trip(values):
    assert golomb.decode(golomb.encode(np.array(sorted(values)))).tolist() == sorted(
        values
    )


def test_golomb_encoded_size_is_near_entropy_bound():
    values = np.unique(np.random.default_rng(0).integers(0, 10_000 << 12, 10_000))
    assert 8 * len(golomb.encode(values)) / len(values) < 12 + 2


@pytest.mark.parametrize("spare_bits", [0, 10])
def test_duplicate_groups_are_exact_despite_fingerprint_collisions(spark, spare_bits):
    rows = [
        (doc_id, "A third of all" if doc_id % 3 == 0 else text_of(doc_id % 700, 4))
        for doc_id in range(900)
    ]
    rows += [
        (1000, "a THIRD of all"),
        (1001, "É"),
        (1002, "é"),
        (1003, "é "),
        (1004, LONG_TEXT),
        *EDGE_CASE_ROWS,
    ]
    ids_by_text = defaultdict(list)
    for doc_id, text in texts_by_id(rows).items():
        ids_by_text[text.encode().lower()].append(doc_id)
    assert collect_sorted_tuples(
        exact_dedup.exact_duplicates(make_documents_df(spark, rows, 5), spare_bits)
    ) == sort_rows(
        (doc_id, max(ids), len(ids), doc_id == max(ids), hashlib.sha256(text).digest())
        for text, ids in ids_by_text.items()
        for doc_id in ids
    )


def test_duplicate_candidates_have_few_false_positives(spark):
    ship_package(spark)
    texts_df = select_texts(
        make_documents_df(
            spark, [(doc_id, str(doc_id % 2900)) for doc_id in range(3000)], 7
        )
    )
    assert (
        200
        <= exact_dedup._flag_duplicate_candidates(texts_df, spare_bits=10)
        .filter("suspect")
        .count()
        < 220
    )


def test_digest_collisions_are_resolved_by_byte_comparison(spark):
    candidates_df = select_texts(
        make_documents_df(spark, enumerate(["a", "b", "A"]))
    ).withColumn("digest", F.lit(b"same"))
    assert collect_sorted_tuples(
        exact_dedup._verify_candidates(candidates_df), "doc_id", "keep_id"
    ) == [(0, 2), (1, 1), (2, 2)]


def test_empty_input_returns_no_rows(spark):
    assert exact_dedup.exact_duplicates(make_documents_df(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, data_dirs):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS FROM '{data_dirs['sf0.01']}/documents.parquet'"
    )
    expected = connection.execute(queries.EXACT_DUPLICATES_SQL).fetchall()
    assert collect_sorted_tuples(
        queries.exact_copies(spark, data_dirs["sf0.01"])
    ) == sort_rows(expected)
