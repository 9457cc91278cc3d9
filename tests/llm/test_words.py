"""Tests for tokenization and hashing on byte buffers, using string regexes as the reference."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from hitscope.llm.corpus import split_into_chunks, select_texts_by_unique_id
from hitscope.llm.words import split_at_punctuation, split_at_spaces, window_hashes
from tests.helpers import get_physical_plan, collect_sorted_tuples
from tests.llm.corpora import EDGE_CASE_ROWS, texts_by_id, make_documents_df

TEXT_FRAGMENTS = [
    "a",
    "B",
    "é",
    "É",
    "7",
    ".",
    ",",
    " ",
    "\n",
    "\x0b",
    "\x1c",
    "\0",
    "\xa0",
    "—",
    "語",
    "。",
    "🎶",
    "q" * 31,
]
TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join), max_size=6
)


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY)
def test_hashes_are_equal_iff_words_are_equal(texts):
    words = split_at_spaces(pa.array(["sliced off", *texts]).slice(1))
    expected = [text.encode().lower().split() for text in texts]
    assert np.diff(words.bounds).tolist() == [len(tokens) for tokens in expected]
    all_tokens = sum(expected, [])
    hashes = words.hashes().tolist()
    assert len(set(all_tokens)) == len(set(hashes)) == len(set(zip(all_tokens, hashes)))
    window_starts, _ = window_hashes(words.hashes(), words.bounds, 3)
    assert len(window_starts) == sum(max(len(tokens) - 2, 0) for tokens in expected)


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY)
def test_spans_use_code_point_offsets(texts):
    words = split_at_punctuation(pa.array(texts, pa.string()))
    word_indices = np.arange(len(words.starts))
    pattern = r"(?:\w|(?<=\d)[.,](?=\d))+"
    expected = [
        (i, *match.span())
        for i, text in enumerate(texts)
        for match in re.finditer(pattern, text)
    ]
    assert list(zip(*words.char_spans(word_indices, word_indices))) == expected


def test_chunking_does_not_split_texts():
    texts = ["", "abc", "d" * 50, "", "ef", "ghi", "j"]
    texts_by_chunk = [
        chunk["text"].to_pylist()
        for chunk in split_into_chunks([pa.record_batch({"text": texts})], 4)
    ]
    assert sum(texts_by_chunk, []) == texts
    assert all(len("".join(chunk_texts[:-1])) < 4 for chunk_texts in texts_by_chunk)


def test_selects_one_text_per_id(spark):
    assert dict(
        collect_sorted_tuples(
            select_texts_by_unique_id(make_documents_df(spark, EDGE_CASE_ROWS))
        )
    ) == texts_by_id(EDGE_CASE_ROWS)
    assert "Exchange" not in get_physical_plan(
        select_texts_by_unique_id(
            spark.range(5).selectExpr("id AS doc_id", "'a' AS text")
        )
    )
