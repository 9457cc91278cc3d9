"""Tests for encoding against the reference tokenizer, and round-trip tests for sequence packing."""

import math
import os
import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hitscope.llm import queries, tokens
from hitscope.llm.packing import tokenize_and_split, assemble_sequences, pack_pieces
from hitscope.operators.materialize import create_local_df
from tests.helpers import collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    texts_by_id,
    make_documents_df,
    text_of,
    with_clashing_columns,
)

TEXT_FRAGMENTS = [
    "a",
    "The",
    "é",
    "ß",
    "'",
    "s",
    "'ll",
    "7",
    ".",
    "-",
    " ",
    " ",
    "\n",
    "\t",
    "\x1c",
    "\x85",
    "\xa0",
]
TEXT_FRAGMENTS += [
    "\u2003",
    "\u2028",
    "\u3000",
    "語",
    "🎶",
    "\u0301",
    "\0",
    "<|endoftext|>",
    "<|",
    "</s>",
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], request.param).read_text("utf-8")
    reference_tokenizer = Tokenizer.from_str(tokenizer_json)
    reference_tokenizer.add_special_tokens(["</s>"])
    return tokens.Encoder(tokenizer_json, ("</s>",), offsets=True), reference_tokenizer


def assert_same_token_ids(encoders, texts):
    ids, offsets, bounds = encoders[0].encode(pa.array(texts))
    for text, start, end in zip(texts, bounds[:-1], bounds[1:], strict=True):
        expected = encoders[1].encode(text, add_special_tokens=False)
        assert (ids[start:end].tolist(), list(map(tuple, offsets[start:end]))) == (
            expected.ids,
            expected.offsets,
        )


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map("".join),
        min_size=1,
        max_size=8,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    assert_same_token_ids(encoders, texts)


def test_encoding_is_correct_after_full_cache_resets(encoders, monkeypatch):
    monkeypatch.setattr(tokens, "MAX_CACHED_VALUES", 50)
    for seed in range(3):
        assert_same_token_ids(encoders, [text_of(seed, 40), text_of(0, 40)])


def validate_packed_sequences(rows, capacity: int) -> set[tuple]:
    """Assert that pieces are contiguous and within capacity, then return each sequence's (doc_id, piece) pairs."""
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sum(
            previous.length for previous in sequences[row.sequence_id]
        )
        assert row.offset + row.length <= capacity
        sequences[row.sequence_id].append(row)
    return {
        tuple((row.doc_id, row.piece) for row in pieces)
        for pieces in sequences.values()
    }


def make_pieces_df(spark, lengths, num_partitions=3):
    rows = [(doc_id, 0, length) for doc_id, length in enumerate(lengths)]
    return with_clashing_columns(
        create_local_df(spark, rows, "doc_id long, piece int, length int")
    ).repartition(num_partitions)


def test_documents_round_trip_through_packed_sequences(spark, tokenizer):
    rows = [(doc_id, text_of(doc_id, doc_id)) for doc_id in range(60)] + [
        (60, " a" * 63),
        (61, " a" * 64),
        *EDGE_CASE_ROWS,
    ]
    packed_df = pack_pieces(
        tokenize_and_split(make_documents_df(spark, rows), end_id=2, capacity=64),
        capacity=64,
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(packed_df).collect()
    }
    pieces = sorted(packed_df.collect())
    tokens_by_doc = defaultdict(list)
    for row in pieces:
        assert row.start == len(tokens_by_doc[row.doc_id]) and (
            row.piece == 0 or row.length == 64
        )
        tokens_by_doc[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ]
    assert tokens_by_doc == {
        doc_id: [*tokenizer.encode(text).ids, 2]
        for doc_id, text in texts_by_id(rows).items()
    }
    assert len(validate_packed_sequences(pieces, 64)) == len(sequences)


def test_merges_underfilled_sequences_across_groups(spark):
    lengths = random.Random(1).choices(range(1, 40), k=1500)
    sequences = validate_packed_sequences(
        pack_pieces(make_pieces_df(spark, lengths), group_size=20).collect(), 1024
    )
    assert sum(map(len, sequences)) == len(lengths)
    assert len(sequences) <= 1.15 * sum(lengths) / 1024 < len(lengths) / 20 / 2
    assert sequences == validate_packed_sequences(
        pack_pieces(make_pieces_df(spark, lengths, 7), group_size=20).collect(), 1024
    )


def test_invalid_pieces_are_unassigned_and_large_pieces_are_packed_separately(spark):
    pieces_df = make_pieces_df(spark, [None, 0, 1025] + [600] * 50)
    packed_rows = sorted(
        pack_pieces(
            pieces_df.union(pieces_df.where("doc_id = 9")), group_size=10
        ).collect()
    )
    assert [(row.sequence_id, row.offset) for row in packed_rows[:3]] == [
        (None, None)
    ] * 3
    assert len({row.sequence_id for row in packed_rows[3:]}) == 51


def test_empty_input_returns_no_rows(spark):
    assert queries.build_packing_plan(make_documents_df(spark, [])).collect() == []


def test_query_produces_near_optimal_sequence_count(spark, data_dirs, tokenizer):
    docs_pdf = pd.read_parquet(f"{data_dirs['sf0.01']}/documents.parquet")
    expected = []
    for doc_id, text in sorted(zip(docs_pdf.doc_id, docs_pdf.text)):
        ids = np.array([*tokenizer.encode(text).ids, 2], "<u4")
        for piece, end in enumerate(sorted(range(len(ids), 0, -1024))):
            start = max(end - 1024, 0)
            expected.append(
                (doc_id, piece, start, end - start, zlib.crc32(ids[start:end]))
            )
    packed_df = queries.packed_documents(spark, data_dirs["sf0.01"])
    assert collect_sorted_tuples(packed_df.drop("sequence_id", "offset")) == expected
    assert len(
        validate_packed_sequences(packed_df.collect(), 1024)
    ) <= 1.01 * math.ceil(sum(row[3] for row in expected) / 1024)
