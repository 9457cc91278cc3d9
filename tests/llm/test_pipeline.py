"""Per-stage and end-to-end tests for the corpus pipeline, using sample documents and injected test cases."""

import numpy as np
import pandas as pd
import pytest

import corpus_pipeline
from hitscope.llm.corpus import read_table
from hitscope.llm.packing import assemble_sequences
from hitscope.llm.queries import END_OF_DOCUMENT_ID
from hitscope.operators.materialize import materialize
from tests.llm.corpora import EDGE_CASE_ROWS, texts_by_id, make_documents_df, text_of


def test_each_stage_removes_only_expected_documents(spark, data_dirs):
    data_dir = data_dirs["sf0.01"]
    benchmark_text = " ".join(
        pd.read_parquet(f"{data_dir}/benchmark.parquet").text[0].split()
    )
    # The toxic text is synthetic.
    injected_texts = {
        5000: f"{text_of(1, 20)} idiot {text_of(2, 20)} trash {text_of(3, 9)} scum {text_of(4, 9)} clown",
        **{
            5001 + i: f"{text_of(10 + i, 50)}\nVisitor number {i} of the day"
            for i in range(3)
        },
        5004: text_of(20, 200),
        5005: text_of(20, 199),
        5006: f"{text_of(30, 50)} {benchmark_text}",
        **dict.fromkeys([5007, 5008, 5009], text_of(40, 80)),
    }
    docs_df, texts, removed_by_stage = (
        make_documents_df(spark, [*injected_texts.items(), *EDGE_CASE_ROWS]),
        injected_texts | texts_by_id(EDGE_CASE_ROWS),
        {},
    )
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    docs_df = docs_df.selectExpr(
        "*",
        "string(NULL) AS lang",
        "'test' AS source",
        "bigint(length(text)) AS n_chars",
    )
    for stage_name, stage in filter_stages:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == read_table(spark, data_dir, "documents").dtypes
        remaining_rows = docs_df.collect()
        assert all(
            row.text is None or row.n_chars == len(row.text) for row in remaining_rows
        )
        removed_by_stage[stage_name] = sorted(
            set(texts) - {row.doc_id for row in remaining_rows}
        )
        texts = {row.doc_id: row.text for row in remaining_rows}
    assert removed_by_stage == {
        "toxicity": [5000],
        "line_dedup": [5008, 5009],
        "near_duplicates": [5005],
        "decontamination": [5006],
    }
    assert (texts[5001], texts[5002]) == (injected_texts[5001], text_of(11, 50))
    assert {
        row.doc_id for row in pack_stage(spark, docs_df, data_dir).collect()
    } == set(texts)


def test_drops_entire_exact_duplicate_when_third_document_shares_half_its_lines(
    spark, data_dirs
):
    lines = [
        text_of(50 + i, word_count) for i, word_count in enumerate([60, 60, 100, 3])
    ]
    original_text = "\n".join(lines)
    unique_text = text_of(60, 120)
    docs_df = make_documents_df(
        spark,
        [
            (1, original_text),
            (2, original_text),
            (3, "\n".join([*lines[:2], unique_text])),
        ],
    )
    docs_df = docs_df.selectExpr(
        "*",
        "string(NULL) AS lang",
        "'test' AS source",
        "bigint(length(text)) AS n_chars",
    )
    for stage in (
        corpus_pipeline.drop_repeated_lines,
        corpus_pipeline.drop_near_duplicates,
    ):
        docs_df = materialize(stage(spark, docs_df, data_dirs["sf0.001"]))
    assert {row.doc_id: row.text for row in docs_df.collect()} == {
        1: original_text,
        3: unique_text,
    }


def test_packing_stage_preserves_all_document_tokens(spark, data_dirs, tokenizer):
    texts = {1: text_of(1, 900), 2: text_of(2, 30)}
    packed_df = corpus_pipeline.pack_sequences(
        spark, make_documents_df(spark, texts.items()), data_dirs["sf0.001"]
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<i4").tolist()
        for row in assemble_sequences(packed_df).collect()
    }
    tokens_by_doc = {doc_id: [] for doc_id in texts}
    for row in packed_df.orderBy("piece").collect():
        tokens_by_doc[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ]
    assert tokens_by_doc == {
        doc_id: [*tokenizer.encode(text).ids, END_OF_DOCUMENT_ID]
        for doc_id, text in texts.items()
    }


@pytest.mark.parametrize("rows", [0, 200])
def test_pipeline_end_to_end(spark, data_dirs, tmp_path, rows):
    for table in ("documents", "labels", "benchmark"):
        read_table(spark, data_dirs["sf0.001"], table).limit(rows).write.parquet(
            f"{tmp_path}/{table}.parquet"
        )
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert 0.6 * rows <= packed_df.select("doc_id").distinct().count() <= 0.95 * rows
