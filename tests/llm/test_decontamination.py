"""Tests for benchmark leak detection on handwritten cases and the sample tables. All questions are synthetic."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from hitscope.llm import decontamination, queries
from hitscope.llm.decontamination import find_leaks
from hitscope.operators.materialize import materialize_with_size, create_local_df
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    texts_by_id,
    make_documents_df,
    text_of,
    with_clashing_columns,
)

QUESTION_TEMPLATE = (
    "{0} walks {4} {6} to the mill every morning, and {1} rides {5} {6} along the river. "
    "How much farther than {2} does {3} have to travel before they meet?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format("Tom", "Ann", "Tom", "Ann", 3, 12, "miles")
SHORT_QUESTION = "Which planet has the longest rings?"
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (1, ORIGINAL_QUESTION),
    (2, SHORT_QUESTION),
    (3, None),
    (4, ""),
    (5, "too short"),
    (None, text_of(1, 40)),
]
BENCHMARK_ITEMS += [(6, "1 2 3 4 5 6 7 8 9 10 11 12 13 14")]

INJECTED_TEXTS = {
    0: ORIGINAL_QUESTION,
    1: ORIGINAL_QUESTION.upper().replace(" ", "\n "),
    2: QUESTION_TEMPLATE.format(
        "Émile", "Noor", "Émile", "Noor", "seven", "1,250.5", "km"
    ),
    3: ORIGINAL_QUESTION.replace("along the", "along the muddy"),
    4: " ".join(ORIGINAL_QUESTION.split()[3:17]),
    5: SHORT_QUESTION.lower(),
    # Not leaks: four names where the question has two, one name in both roles, insufficient overlap, only numbers.
    6: QUESTION_TEMPLATE.format("Max", "Eva", "Joe", "Sue", 3, 12, "miles").replace(
        "12 miles", "12 hours"
    ),
    7: QUESTION_TEMPLATE.format("Max", "Max", "Joe", "Joe", 3, 12, "miles"),
    8: " ".join(ORIGINAL_QUESTION.split()[3:12]),
    9: "too short 5 4 3 2 1 0 9 8 7 6 5 4 3 2 1",
}


def make_benchmark_df(spark, rows):
    return with_clashing_columns(
        create_local_df(spark, rows, "item_id long, text string")
    )


@pytest.mark.parametrize("huge_benchmark", [False, True])
def test_detects_verbatim_and_reparameterised_leaks(
    spark, request, monkeypatch, huge_benchmark
):
    if huge_benchmark:
        request.getfixturevalue("nothing_is_small")
        monkeypatch.setattr(decontamination, "SIEVE_WORDS", 1)
    texts = {
        doc_id: f"🎶 {text_of(doc_id, 40)}. {text} {text_of(-doc_id, 9)}"
        for doc_id, text in INJECTED_TEXTS.items()
    }
    texts[10] = f"İ {LONG_TEXT} {ORIGINAL_QUESTION}"
    leaks = sorted(
        find_leaks(
            make_documents_df(spark, [*texts.items(), *EDGE_CASE_ROWS]),
            make_benchmark_df(spark, BENCHMARK_ITEMS),
        ).collect()
    )
    assert [
        (row.doc_id, row.item_id, row.matched_words, row.reparameterised)
        for row in leaks
    ] == [
        (0, 1, 30, False),
        (1, 1, 30, False),
        (2, 1, 30, True),
        (3, 1, 30, False),
        (4, 1, 14, False),
        (5, 2, 6, False),
        (10, 1, 30, False),
    ]
    for row in leaks:
        assert texts[row.doc_id][row.start : row.end] == INJECTED_TEXTS.get(
            row.doc_id, ORIGINAL_QUESTION
        ).rstrip("?.")


def test_mostly_numeric_items_require_verbatim_match(spark):
    items = [
        "What is 3/4 + 5/8 - 1/2?",
        "Convert 3 hours 20 minutes to seconds",
        "Which of the following is the median of 4, 8, 15, 16, 23, 42, 4, 8, 15?",
    ]
    non_leaks = ["What is 1/4 + 3/8 - 1/3?", "Convert 5 days 10 hours to minutes"]
    injected_texts = enumerate([*items, items[1].upper(), *non_leaks])
    docs_df = make_documents_df(
        spark,
        [
            (doc_id, f"{text_of(doc_id, 20)} 7 {text} 9 miles")
            for doc_id, text in injected_texts
        ],
    )
    leaks = sorted(
        find_leaks(docs_df, make_benchmark_df(spark, enumerate(items))).collect()
    )
    assert [
        (row.doc_id, row.item_id, row.matched_words, row.share, row.reparameterised)
        for row in leaks
    ] == [
        (0, 0, 8, 1.0, False),
        (1, 1, 7, 1.0, False),
        (2, 2, 17, 1.0, False),
        (3, 1, 7, 1.0, False),
    ]


def test_skewed_join_key_is_spread_across_partitions(spark, settings, nothing_is_small):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    settings("spark.sql.files.minPartitionNum", "16")
    doc_windows = spark.range(0, 8000, numPartitions=16).selectExpr(
        "if(id % 10 = 0, id, 0) AS window", "id AS doc_id"
    )
    item_windows = materialize_with_size(
        spark.range(0, 8000, 10).selectExpr("id AS window", "8 AS width")
    )
    partition_sizes = dict(
        decontamination._join_windows(doc_windows, item_windows)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ).values()
    assert sum(partition_sizes) == 8000 and max(partition_sizes) < 4000


def test_query_returns_one_row_per_doc_id(spark, tmp_path):
    rows = [*EDGE_CASE_ROWS, (1, ORIGINAL_QUESTION), (1, ORIGINAL_QUESTION)]
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    make_benchmark_df(spark, BENCHMARK_ITEMS).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    result_df = queries.benchmark_leaks(spark, str(tmp_path)).select(
        "doc_id", "contaminated"
    )
    assert sorted(result_df.collect()) == [
        (doc_id, doc_id == 1) for doc_id in texts_by_id(rows)
    ]


def test_empty_documents_or_benchmark_returns_no_rows(spark):
    assert (
        find_leaks(
            make_documents_df(spark, []), make_benchmark_df(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
    assert (
        find_leaks(
            make_documents_df(spark, INJECTED_TEXTS.items()),
            make_benchmark_df(spark, []),
        ).collect()
        == []
    )


def test_query_is_consistent_with_substring_search(spark, data_dirs):
    docs_pdf, items_pdf = (
        pd.read_parquet(f"{data_dirs['sf0.01']}/{table}.parquet")
        for table in ("documents", "benchmark")
    )

    def find_substring_matches(get_substrings) -> set[tuple]:
        substrings = [
            (item.item_id, substring)
            for item in items_pdf.itertuples()
            for substring in get_substrings(item.text)
        ]
        return {
            (doc.doc_id, item_id)
            for doc in docs_pdf.itertuples()
            for item_id, substring in substrings
            if substring in doc.text
        }

    result_rows = queries.benchmark_leaks(spark, data_dirs["sf0.01"]).collect()
    assert len(result_rows) == len(docs_pdf) and all(
        row.contaminated == bool(row.leaks) for row in result_rows
    )
    leak_pairs = {
        (row.doc_id, leak.item_id) for row in result_rows for leak in row.leaks
    }
    assert (
        set()
        < find_substring_matches(lambda text: [text])
        <= leak_pairs
        <= find_substring_matches(lambda text: [text[:40], text[40:80], text[-40:]])
    )
