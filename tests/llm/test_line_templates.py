"""Tests for line deduplication, using handwritten cases and a pure Python reference implementation."""

import math
import re
from collections import Counter, defaultdict

import pandas as pd

from hitscope.llm import queries
from hitscope.llm.line_templates import TemplateTreeConfig, drop_recurring_lines
from tests.helpers import get_physical_plan, collect_sorted_tuples
from tests.llm.corpora import EDGE_CASE_ROWS, texts_by_id, make_documents_df, text_of


def clean_in_python(
    texts: dict[int, str], config: TemplateTreeConfig = TemplateTreeConfig()
) -> list[tuple]:
    def tokenize_line(line: str) -> list[str]:
        masked = [
            "<*>" if re.search("[0-9@]|://", token) else token for token in line.split()
        ]
        return masked if 2 * masked.count("<*>") <= len(masked) else line.split()

    parsed_lines = {}
    for doc_id, text in texts.items():
        for line_no, tokens in enumerate(map(tokenize_line, text.split("\n"))):
            leaf = (len(tokens), *tokens[: config.depth])
            if tokens:
                parsed_lines[doc_id, line_no] = leaf, [
                    (leaf, *field) for field in enumerate(tokens[config.depth :])
                ]
    support = Counter(field for _, fields in parsed_lines.values() for field in fields)
    lines_by_template = defaultdict(list)
    for line_key, (leaf, fields) in parsed_lines.items():
        min_support = (
            sorted(support[field] for field in fields)[
                math.floor(len(fields) * config.max_variable_share)
            ]
            if fields
            else 0
        )
        constants = [
            field
            for field in fields
            if support[field] >= min_support or min_support < config.min_documents
        ]
        lines_by_template[(leaf, *constants)].append(line_key)
    dropped_lines = set()
    for line_keys in lines_by_template.values():
        if len(doc_ids := {doc_id for doc_id, _ in line_keys}) >= config.min_documents:
            dropped_lines |= {
                line_key for line_key in line_keys if line_key[0] > min(doc_ids)
            }
    return [
        (
            doc_id,
            "\n".join(
                line
                for line_no, line in enumerate(text.split("\n"))
                if (doc_id, line_no) not in dropped_lines
            ),
        )
        for doc_id, text in texts.items()
    ]


def test_drops_template_lines_regardless_of_field_values(spark):
    # The names and addresses are synthetic.
    names = ["Ada", "Bo", "Cy", "Ada", "Ada", "Di"]
    unique_texts = [
        f"{text_of(doc_id, 12)}\n\n{doc_id} {doc_id + 7} total\nOf the {text_of(-doc_id, 3)}"
        for doc_id in range(6)
    ]
    rows = [
        (
            doc_id,
            f"Posted by {name} in the news section\n{unique_texts[doc_id]}\n Page  {doc_id} of 9\r\nWrite to {name}@a.example",
        )
        for doc_id, name in enumerate(names)
    ]
    cleaned_df = drop_recurring_lines(make_documents_df(spark, rows))
    assert collect_sorted_tuples(cleaned_df, "doc_id", "text", "dropped_lines") == [
        (*rows[0], []),
        *((doc_id, unique_texts[doc_id], [0, 5, 6]) for doc_id in range(1, 6)),
    ]
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(cleaned_df))
    fully_cleaned_df = drop_recurring_lines(
        make_documents_df(spark, rows), keep_first=False
    )
    assert collect_sorted_tuples(fully_cleaned_df, "doc_id", "text") == list(
        enumerate(unique_texts)
    )


def test_keeps_first_occurrence_of_passage_shared_by_two_documents(spark):
    passage = text_of(100, 60)
    template = f"{text_of(101, 30)} {{}} {text_of(102, 29)}"
    shared_lines = [
        passage,
        passage,
        template.format("north"),
        template.format("south"),
    ]
    rows = [
        (doc_id, f"{text_of(doc_id, 70)}\n{line}")
        for doc_id, line in enumerate(shared_lines)
    ]
    assert collect_sorted_tuples(
        drop_recurring_lines(make_documents_df(spark, rows)),
        "doc_id",
        "text",
        "dropped_lines",
    ) == [
        (*rows[0], []),
        (1, text_of(1, 70), [1]),
        (*rows[2], []),
        (3, text_of(3, 70), [1]),
    ]


def test_preserves_edge_cases_and_repeated_lines_unless_seen_in_earlier_document(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "say it again\n" * 5),
        (2, "say it again\n" * 5),
        (3, "\n\n"),
        (4, "\n\n"),
        (5, "\n\n"),
    ]
    rows.append((6, "only said here\n" * 5))
    docs_df = make_documents_df(spark, rows).withColumnRenamed(
        "margin", "dropped_lines"
    )
    cleaned_df = drop_recurring_lines(docs_df)
    assert sorted(cleaned_df.columns) == sorted(docs_df.columns)
    expected = texts_by_id(rows) | {-1: None, 2: ""}
    assert dict(collect_sorted_tuples(cleaned_df, "doc_id", "text")) == expected
    metadata_by_id = {
        row.doc_id: (row.dropped_lines, row.line) for row in cleaned_df.collect()
    }
    assert metadata_by_id == dict.fromkeys(expected, ([], "clash")) | {
        2: ([0, 1, 2, 3, 4], "clash")
    }


def test_empty_input_returns_no_rows(spark):
    assert drop_recurring_lines(make_documents_df(spark, [])).collect() == []


def test_query_matches_python_reference_on_sample_documents(spark, data_dirs):
    docs_pdf = pd.read_parquet(f"{data_dirs['sf0.01']}/documents.parquet")
    texts = texts_by_id(zip(docs_pdf.doc_id, docs_pdf.text))
    expected = clean_in_python(texts)
    assert (
        collect_sorted_tuples(
            queries.deduplicated_lines(spark, data_dirs["sf0.01"]), "doc_id", "text"
        )
        == expected
    )
    assert expected != list(texts.items())
