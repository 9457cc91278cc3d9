"""Tests for the Jaccard similarity join, checked against brute-force pairwise comparison."""

import itertools
import random

import pandas as pd
import pytest

from hitscope.llm import queries
from hitscope.llm.jaccard_join import jaccard_join
from tests.helpers import collect_sorted_tuples
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    texts_by_id,
    make_documents_df,
    random_words,
    text_of,
)


def brute_force_jaccard_groups(rows, width=5, percent=80) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts_by_id(rows).items():
        words = text.encode().lower().split()
        starts = range(max(len(words) - width + 1, bool(words)))
        shingles[doc_id] = {tuple(words[start : start + width]) for start in starts}
    components, degrees = {doc_id: {doc_id} for doc_id in shingles}, dict.fromkeys(
        shingles, 0
    )
    for left, right in itertools.combinations(shingles, 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and 100 * overlap >= percent * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            degrees[left] += 1
            degrees[right] += 1
            if components[left] is not components[right]:
                components |= dict.fromkeys(
                    merged := components[left] | components[right], merged
                )
    return [
        (doc_id, len(shingles[doc_id]), min(components[doc_id]), degrees[doc_id])
        for doc_id in shingles
    ]


def apply_random_edits(words: list[str], seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = random_words(
            rng.randrange(5), rng.randint(0, 1)
        )
    return " ".join(words)


def make_near_duplicate_texts() -> list[str]:
    """Build a large cluster of near and exact duplicates, a long chain, small borderline clusters and short texts."""
    large_cluster = [
        apply_random_edits(random_words(1, 90), seed, seed % 4) for seed in range(240)
    ]
    chain = [
        " ".join(random_words(2, 700)[start : start + 104])
        for start in range(0, 590, 10)
    ]
    shared_passage = [
        f"{text_of(3, 60)} {text_of(seed, seed % 15)}" for seed in range(100, 160)
    ]
    small_clusters = [
        apply_random_edits(random_words(seed // 4, 30 + seed // 4 % 90), seed, seed % 4)
        for seed in range(800, 1000)
    ]
    borderline = [text_of(4, 4 + size) for size in (79, 100, 125)] + [
        text_of(5, 4 + size) for size in (4, 5)
    ]
    texts = (
        large_cluster
        + chain
        + shared_passage
        + small_clusters
        + borderline
        + ["a b", "A\tB", "a b c", "b a", "É", "é", "a\xa0b"]
    )
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("width", "percent", "sizes"),
    [
        (5, 80, {}),
        (5, 80, {"bucket_shingles": 512, "cell_tokens": 900}),
        (2, 55, {"cell_tokens": 4000}),
    ],
    ids=["usual", "hot shingles and split cells", "loose"],
)
def test_link_counts_and_components_match_brute_force(spark, width, percent, sizes):
    rows = list(enumerate(make_near_duplicate_texts()))
    result_df = jaccard_join(make_documents_df(spark, rows), width, percent, **sizes)
    assert collect_sorted_tuples(result_df) == brute_force_jaccard_groups(
        rows, width, percent
    )


@pytest.mark.parametrize(
    "rows",
    [[*EDGE_CASE_ROWS, (1, f"one more word {LONG_TEXT}")], []],
    ids=["odd", "none"],
)
def test_edge_cases_match_brute_force(spark, rows):
    assert collect_sorted_tuples(
        jaccard_join(make_documents_df(spark, rows))
    ) == brute_force_jaccard_groups(rows)


def test_query_matches_brute_force_on_sample_documents(spark, data_dirs):
    docs_pdf = pd.read_parquet(f"{data_dirs['sf0.01']}/documents.parquet")
    assert collect_sorted_tuples(
        queries.near_copies(spark, data_dirs["sf0.01"])
    ) == brute_force_jaccard_groups(zip(docs_pdf.doc_id, docs_pdf.text))


def test_rejects_zero_similarity_threshold(spark):
    with pytest.raises(ValueError, match="between 1 and 100"):
        jaccard_join(make_documents_df(spark, []), percent=0)
