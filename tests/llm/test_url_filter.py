"""Tests for URL parsing, rule matching and model scoring. All URLs are synthetic."""

import random
import re

import pytest

from hitscope.llm.url_filter import Rule, classify_urls, train_url_model
from hitscope.operators.materialize import create_local_df
from tests.helpers import get_physical_plan, collect_sorted_tuples
from tests.llm.corpora import random_words, with_clashing_columns

RULES = [
    Rule("allow", "example", "/"),
    Rule("block", "news.example", "/es/"),
    Rule("allow", "example", "/es/a/very/long/path"),
    Rule("allow", "tie.test", ""),
    Rule("block", "tie.test", ""),
]


def make_labelled_urls(seeds) -> list[tuple[str, int]]:
    """Generate (url, label) rows where 20% have a spam token in the host and another 20% in the path."""
    rows = []
    for seed in seeds:
        host, directory, page = random_words(seed, 3)
        spam_token = random.Random(seed).choice(["jackpot", "freepills"])
        host = f"{host}-{spam_token}" if seed % 5 == 0 else host
        directory = "buy-now" if seed % 5 == 1 else directory
        rows.append((f"https://{host}.test/{directory}/{page}", int(seed % 5 < 2)))
    return rows


def make_urls_df(spark, rows):
    return with_clashing_columns(create_local_df(spark, rows, "url string, label int"))


@pytest.fixture(scope="module")
def model(spark):
    return train_url_model(
        make_urls_df(
            spark,
            [
                *make_labelled_urls(range(400)),
                (None, 0),
                ("", 0),
                ("http://a.test/", None),
            ],
        )
    )


def test_classifies_unseen_urls_by_host_and_path(spark, model):
    classified_df = classify_urls(
        make_urls_df(spark, make_labelled_urls(range(1000, 1300))), model
    )
    assert all(
        row.verdict == ("allow", "block")[row.label] and row.rule is None
        for row in classified_df.collect()
    )
    assert not re.search(
        "Exchange|Python|Arrow|Pandas", get_physical_plan(classified_df)
    )


def test_longest_matching_rule_overrides_model(spark, model):
    expected = {
        "HTTP://WWW.News.Example/es/Año?to=http://b/#x": (
            "www.news.example",
            "/es/Año",
            "news.example/es/",
            "block",
        ),
        f"http://news.example{RULES[2].path}": (
            "news.example",
            RULES[2].path,
            "example/es/a/very/long/path",
            "allow",
        ),
        "http://goodnews.example/es/": (
            "goodnews.example",
            "/es/",
            "example/",
            "allow",
        ),
        "http://ba-jackpot.example/buy-now/": (
            "ba-jackpot.example",
            "/buy-now/",
            "example/",
            "allow",
        ),
        "http://tie.test#/a": ("tie.test", "", "tie.test", "block"),
        "http://É.example?/es/": ("É.example", "", None, "allow"),
        "news.example/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "http://a.example/"
        + "é" * 100_000: ("a.example", "/" + "é" * 100_000, "example/", "allow"),
    }
    classified_rows = classify_urls(
        make_urls_df(spark, [(url, None) for url in [*expected, None]]), model, RULES
    ).collect()
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in classified_rows
    } == expected
    assert len(classified_rows) == len(expected) + 1 and all(
        0 <= row.score <= 1 for row in classified_rows
    )


def test_untrained_model_allows_all_urls(spark):
    untrained_model = train_url_model(make_urls_df(spark, []))
    assert collect_sorted_tuples(
        classify_urls(make_urls_df(spark, make_labelled_urls([0])), untrained_model),
        "score",
        "verdict",
    ) == [(0.5, "allow")]
    assert (
        classify_urls(make_urls_df(spark, []), untrained_model, RULES).collect() == []
    )
