"""URL classification using curated rules and logistic regression on hashed character n-grams of host and path.

Features, gradients and scores are all computed with DataFrame functions.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitscope.operators.materialize import (
    materialize_with_size,
    get_table_size,
    workspace,
)

GRAM_SIZES = (3, 4, 5)
_MIN_FEATURE_ENERGY = 1e-3


class Rule(NamedTuple):
    """An allow or block ``verdict`` for URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression weights: one per hash slot, followed by the intercept."""

    weights: Sequence[float]

    def logit(self, features: Column) -> Column:
        """Return the log odds that a URL with these features should be blocked."""
        # Spark constant-folds this into a single array. A list literal would need one expression per weight.
        weights = F.from_json(
            F.lit(json.dumps([round(weight, 6) for weight in self.weights])),
            "array<double>",
        )
        return F.aggregate(
            features,
            F.lit(0.0),
            lambda acc, feature: acc + weights[feature.slot] * feature.value,
        )


def train_url_model(
    labelled_df: DataFrame, num_slots: int = 2**14, ridge: float = 1e-5, steps: int = 14
) -> UrlModel:
    """Fit the model on all rows of ``labelled_df`` (``url``, ``label``: 1 block, 0 allow), with one aggregation per step.

    Rows with null or other labels are ignored, and rows are not deduplicated. With no training rows, every URL scores
    0.5 and is allowed.
    """
    parsed_df = labelled_df.filter(F.col("label").isin(0, 1)).select(
        F.col("label").cast("int"), *_host_and_path(F.col("url"))
    )
    with workspace(labelled_df.sparkSession):
        examples = materialize_with_size(
            parsed_df.select("label", _features(num_slots).alias("features"))
        )
        return UrlModel(
            _run_gradient_descent(
                examples,
                [0.0] * (num_slots + 1),
                ridge,
                steps if get_table_size(examples).rows else 0,
            )
        )


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``score`` columns derived from ``url``, without a shuffle.

    The host follows the first ``://`` and is ASCII-lowercased; the path excludes the query and fragment. The longest
    matching rule sets the verdict, and block takes precedence on ties. If no rule matches, URLs scoring above the
    threshold are blocked. A URL that is null or has no ``://`` gets an empty host and path and is scored by the
    intercept. Existing columns with those five names are overwritten, and rows are classified independently.
    """
    host, path = F.col("host"), F.col("path")
    rule_matches = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (len(rule.host + rule.path), rule), reverse=True
        )
    ]
    best_match = F.coalesce(
        *rule_matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )
    score = _sigmoid(model.logit(_features(len(model.weights) - 1)))
    scored_df = pages.withColumns(
        dict(zip(("host", "path"), _host_and_path(F.col("url"))))
    ).withColumn("score", score)
    model_verdict = F.when(F.col("score") > threshold, "block").otherwise("allow")
    return scored_df.withColumns(
        {
            "rule": best_match.rule,
            "verdict": F.coalesce(best_match.verdict, model_verdict),
        }
    )


def _host_and_path(url: Column) -> tuple[Column, Column]:
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return F.translate(host, ascii_uppercase, ascii_lowercase).alias(
        "host"
    ), path.alias("path")


def _features(num_slots: int) -> Column:
    """Build a (``slot``, ``value``) feature for each n-gram and the intercept.

    Values are normalised so that host and path have equal weight regardless of length.
    """

    def make_feature(slot: Column, value: Column) -> Column:
        return F.struct(slot.cast("int").alias("slot"), value.alias("value"))

    def extract_ngrams(field: str) -> Column:
        padded = F.concat(F.lit("^"), F.lower(field), F.lit("$"))
        return F.concat(
            *(
                F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{size}}}))"))
                for size in GRAM_SIZES
            )
        )

    def hash_ngrams(ngrams: Column, field_index: Column) -> Column:
        value = 1 / F.sqrt(F.size(ngrams))
        return F.transform(
            ngrams,
            lambda ngram: make_feature(
                F.pmod(F.xxhash64(field_index, ngram), F.lit(num_slots)), value
            ),
        )

    field_features = F.transform(
        F.array(extract_ngrams("host"), extract_ngrams("path")), hash_ngrams
    )
    return F.array_append(
        F.flatten(field_features), make_feature(F.lit(num_slots), F.lit(1.0))
    )


def _sigmoid(logit: Column) -> Column:
    return 1 / (1 + F.exp(-logit))


def _run_gradient_descent(
    examples: DataFrame, weights: list[float], ridge: float, steps: int
) -> list[float]:
    """Take Barzilai-Borwein steps, preconditioned to be larger for rare slots, and return the lowest-loss weights."""
    mean_square = F.sum(F.col("value") ** 2) / get_table_size(examples).rows
    mean_squares = dict(
        examples.select(F.inline("features")).groupBy("slot").agg(mean_square).collect()
    )

    def precondition(vector: list[float]) -> list[float]:
        return [
            value / math.sqrt(mean_squares.get(slot, 0) + _MIN_FEATURE_ENERGY)
            for slot, value in enumerate(vector)
        ]

    best_loss, best_weights, step_size, prev_gradient = math.inf, weights, 1.0, None
    for _ in range(steps):
        loss, gradient = _compute_loss_and_gradient(examples, weights, ridge)
        if loss < best_loss:
            best_loss, best_weights = loss, weights
        if prev_gradient is not None:
            delta = [prev - curr for prev, curr in zip(prev_gradient, gradient)]
            step_size *= abs(_dot(prev_gradient, precondition(delta))) / (
                _dot(delta, precondition(delta)) or math.inf
            )
        weights, prev_gradient = [
            weight - step_size * grad
            for weight, grad in zip(weights, precondition(gradient))
        ], gradient
    return best_weights


def _compute_loss_and_gradient(
    examples: DataFrame, weights: list[float], ridge: float
) -> tuple[float, list[float]]:
    logit, label = F.col("logit"), F.col("label")
    log_loss = (
        F.log1p(F.exp(-F.abs(logit))) + F.greatest(logit, F.lit(0.0)) - label * logit
    )
    scored_df = examples.withColumn("logit", UrlModel(weights).logit(F.col("features")))
    scored_df = scored_df.select(
        (_sigmoid(logit) - label).alias("error"), log_loss.alias("loss"), "features"
    )
    by_slot = scored_df.select("error", "loss", F.inline("features")).groupBy("slot")
    totals_df = by_slot.agg(F.sum(F.col("error") * F.col("value")), F.sum("loss"))
    totals = {slot: sums for slot, *sums in totals_df.collect()}
    row_count = get_table_size(examples).rows
    gradient = [
        totals.get(slot, [0])[0] / row_count + ridge * weight
        for slot, weight in enumerate(weights)
    ]
    # The intercept appears exactly once per example, so its slot holds the total loss.
    return (
        totals[len(weights) - 1][1] / row_count + ridge / 2 * _dot(weights, weights),
        gradient,
    )


def _dot(left: Sequence[float], right: Sequence[float]) -> float:
    return sum(a * b for a, b in zip(left, right))
