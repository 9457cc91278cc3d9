"""Shared training utilities for the document classifiers: bounded sampling of labelled texts and calibration."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitscope.llm.corpus import select_texts
from hitscope.operators.materialize import materialize, create_local_df, workspace


@dataclass(frozen=True)
class Sample:
    """Untruncated texts and their labels in deterministic pseudorandom order, with the class sizes before sampling."""

    texts: list[str]
    labels: np.ndarray
    class_sizes: tuple[int, int]

    def positive_share(self, prior: float) -> float:
        """Return the fraction of all labelled documents with label 1, smoothed with ``prior`` as one pseudo-document."""
        return (self.class_sizes[1] + prior) / (sum(self.class_sizes) + 1)


@dataclass(frozen=True)
class Calibration:
    """A logistic model that maps a few text-level features to the probability of label 1."""

    slopes: np.ndarray
    intercept: float

    def __call__(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(features @ self.slopes + self.intercept)


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> Sample:
    """Sample at most ``max_rows`` documents and ``max_bytes`` of total text for each of the labels 0 and 1.

    ``labels`` has ``doc_id`` and ``label``. Null and other labels are ignored, and a document with both labels gets
    label 1. Documents are sampled by a hash of their id, so the result is independent of partitioning and row order.
    """
    spark = docs.sparkSession
    texts = select_texts(docs)
    labels = labels.select(
        F.col("doc_id").cast("long").alias("doc_id"), "label"
    ).filter(F.col("label").isin(0, 1))
    labels = labels.groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))
    sort_key = F.xxhash64("doc_id")
    with workspace(spark):
        labels = materialize(labels.join(texts.select("doc_id"), "doc_id", "semi"))
        class_sizes = labels.agg(
            *(F.count_if(F.col("label") == label) for label in (0, 1))
        ).first()
        negative_df, positive_df = (
            labels.filter(F.col("label") == label).orderBy(sort_key).limit(max_rows)
            for label in (0, 1)
        )
        sampled_df = texts.join(F.broadcast(negative_df.union(positive_df)), "doc_id")
        sampled_df = materialize(
            sampled_df.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
        )

        remaining_bytes = [max_bytes, max_bytes]
        selected_ids = []
        for _, doc_id, label, size in sorted(
            sampled_df.select(
                sort_key, "doc_id", "label", F.octet_length("text")
            ).collect()
        ):
            if size <= remaining_bytes[label]:
                remaining_bytes[label] -= size
                selected_ids.append([doc_id])
        selected_df = sampled_df.join(
            F.broadcast(create_local_df(spark, selected_ids, "doc_id long")), "doc_id"
        )
        rows = sorted(selected_df.select(sort_key, "label", "text").collect())
    return Sample(
        [row.text for row in rows],
        np.array([row.label for row in rows], int),
        tuple(class_sizes),
    )


def calibrate(
    features: np.ndarray, labels: np.ndarray, positive_share: float, ridge: float = 0.1
) -> Calibration:
    """Fit a logistic model with Newton's method and correct its intercept to the class prior ``positive_share``.

    If either class is missing, the model always predicts that prior.
    """
    prior_logit = np.log(positive_share / (1 - positive_share))
    if len(set(labels.tolist())) < 2:
        return Calibration(np.zeros(features.shape[1]), prior_logit)
    mean = features.mean(axis=0)
    std = features.std(axis=0) + 1e-9
    design = np.column_stack([(features - mean) / std, np.ones(len(labels))])
    weights = np.zeros(design.shape[1])
    for _ in range(100):
        predicted = sigmoid(design @ weights)
        hessian = design.T * (predicted * (1 - predicted)) @ design + ridge * np.eye(
            len(weights)
        )
        step = np.linalg.solve(
            hessian, design.T @ (predicted - labels) + ridge * weights
        )
        weights -= step / max(1, np.abs(step).max())
    slopes = weights[:-1] / std
    return Calibration(
        slopes,
        weights[-1]
        - mean @ slopes
        + prior_logit
        - np.log(labels.mean() / (1 - labels.mean())),
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -logits))
