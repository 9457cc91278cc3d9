"""Toxic span detection and document classification with a word-level conditional random field (CRF)."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hitscope.llm.arrays import (
    lengths_to_bounds,
    list_array,
    mix64,
    parent_indices,
    segment_sums,
)
from hitscope.llm.corpus import (
    split_into_chunks,
    map_chunks,
    ship_package,
    select_texts,
)
from hitscope.llm.crf import FEATURE_BITS, FEATURES_PER_WORD, Chains, Crf, fit_crf
from hitscope.llm.training import (
    Calibration,
    Sample,
    calibrate,
    sample_labelled_documents,
)
from hitscope.llm.words import Words, split_at_punctuation, window_hashes

_BATCH_BYTES = 100_000
# Minimum lift (frequency in toxic documents relative to clean ones) for a word or prefix to be a toxicity marker.
_MARKER_LIFT = 15
# Prior probability of a toxic document. It is low so that a model trained without labels rejects nothing.
_DEFAULT_TOXIC_PRIOR = 0.1

_SCHEMA = """doc_id long, score double, toxic_words double,
    spans array<struct<start: long, end: long, probability: double>>"""


@dataclass(frozen=True)
class ToxicityModel:
    """A word-level CRF tagger and the calibration that maps its marginals to a document toxicity probability."""

    tagger: Crf
    calibration: Calibration


def train_from_spans(
    examples: Sequence[tuple[str | None, Sequence[tuple[int, int]]]],
) -> ToxicityModel:
    """Train on texts annotated with the start and end code point offsets of their toxic spans.

    A word is labelled toxic if it overlaps a span, and a text if it contains such a word. Null text is treated as empty.
    """
    texts = [text or "" for text, _ in examples]
    tags = []
    labels = []
    annotations = iter(spans for _, spans in examples)
    for words in _iter_word_batches(texts):
        word_indices = np.arange(len(words.starts))
        _, starts, ends = words.char_spans(word_indices, word_indices)
        tags.append(np.zeros(len(word_indices), bool))
        for (first, last), spans in zip(pairwise(words.bounds), annotations):
            for start, end in spans:
                tags[-1][first:last] |= (starts[first:last] < end) & (
                    ends[first:last] > start
                )
            labels.append(int(tags[-1][first:last].any()))
    return _fit(
        Sample(texts, np.array(labels, int), (labels.count(0), labels.count(1))), tags
    )


def train_from_documents(
    docs: DataFrame,
    labels: DataFrame,
    max_rows_per_class: int = 2000,
    max_bytes_per_class: int = 4 * 2**20,
) -> ToxicityModel:
    """Train on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``label``: 1 toxic, 0 clean).

    The row and byte limits cap the training sample. Word labels are derived from document labels: a word is toxic if
    its document is toxic and the word or one of its prefixes is significantly more frequent in toxic documents. If
    either class is missing, no words are tagged and every text is scored with the toxic class prior.
    """
    sample = _drop_near_duplicates(
        sample_labelled_documents(docs, labels, max_rows_per_class, max_bytes_per_class)
    )
    return _fit(sample, _tag_marker_words(sample))


def tag_toxicity(
    docs: DataFrame, model: ToxicityModel, span_threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``score``, ``toxic_words`` and ``spans`` for each row of ``docs``, without a shuffle.

    ``toxic_words`` is the expected number of toxic words. A span is a run of words whose marginals reach the threshold,
    given as ``start`` and ``end`` code point offsets and a mean ``probability``. The score increases with the count and
    density of likely toxic words. Null and empty texts have no spans and score the same as any text without such words.
    Rows are scored independently, so null and duplicate ids pass through.
    """
    ship_package(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def tag_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        words = split_at_punctuation(chunk["text"])
        chains = Chains.of(words)
        marginals, _ = broadcast_model.value.tagger.marginals(chains)
        columns = {
            "doc_id": chunk["doc_id"],
            "score": broadcast_model.value.calibration(
                _build_calibration_features(marginals, words.bounds)
            ),
            "toxic_words": segment_sums(marginals, words.bounds),
            "spans": _extract_spans(words, chains, marginals, span_threshold),
        }
        return pa.record_batch(columns)

    return map_chunks(select_texts(docs), tag_chunk, _SCHEMA)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Filter ``docs`` to rows whose ``tag_toxicity`` score is below the threshold, preserving all columns.

    Rows are scored within their partition, so no join or shuffle is needed. Null text is treated as empty.
    """
    ship_package(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def filter_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        words = split_at_punctuation(chunk["text"].fill_null(""))
        marginals, _ = broadcast_model.value.tagger.marginals(Chains.of(words))
        return chunk.filter(
            broadcast_model.value.calibration(
                _build_calibration_features(marginals, words.bounds)
            )
            < threshold
        )

    return map_chunks(docs, filter_chunk, docs.schema)


def _iter_word_batches(texts: Sequence[str]) -> Iterator[Words]:
    """Tokenize texts in small batches to limit array sizes during training."""
    for chunk in split_into_chunks(
        [pa.record_batch({"text": pa.array(texts, pa.large_string())})], _BATCH_BYTES
    ):
        yield split_at_punctuation(chunk["text"])


def _drop_near_duplicates(sample: Sample) -> Sample:
    """Drop near-duplicates of earlier texts, so rare words in a heavily duplicated toxic text don't become markers."""
    seen = np.zeros(2 * sum(map(len, sample.texts)) + 1, bool)
    is_new = []
    for words in _iter_word_batches(sample.texts):
        shingle_starts, shingles = window_hashes(words.hashes(), words.bounds, 5)
        for buckets in np.split(
            shingles % len(seen), np.searchsorted(shingle_starts, words.bounds[1:-1])
        ):
            is_new.append(2 * seen[buckets].sum() <= len(buckets))
            seen[buckets] = True
    return Sample(
        list(compress(sample.texts, is_new)), sample.labels[is_new], sample.class_sizes
    )


def _tag_marker_words(sample: Sample) -> list[np.ndarray]:
    """Return per-batch masks of the words in toxic texts that have a marker feature. Words count once per text."""

    def iter_word_features() -> Iterator[tuple[Words, np.ndarray, np.ndarray]]:
        remaining_labels = sample.labels
        for words in _iter_word_batches(sample.texts):
            batch_labels, remaining_labels = np.split(
                remaining_labels, [len(words.bounds) - 1]
            )
            yield words, Chains.of(words).features[:FEATURES_PER_WORD], np.repeat(
                batch_labels, np.diff(words.bounds)
            )

    counts = np.zeros((2, 2**FEATURE_BITS), np.int32)
    for words, features, labels in iter_word_features():
        _, unique_indices = np.unique(
            words.hashes() + mix64(parent_indices(words.bounds)), return_index=True
        )
        np.add.at(counts, (labels[unique_indices], features[:, unique_indices]), 1)
    is_marker = _select_marker_features(*counts)
    return [
        is_marker[features].any(axis=0) & (labels == 1)
        for _, features, labels in iter_word_features()
    ]


def _select_marker_features(
    clean_counts: np.ndarray, toxic_counts: np.ndarray
) -> np.ndarray:
    """Return a mask of the features that reach the minimum lift and are statistically significant.

    The likelihood ratio must exceed the number of observed features, which rarely happens by chance.
    """
    if not clean_counts.any() or not toxic_counts.any():
        return np.zeros(len(clean_counts), bool)
    toxic_share = toxic_counts.sum() / (toxic_counts.sum() + clean_counts.sum())
    feature_count = np.count_nonzero(toxic_counts + clean_counts)
    is_marker = toxic_counts / toxic_share >= _MARKER_LIFT * (clean_counts + 0.5) / (
        1 - toxic_share
    )
    clean_counts = clean_counts[is_marker]
    toxic_counts = toxic_counts[is_marker]
    log_likelihood_ratio = toxic_counts * np.log(
        toxic_counts / ((toxic_counts + clean_counts) * toxic_share)
    )
    log_likelihood_ratio += clean_counts * np.log(
        np.maximum(clean_counts, 1)
        / ((toxic_counts + clean_counts) * (1 - toxic_share))
    )
    is_marker[is_marker] = log_likelihood_ratio > np.log(feature_count)
    return is_marker


def _fit(sample: Sample, tags: list[np.ndarray]) -> ToxicityModel:
    batches = [
        (Chains.of(words), words.bounds) for words in _iter_word_batches(sample.texts)
    ]
    tagger = fit_crf(
        [(chains, batch_tags) for (chains, _), batch_tags in zip(batches, tags)]
    )
    features = [
        _build_calibration_features(tagger.marginals(chains)[0], bounds)
        for chains, bounds in batches
    ]
    features = np.vstack(
        features or [_build_calibration_features(np.empty(0), np.zeros(1, int))]
    )
    return ToxicityModel(
        tagger,
        calibrate(features, sample.labels, sample.positive_share(_DEFAULT_TOXIC_PRIOR)),
    )


def _build_calibration_features(
    marginals: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Build per-text features for the presence, count and density (per 100 words) of likely toxic words.

    The marginals are squared so that many small probabilities don't accumulate over a long text.
    """
    soft_counts = segment_sums(marginals**2, bounds)
    density = 100 * soft_counts / np.maximum(np.diff(bounds), 100)
    return np.column_stack(
        [1 - np.exp(-soft_counts), np.log1p(soft_counts), np.log1p(density)]
    )


def _extract_spans(
    words: Words, chains: Chains, marginals: np.ndarray, threshold: float
) -> pa.ListArray:
    is_toxic = marginals >= threshold
    continues_span = is_toxic & np.roll(is_toxic, 1) & chains.linked
    first = np.flatnonzero(is_toxic & ~continues_span)
    last = np.flatnonzero(is_toxic & ~np.roll(continues_span, -1))
    _, start, end = words.char_spans(first, last)
    probability = segment_sums(
        marginals[is_toxic], lengths_to_bounds(last - first + 1)
    ) / (last - first + 1)
    spans = pa.StructArray.from_arrays(
        [start, end, probability], ["start", "end", "probability"]
    )
    return list_array(spans, np.searchsorted(first, words.bounds))
