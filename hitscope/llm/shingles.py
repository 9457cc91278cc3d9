"""Build the shingle sets of a corpus, with shingles ordered by ascending document frequency.

Shingles are shuffled to hash buckets in packed arrays, at about eight bytes each. Each bucket drops shingles that occur
in only one document: they sort first and cannot match anything, so only their count matters. Shingles that occur in
exactly the same documents are interchangeable and are merged into one weighted *token*. A text with one near-duplicate
therefore reduces to a few tokens.
"""

import itertools
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitscope.llm.arrays import (
    binary_array,
    lengths_to_bounds,
    from_binary,
    list_array,
    lookup_sorted,
    mix64,
    parent_indices,
    run_bounds,
    segment_sums,
)
from hitscope.llm.corpus import split_into_chunks, map_chunks
from hitscope.llm.words import split_at_spaces, window_hashes
from hitscope.operators.joins import get_shuffle_partitions
from hitscope.operators.materialize import collect_to_local_df

# Shingle occurrences are sampled so that a full bucket yields this many samples. A shingle with a quarter of that count
# is a hot key that would overload its bucket. Only the top MAX_HOT_SHINGLES are collected and broadcast.
_SAMPLES_PER_BUCKET = 256
MAX_HOT_SHINGLES = 2**20
# Only the leader of a large group of identical sets is shuffled. The largest MAX_LARGE_GROUPS are collected and broadcast.
_LARGE_GROUP_COPIES = 32
MAX_LARGE_GROUPS = 2**16

_SHUFFLE_BLOCK_BYTES = 4 * 2**20
_HOT_COUNT = 2**62
_SET_SCHEMA = "doc_id long, size long, copies long, home long, tokens array<long>, counts array<long>, rests array<long>"


@dataclass(frozen=True)
class ShingleConfig:
    """Words per shingle, minimum similarity in percent, and the number of shingles a task counts at a time."""

    width: int
    percent: int
    bucket_size: int


@dataclass(frozen=True)
class _RoutingPlan:
    """The bucket count, the sorted hot shingles with counts that rank them last, and the leader of each large group."""

    buckets: int
    hot: np.ndarray
    hot_counts: np.ndarray
    leaders: dict[bytes, int]


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct 64-bit shingle hashes and their bounds. Short non-empty texts yield one shingle."""
    words = split_at_spaces(texts)
    lengths = np.diff(words.bounds)
    padding = np.where(lengths > 0, np.maximum(width - lengths, 0), 0)
    padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], padding), 0)
    _, shingles = window_hashes(padded, lengths_to_bounds(lengths + padding), width)
    bounds = lengths_to_bounds(np.maximum(lengths + padding - width + 1, 0))
    for start, end in itertools.pairwise(bounds.tolist()):
        shingles[start:end].sort()
    distinct_indices = run_bounds(shingles, parent_indices(bounds))[:-1]
    return shingles[distinct_indices].view(np.int64), np.searchsorted(
        distinct_indices, bounds
    )


def summarise_sets(texts: DataFrame, config: ShingleConfig) -> DataFrame:
    """Return each document's shingle set ``size``, 128-bit set ``fingerprint`` and sampled shingles (``sighted``)."""
    stride = np.uint64(max(config.bucket_size // _SAMPLES_PER_BUCKET, 1))

    def summarise_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        shingles, bounds = shingle_sets(chunk["text"], config.width)
        shingle_doc_ids = np.repeat(chunk["doc_id"].to_numpy(), np.diff(bounds))
        sample_indices = np.flatnonzero(mix64(shingles + shingle_doc_ids) % stride == 0)
        columns = {
            "doc_id": chunk["doc_id"],
            "size": np.diff(bounds),
            "fingerprint": _fingerprints(shingles, bounds),
            "sighted": list_array(
                shingles[sample_indices], np.searchsorted(sample_indices, bounds)
            ),
        }
        return pa.record_batch(columns)

    return map_chunks(
        texts,
        summarise_chunk,
        "doc_id long, size long, fingerprint binary, sighted array<long>",
    )


def build_ordered_sets(
    texts: DataFrame, summaries: DataFrame, groups: DataFrame, config: ShingleConfig
) -> DataFrame:
    """Build token sets for the ``groups`` (``fingerprint``, ``size``, ``leader``, ``copies``) that could have a match.

    ``tokens`` lists a set's shared tokens, ordered by document frequency (``counts``) and then by value. ``rests`` has
    the number of shingles from the start of each token to the end of the set. ``home`` is a weighted MinHash, which
    similar sets tend to share.
    """
    routing = _plan_routing(summaries, groups, config)
    shingle_blocks = texts.mapInArrow(
        partial(_route_shingles, routing, config.width),
        "bucket long, holders binary, shingles binary",
    )
    tokens = shingle_blocks.groupBy("bucket").applyInArrow(
        _make_shingle_counter(routing),
        "bucket long, holders binary, tokens binary, counts binary, weights binary",
    )
    leaders = groups.select(F.col("leader").alias("doc_id"), "size", "copies")
    leaders = leaders.withColumn("bucket", F.pmod("doc_id", F.lit(routing.buckets)))
    cogrouped = tokens.groupBy("bucket").cogroup(leaders.groupBy("bucket"))
    return cogrouped.applyInArrow(
        lambda token_blocks, bucket_leaders: _assemble_sets(
            token_blocks, bucket_leaders, config.percent
        ),
        _SET_SCHEMA,
    )


def _fingerprints(shingles: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    halves = np.column_stack(
        [
            segment_sums(shingles, bounds),
            segment_sums(mix64(shingles).view(np.int64), bounds),
        ]
    )
    return binary_array(halves.ravel(), 2 * np.arange(len(bounds)))


def _plan_routing(
    summaries: DataFrame, groups: DataFrame, config: ShingleConfig
) -> _RoutingPlan:
    """Choose the bucket count and detect hot shingles and large groups. This affects performance only, not results."""
    large_groups = (
        groups.filter(F.col("copies") >= _LARGE_GROUP_COPIES)
        .orderBy(F.desc("copies"), "leader")
        .limit(MAX_LARGE_GROUPS)
    )
    large_groups = collect_to_local_df(large_groups.select("fingerprint", "leader"))
    summaries = summaries.join(F.broadcast(large_groups), "fingerprint", "anti")
    total_shingles = summaries.agg(F.sum("size")).first()[0] or 0
    num_buckets = _next_prime(
        max(
            get_shuffle_partitions(summaries.sparkSession),
            total_shingles // config.bucket_size,
        )
    )
    sample_counts = (
        summaries.select(F.explode("sighted").alias("shingle"))
        .groupBy("shingle")
        .count()
    )
    hot_shingles = (
        sample_counts.filter(F.col("count") >= _SAMPLES_PER_BUCKET // 4)
        .orderBy(F.desc("count"), "shingle")
        .limit(MAX_HOT_SHINGLES)
    )
    hot_shingles = hot_shingles.toArrow().sort_by("shingle")
    leaders = {
        bytes(fingerprint): leader for fingerprint, leader in large_groups.collect()
    }
    return _RoutingPlan(
        num_buckets,
        hot_shingles["shingle"].to_numpy(),
        hot_shingles["count"].to_numpy() + _HOT_COUNT,
        leaders,
    )


def _next_prime(minimum: int) -> int:
    """Return the first prime at or above ``minimum``. A prime bucket count spreads evenly spaced ids over all buckets."""
    return next(
        n
        for n in itertools.count(minimum)
        if all(n % factor for factor in range(2, math.isqrt(n) + 1))
    )


def _pack_by_bucket(buckets: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Return one row per bucket, with each column's values for that bucket packed into bytes."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    buckets = buckets[order]
    bounds = run_bounds(buckets)
    packed = {
        name: binary_array(values[order], bounds) for name, values in columns.items()
    }
    return pa.record_batch({"bucket": buckets[bounds[:-1]], **packed})


def _route_shingles(
    routing: _RoutingPlan, width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Hash-partition shingles into buckets. Hot shingles are known to be shared, so they are partitioned by document."""
    for chunk in split_into_chunks(batches, _SHUFFLE_BLOCK_BYTES):
        shingles, bounds = shingle_sets(chunk["text"], width)
        doc_ids = chunk["doc_id"].to_numpy()
        sizes = np.diff(bounds)
        should_emit = doc_ids == list(
            map(
                routing.leaders.get,
                _fingerprints(shingles, bounds).to_pylist(),
                doc_ids,
            )
        )
        shingles = shingles[np.repeat(should_emit, sizes)]
        shingle_doc_ids = np.repeat(doc_ids, sizes * should_emit)
        is_hot, _ = lookup_sorted(routing.hot, shingles)
        partition_keys = shingles.copy()
        partition_keys[is_hot] = mix64(shingle_doc_ids[is_hot]).view(np.int64)
        yield _pack_by_bucket(
            partition_keys % routing.buckets, holders=shingle_doc_ids, shingles=shingles
        )


def _make_shingle_counter(routing: _RoutingPlan):
    def count_shingles(shingle_blocks: pa.Table) -> pa.Table:
        shingles = from_binary(shingle_blocks["shingles"], np.int64)
        order = np.argsort(shingles)
        bounds = run_bounds(shingles[order])
        unique_shingles = shingles[order[bounds[:-1]]]
        doc_freqs = np.diff(bounds)
        is_hot, hot_indices = lookup_sorted(routing.hot, unique_shingles)
        is_shared = is_hot | (doc_freqs > 1)
        doc_ids = from_binary(shingle_blocks["holders"], np.int64)[
            order[np.repeat(is_shared, doc_freqs)]
        ]
        unique_shingles = unique_shingles[is_shared]
        doc_freqs = doc_freqs[is_shared]
        is_hot = is_hot[is_shared]
        hot_indices = hot_indices[is_shared]

        # A shingle's token is a hash of its document set. All of its documents are in this bucket unless it is hot.
        doc_hashes = mix64(mix64(doc_ids) + np.uint64(1)).view(np.int64)
        tokens = np.where(
            is_hot,
            unique_shingles,
            segment_sums(doc_hashes, lengths_to_bounds(doc_freqs)) + doc_freqs,
        )
        counts = doc_freqs.copy()
        counts[is_hot] = routing.hot_counts[hot_indices[is_hot]]
        merged = _merge_token_weights(
            doc_ids,
            np.repeat(tokens, doc_freqs),
            np.repeat(counts, doc_freqs),
            np.ones_like(doc_ids),
        )
        return pa.table(_pack_by_bucket(merged["holders"] % routing.buckets, **merged))

    return count_shingles


def _merge_token_weights(
    holders: np.ndarray, tokens: np.ndarray, counts: np.ndarray, weights: np.ndarray
) -> dict[str, np.ndarray]:
    """Sort by document id (``holders``) and ascending frequency, and sum the weights per document and token."""
    order = np.lexsort((tokens, counts, holders))
    bounds = run_bounds(holders[order], tokens[order])
    first = order[bounds[:-1]]
    weights = segment_sums(weights[order], bounds)
    return {
        "holders": holders[first],
        "tokens": tokens[first],
        "counts": counts[first],
        "weights": weights,
    }


def _assemble_sets(
    token_blocks: pa.Table, leaders: pa.Table, threshold_pct: int
) -> pa.Table:
    leaders = leaders.sort_by("doc_id")
    doc_ids = leaders["doc_id"].to_numpy()
    sizes = leaders["size"].to_numpy()
    columns = {
        name: from_binary(token_blocks[name], np.int64)
        for name in ("holders", "tokens", "counts", "weights")
    }
    token_mask, doc_indices = lookup_sorted(doc_ids, columns["holders"])
    is_candidate = (
        100
        * np.bincount(
            doc_indices[token_mask], columns["weights"][token_mask], len(doc_ids)
        )
        >= threshold_pct * sizes
    )
    token_mask[token_mask] = is_candidate[doc_indices[token_mask]]
    token_doc_ids, tokens, counts, weights = _merge_token_weights(
        **{name: values[token_mask] for name, values in columns.items()}
    ).values()

    bounds = run_bounds(token_doc_ids)
    set_indices = parent_indices(bounds)
    cumulative_weights = lengths_to_bounds(weights)
    suffix_sizes = cumulative_weights[bounds[1:]][set_indices] - cumulative_weights[:-1]
    # ``home`` is a weighted MinHash of the tokens that end past the prefix, as a near-duplicate's edits fall within it.
    weighted_hashes = -np.log((mix64(tokens) + 1.0) / 2**64) / weights
    weighted_hashes[
        100 * (suffix_sizes - weights)
        >= threshold_pct * sizes[is_candidate][set_indices]
    ] = np.inf
    minhashes = tokens[np.lexsort((weighted_hashes, set_indices))[bounds[:-1]]]
    list_columns = {"tokens": tokens, "counts": counts, "rests": suffix_sizes}
    doc_columns = {
        name: leaders[name].to_numpy()[is_candidate]
        for name in ("doc_id", "size", "copies")
    }
    return pa.table(
        {
            **doc_columns,
            "home": minhashes,
            **{
                name: list_array(values, bounds)
                for name, values in list_columns.items()
            },
        }
    )
