"""Pack documents into fixed-capacity training sequences using hierarchical best-fit bin packing.

Only documents longer than a sequence are split. Pieces are hash-partitioned into groups of bounded size, and each group
is packed with best-fit decreasing. Nearly full bins are final. Underfull bins become the items of the next round, which
uses fewer groups, until they all fit in a single group.
"""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitscope.llm.arrays import binary_array, lengths_to_bounds, parent_indices
from hitscope.llm.corpus import map_chunks, select_texts_by_unique_id
from hitscope.llm.tokens import encoder_for, broadcast_tokenizer
from hitscope.operators.materialize import in_workspace, materialize_with_metrics

CAPACITY = 1024
# Stop when a round's ratio of underfull bins to input items exceeds this, e.g. if all items are over half the capacity.
_STALL_RATIO = 0.9
_PLACEMENT_SCHEMA = "item long, draw long, bin long, offset long, fill long"


def tokenize_and_split(
    docs: DataFrame,
    end_id: int,
    capacity: int = CAPACITY,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it so that every piece except the first is full.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` (little-endian 32-bit integers). Null
    and empty texts produce only the end id. Rows with a null id are dropped, and the rest are deduplicated by id
    (see ``select_texts_by_unique_id``).
    """
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    def tokenize_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        ids, _, bounds = encoder_for(tokenizer_broadcast.value).encode(chunk["text"])
        lengths = np.diff(bounds) + 1
        piece_bounds = lengths_to_bounds(-(-lengths // capacity))
        doc_indices = parent_indices(piece_bounds)
        piece_indices = np.arange(len(doc_indices)) - piece_bounds[doc_indices]
        ends = (lengths[doc_indices] - 1) % capacity + 1 + piece_indices * capacity
        starts = np.maximum(ends - capacity, 0)
        columns = {
            "doc_id": chunk["doc_id"].take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": starts,
            "length": ends - starts,
            "ids": binary_array(
                np.insert(ids, bounds[1:], end_id), lengths_to_bounds(ends - starts)
            ),
        }
        return pa.record_batch(columns)

    return map_chunks(
        select_texts_by_unique_id(docs),
        tokenize_chunk,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = CAPACITY,
    group_size: int = 2**15,
    min_fill: float = 0.98,
) -> DataFrame:
    """Assign each piece (``doc_id``, ``piece``, ``length``) a ``sequence_id`` and an ``offset``, leaving no gaps.

    Existing columns with those two names are replaced; all others pass through. A bin is nearly full once it reaches
    ``min_fill`` of the capacity. Which pieces share a sequence is independent of input partitioning and order, even
    with ties, but the sequence ids are not. Every row is packed, including duplicates, except that a length that is
    null or outside 1 to ``capacity`` yields null in both columns. Empty input returns an empty result.
    """
    pieces = pieces.drop("sequence_id", "offset")
    is_partial = F.col("length").between(1, capacity - 1)
    is_full = F.col("length") == capacity
    piece_hash = F.xxhash64("doc_id", "piece").alias("draw")
    items = pieces.select(
        F.monotonically_increasing_id().alias("item"),
        "length",
        piece_hash,
        F.struct("*").alias("row"),
    )
    items, metrics = materialize_with_metrics(items, parts=F.count_if(is_partial))
    partial_items = items.filter(is_partial).select(
        "item", F.col("length").cast("long"), "draw"
    )
    placements = _assign_bins(
        partial_items, metrics["parts"], capacity, group_size, min_fill * capacity
    )
    return items.join(placements, "item", "left").select(
        "row.*",
        F.when(is_full, F.col("item")).otherwise(F.col("bin")).alias("sequence_id"),
        F.when(is_full, 0).otherwise(F.col("offset")).alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence: concatenated ``ids``, ``doc_ids`` and start ``offsets``."""
    members = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "members"
    )
    ids = F.aggregate(
        "members.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    ).alias("ids")
    sequences = (
        packed.filter(F.col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(members)
    )
    return sequences.select(
        "sequence_id",
        ids,
        F.col("members.doc_id").alias("doc_ids"),
        F.col("members.offset").alias("offsets"),
    )


@in_workspace
def _assign_bins(
    items: DataFrame, count: int, capacity: int, group_size: int, enough: float
) -> DataFrame:
    """Return the final ``bin`` and ``offset`` of each ``item``. A bin's id is the id of its first item."""
    is_underfull = (F.col("item") == F.col("bin")) & (F.col("fill") < enough)
    rounds = []
    while True:
        num_groups = max(math.ceil(count / group_size), 1)
        group_id = F.pmod(F.xxhash64("draw", F.lit(len(rounds))), F.lit(num_groups))
        grouped = items.withColumn("group", group_id).groupBy("group")
        packed = grouped.applyInArrow(
            lambda group_items: _best_fit_decreasing(group_items, capacity),
            _PLACEMENT_SCHEMA,
        )
        packed, metrics = materialize_with_metrics(
            packed, bins=F.count_if(is_underfull)
        )
        rounds.append(packed)
        if num_groups == 1 or not 1 < metrics["bins"] <= _STALL_RATIO * count:
            break
        items = packed.filter(is_underfull).select(
            "item", F.col("fill").alias("length"), "draw"
        )
        count = metrics["bins"]

    placements = rounds.pop().select("item", "bin", "offset")
    for packed in reversed(rounds):
        placements = packed.join(
            placements.toDF("bin", "outer_bin", "shift"), "bin", "left"
        ).select(
            "item",
            F.coalesce("outer_bin", "bin").alias("bin"),
            (F.col("offset") + F.zeroifnull("shift")).alias("offset"),
        )
    return placements


def _best_fit_decreasing(items: pa.Table, capacity: int) -> pa.Table:
    """Place each item, longest first, in the bin with the least free space that still fits it."""
    items = items.sort_by([("length", "descending"), ("draw", "ascending")])
    bins, offsets, fills = (np.zeros(len(items), np.int64) for _ in range(3))
    # Bit r of ``space_mask`` is set when some bin has space for exactly r more ids.
    space_mask, bins_by_space = 0, defaultdict(list)
    for item, length in enumerate(items["length"].to_pylist()):
        best_bin, free_space = item, capacity
        if fit_mask := space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            best_bin = bins_by_space[free_space].pop()
            if not bins_by_space[free_space]:
                space_mask ^= 1 << free_space
        bins[item], offsets[item], fills[best_bin] = (
            best_bin,
            capacity - free_space,
            capacity - free_space + length,
        )
        bins_by_space[free_space - length].append(best_bin)
        space_mask |= 1 << free_space - length
    placements = {
        "bin": items["item"].take(bins),
        "offset": offsets,
        "fill": fills[bins],
    }
    return pa.table({"item": items["item"], "draw": items["draw"], **placements})
