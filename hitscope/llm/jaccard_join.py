"""An exact similarity self-join on word shingles using prefix filtering (PPJoin+; Xiao, Wang, Lin and Yu, 2008).

With shingles sorted by ascending frequency, two similar sets must share a shingle in their prefixes. Joining documents
directly on those shingles would emit each pair in a large group of near-duplicates many times. Instead, each set is
*indexed* in one cell of bounded size, usually with similar sets, and set prefixes are joined with cell prefixes. A set
then *probes* each matching cell, where candidates go through the length, positional and suffix filters and are
verified. Each pair is verified once, in the cell of its smaller set. Tasks emit only link counts and a spanning forest,
never the pairs themselves.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitscope.llm.arrays import (
    lengths_to_bounds,
    parent_indices,
    concat_ranges,
    run_bounds,
    segment_sums,
)
from hitscope.llm.corpus import select_texts_by_unique_id
from hitscope.llm.shingles import ShingleConfig, build_ordered_sets, summarise_sets
from hitscope.operators.components import connected_components
from hitscope.operators.joins import skew_aware_join, get_shuffle_partitions
from hitscope.operators.materialize import (
    in_workspace,
    materialize,
    materialize_with_metrics,
)

_SET_COLUMNS = ("doc_id", "size", "copies", "tokens", "counts", "rests")
_SUFFIX_PIVOTS = np.array([0.25, 0.5, 0.75])
_MIN_CELL_SIZE = 2**13
# The prefix index has one row per token and group of consecutive cells, with one bit per cell.
_CELLS_PER_GROUP = 64


@in_workspace
def jaccard_join(
    docs: DataFrame,
    width: int = 5,
    percent: int = 80,
    bucket_shingles: int = 2**20,
    cell_tokens: int = 2**18,
) -> DataFrame:
    """Link documents whose sets of ``width``-word shingles have a Jaccard similarity of ``percent`` or more.

    Returns, per document: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its connected component) and
    ``n_links`` (the number of other documents linked to it, including duplicates). Texts are ASCII-lowercased and split
    on ASCII whitespace, and shingles are compared by 64-bit hashes. ``bucket_shingles`` and ``cell_tokens`` limit the
    work per task and do not affect the result.

    A text with fewer than ``width`` words forms one shingle. Null texts and texts without words are never linked. Rows
    with a null id are dropped, and the rest are deduplicated by id (see ``select_texts_by_unique_id``). Empty input
    produces an empty result.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError(
            "A shingle needs at least one word, and the similarity must lie between 1 and 100 percent."
        )
    texts = select_texts_by_unique_id(docs)
    config = ShingleConfig(width, percent, bucket_shingles)
    summaries = materialize(summarise_sets(texts, config))
    groups = summaries.filter("size > 0").groupBy("fingerprint", "size")
    groups = materialize(
        groups.agg(F.min("doc_id").alias("leader"), F.count("*").alias("copies"))
    )
    sets = build_ordered_sets(texts, summaries, groups, config)
    sets, metrics = materialize_with_metrics(sets, load=F.sum(F.size("tokens")))
    total_tokens = metrics["load"] or 0

    # Near-duplicates spread over k cells are compared in k * k tasks, so this cell size can keep every reducer busy.
    target_cell_tokens = total_tokens / math.sqrt(
        get_shuffle_partitions(docs.sparkSession)
    )
    cell_tokens = min(cell_tokens, max(math.ceil(target_cell_tokens), _MIN_CELL_SIZE))
    edges = materialize(
        _join_within_cells(
            _assign_cells(sets, total_tokens, cell_tokens), percent, cell_tokens
        )
    )
    components = connected_components(edges.select("leader", "root")).withColumnRenamed(
        "node", "leader"
    )
    link_counts = edges.groupBy("leader").agg(F.sum("links").alias("links"))
    groups = (
        groups.join(link_counts, "leader", "left")
        .filter("copies > 1 or links > 0")
        .join(components, "leader", "left")
    )
    return skew_aware_join(
        summaries, materialize(groups), ["fingerprint", "size"], "copies", "left"
    ).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("component", "leader", "doc_id").alias("component_id"),
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias(
            "n_links"
        ),
    )


def _assign_cells(sets: DataFrame, total_tokens: int, cell_tokens: int) -> DataFrame:
    """Assign each set a ``cell`` by its ``home`` key. Hot keys are salted over adjacent cells; small keys share one."""
    key_sizes = materialize(
        sets.groupBy("home").agg(F.sum(F.size("tokens")).alias("load"))
    )
    num_cells = max(
        get_shuffle_partitions(sets.sparkSession), 4 * total_tokens // cell_tokens
    )
    salt = F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("load") / cell_tokens))
    cell = F.pmod(F.pmod("home", F.lit(num_cells)) + salt, F.lit(num_cells))
    return materialize(
        skew_aware_join(sets, key_sizes, ["home"], "load").select(
            cell.alias("cell"), *_SET_COLUMNS
        )
    )


def _find_probe_cells(sets: DataFrame, percent: int) -> DataFrame:
    """Join set prefixes with the cell prefix index to find the cells that each set must probe."""

    def explode_prefixes(min_remaining: Column) -> DataFrame:
        length = F.size(F.filter("rests", lambda remaining: remaining >= min_remaining))
        entries = F.arrays_zip(
            F.slice("tokens", 1, length).alias("token"),
            F.slice("rests", 1, length).alias("rest"),
        )
        return sets.select(
            "cell", "doc_id", "size", F.size("tokens").alias("load"), F.inline(entries)
        )

    size, min_size = F.col("size"), F.col("smallest")
    cell_group = F.floor(F.col("cell") / _CELLS_PER_GROUP)
    cell_bit = (F.col("cell") % _CELLS_PER_GROUP).cast("int")
    index = explode_prefixes(size * (2 * percent) / (100 + percent)).groupBy(
        "token", cell_group.alias("street")
    )
    index = index.agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), cell_bit)).alias(
            "houses"
        ),
        F.min("size").alias("smallest"),
        F.max("size").alias("largest"),
    )
    matches = explode_prefixes(size * percent / 100).drop("cell").join(index, "token")
    length_filter = (min_size <= size) & (100 * F.col("largest") >= percent * size)
    positional_filter = (100 + percent) * F.col("rest") >= percent * (size + min_size)
    cell_masks = matches.filter(length_filter & positional_filter).groupBy(
        "doc_id", "load", "street"
    )
    cell_masks = cell_masks.agg(F.bit_or("houses").alias("houses"))
    set_bits = F.filter(
        F.sequence(F.lit(0), F.lit(_CELLS_PER_GROUP - 1)),
        lambda bit: F.bit_get("houses", bit) == 1,
    )
    cells = F.transform(set_bits, lambda bit: F.col("street") * _CELLS_PER_GROUP + bit)
    return cell_masks.select("doc_id", "load", F.explode(cells).alias("cell"))


def _join_within_cells(sets: DataFrame, percent: int, cell_tokens: int) -> DataFrame:
    """Cogroup and match the probe and indexed sets of each cell. Cells with many probes are split into shards."""
    probe_cells = materialize(_find_probe_cells(sets, percent))
    probe_load = materialize(
        probe_cells.groupBy("cell").agg(F.sum("load").alias("demand"))
    )
    num_shards = F.ceil(F.col("demand") / cell_tokens)
    probes = skew_aware_join(probe_cells, probe_load, ["cell"], "demand")
    probes = probes.select(
        "cell",
        F.pmod(F.xxhash64("doc_id", "cell"), num_shards).alias("shard"),
        "doc_id",
    )
    probes = probes.join(sets.drop("cell"), "doc_id")
    indexed = sets.join(probe_load, "cell").withColumn(
        "host_shard", F.explode(F.sequence(F.lit(0), num_shards - 1))
    )
    indexed = indexed.select(
        F.col("cell").alias("host"),
        "host_shard",
        F.struct(*_SET_COLUMNS).alias("resident"),
    )
    cogrouped = probes.groupBy("cell", "shard").cogroup(
        indexed.groupBy("host", "host_shard")
    )
    schema = "leader long, root long, links long"
    return cogrouped.applyInArrow(
        lambda left, right: _match_cell_sets(left, right, percent), schema
    )


def _match_cell_sets(
    probe_rows: pa.Table, indexed_rows: pa.Table, percent: int
) -> pa.Table:
    """Return the smallest id in the local component and the linked document count for each set matched in this cell."""
    indexed_sets = pa.Table.from_struct_array(indexed_rows["resident"])
    all_sets = pa.concat_tables(
        [indexed_sets, probe_rows.select(_SET_COLUMNS).cast(indexed_sets.schema)]
    )
    cell = _CellIndex(all_sets, len(indexed_sets), percent)
    doc_ids, nodes = np.unique(cell.doc_ids, return_inverse=True)
    parents = np.arange(len(doc_ids))
    link_counts = np.zeros(len(doc_ids), np.int64)

    def find_roots(members: np.ndarray) -> np.ndarray:
        while ((parent_nodes := parents[members]) != members).any():
            members = parent_nodes
        return members

    for probe in range(len(indexed_rows), len(nodes)):
        matches = cell.partners(probe)
        if len(matches):
            link_counts[nodes[probe]] += cell.copies[matches].sum()
            link_counts[nodes[matches]] += cell.copies[probe]
            members = nodes[np.append(matches, probe)]
            roots = find_roots(members)
            parents[roots] = parents[members] = roots.min()
    linked = np.flatnonzero(link_counts)
    return pa.table(
        {
            "leader": doc_ids[linked],
            "root": doc_ids[find_roots(linked)],
            "links": link_counts[linked],
        }
    )


class _CellIndex:
    """The sets compared in one task, indexed sets first, with an inverted index of the indexed sets' prefixes."""

    def __init__(self, sets: pa.Table, num_indexed: int, percent: int):
        self.percent = percent
        self.doc_ids, self.sizes, self.copies = (
            sets[name].to_numpy() for name in ("doc_id", "size", "copies")
        )
        tokens, counts, self.rests = (
            pc.list_flatten(sets[name]).to_numpy()
            for name in ("tokens", "counts", "rests")
        )
        self.bounds = lengths_to_bounds(pc.list_value_length(sets["tokens"]).to_numpy())
        self.owners = parent_indices(self.bounds)
        next_remaining = np.roll(self.rests, -1)
        next_remaining[self.bounds[1:] - 1] = 0
        self.weights = self.rests - next_remaining

        order = np.lexsort((tokens, counts))
        self.ranks = np.empty(len(order), np.int64)
        self.ranks[order] = parent_indices(run_bounds(tokens[order]))
        self.keys = self.owners * len(order) + self.ranks
        # The indexed set is the smaller of each pair, so its prefix can be shorter than the probe prefix.
        is_indexed = (100 + percent) * self.rests >= 2 * percent * self.sizes[
            self.owners
        ]
        is_indexed &= self.owners < num_indexed
        self.index = order[is_indexed[order]]
        self.index_bounds = lengths_to_bounds(
            np.bincount(self.ranks[self.index], minlength=len(order))
        )
        self.held = np.zeros(len(order), np.int64)

    def partners(self, probe: int) -> np.ndarray:
        """Return the indexed sets that are similar to the probe set and precede it in (size, id) order."""
        percent = self.percent
        size = self.sizes[probe]
        remaining = self.rests
        probe_range = np.arange(self.bounds[probe], self.bounds[probe + 1])
        prefix = probe_range[100 * remaining[probe_range] >= percent * size]

        # Prefix filter: find indexed sets that share a prefix token, and the first such token's position in both sets.
        starts = self.index_bounds[self.ranks[prefix]]
        lengths = self.index_bounds[self.ranks[prefix] + 1] - starts
        cand_pos = self.index[concat_ranges(starts, lengths)]
        candidates, first = np.unique(self.owners[cand_pos], return_index=True)
        cand_pos = cand_pos[first]
        probe_pos = np.repeat(prefix, lengths)[first]

        # Length and positional filters.
        sizes = self.sizes[candidates]
        min_overlap = -(-percent * (size + sizes) // (100 + percent))
        mask = (sizes < size) | (sizes == size) & (
            self.doc_ids[candidates] < self.doc_ids[probe]
        )
        mask &= (100 * sizes >= percent * size) & (
            np.minimum(remaining[probe_pos], remaining[cand_pos]) >= min_overlap
        )
        candidates = candidates[mask]
        cand_pos = cand_pos[mask]
        probe_pos = probe_pos[mask]
        min_overlap = min_overlap[mask]
        if not len(candidates):
            return candidates

        # Suffix filter: split both sets at pivots from the probe's suffix. Only corresponding parts can overlap.
        pivots = prefix[-1] + (_SUFFIX_PIVOTS * (probe_range[-1] - prefix[-1])).astype(
            int
        )
        splits = np.searchsorted(
            self.keys, candidates[:, None] * len(self.keys) + self.ranks[pivots]
        )
        suffix_sizes = np.where(
            splits < self.bounds[candidates + 1, None],
            remaining.take(splits, mode="clip"),
            0,
        )
        cand_parts = -np.diff(suffix_sizes, prepend=remaining[cand_pos, None], append=0)
        probe_parts = -np.diff(
            np.broadcast_to(remaining[pivots], splits.shape),
            prepend=remaining[probe_pos, None],
            append=0,
        )
        mask = np.minimum(probe_parts, cand_parts).sum(axis=1) >= min_overlap
        candidates = candidates[mask]
        cand_pos = cand_pos[mask]
        min_overlap = min_overlap[mask]

        lengths = self.bounds[candidates + 1] - cand_pos
        self.held[self.ranks[probe_range]] = self.weights[probe_range]
        overlaps = segment_sums(
            self.held[self.ranks[concat_ranges(cand_pos, lengths)]],
            lengths_to_bounds(lengths),
        )
        self.held[self.ranks[probe_range]] = 0
        return candidates[overlaps >= min_overlap]
