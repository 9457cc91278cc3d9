"""Exact deduplication by exchanging Golomb-coded fingerprints (based on Sanders, Schlag and Müller, 2013).

1. Each partition hashes its texts and sends the sorted, distinct fingerprints to their range owners, encoded in about
   two to four bytes each. A text that occurs several times in a partition sends only one fingerprint.
2. Each owner replies with a bitmap of the fingerprints in a message that another sender also sent.
3. Only these candidates, and texts duplicated within a partition, are shuffled and compared byte by byte.
"""

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitscope.llm import golomb
from hitscope.llm.arrays import lengths_to_bounds, run_bounds
from hitscope.llm.corpus import (
    split_into_chunks,
    map_chunks,
    ship_package,
    select_texts_by_unique_id,
)
from hitscope.operators.joins import (
    skew_aware_join,
    get_shuffle_partitions,
    bloom_prefilter,
)
from hitscope.operators.materialize import in_workspace, materialize

# Maximum rows per sender (larger partitions act as several senders) and approximate maximum fingerprints per owner.
SENDER_ROWS = 2**17
OWNER_ROWS = 2**22

_SENDER_SCHEMA = """doc_ids array<long>, digests array<binary>, copies array<int>,
    messages array<struct<owner: long, first: int, code: binary>>"""


@dataclass(frozen=True)
class _FingerprintRanges:
    """Range partitioning of the fingerprint space ``[0, owners * width)``, with ``width`` values per owner."""

    owners: int
    width: int


@in_workspace
def exact_duplicates(docs: DataFrame, spare_bits: int = 10) -> DataFrame:
    """Group documents whose texts are identical after ASCII lowercasing, and mark each group's largest id as kept.

    Returns, per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the ``digest`` (SHA-256) of the
    normalised text. About one in ``2 ** spare_bits`` unique texts is a false-positive candidate, which costs a shuffle
    of that text but never changes the result.

    Null texts are treated as empty, and all empty texts form one group. Rows with a null id are dropped, and the rest
    are deduplicated by id (see ``select_texts_by_unique_id``). Empty input produces an empty result.
    """
    texts = select_texts_by_unique_id(docs)
    ship_package(docs.sparkSession)
    flagged = materialize(_flag_duplicate_candidates(texts, spare_bits))
    candidates = flagged.filter("suspect").select("doc_id", "digest")
    verified = _verify_candidates(
        bloom_prefilter(texts, candidates, ["doc_id"]).join(candidates, "doc_id")
    )
    singletons = flagged.filter("not suspect").withColumns(
        {"keep_id": F.col("doc_id"), "group_size": F.lit(1)}
    )
    is_kept = (F.col("doc_id") == F.col("keep_id")).alias("kept")
    return verified.unionByName(singletons.drop("suspect")).select(
        "doc_id", "keep_id", "group_size", is_kept, "digest"
    )


def _flag_duplicate_candidates(texts: DataFrame, spare_bits: int) -> DataFrame:
    """Run the fingerprint exchange and flag possible duplicates in the ``suspect`` column."""
    num_docs = texts.count()
    num_owners = max(
        get_shuffle_partitions(texts.sparkSession), num_docs // OWNER_ROWS + 1
    )
    ranges = _FingerprintRanges(
        num_owners, min(num_docs << spare_bits, 2**62) // num_owners + 1
    )
    # Reply bitmaps refer to positions in the original messages, so both phases must read the same materialized senders.
    senders = texts.mapInArrow(
        partial(_build_fingerprint_messages, ranges), _SENDER_SCHEMA
    ).withColumn("sender", F.monotonically_increasing_id())
    senders = materialize(senders)
    replies = senders.select("sender", F.inline("messages")).groupBy("owner")
    replies = replies.applyInArrow(
        _find_repeated_fingerprints, "sender long, first int, bitmap binary"
    )
    replies_by_sender = replies.groupBy("sender").agg(
        F.collect_list(F.struct("first", "bitmap")).alias("replies")
    )
    senders_with_replies = senders.drop("messages").join(
        replies_by_sender, "sender", "left"
    )
    return senders_with_replies.mapInArrow(
        _apply_replies, "doc_id long, digest binary, suspect boolean"
    )


def _normalise_texts(chunk: pa.RecordBatch) -> list[bytes]:
    return pc.ascii_lower(chunk["text"]).cast(pa.large_binary()).to_pylist()


def _build_fingerprint_messages(
    ranges: _FingerprintRanges, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per sender: its documents sorted by fingerprint, the count per fingerprint, and its messages."""
    hashed_docs = (
        (doc_id, hashlib.sha256(text).digest())
        for chunk in split_into_chunks(batches)
        for doc_id, text in zip(chunk["doc_id"].to_pylist(), _normalise_texts(chunk))
    )
    while sender_docs := list(islice(hashed_docs, SENDER_ROWS)):
        doc_ids, digests = zip(*sender_docs)
        fingerprints = np.frombuffer(b"".join(digests), "<i8")[::4] % (
            ranges.owners * ranges.width
        )
        order = np.argsort(fingerprints)
        distinct, counts = np.unique(fingerprints, return_counts=True)
        owners = distinct // ranges.width
        bounds = run_bounds(owners)
        codes = [golomb.encode(distinct[start:end]) for start, end in pairwise(bounds)]
        columns = {
            "doc_ids": pa.array(doc_ids).take(order),
            "digests": pa.array(digests).take(order),
            "copies": pa.array(counts, pa.int32()),
            "messages": pa.StructArray.from_arrays(
                [owners[bounds[:-1]], bounds[:-1].astype(np.int32), codes],
                ["owner", "first", "code"],
            ),
        }
        yield pa.record_batch(
            {
                name: pa.ListArray.from_arrays([0, len(col)], col)
                for name, col in columns.items()
            }
        )


def _find_repeated_fingerprints(messages: pa.Table) -> pa.Table:
    """Return a bitmap per message of the fingerprints received more than once, omitting messages that have none."""
    received = [golomb.decode(code) for code in messages["code"].to_pylist()]
    _, inverse, counts = np.unique(
        np.concatenate(received), return_inverse=True, return_counts=True
    )
    masks = np.split(
        counts[inverse] > 1,
        lengths_to_bounds([len(fingerprints) for fingerprints in received])[1:-1],
    )
    bitmaps = pa.array([np.packbits(mask).tobytes() for mask in masks], pa.binary())
    replies = pa.table(
        {"sender": messages["sender"], "first": messages["first"], "bitmap": bitmaps}
    )
    return replies.filter([bool(mask.any()) for mask in masks])


def _apply_replies(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for sender in batch.to_struct_array():
            counts = sender["copies"].values.to_numpy()
            is_candidate = counts > 1
            for reply in sender["replies"].as_py() or ():
                is_candidate[
                    reply["first"]
                    + np.flatnonzero(
                        np.unpackbits(np.frombuffer(reply["bitmap"], np.uint8))
                    )
                ] = True
            columns = [
                sender["doc_ids"].values,
                sender["digests"].values,
                np.repeat(is_candidate, counts),
            ]
            yield pa.record_batch(columns, ["doc_id", "digest", "suspect"])


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Group candidates by exact content. The digest comes first in the key only to short-circuit most comparisons.

    If there are no digest collisions, members join their group on the digest alone to avoid shuffling the text again.
    """
    deduped = materialize(
        map_chunks(
            candidates,
            _deduplicate_chunk,
            "digest binary, content binary, doc_ids array<long>",
        )
    )
    groups = deduped.groupBy("digest", "content").agg(
        F.max(F.array_max("doc_ids")).alias("keep_id"),
        F.sum(F.size("doc_ids")).alias("group_size"),
    )
    groups = materialize(groups)
    collision_free = groups.groupBy("digest").count().filter("count > 1").isEmpty()
    members = skew_aware_join(
        deduped,
        groups,
        ["digest"] if collision_free else ["digest", "content"],
        "group_size",
    )
    return members.select(
        F.explode("doc_ids").alias("doc_id"), "keep_id", "group_size", "digest"
    )


def _deduplicate_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
    """Return one row per distinct normalised text in a chunk, with the ids of all its documents."""
    doc_ids_by_key = defaultdict(list)
    for doc_id, *key in zip(
        chunk["doc_id"].to_pylist(),
        chunk["digest"].to_pylist(),
        _normalise_texts(chunk),
    ):
        doc_ids_by_key[tuple(key)].append(doc_id)
    digests, contents = zip(*doc_ids_by_key)
    return pa.record_batch(
        {
            "digest": digests,
            "content": contents,
            "doc_ids": list(doc_ids_by_key.values()),
        }
    )
