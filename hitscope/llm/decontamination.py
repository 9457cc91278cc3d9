"""Detect benchmark contamination in a corpus, including items whose numbers, names or units were changed.

Items and documents are converted to templates and joined on window hashes. Matches between an item and a document at
the same relative offset form an alignment, which maps the item's slots to the document's values. A true variant of a
question fills the slots consistently: values repeated in the item repeat in the document, and distinct names stay
distinct.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitscope.llm.corpus import map_chunks, select_texts_by_unique_id
from hitscope.llm.question_templates import NAME, WINDOW_SCHEMA, template_windows
from hitscope.operators.joins import SIEVE_WORDS, bloom_bits, skew_aware_join
from hitscope.operators.materialize import (
    in_workspace,
    is_broadcastable,
    materialize,
    materialize_with_size,
    get_table_size,
)


@dataclass(frozen=True)
class ContaminationRules:
    """Thresholds for reporting a benchmark item as leaked.

    Windows have ``width`` words. A shorter item forms one window, or is skipped if it has fewer than ``min_width``
    words. An alignment must fill at least ``min_consistency`` of its repeated slots consistently. Together, a
    document's alignments must cover at least ``min_words`` words or a ``min_share`` fraction of the item.
    """

    width: int = 8
    min_width: int = 4
    min_consistency: float = 0.5
    min_words: int = 13
    min_share: float = 0.5


@in_workspace
def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: ContaminationRules = ContaminationRules(),
) -> DataFrame:
    """Return one row per document and ``benchmark`` item (``item_id``, ``text``) found in it.

    The columns are ``doc_id``, ``item_id``, ``matched_words``, ``share`` (the fraction of the item matched), ``start``
    and ``end`` (code point offsets in the document), and ``reparameterised`` (whether any slot value changed). Matching
    ignores case, whitespace and punctuation. The texts are not shuffled, and a Bloom filter of bounded size drops
    windows that cannot match.

    Null and empty texts never match, on either side. Items with a null id are ignored, and duplicate items count once.
    Documents with a null id are dropped, and the rest are deduplicated by id (see ``select_texts_by_unique_id``). The
    result is empty if either input is empty.
    """
    item_windows = materialize_with_size(_item_windows(benchmark, rules))
    matches = _join_windows(
        _document_windows(select_texts_by_unique_id(docs), item_windows, rules),
        item_windows,
    )

    def pair_slots(item_slot: Column, doc_slot: Column) -> Column:
        return (
            item_slot.withField("own", item_slot.value)
            .withField("filled", doc_slot.value)
            .dropFields("value")
        )

    positions = F.sequence("item_place", F.col("item_place") + F.col("width") - 1)
    alignments = matches.groupBy(
        "doc_id", "item_id", "item_words", F.col("place") - F.col("item_place")
    ).agg(
        _collect_distinct_elements(positions).alias("places"),
        _collect_distinct_elements(F.zip_with("item_slots", "slots", pair_slots)).alias(
            "slots"
        ),
        F.min("start").alias("start"),
        F.max("end").alias("end"),
    )
    consistent = alignments.filter(
        _slot_consistency(F.col("slots")) >= rules.min_consistency
    )
    matched_words = F.size(_collect_distinct_elements(F.col("places")))
    leaks = consistent.groupBy("doc_id", "item_id").agg(
        matched_words.alias("matched_words"),
        (matched_words / F.max("item_words")).alias("share"),
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.bool_or(F.exists("slots", lambda slot: slot.own != slot.filled)).alias(
            "reparameterised"
        ),
    )
    return leaks.filter(
        (F.col("matched_words") >= rules.min_words)
        | (F.col("share") >= rules.min_share)
    )


def _item_windows(benchmark: DataFrame, rules: ContaminationRules) -> DataFrame:
    def extract_windows(chunk: pa.RecordBatch) -> pa.RecordBatch:
        widths = range(min(rules.min_width, rules.width), rules.width + 1)
        row_indices, lengths, windows = template_windows(chunk["text"], widths)
        windows = windows.append_column("item_id", chunk["item_id"].take(row_indices))
        windows = windows.append_column("item_words", pa.array(lengths))
        return windows.filter(
            windows["width"].to_numpy() == np.minimum(lengths, rules.width)
        )

    texts = benchmark.select(F.col("item_id").cast("long"), "text").dropna().distinct()
    windows = map_chunks(
        texts, extract_windows, f"{WINDOW_SCHEMA}, item_id long, item_words long"
    )
    return windows.drop("start", "end").withColumnsRenamed(
        {"place": "item_place", "slots": "item_slots"}
    )


def _document_windows(
    texts: DataFrame, item_windows: DataFrame, rules: ContaminationRules
) -> DataFrame:
    """Return the document windows that pass a Bloom filter built from the item windows."""
    widths = item_windows.agg(F.collect_set("width")).first()[0] or [rules.width]
    bloom = np.zeros(
        min(4 << get_table_size(item_windows).rows.bit_length(), SIEVE_WORDS), np.int64
    )
    word_index, bits = bloom_bits(F.col("window"), len(bloom))
    bloom_words = (
        item_windows.groupBy(word_index.alias("word"))
        .agg(F.bit_or(bits).alias("bits"))
        .toArrow()
    )
    bloom[bloom_words["word"].to_numpy()] = bloom_words["bits"].to_numpy()
    bloom_broadcast = texts.sparkSession.sparkContext.broadcast(bloom)

    def may_match(hashes: np.ndarray) -> np.ndarray:
        words = bloom_broadcast.value[hashes >> 18 & len(bloom_broadcast.value) - 1]
        return (words >> (hashes & 63)) & (words >> (hashes >> 6 & 63)) & (
            words >> (hashes >> 12 & 63)
        ) & 1 == 1

    def extract_windows(chunk: pa.RecordBatch) -> pa.RecordBatch:
        row_indices, _, windows = template_windows(chunk["text"], widths, may_match)
        return windows.append_column("doc_id", chunk["doc_id"].take(row_indices))

    return map_chunks(texts, extract_windows, f"{WINDOW_SCHEMA}, doc_id long")


def _join_windows(doc_windows: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Join on the window hash. Broadcast the item windows if they are small enough; otherwise salt hot keys."""
    lookup = item_windows.drop("width")
    if is_broadcastable(item_windows):
        return doc_windows.join(F.broadcast(lookup), "window")
    doc_windows = materialize(doc_windows)
    return skew_aware_join(
        doc_windows,
        lookup,
        ["window"],
        "count",
        sizes=materialize(doc_windows.groupBy("window").count()),
    )


def _collect_distinct_elements(arrays: Column) -> Column:
    return F.array_distinct(F.flatten(F.collect_list(arrays)))


def _slot_consistency(slots: Column) -> Column:
    """Return the fraction of repeated item values and repeated document names that are mapped consistently."""

    def count_distinct(array: Column, *fields: str) -> Column:
        return F.size(
            F.array_distinct(
                F.transform(
                    array, lambda slot: F.xxhash64(*(slot[name] for name in fields))
                )
            )
        )

    names = F.filter(slots, lambda slot: slot.kind == NAME)
    repeats = (
        F.size(slots)
        - count_distinct(slots, "own")
        + F.size(names)
        - count_distinct(names, "filled")
    )
    consistent = (
        F.size(slots)
        - count_distinct(slots, "own", "filled")
        + F.size(names)
        - count_distinct(names, "own", "filled")
    )
    return F.coalesce(F.try_divide(consistent, repeats), F.lit(1.0))
