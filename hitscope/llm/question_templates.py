"""Convert texts to templates by replacing numbers, names and units with typed slots, and hash sliding word windows."""

from collections.abc import Callable, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hitscope.llm.arrays import lengths_to_bounds, list_array, mix64
from hitscope.llm.words import (
    Words,
    between,
    split_at_punctuation,
    text_bytes,
    window_hashes,
)

WORD, NUMBER, UNIT, NAME = range(4)

WINDOW_SCHEMA = """window long, place long, width int, start long, end long,
    slots array<struct<place: long, kind: long, value: long>>"""

# English number words that appear spelled out in questions.
_NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion"""

# Units of length, mass, volume, time, speed, money and proportion. Each also matches with a trailing "s".
_UNITS = """
    mm cm km millimeter millimetre centimeter centimetre meter metre kilometer kilometre inch inches foot feet yard mile
    mg kg milligram gram kilogram ton tonne ounce oz pound lb
    ml liter litre gallon pint quart cup
    second minute hour day week month year
    mph kph
    dollar cent euro yen rupee
    percent degree
"""


def template_windows(
    texts: pa.Array,
    widths: Sequence[int],
    hash_filter: Callable[[np.ndarray], np.ndarray] | None = None,
) -> tuple[np.ndarray, np.ndarray, pa.RecordBatch]:
    """Extract word windows as ``WINDOW_SCHEMA`` rows, optionally keeping only hashes that pass ``hash_filter``.

    Also returns each window's text index and that text's word count. A capitalized word may be a name or just start a
    sentence, so a window containing one is emitted twice: once with a name slot and once with the word lowercased.
    A window that would be mostly slots is too generic as a template, so it is hashed literally, without slots.
    """
    words, word_hashes, kinds = _classify_words(texts)
    text_indices, batches = [], []
    for variant in (np.where(kinds == NAME, WORD, kinds), kinds):
        canonical = np.where(
            variant == WORD, word_hashes, mix64(np.arange(NAME + 1))[variant]
        )
        slots_before = lengths_to_bounds(variant != WORD)
        for width in widths:
            first_word, hashes = window_hashes(canonical, words.bounds, width)
            is_literal = (
                2 * (slots_before[first_word + width] - slots_before[first_word])
                > width
            )
            if variant is not kinds and is_literal.any():
                hashes = np.where(
                    is_literal,
                    window_hashes(word_hashes, words.bounds, width)[1],
                    hashes,
                )
            hashes = hashes.view(np.int64)
            selected = (
                np.arange(len(first_word))
                if hash_filter is None
                else np.flatnonzero(hash_filter(hashes))
            )
            word_indices = first_word[selected, None] + np.arange(width)
            if variant is kinds:
                # Literal windows and windows without a name were already emitted for the first variant.
                has_name_slot = ~is_literal[selected] & (
                    variant[word_indices] == NAME
                ).any(axis=1)
                selected = selected[has_name_slot]
                word_indices = word_indices[has_name_slot]
            first_word = first_word[selected]

            text_index, start, end = words.char_spans(
                first_word, first_word + width - 1
            )
            is_slot = (variant[word_indices] != WORD) & ~is_literal[selected, None]
            slot_positions = (word_indices - words.bounds[text_index, None])[is_slot]
            slots = [
                slot_positions,
                variant[word_indices[is_slot]].astype(np.int64),
                word_hashes[word_indices[is_slot]].view(np.int64),
            ]
            slots = pa.StructArray.from_arrays(slots, ["place", "kind", "value"])
            columns = {
                "window": hashes[selected],
                "place": first_word - words.bounds[text_index],
                "width": np.full(len(first_word), width, np.int32),
                "start": start,
                "end": end,
                "slots": list_array(slots, lengths_to_bounds(is_slot.sum(axis=1))),
            }
            text_indices.append(text_index)
            batches.append(pa.record_batch(columns))
    text_indices = np.concatenate(text_indices)
    return text_indices, np.diff(words.bounds)[text_indices], pa.concat_batches(batches)


def _classify_words(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """Return the words, their lowercase hashes and their kinds. A name starts, but does not end, with a capital."""
    lowered = pc.utf8_lower(texts)
    # Capitals are detected by comparing bytes, so fall back to ASCII lowercasing in the rare case the length changes.
    same_length = pc.equal(pc.binary_length(lowered), pc.binary_length(texts))
    if same_length.false_count:
        lowered = pc.if_else(same_length, lowered, pc.ascii_lower(texts))
    words = split_at_punctuation(lowered, fold_case=False)
    word_hashes = words.hashes()
    first_bytes = words.data[words.starts]
    case_changed = words.data != text_bytes(texts)[0]
    is_capitalized = case_changed[words.starts] | (
        first_bytes >= 0xC0
    ) & case_changed.take(words.starts + 1, mode="clip")

    lookup_hashes, lookup_kinds = _build_word_kind_lookup()
    kinds = lookup_kinds[
        pc.index_in(pa.array(word_hashes), lookup_hashes).fill_null(-1).to_numpy()
    ]
    kinds[(kinds == WORD) & is_capitalized & ~case_changed[words.ends - 1]] = NAME
    kinds[between(first_bytes, "0", "9")] = NUMBER
    return words, word_hashes, kinds


@cache
def _build_word_kind_lookup() -> tuple[pa.Array, np.ndarray]:
    """Return the hashes and kinds of number words and units. A trailing ``WORD`` kind is the default for other words."""
    units = [unit + suffix for unit in _UNITS.split() for suffix in ("", "s")]
    kinds = dict.fromkeys(_NUMBER_WORDS.split(), NUMBER) | dict.fromkeys(units, UNIT)
    return pa.array(split_at_punctuation(pa.array(list(kinds))).hashes()), np.array(
        [*kinds.values(), WORD], np.int8
    )
