"""Vectorized tokenization and word hashing on a text column's UTF-8 buffer, without a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from hitscope.llm.arrays import mix64

_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 64
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts.

    ``data`` holds the concatenated bytes of all texts, and ``text_starts`` holds each text's byte offset. ``starts`` and
    ``ends`` are the byte offsets of all words, and ``bounds`` gives each text's range of word indices.
    """

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        blocks = self._octets()
        lengths = self.ends - self.starts
        hashes = (
            mix64(blocks[self.starts] & _BYTE_PREFIX_MASKS[np.minimum(lengths, 8)])
            + lengths.view(np.uint64) * _HASH_MULTIPLIER
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining_bytes = lengths[pending] - offset
            next_blocks = (
                blocks[self.starts[pending] + offset]
                & _BYTE_PREFIX_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ next_blocks)
            pending = pending[remaining_bytes > 8]
        for word_index in pending:
            hashes[word_index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word_index] : self.ends[word_index]]
            )
        return hashes

    def prefixes(self, sizes: range) -> list[np.ndarray]:
        """Return each word's prefix as an integer for each size (up to 8 bytes), or 0 if the word is shorter."""
        first_blocks = self._octets()[self.starts]
        lengths = self.ends - self.starts
        return [
            (first_blocks & _BYTE_PREFIX_MASKS[size]) * (lengths >= size)
            for size in sizes
        ]

    def char_spans(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Map inclusive word ranges to their text index and their start and end code point offsets in that text."""
        continuation_offsets = np.flatnonzero(self.data & 0xC0 == 0x80)
        text_indices = np.searchsorted(self.bounds, first, "right") - 1
        byte_offsets = (
            self.text_starts[text_indices],
            self.starts[first],
            self.ends[last],
        )
        text_start, start, end = (
            offset - np.searchsorted(continuation_offsets, offset)
            for offset in byte_offsets
        )
        return text_indices, start - text_start, end - text_start

    def _octets(self) -> np.ndarray:
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))


def split_at_spaces(texts: pa.Array) -> Words:
    """Tokenize on ASCII whitespace, lowercasing ASCII letters."""
    data, offsets = text_bytes(texts)
    data = data | between(data, "A", "Z").view(np.uint8) << 5
    return _words_from_mask(
        data, offsets, (data != ord(" ")) & ~between(data, "\t", "\r")
    )


def split_at_punctuation(texts: pa.Array, fold_case: bool = True) -> Words:
    """Tokenize into runs of letters and digits in any script. A period or comma between digits is kept in the token."""
    data, offsets = text_bytes(pc.utf8_lower(texts) if fold_case else texts)
    is_digit = between(data, "0", "9")
    word_mask = between(data | 32, "a", "z") | is_digit | (data >= 0x80)
    separators = np.flatnonzero(is_digit[:-2] & is_digit[2:]) + 1
    separators = separators[
        np.isin(data[separators], list(b".,"))
        & ~np.isin(separators, offsets)
        & ~np.isin(separators + 1, offsets)
    ]
    word_mask[separators] = True
    lead_offsets = np.flatnonzero(data >= 0xC2)
    lead_byte = data[lead_offsets]
    second_byte = data.take(lead_offsets + 1, mode="clip")
    # Non-ASCII symbols by UTF-8 byte length: Latin-1 symbols (2); U+2000 to U+2BFF and CJK punctuation (3); emoji (4).
    symbol_masks = {
        2: lead_byte == 0xC2,
        3: (lead_byte == 0xE2) & (second_byte < 0xB0)
        | (lead_byte == 0xE3) & (second_byte == 0x80),
        4: (lead_byte == 0xF0) & (second_byte == 0x9F),
    }
    for length, is_symbol in symbol_masks.items():
        word_mask.put(
            lead_offsets[is_symbol, None] + np.arange(length), False, mode="clip"
        )
    return _words_from_mask(data, offsets, word_mask)


def window_hashes(
    hashes: np.ndarray, bounds: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first word index and hash of every ``width``-word shingle that does not cross a text boundary."""
    count = max(len(hashes) - width + 1, 0)
    combined = np.full(count, width, np.uint64)
    for shift in range(width):
        combined *= _HASH_MULTIPLIER
        combined += hashes[shift : shift + count]
    starts = np.flatnonzero(
        np.arange(width, count + width)
        <= np.repeat(bounds[1:], np.diff(bounds))[:count]
    )
    return starts, mix64(combined[starts])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 buffer of a column of non-null texts and the byte offsets of the text boundaries."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes within an inclusive range of ASCII characters."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def _words_from_mask(
    data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray
) -> Words:
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(word_mask & ~continues_word[:-1])
    ends = np.flatnonzero(word_mask & ~continues_word[1:]) + 1
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))
