"""Tokenize texts exactly as a ``tokenizers`` file would, using a cache so that each distinct word is encoded once."""

import os
import re
from functools import lru_cache
from itertools import chain, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from hitscope.llm.arrays import lengths_to_bounds, lookup_sorted, concat_ranges
from hitscope.llm.words import Words, between, text_bytes

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# A worker clears its word cache once it holds more than this many ids and offsets, which caps it at about 100 MB.
MAX_CACHED_VALUES = 2**23

# Lookup table of the last two UTF-8 bytes of non-ASCII whitespace, including U+180E (whitespace in older Unicode).
_NON_ASCII_SPACES = [
    chr(code) for code in range(0x80, 0x3001) if chr(code).isspace()
] + ["\u180e"]
_ENDS_SPACE = np.zeros((256, 256), bool)
_ENDS_SPACE[tuple(zip(*(space.encode()[-2:] for space in _NON_ASCII_SPACES)))] = True


class Tokens(NamedTuple):
    """Token ``ids`` for a batch of texts, per-text ``bounds``, and optional start and end ``offsets`` in code points."""

    ids: np.ndarray
    offsets: np.ndarray | None
    bounds: np.ndarray


def broadcast_tokenizer(
    spark: SparkSession, tokenizer_file: str | None = None
) -> Broadcast:
    """Broadcast a tokenizer definition to the executors. Defaults to the byte-level BPE in ``TOKENIZER_DIR``."""
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    return spark.sparkContext.broadcast(path.read_text("utf-8"))


@lru_cache(maxsize=1)
def encoder_for(
    definition: str, markers: tuple[str, ...] = (), offsets: bool = False
) -> "Encoder":
    """Return this worker process's cached encoder, which is reused across tasks."""
    return Encoder(definition, markers, offsets)


class Encoder:
    """Splits texts at boundaries that no token can cross, and calls the tokenizer only for uncached words.

    Splitting is only safe for a plain byte-level pre-tokenizer; any other tokenizer receives each text whole.
    ``markers`` are added as special tokens. Truncation and padding are disabled.
    """

    def __init__(
        self, definition: str, markers: tuple[str, ...] = (), offsets: bool = False
    ):
        # Disable tokenizer parallelism by default, since each Spark task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.add_special_tokens(list(markers))
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        pre_tokenizer = self.tokenizer.pre_tokenizer
        self._cuts_are_safe = (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and self.tokenizer.normalizer is None
            and not any(
                token.lstrip or token.rstrip or token.single_word
                for token in added_tokens
            )
        )
        added_token_bytes = sorted(
            (token.content.encode() for token in added_tokens), key=len, reverse=True
        )
        self._added_token = re.compile(
            b"|".join(map(re.escape, added_token_bytes)) or b"(?!)"
        )
        self._with_offsets = offsets
        self._forget()

    def encode(self, texts: pa.Array) -> Tokens:
        """Tokenize a column of texts without adding special tokens around them."""
        if self._tokens.size > MAX_CACHED_VALUES:
            self._forget()
        words = self._split(texts)
        dict_encoded = pc.dictionary_encode(pa.array(words.hashes()))
        hashes = dict_encoded.dictionary.to_numpy()
        dict_indices = dict_encoded.indices.to_numpy()
        order = np.argsort(hashes)
        example_indices = np.empty(len(hashes), np.int64)
        example_indices[dict_indices] = np.arange(len(dict_indices))
        self._learn(hashes[order], example_indices[order], words)

        cache_indices = np.empty(len(hashes), np.int64)
        cache_indices[order] = np.searchsorted(self._hashes, hashes[order])
        starts = self._starts[cache_indices][dict_indices]
        lengths = self._lengths[cache_indices][dict_indices]
        tokens = self._tokens.take(concat_ranges(starts, lengths), axis=0)
        offsets = None
        if self._with_offsets:
            word_indices = np.arange(len(dict_indices))
            offsets = (
                tokens[:, 1:]
                + np.repeat(words.char_spans(word_indices, word_indices)[1], lengths)[
                    :, None
                ]
            )
        return Tokens(tokens[:, 0], offsets, lengths_to_bounds(lengths)[words.bounds])

    def _forget(self) -> None:
        self._hashes, self._tokens = np.empty(0, np.uint64), np.empty(
            (0, 3 if self._with_offsets else 1), "<u4"
        )
        self._starts, self._lengths = np.empty(0, np.int32), np.empty(0, np.int32)

    def _split(self, texts: pa.Array) -> Words:
        """Split between an ASCII letter and a following ASCII non-letter, before whitespace runs, and around added tokens."""
        data, offsets = text_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._cuts_are_safe:
            is_letter = between(data | 32, "a", "z")
            is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
            is_space = (data == ord(" ")) | (data == ord("\n"))
            space_starts = (
                np.flatnonzero(
                    is_space[2:] & (data[1:-1] > ord(" ")) & ~is_letter[1:-1]
                )
                + 2
            )
            is_boundary[space_starts] = ~_ENDS_SPACE[
                data[space_starts - 2], data[space_starts - 1]
            ]
            for text_span in pairwise(offsets.tolist()):
                for start, end in map(
                    re.Match.span, self._added_token.finditer(data, *text_span)
                ):
                    is_boundary[start:end] = False
                    is_boundary[start] = is_boundary[end] = True
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return Words(
            data,
            offsets,
            boundaries[:-1],
            boundaries[1:],
            np.searchsorted(boundaries, offsets),
        )

    def _learn(
        self, hashes: np.ndarray, example_indices: np.ndarray, words: Words
    ) -> None:
        is_cached, positions = lookup_sorted(self._hashes, hashes)
        uncached_indices = example_indices[~is_cached]
        positions = positions[~is_cached]
        data = words.data.tobytes()
        spans = zip(
            words.starts[uncached_indices].tolist(),
            words.ends[uncached_indices].tolist(),
        )
        encode = (
            self.tokenizer.encode_batch
            if self._with_offsets
            else self.tokenizer.encode_batch_fast
        )
        encodings = encode(
            [data[start:end].decode() for start, end in spans], add_special_tokens=False
        )
        columns = [
            np.fromiter(
                chain.from_iterable(encoding.ids for encoding in encodings), "<u4"
            )
        ]
        if self._with_offsets:
            columns.append(
                np.fromiter(
                    chain.from_iterable(encoding.offsets for encoding in encodings),
                    ("<u4", 2),
                )
            )
        lengths = np.fromiter(map(len, encodings), np.int32)
        self._hashes = np.insert(self._hashes, positions, hashes[~is_cached])
        self._starts = np.insert(
            self._starts, positions, len(self._tokens) + lengths_to_bounds(lengths)[:-1]
        )
        self._lengths = np.insert(self._lengths, positions, lengths)
        self._tokens = np.concatenate([self._tokens, np.column_stack(columns)])
