"""Format conversations as training examples with rendered text, token ids and a loss mask."""

import re
from collections.abc import Callable, Collection, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hitscope.llm.arrays import list_array
from hitscope.llm.corpus import ship_package
from hitscope.llm.tokens import encoder_for, broadcast_tokenizer
from hitscope.operators.materialize import (
    broadcast_if_small,
    materialize_with_size,
    get_table_size,
)
from hitscope.operators.ranking import number_rows

_BATCH_ROWS = 256
_PART_SCHEMA = "conv_id long, part long, parts long"


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as ``turn_start``, role, ``text_start``, text and ``turn_end``.

    A marker or ``reserved`` string inside a role or text is escaped by inserting a backslash after its first
    character. Occurrences that already have backslashes there get one more, so escaping is reversible. All other
    text is unchanged. Every special token of the tokenizer should be reserved.
    """

    turn_start: str = "<|turn|>"
    text_start: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self):
        forbidden_chars = {control[:1] for control in self._controls} | {"\\"}
        if any(
            len(control) < 2 or control[0] == "\\" or forbidden_chars & set(control[1:])
            for control in self._controls
        ):
            raise ValueError(
                "A control string must not hold a backslash, nor the first character of one further on."
            )

    @property
    def markers(self) -> tuple[str, str, str]:
        """The turn delimiters. Each is a single token, so no token crosses a text boundary."""
        return self.turn_start, self.text_start, self.turn_end

    def escape(self, text: str) -> str:
        """Break every control string."""
        return self._control_pattern.sub(
            lambda match: f"{match[0][0]}\\{match[0][1:]}", text
        )

    def unescape(self, text: str) -> str:
        """Undo ``escape``."""
        return self._control_pattern.sub(
            lambda match: match[0].replace("\\", "", 1), text
        )

    def render(
        self, turns: Iterable[tuple[str, str]]
    ) -> tuple[str, list[tuple[int, int]]]:
        """Return the rendered conversation and the (start, end) character span of each turn's text."""
        segments, spans, offset = [], [], 0
        for role, text in turns:
            header = self.turn_start + self.escape(role) + self.text_start
            body = self.escape(text)
            segments += [header, body, self.turn_end]
            spans.append((offset + len(header), offset + len(header) + len(body)))
            offset = spans[-1][1] + len(self.turn_end)
        return "".join(segments), spans

    def parse(self, text: str) -> list[tuple[str, str]]:
        """Parse a rendered conversation into (role, text) pairs."""
        turns = (
            turn.removeprefix(self.turn_start).split(self.text_start)
            for turn in text.split(self.turn_end)[:-1]
        )
        return [(self.unescape(role), self.unescape(body)) for role, body in turns]

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.markers + self.reserved

    @cached_property
    def _control_pattern(self) -> re.Pattern:
        patterns = (
            rf"{re.escape(control[0])}\\*{re.escape(control[1:])}"
            for control in self._controls
        )
        return re.compile("|".join(patterns))


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Collection[str] = ("assistant",),
    loss_on_turn_end: bool = True,
    max_turns: int = 1024,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Render the rows (``conv_id``, ``turn``, ``role``, ``text``) of each conversation and tokenize the result once.

    Returns ``conv_id``, ``part``, ``parts``, ``text``, ``token_ids`` and ``loss_mask``. The mask is true for tokens
    that overlap the text of a turn with one of the ``loss_roles`` or, with ``loss_on_turn_end``, its end marker.
    Each conversation is one row unless it exceeds ``max_turns``, in which case it is split at turn boundaries into
    parts for separate tasks. Concatenating the parts' texts, ids and masks reproduces the full conversation.

    Null roles and texts are treated as empty strings. Rows are ordered by turn with nulls last, then by role and
    text, and duplicates are kept. Rows with a null ``conv_id`` are dropped, and empty input produces empty output.
    """
    tokenizer_broadcast = broadcast_tokenizer(turns.sparkSession, tokenizer_file)

    def encode_batch(batch: pa.RecordBatch) -> dict:
        conversations = [
            [(turn["role"], turn["text"]) for turn in conversation]
            for conversation in batch["turns"].to_pylist()
        ]
        texts, spans = zip(*map(template.render, conversations))
        ids, offsets, bounds = encoder_for(
            tokenizer_broadcast.value, template.markers, offsets=True
        ).encode(pa.array(texts))
        suffix_length = len(template.turn_end) if loss_on_turn_end else 0
        masks = []
        for conversation, turn_spans, token_offsets in zip(
            conversations, spans, np.split(offsets, bounds[1:-1])
        ):
            loss_spans = [
                (start, end + suffix_length)
                for (role, _), (start, end) in zip(conversation, turn_spans)
                if role in loss_roles
            ]
            masks.append(overlap_mask(token_offsets, loss_spans))
        return {
            "text": texts,
            "token_ids": list_array(ids.astype(np.int32), bounds),
            "loss_mask": masks,
        }

    schema = (
        f"{_PART_SCHEMA}, text string, token_ids array<int>, loss_mask array<boolean>"
    )
    return _map_parts(_group_turns_into_parts(turns, max_turns), encode_batch, schema)


def parse_formatted_conversations(
    formatted_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Return each row's parsed ``turns``, the ``loss_text`` decoded from its loss tokens, and ``formatted_chars``."""
    tokenizer_broadcast = broadcast_tokenizer(formatted_df.sparkSession, tokenizer_file)

    def decode_loss_text(ids: np.ndarray, mask: np.ndarray) -> str:
        tokenizer = encoder_for(
            tokenizer_broadcast.value, template.markers, offsets=True
        ).tokenizer
        runs = np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2)
        loss_segments = (
            tokenizer.decode(ids[start:end].tolist(), skip_special_tokens=False)
            for start, end in runs
        )
        return "".join(map(template.unescape, loss_segments))

    def decode_batch(batch: pa.RecordBatch) -> dict:
        texts = batch["text"].to_pylist()
        ids, masks = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("token_ids", "loss_mask")
        )
        return {
            "turns": list(map(template.parse, texts)),
            "loss_text": list(map(decode_loss_text, ids, masks)),
            "formatted_chars": list(map(len, texts)),
        }

    schema = f"{_PART_SCHEMA}, turns array<struct<role: string, text: string>>, loss_text string, formatted_chars long"
    return _map_parts(formatted_df, decode_batch, schema)


def overlap_mask(offsets: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """Flag the tokens that overlap any of the sorted, disjoint spans.

    Only the first span that ends after a token's start needs to be checked.
    """
    starts, ends = np.array(
        [*(span for span in spans if span[0] < span[1]), (2**62, 2**62)]
    ).T
    return starts[np.searchsorted(ends, offsets[:, 0], "right")] < offsets[:, 1]


def _group_turns_into_parts(turns: DataFrame, max_turns: int) -> DataFrame:
    """Return one row per conversation part, with its ``turns`` in order."""
    coalesced_columns = (
        F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")
    )
    clean_df = turns.select(
        F.col("conv_id").cast("long"),
        F.isnull("turn").alias("unnumbered"),
        "turn",
        *coalesced_columns,
    )
    clean_df = clean_df.where("conv_id is not null")
    sort_columns = ["unnumbered", "turn", "role", "text"]
    long_conversations = materialize_with_size(
        clean_df.groupBy("conv_id")
        .agg(F.ceil(F.count("*") / max_turns).alias("parts"))
        .where("parts > 1")
    )
    parts_df = clean_df.withColumns({"part": F.lit(0), "parts": F.lit(1)})
    if get_table_size(long_conversations).rows:
        long_conversations = broadcast_if_small(long_conversations)
        numbered_df = number_rows(
            clean_df.join(long_conversations, "conv_id"),
            ["conv_id", *sort_columns],
            {"part": ["conv_id"]},
        )
        numbered_df = numbered_df.withColumn(
            "part", F.floor((F.col("part") - 1) / max_turns)
        )
        parts_df = parts_df.join(long_conversations, "conv_id", "anti").unionByName(
            numbered_df
        )
    return parts_df.groupBy("conv_id", "part", "parts").agg(
        F.sort_array(F.collect_list(F.struct(*sort_columns))).alias("turns")
    )


def _map_parts(
    parts_df: DataFrame, transform: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Compute new columns in small Arrow batches, keeping the key columns of each part."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def transform_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _BATCH_ROWS):
                chunk = batch.slice(start, _BATCH_ROWS)
                columns = dict(zip(chunk.column_names, chunk.columns)) | transform(
                    chunk
                )
                yield pa.record_batch(columns, schema=arrow_schema)

    ship_package(parts_df.sparkSession)
    return parts_df.mapInArrow(transform_batches, schema)
