"""Format conversations as training text, with round-trip validation of roles and content.

The grammar is::

    conversation = turn*
    turn         = "<|im_start|>" role "\\n" text "<|im_end|>\\n"

Text containing a special token could close its turn and inject another. To prevent this, each turn is
rendered, parsed back and compared with its source, and conflicting content is escaped until they match.
Turns without conflicts are left unchanged.

An escape sequence is ``<\\`` plus one character: ``|`` for ``<|``, a backslash for ``<\\``, or ``n`` for a newline.
"""

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, floor, xxhash64

from weirhouse.llm.corpus import (
    arrow_schema,
    iter_chunks,
    batch_by_size,
    map_batches,
    sanitize_text,
)
from weirhouse.operators.key_filter import KeyFilter
from weirhouse.sources.scratch import stage

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
SPECIAL_TOKENS = (TURN_START, TURN_END, "<|endoftext|>")
BLOCK_TURNS, PART_CHARS = 1024, 1 << 20

_SPECIAL_TOKEN_PATTERN = re.compile(
    "(" + "|".join(map(re.escape, SPECIAL_TOKENS)) + ")"
)
_ESCAPE_PATTERN = re.compile(r"<\\([|\\n])")
_UNESCAPE_MAP = {"|": "<|", "\\": "<\\", "n": "\n"}

# Escaping levels, in increasing order: none, content that breaks the grammar, and also literal escape sequences.
_VERBATIM, _STRUCTURE, _EVERYTHING = range(3)

_PARTS_SCHEMA = (
    "conv_id bigint, block bigint, part bigint, n_turns bigint, text string,"
    " loss_spans array<struct<start: bigint, end: bigint>>"
)
_SUMMARY_SCHEMA = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
_ROWS_PER_BATCH = 64


class Turn(NamedTuple):
    """A conversation turn: the speaker's role and message text."""

    role: str
    text: str


class ChatParseError(ValueError):
    """Raised when text is not a valid sequence of turns."""


def format_conversations(
    turns: DataFrame,
    loss_role: str = "assistant",
    block_turns: int = BLOCK_TURNS,
    part_chars: int = PART_CHARS,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as training text.

    Returns ``conv_id``, ``block``, ``part``, ``n_turns``, ``text`` and ``loss_spans``, the code point ranges
    of ``loss_role`` messages. A typical conversation yields one row. Large ones are distributed across tasks
    in blocks of ``block_turns`` turn numbers, each split into parts of about ``part_chars`` characters.
    Concatenating the texts by block and part restores the conversation. A single turn is never split.

    A null role or text is treated as empty. Rows are ordered by turn (nulls last), role and text, and are
    not deduplicated. Rows with a null ``conv_id`` form one conversation. Other columns are ignored, and
    empty input produces empty output.
    """
    return _render_parts(
        _assign_blocks(turns, block_turns).repartition("conv_id", "block"),
        loss_role,
        part_chars,
    )


def summarise_conversations(formatted_df: DataFrame) -> DataFrame:
    """Parse and summarise the output of ``format_conversations`` for comparison with its source or another run.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (over role, newline, text, newline of each parsed
    turn), ``loss_chars`` and ``loss_sha256`` (over all unescaped text in the loss spans) and
    ``formatted_chars``. A digest must be computed sequentially, so all parts of a conversation are
    streamed through a single task, one at a time.
    """
    sorted_df = formatted_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", asc_nulls_last("block"), "part"
    )
    return _summarise_parts(sorted_df)


def format_and_summarise(
    turns: DataFrame,
    loss_role: str = "assistant",
    block_turns: int = BLOCK_TURNS,
    part_chars: int = PART_CHARS,
) -> DataFrame:
    """Return the result of ``format_conversations`` followed by ``summarise_conversations``, with half the shuffle.

    Conversations of up to ``block_turns`` rows are rendered and summarised in the same task. Only longer
    ones are distributed across tasks and then regrouped.
    """
    blocks_df = _assign_blocks(turns, block_turns)
    key = xxhash64("conv_id")
    large_convs, metrics = stage(
        blocks_df.groupBy("conv_id").count().where(col("count") > block_turns)
    )
    may_be_large = KeyFilter.of(large_convs, key, metrics["rows"]).might_hold(
        turns.sparkSession, key
    )
    small_conv_parts = _render_parts(
        blocks_df.where(~may_be_large).repartition("conv_id"), loss_role, part_chars
    )
    large_conv_parts = format_conversations(
        blocks_df.where(may_be_large), loss_role, block_turns, part_chars
    )
    return _summarise_parts(small_conv_parts).union(
        summarise_conversations(large_conv_parts)
    )


def _assign_blocks(turns: DataFrame, block_turns: int) -> DataFrame:
    return turns.select(
        col("conv_id").cast("long"),
        floor(col("turn") / block_turns).alias("block"),
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
    )


def _render_parts(blocks_df: DataFrame, loss_role: str, part_chars: int) -> DataFrame:
    """Render each partition's parts in order. A block must not span partitions."""

    def render(rows: Iterable[dict]) -> Iterator[tuple]:
        for key, block in groupby(rows, itemgetter("conv_id", "block")):
            sized_turns = (
                (len(row["text"]) + len(TURN_START), Turn(row["role"], row["text"]))
                for row in block
            )
            for part, part_turns in enumerate(batch_by_size(sized_turns, part_chars)):
                yield *key, part, len(part_turns), *render_conversation(
                    part_turns, loss_role
                )

    sorted_df = blocks_df.sortWithinPartitions(
        "conv_id", asc_nulls_last("block"), "turn", "role", "text"
    )
    return _map_partition_rows(sorted_df, render, _PARTS_SCHEMA)


def _summarise_parts(sorted_df: DataFrame) -> DataFrame:
    """Summarise each conversation. Its parts must be sorted and in the same partition."""

    def summarise(rows: Iterable[dict]) -> Iterator[tuple]:
        for conv_id, parts in groupby(rows, itemgetter("conv_id")):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = loss_chars = formatted_chars = 0
            for part in parts:
                turns = parse(part["text"])
                loss_text = "".join(
                    unescape(part["text"][span["start"] : span["end"]])
                    for span in part["loss_spans"]
                )
                turns_hash.update(
                    "".join(f"{role}\n{text}\n" for role, text in turns).encode()
                )
                loss_hash.update(loss_text.encode())
                n_turns += len(turns)
                loss_chars += len(loss_text)
                formatted_chars += len(part["text"])
            yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars

    return _map_partition_rows(sorted_df, summarise, _SUMMARY_SCHEMA)


def _map_partition_rows(
    df: DataFrame, transform: Callable[[Iterable[dict]], Iterable[tuple]], schema: str
) -> DataFrame:
    output_schema = arrow_schema(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = transform(
            row for chunk in iter_chunks(batches) for row in chunk.to_pylist()
        )
        return (
            pa.record_batch(list(zip(*rows)), output_schema)
            for rows in batched(results, _ROWS_PER_BATCH)
        )

    return map_batches(df, apply, schema)


def render_conversation(
    turns: list[Turn], loss_role: str
) -> tuple[str, list[tuple[int, int]]]:
    """Return text that parses back to exactly these turns, and the spans of ``loss_role`` messages in it."""
    rendered_turns, loss_spans, offset = [], [], 0
    for turn in turns:
        rendered = render_turn(turn)
        if turn.role == loss_role:
            loss_spans.append(
                (offset + rendered.index("\n") + 1, offset + rendered.rindex(TURN_END))
            )
        rendered_turns.append(rendered)
        offset += len(rendered)
    if parse(text := "".join(rendered_turns)) != turns:
        raise ChatParseError("a conversation does not read back as it was written")
    return text, loss_spans


def render_turn(turn: Turn) -> str:
    """Render a turn using the lowest escaping level that round-trips."""
    for level in (_VERBATIM, _STRUCTURE, _EVERYTHING):
        role, text = (_escape(field, level) for field in turn)
        role = role.replace("\n", "<\\n") if level >= _STRUCTURE else role
        rendered = f"{TURN_START}{role}\n{text}{TURN_END}\n"
        try:
            if parse(rendered) == [turn]:
                return rendered
        except ChatParseError:
            continue
    raise ChatParseError("no escaping makes a turn read back as it was written")


def _escape(content: str, level: int) -> str:
    if level >= _EVERYTHING:
        content = content.replace("<\\", "<\\\\")
    return (
        _SPECIAL_TOKEN_PATTERN.sub(lambda match: "<\\" + match[0][1:], content)
        if level >= _STRUCTURE
        else content
    )


def unescape(content: str) -> str:
    """Decode the escape sequences in rendered content."""
    return _ESCAPE_PATTERN.sub(lambda match: _UNESCAPE_MAP[match[1]], content)


def parse(rendered: str) -> list[Turn]:
    """Parse text into turns in one left-to-right pass. Special tokens may appear only where the grammar allows."""
    prefix, *tokens = _SPECIAL_TOKEN_PATTERN.split(rendered)
    if prefix or len(tokens) % 4:
        raise ChatParseError("text stands outside the turns, or a turn is not closed")
    turns = []
    for start, body, end, suffix in batched(tokens, 4):
        role, newline, text = body.partition("\n")
        if (start, newline, end, suffix) != (TURN_START, "\n", TURN_END, "\n"):
            raise ChatParseError(f"turn {len(turns)} is malformed")
        turns.append(Turn(unescape(role), unescape(text)))
    return turns
