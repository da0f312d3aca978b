"""Format conversations whose messages mix text, images, audio and documents."""

import math
from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulselake.llm.batches import chunk_by_size, map_partition_rows
from pulselake.llm.chat_template import (
    NAME_END,
    NAME_START,
    NAMED_END,
    ROLE_MARKERS,
    escape,
)
from pulselake.llm.content_parts import (
    PART_SCHEMA,
    Attachment,
    FlatteningVisitor,
    TokenCosts,
    parse_part,
)
from pulselake.llm.frames import null_to_empty
from pulselake.llm.tokens import TokenEncoder
from pulselake.session import get_shuffle_partitions, materialize_as_parquet

_SEGMENT_SCHEMA = (
    "conv_id long, segment long, n_turns long, n_tokens long, text string, "
    "loss_spans array<struct<start: long, end: long>>, "
    "attachments array<struct<type: string, uri: string, start: long, tokens: long>>"
)
_MAX_BATCH_CHARS = 4 << 20
# Approximate marker overhead per turn or part, used when estimating conversation sizes.
_MARKUP_OVERHEAD_CHARS = 32


class _Turn(NamedTuple):
    conv_id: int | None
    role: str
    opening: str
    body: str
    closing: str
    marker_count: int
    text_runs: list[str]
    attachments: list[Attachment]

    def size(self) -> int:
        return len(self.opening) + len(self.body) + len(self.closing)


def text_to_parts(text: Column | str) -> Column:
    """Wrap a plain-text message in a single-element parts array."""
    return F.array(F.struct(F.lit("text"), text, *[F.lit(None)] * 5).cast(PART_SCHEMA))


def format_conversations(
    turns: DataFrame,
    encoder: Broadcast,
    *,
    costs: TokenCosts = TokenCosts(),
    segment_chars: int = 4_000_000,
) -> DataFrame:
    """Format `turns` (conv_id, turn, role, parts), where `parts` is an array of `content_parts.PART_SCHEMA`.

    Returns each conversation's `text`, the `loss_spans` of its assistant messages in code points, its `attachments`
    in order, `n_turns` and `n_tokens`. The token count covers the text, one token per marker, and the expanded
    placeholders. A conversation longer than about `segment_chars` is split across tasks and returned as several rows
    with `is_whole` set to false. These segments break at turn boundaries and are ordered by `segment`.

    Null roles and texts are treated as empty, and null parts are skipped. Turns are sorted by `turn` (nulls last),
    then by role and parts; duplicate rows are kept as repeated turns. Null conv_ids form one conversation. A turn is
    never split or truncated, regardless of length. Other columns are ignored, and empty input returns no rows.
    """
    turns = turns.select(
        F.col("conv_id").cast("long"),
        "turn",
        null_to_empty("role").alias("role"),
        "parts",
    )
    long_conv_keys = materialize_as_parquet(
        _find_long_conversations(turns, segment_chars)
    )
    is_long = F.struct("conv_id") == long_conv_keys["key"]
    sort_cols = "conv_id", F.asc_nulls_last("turn"), "role", "parts"

    def format_partitions(partitioned_turns: DataFrame, is_whole: bool) -> DataFrame:
        def build_segments(rows: Iterator[tuple]) -> Iterator[tuple]:
            max_chars, first_segment_id = (
                (math.inf, 0)
                if is_whole
                else (segment_chars, TaskContext.get().partitionId() << 32)
            )
            counted_turns = _with_token_counts(
                (_render_turn(*row, costs) for row in rows), encoder.value
            )
            for conv_id, conv_turns in groupby(
                counted_turns, lambda pair: pair[0].conv_id
            ):
                for segment_id, chunk in enumerate(
                    chunk_by_size(conv_turns, lambda pair: pair[0].size(), max_chars),
                    first_segment_id,
                ):
                    yield conv_id, segment_id, *_concat_turns(chunk)

        sorted_turns = partitioned_turns.sortWithinPartitions(*sort_cols).select(
            "conv_id", "role", "parts"
        )
        return map_partition_rows(
            sorted_turns, build_segments, _SEGMENT_SCHEMA
        ).withColumn("is_whole", F.lit(is_whole))

    short_conv_turns = turns.join(long_conv_keys, is_long, "left_anti").repartition(
        "conv_id"
    )
    long_conv_turns = turns.join(long_conv_keys, is_long, "left_semi")
    long_conv_turns = long_conv_turns.repartitionByRange(
        get_shuffle_partitions(turns.sparkSession), *sort_cols
    )
    return format_partitions(short_conv_turns, True).unionByName(
        format_partitions(long_conv_turns, False)
    )


def _find_long_conversations(turns: DataFrame, max_chars: int) -> DataFrame:
    overhead = F.lit(_MARKUP_OVERHEAD_CHARS).cast("long")
    turn_chars = F.aggregate(
        "parts",
        overhead,
        lambda acc, part: acc + overhead + F.length(null_to_empty(part["text"])),
    )
    sizes = turns.groupBy("conv_id").agg(
        F.sum(F.coalesce(turn_chars, overhead) + F.length("role")).alias("chars")
    )
    return sizes.filter(F.col("chars") > max_chars).select(
        F.struct("conv_id").alias("key")
    )


def _render_turn(
    conv_id: int | None, role: str, parts: list | None, costs: TokenCosts
) -> _Turn:
    visitor = FlatteningVisitor(escape, costs)
    for fields in filter(None, parts or ()):
        parse_part(fields).accept(visitor)
    body, text_runs, attachments = visitor.finish()
    if role in ROLE_MARKERS:
        start_marker, end_marker = ROLE_MARKERS[role]
        return _Turn(
            conv_id, role, start_marker, body, end_marker, 2, text_runs, attachments
        )
    escaped_role = escape(role)
    return _Turn(
        conv_id,
        role,
        NAME_START + escaped_role + NAME_END,
        body,
        NAMED_END,
        3,
        [escaped_role, *text_runs],
        attachments,
    )


def _with_token_counts(
    turns: Iterable[_Turn], encoder: TokenEncoder
) -> Iterator[tuple[_Turn, int]]:
    for chunk in chunk_by_size(turns, _Turn.size, _MAX_BATCH_CHARS):
        _, offsets = encoder.encode(
            pa.array([run for turn in chunk for run in turn.text_runs], pa.binary())
        )
        text_token_counts = np.diff(
            offsets[np.cumsum([0, *(len(turn.text_runs) for turn in chunk)])]
        )
        for turn, n_tokens in zip(chunk, text_token_counts.tolist()):
            yield turn, n_tokens + turn.marker_count + sum(
                attachment.tokens for attachment in turn.attachments
            )


def _concat_turns(counted_turns: list[tuple[_Turn, int]]) -> tuple:
    """Concatenate consecutive turns and return (n_turns, n_tokens, text, loss_spans, attachments)."""
    pieces = []
    loss_spans = []
    attachments = []
    offset = 0
    for turn, _ in counted_turns:
        body_start = offset + len(turn.opening)
        if turn.role == "assistant":
            loss_spans.append((body_start, body_start + len(turn.body)))
        attachments += (
            attachment._replace(start=body_start + attachment.start)
            for attachment in turn.attachments
        )
        pieces += turn.opening, turn.body, turn.closing
        offset += turn.size()
    return (
        len(counted_turns),
        sum(n_tokens for _, n_tokens in counted_turns),
        "".join(pieces),
        loss_spans,
        attachments,
    )
