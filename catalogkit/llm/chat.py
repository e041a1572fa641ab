"""Format conversations with any chat template and compute loss masks in a template-agnostic way.

The template is treated as a black box. It is applied to each prefix of the conversation, and the text that each
rendering appends to the previous one is that turn's span. If a rendering does not start with the previous one, the
template rewrites history, for example by dropping earlier reasoning, and an incremental loss mask would be wrong.

Input rows are (conv_id, turn, role, text). A null role or text is treated as empty, and text is never truncated.
Rows with a null conv_id form one conversation. Every row is a turn, including duplicates; rows are ordered by turn
(nulls last), then role, then text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, lit, make_valid_utf8, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from catalogkit.functions.text import string_or_empty
from catalogkit.llm.arrays import split_batches
from catalogkit.llm.chat_templates import (
    Template,
    Turn,
    marked_turns,
    read_marked_turns,
    unescape,
)
from catalogkit.llm.documents import LookupTable
from catalogkit.operators.frames import union_all
from catalogkit.operators.ordering import SlicedWindow

MAX_TURNS = 64
MAX_BATCH_TEXT_BYTES = 4 << 20
MAX_BATCH_ROWS = 200

TURN_SORT_COLUMNS = ("lacks_turn", "turn", "role", "text")

FORMATTED_SCHEMA = (
    "conv_id bigint, part bigint, text string, rewrites_history boolean, turns array<struct<"
    "role: string, start: bigint, end: bigint, text_start: bigint, text_end: bigint, in_loss: boolean>>"
)
SUMMARY_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint, rewrites_history boolean"
)


def _common_prefix_length(first: str, second: str) -> int:
    low, high = 0, min(len(first), len(second))
    while low < high:
        mid = (low + high + 1) // 2
        low, high = (
            (mid, high) if first.startswith(second[low:mid], low) else (low, mid - 1)
        )
    return low


def _find_text_span(
    template: Template, turns: Sequence[Turn], index: int, rendered: str
) -> tuple[int, int]:
    """Locate a turn's text in ``rendered`` by substituting it and finding the unchanged prefix and suffix.

    Two placeholders are used because the text may start or end with either. Return (0, 0) if it is not rendered.
    """
    role = turns[index].role
    rendered_x, rendered_y = (
        template([*turns[:index], Turn(role, placeholder), *turns[index + 1 :]])
        for placeholder in "xy"
    )
    if rendered_x == rendered_y:
        return 0, 0
    start = _common_prefix_length(
        rendered, rendered_x[: _common_prefix_length(rendered_x, rendered_y)]
    )
    reversed_suffix = rendered_x[::-1][
        : _common_prefix_length(rendered_x[::-1], rendered_y[::-1])
    ]
    return start, len(rendered) - _common_prefix_length(
        rendered[start:][::-1], reversed_suffix
    )


def render_with_spans(
    template: Template, turns: Sequence[Turn], loss_roles: Collection[str]
) -> dict:
    """Render turns into the ``text``, ``rewrites_history`` and ``turns`` fields of ``format_conversations``."""
    rendered, spans, rewrites_history = "", [], False
    for index in range(len(turns)):
        previous, rendered = rendered, template(turns[: index + 1])
        if rewrites_history := not rendered.startswith(previous):
            rendered = template(turns)
            spans = [
                (None, None, *_find_text_span(template, turns, i, rendered))
                for i in range(len(turns))
            ]
            break
        spans.append(
            (
                len(previous),
                len(rendered),
                *_find_text_span(template, turns[: index + 1], index, rendered),
            )
        )
    annotated_turns = [
        (turn.role, *span, turn.role in loss_roles) for turn, span in zip(turns, spans)
    ]
    return {
        "text": rendered,
        "rewrites_history": rewrites_history,
        "turns": annotated_turns,
    }


def _batch_rows(rows: Iterable[dict]) -> Iterator[list[dict]]:
    """Yield batches bounded by row count and total text length. The last row may exceed the length limit."""
    batch, n_chars = [], 0
    for row in rows:
        batch.append(row)
        n_chars += len(row.get("text", ""))
        if len(batch) == MAX_BATCH_ROWS or n_chars >= MAX_BATCH_TEXT_BYTES:
            yield batch
            batch, n_chars = [], 0
    if batch:
        yield batch


def _map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    func: Callable[[Iterable[dict]], dict],
    schema: str,
) -> DataFrame:
    """Aggregate consecutive rows with equal keys into one row. Groups are streamed rather than held in memory."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        records = (
            record
            for batch in split_batches(batches, "text", MAX_BATCH_TEXT_BYTES)
            for record in batch.to_pylist()
        )
        groups = groupby(records, lambda record: {name: record[name] for name in keys})
        for results in _batch_rows(key | func(group) for key, group in groups):
            yield pa.RecordBatch.from_pylist(results, arrow_schema)

    return rows.mapInArrow(process_partition, schema)


def _format_part(
    template: Template, loss_roles: Collection[str], rows: Iterable[dict]
) -> dict:
    return render_with_spans(
        template, [Turn(row["role"], row["text"]) for row in rows], loss_roles
    )


def format_conversations(
    turns: DataFrame,
    template: Template = marked_turns,
    loss_roles: Collection[str] = ("assistant",),
    max_turns: int = MAX_TURNS,
) -> DataFrame:
    """Return one training example per conversation: conv_id, part, text, rewrites_history, turns and is_whole.

    Each entry in ``turns`` holds the turn's span in code points, the span of its text within that, and an
    ``in_loss`` flag. If the template rewrites history, turn spans are null, but text spans are still located in the
    final rendering.

    Rendering every prefix is quadratic in the number of turns, so conversations longer than ``max_turns`` are
    split into several examples that can be rendered in parallel, with ``part`` numbered from 0.
    """
    rows = turns.select(
        struct(col("conv_id").cast("bigint").alias("conv_id")).alias("conversation"),
        col("turn").isNull().alias("lacks_turn"),
        "turn",
        *(
            make_valid_utf8(string_or_empty(name)).alias(name)
            for name in ("role", "text")
        ),
    )
    oversized = LookupTable(
        rows.groupBy("conversation").count().where(col("count") > max_turns)
    )
    window = SlicedWindow(["conversation"], TURN_SORT_COLUMNS)
    numbered = window.with_row_number(
        window.slice(oversized.join_to(rows, ["conversation"], "left_semi")), "place"
    )

    def format_parts(parts: DataFrame, is_whole: bool) -> DataFrame:
        parts = parts.select(
            "conversation.conv_id", "part", *TURN_SORT_COLUMNS
        ).repartition("conv_id", "part")
        sorted_turns = parts.sortWithinPartitions(
            "conv_id", "part", *TURN_SORT_COLUMNS
        ).drop("lacks_turn", "turn")
        render = partial(_format_part, template, frozenset(loss_roles))
        examples = _map_groups(
            sorted_turns, ["conv_id", "part"], render, FORMATTED_SCHEMA
        )
        return examples.withColumn("is_whole", lit(is_whole))

    unsplit_rows = oversized.join_to(rows, ["conversation"], "left_anti").withColumn(
        "part", lit(0)
    )
    split_rows = numbered.withColumn("part", floor((col("place") - 1) / max_turns))
    return format_parts(unsplit_rows, True).union(format_parts(split_rows, False))


def _summarize_conversation(
    read: Callable[[str], list[Turn]],
    restore: Callable[[str], str],
    parts: Iterable[dict],
) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = {
        "n_turns": 0,
        "loss_chars": 0,
        "formatted_chars": 0,
        "rewrites_history": False,
    }
    for part in parts:
        totals["formatted_chars"] += len(part["text"])
        totals["rewrites_history"] |= part["rewrites_history"]
        for role, text in read(part["text"]):
            totals["n_turns"] += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for turn in filter(itemgetter("in_loss"), part["turns"]):
            text = restore(part["text"][turn["text_start"] : turn["text_end"]])
            totals["loss_chars"] += len(text)
            loss_hash.update(text.encode())
    return totals | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }


def summarize_formatted(
    formatted: DataFrame,
    read: Callable[[str], list[Turn]] = read_marked_turns,
    restore: Callable[[str], str] = unescape,
) -> DataFrame:
    """Compute per-conversation counts and digests of the training examples for validation against the source.

    ``read`` parses the formatted text into turns, whose digest covers each role and text followed by a newline.
    ``restore`` unescapes the text included in the loss. Hashing is sequential, so all parts of a split
    conversation are streamed through one task; unsplit conversations are not shuffled.
    """
    unsplit_rows = formatted.where("is_whole")
    split_rows = (
        formatted.where("not is_whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    summarize = partial(_summarize_conversation, read, restore)
    return union_all(
        _map_groups(parts, ["conv_id"], summarize, SUMMARY_SCHEMA)
        for parts in (unsplit_rows, split_rows)
    )
