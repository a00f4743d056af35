"""Chat formatting for fine-tuning, including the text spans used for loss masking.

Turns are numbered within their conversation and rendered in parts with a bounded number of turns, so a long
conversation is never collected into a single row. Nearly all conversations fit in one part.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    ceil,
    col,
    collect_list,
    count,
    expr,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

from tillhouse.llm.arrays import rebatch_by_bytes
from tillhouse.llm.columns import empty_if_null
from tillhouse.llm.template_compiler import ChatTemplate
from tillhouse.operators.frames import select_columns, aggregate_by
from tillhouse.operators.ordering import OrderedGroups

INSTRUCT_SOURCE = """
{{- bos_token -}}
{%- for message in messages -%}
    {%- if message.role == 'user' -%}
        {{ '[INST]' ~ message.content ~ '[/INST]' }}
    {%- elif message.role == 'assistant' -%}
        [ANSWER]{% generation %}{{ message.content }}{% endgeneration %}{{ eos_token }}
    {%- else -%}
        [ROLE]{{ message.role }}[TEXT]{{ message.content }}[/TEXT]
    {%- endif -%}
{%- endfor -%}
{%- if add_generation_prompt -%} [ANSWER] {%- endif -%}
"""
INSTRUCT_CONTROL_STRINGS = (
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "[ANSWER]",
    "[ROLE]",
    "[TEXT]",
    "[/TEXT]",
)

_INSTRUCT_TURN = re.compile(
    r"\[INST\](?P<user>.*?)\[/INST\]|\[ANSWER\](?P<assistant>.*?)</s>|\[ROLE\](?P<role>.*?)\[TEXT\](.*?)\[/TEXT\]",
    re.DOTALL,
)
_RENDERED_SCHEMA = "text string, loss_spans array<struct<start: bigint, end: bigint>>"
_AUDIT_SCHEMA = "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
_AUDIT_BATCH_SIZE = 4096


def instruct_template(add_generation_prompt: bool = False) -> ChatTemplate:
    """Build a chat template that delimits turns of any role and restricts the loss to assistant content."""
    template_vars = {
        "bos_token": "<s>",
        "eos_token": "</s>",
        "add_generation_prompt": add_generation_prompt,
    }
    return ChatTemplate(INSTRUCT_SOURCE, INSTRUCT_CONTROL_STRINGS, template_vars)


def format_conversations(
    turns: DataFrame, template: ChatTemplate, turns_per_part: int = 256
) -> DataFrame:
    """Apply a chat template to rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``part`` (zero-based), ``parts`` (the conversation's part count), the part's ``text`` and its
    ``loss_spans`` (end-exclusive code point offsets into that text). Concatenate parts in order to get a conversation.

    A null role or text is treated as empty. Turns are sorted by number (nulls last), role and text, and duplicate rows
    are kept. Rows with a null id form one conversation. Other columns are ignored, and empty input gives empty output.
    """
    normalized_turns = turns.select(
        "conv_id", "turn", empty_if_null("role"), empty_if_null("text")
    )
    ordered_turns = OrderedGroups.of(
        normalized_turns, ["conv_id"], [asc_nulls_last("turn"), "role", "text"]
    )
    numbered_turns = ordered_turns.with_aggregates(total=count("*")).rows
    numbered_turns = numbered_turns.withColumn(
        "part", expr(f"position DIV {turns_per_part}")
    )
    messages = sort_array(collect_list(struct("position", "role", "text")))
    rendered_schema = StructType.fromDDL(_RENDERED_SCHEMA)

    def render(message_lists: pa.Array, turn_counts: pa.Array) -> pa.Array:
        return pa.array(
            [
                *map(
                    partial(_render_part, template),
                    message_lists,
                    turn_counts.to_pylist(),
                )
            ],
            to_arrow_type(rendered_schema),
        )

    return select_columns(
        aggregate_by(numbered_turns, "conv_id", "part", "total", messages=messages),
        "conv_id",
        "part",
        parts=ceil(col("total") / turns_per_part),
        rendered=arrow_udf(render, rendered_schema)("messages", "total"),
    ).select("conv_id", "part", "parts", "rendered.*")


def parse_turns(text: str) -> list[tuple[str, str]]:
    """Parse text rendered by ``instruct_template`` back into (role, text) pairs."""
    unescape = ChatTemplate.unescape
    matches = _INSTRUCT_TURN.finditer(text)
    return [
        (match.lastgroup or unescape(match["role"]), unescape(match[match.lastindex]))
        for match in matches
    ]


def audit_formatted(formatted: DataFrame) -> DataFrame:
    """Compute counts and checksums of ``instruct_template`` output, for verifying its content and loss masks.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (over role, newline, text and newline for each turn),
    ``loss_chars`` and ``loss_sha256`` (over the unescaped loss spans) and ``formatted_chars``. Hashing is sequential,
    so the few multipart conversations are repartitioned by id, sorted by part and hashed incrementally.
    """
    schema = StructType(
        [
            *formatted.select("conv_id").schema.toNullable(),
            *StructType.fromDDL(_AUDIT_SCHEMA),
        ]
    )
    audit_partition = partial(_audit_batches, to_arrow_schema(schema))
    multipart = (
        formatted.where("parts > 1")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
    )
    return (
        formatted.where("parts = 1")
        .mapInArrow(audit_partition, schema)
        .union(multipart.mapInArrow(audit_partition, schema))
    )


def _render_part(
    template: ChatTemplate, run: pa.Scalar, total: int
) -> tuple[str, list[tuple[int, int]]]:
    messages = run.as_py()
    rendered = template.render(
        [(message["role"], message["text"]) for message in messages],
        messages[0]["position"],
        total,
    )
    return "".join(rendered.parts), rendered.loss_spans


def _audit_batches(
    schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    parts = (
        part
        for batch in rebatch_by_bytes(batches, "text")
        for part in batch.to_pylist()
    )
    audit_rows = []
    for conv_id, conversation_parts in groupby(parts, itemgetter("conv_id")):
        audit_rows.append({"conv_id": conv_id, **_compute_digests(conversation_parts)})
        if len(audit_rows) == _AUDIT_BATCH_SIZE:
            yield pa.RecordBatch.from_pylist(audit_rows, schema)
            audit_rows = []
    yield pa.RecordBatch.from_pylist(audit_rows, schema)


def _compute_digests(parts: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for part in parts:
        counts["formatted_chars"] += len(part["text"])
        for role, text in parse_turns(part["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            counts["n_turns"] += 1
        for span in part["loss_spans"]:
            text = ChatTemplate.unescape(part["text"][span["start"] : span["end"]])
            loss_hash.update(text.encode())
            counts["loss_chars"] += len(text)
    return counts | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
