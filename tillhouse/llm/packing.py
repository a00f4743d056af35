"""Pack documents into training sequences so that every sequence mixes the sources in target proportions.

Each source is a queue of its documents' tokens, with documents in a seeded random order. Deficit round-robin merges
the queues into one stream, which is split into sequences; a turn that crosses a sequence boundary continues in the
next sequence. Only the last sequence needs padding.

A running total gives each document's offset in its queue, and the schedule maps that offset to output positions.
Documents are therefore split within their own partition, no source is collected into a single task, and the result
matches a sequential packer regardless of partitioning.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    crc32,
    desc,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillhouse.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    sizes_to_offsets,
    concat_ranges,
    rebatch_by_bytes,
)
from tillhouse.llm.bpe import Columns, Tokenizer
from tillhouse.llm.round_robin import DeficitRoundRobin
from tillhouse.operators.frames import select_columns, aggregate_by
from tillhouse.operators.ordering import with_running_total
from tillhouse.scratch import materialize

_PIECE_SCHEMA = "start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, packed_ids binary"


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    sequence_length: int = 2048,
    *,
    end_id: int = 1,
    weights: Mapping[str, float] | None = None,
    max_queues: int = 64,
    seed: int = 0,
) -> DataFrame:
    """Tokenize rows of ``doc_id``, ``source`` and ``text`` and split them into pieces of packed sequences.

    A document is encoded as its token ids followed by ``end_id``, and every token belongs to exactly one piece. A piece
    has ``doc_id``, ``source``, ``start`` (within the document), ``length``, ``doc_tokens`` (the document's token
    count), ``sequence_id``, ``offset`` (within the sequence) and ``packed_ids`` (little-endian 32-bit integers).

    ``weights`` are the target proportions by source, which hold until those sources are exhausted; unlisted sources
    are packed last. By default each of the ``max_queues`` largest sources is weighted by its token count, and the rest
    share one overflow queue, so the mixture is the same from the first sequence to the last.

    Null text is treated as empty, and null sources go to the overflow queue. Rows with a null or duplicate id are
    packed normally. Other columns are ignored, and empty input gives empty output.
    """
    if sequence_length < 1 or any(weight < 0 for weight in (weights or {}).values()):
        raise ValueError("sequence_length must be positive, and no weight negative")
    storage_dtype = np.min_scalar_type(max(tokenizer.size - 1, end_id)).newbyteorder(
        "<"
    )
    df = select_columns(docs, "doc_id", "text", source=col("source").cast("string"))
    df = tokenizer.map_encoded(
        df,
        partial(_append_end_token, end_id, storage_dtype),
        "ids binary, tokens bigint",
    )
    sort_key = xxhash64(lit(seed), "doc_id", "ids")
    df = materialize(
        df.withColumns({"row": monotonically_increasing_id(), "lot": sort_key})
    )

    sources = sorted(weights) if weights else _largest_sources(df, max_queues)
    queued = select_columns(df, "row", "lot", "tokens", queue=_queue_index(sources))
    totals = dict(aggregate_by(queued, "queue", tokens=F.sum("tokens")).collect())
    # Empty input has nothing to schedule, so use a placeholder queue to keep the plan the same.
    lengths = (
        [totals.get(queue, 0) for queue in range(len(sources) + 1)]
        if totals
        else [1] + [0] * len(sources)
    )
    queue_weights = (
        [0, *(weights[source] for source in sources)] if weights else lengths
    )
    schedule = DeficitRoundRobin.plan(lengths, queue_weights, sequence_length)

    end_offsets = with_running_total(
        queued, ["queue", "lot", "row"], col("tokens"), "end"
    ).select("row", "queue", "end")
    schema = StructType(
        [*df.select("doc_id", "source").schema, *StructType.fromDDL(_PIECE_SCHEMA)]
    )
    return df.join(end_offsets, "row").mapInArrow(
        partial(_split_documents, schedule, sequence_length, storage_dtype), schema
    )


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add an ``ids_crc32`` checksum to each piece so that a data loader can verify what it reads."""
    doc_columns = [
        "doc_id",
        "start",
        "length",
        crc32("packed_ids").alias("ids_crc32"),
        "doc_tokens",
    ]
    return pieces.select(*doc_columns, "sequence_id", "offset", "source", "packed_ids")


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its ``sequence_id``, ``pieces`` metadata and padded ``token_ids``."""

    def unpack_and_pad(packed: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(packed)
        ids = np.full((len(packed), sequence_length), pad_id, np.int32)
        ids[np.arange(sequence_length) < np.diff(offsets)[:, None] // 4] = data.view(
            "<i4"
        )
        return to_list_array(ids.ravel(), np.arange(len(packed) + 1) * sequence_length)

    piece = struct(
        "offset",
        struct("doc_id", "source", "start", "length", "offset").alias("piece"),
        "packed_ids",
    )
    return select_columns(
        aggregate_by(pieces, "sequence_id", parts=sort_array(collect_list(piece))),
        "sequence_id",
        pieces="parts.piece",
        token_ids=arrow_udf(unpack_and_pad, "array<int>")(
            aggregate("parts.packed_ids", lit(b""), _concat_pair)
        ),
    )


def _concat_pair(head: Column, tail: Column) -> Column:
    return concat(head, tail)


def _append_end_token(
    end_id: int, stored: np.dtype, ids: np.ndarray, offsets: np.ndarray
) -> Columns:
    ids = np.insert(ids.astype(stored), offsets[1:], end_id)
    offsets = offsets + np.arange(len(offsets))
    return {
        "ids": to_binary_array(ids, offsets).cast(pa.binary()),
        "tokens": pa.array(np.diff(offsets)),
    }


def _largest_sources(df: DataFrame, limit: int) -> list[str]:
    token_counts = aggregate_by(
        df.filter("source IS NOT NULL"), "source", tokens=F.sum("tokens")
    )
    return sorted(
        row.source
        for row in token_counts.orderBy(desc("tokens"), "source").limit(limit).collect()
    )


def _queue_index(sources: list[str]) -> Column:
    """Return the 1-based index of a row's source in ``sources``, or 0 if it is not listed."""
    return coalesce(
        array_position(lit(sources).cast("array<string>"), col("source")), lit(0)
    )


def _split_documents(
    schedule: DeficitRoundRobin,
    window: int,
    stored: np.dtype,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split documents at round-robin turn boundaries, then again at sequence boundaries."""
    queue_starts = sizes_to_offsets(schedule.lengths)
    for docs in rebatch_by_bytes(batches, "ids"):
        queues = docs["queue"].to_numpy()
        token_counts = docs["tokens"].to_numpy()
        stops = docs["end"].to_numpy() - queue_starts[queues]
        doc_idx, doc_offset, turn_length, position = schedule.serve(
            queues, stops - token_counts, stops
        )

        piece_counts = (position + turn_length - 1) // window - position // window + 1
        turn_idx = np.repeat(np.arange(len(doc_idx)), piece_counts)
        sequence_id = concat_ranges(position // window, piece_counts)
        piece_start = np.maximum(position[turn_idx], sequence_id * window)
        length = (
            np.minimum((position + turn_length)[turn_idx], (sequence_id + 1) * window)
            - piece_start
        )
        ids = flatten_bytes(docs["ids"])[0].view(stored).astype("<u4")
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"].take(doc_idx[turn_idx]),
                "source": docs["source"].take(doc_idx[turn_idx]),
                "start": doc_offset[turn_idx] + piece_start - position[turn_idx],
                "length": length,
                "doc_tokens": token_counts[doc_idx[turn_idx]],
                "sequence_id": sequence_id,
                "offset": piece_start - sequence_id * window,
                "packed_ids": to_binary_array(ids, sizes_to_offsets(length)).cast(
                    pa.binary()
                ),
            }
        )
