"""Byte-level BPE encoding and decoding of a corpus, without a shuffle."""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tillhouse.errors import TillhouseError
from tillhouse.llm.arrays import (
    SLICE_BYTES,
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    rebatch_by_bytes,
    slice_by_size,
)
from tillhouse.llm.columns import empty_if_null
from tillhouse.llm.vocabulary import Vocabulary, find_unsupported_settings

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

Columns = dict[str, pa.Array]
ColumnBuilder = Callable[[np.ndarray, np.ndarray], Columns]


class Tokenizer:
    """BPE tokenizer that reads a ``tokenizer.json`` on the driver (by default from ``TOKENIZER_DIR``) and broadcasts it.

    Token ids match the ``tokenizers`` library with no special token insertion, truncation or padding; special tokens
    in the text map to their ids. Each operation returns one row per input row, including duplicates, and keeps only
    its ``doc_id``, which may be null. Null text is treated as empty, and text of any length is encoded in full.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        config_json = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        ).read_text(encoding="utf-8")
        config = json.loads(config_json)
        if unsupported := find_unsupported_settings(config):
            raise TillhouseError(
                f"{path} is not a plain byte-level BPE; see its {', '.join(unsupported)}"
            )
        added_token_ids = (token["id"] for token in config["added_tokens"])
        self.size: int = 1 + max(*config["model"]["vocab"].values(), *added_token_ids)
        self._shared = spark.sparkContext.broadcast({"definition": config_json})

    def encode(self, docs: DataFrame) -> DataFrame:
        """Tokenize ``text`` and return ``doc_id`` and ``token_ids``."""
        return self.map_encoded(
            docs.select("doc_id", "text"),
            _build_token_id_columns,
            "token_ids array<int>",
        )

    def decode(self, encoded_docs: DataFrame) -> DataFrame:
        """Decode ``token_ids`` and return ``doc_id`` and ``text``. Null and unknown token ids are skipped."""
        schema = encoded_docs.select(
            "doc_id", lit(None).cast("string").alias("text")
        ).schema
        return encoded_docs.select("doc_id", "token_ids").mapInArrow(
            partial(_decode_batches, self._shared), schema
        )

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Encode then decode ``text``, returning ``doc_id``, ``packed_ids`` (little-endian int32) and ``decoded``."""
        build_columns = partial(_build_round_trip_columns, self._shared)
        return self.map_encoded(
            docs.select("doc_id", "text"),
            build_columns,
            "packed_ids binary, decoded string",
        )

    def map_encoded(self, df: DataFrame, make: ColumnBuilder, ddl: str) -> DataFrame:
        """Replace ``text`` with the columns that ``make`` builds from each batch's token ids and row offsets."""
        schema = StructType([*df.drop("text").schema, *StructType.fromDDL(ddl)])
        return df.withColumn("text", empty_if_null("text")).mapInArrow(
            partial(_encode_batches, self._shared, make), schema
        )


def _get_cached_vocabulary(shared: Broadcast) -> Vocabulary:
    """Return the vocabulary, built once per worker and cached in the broadcast value, which persists across tasks."""
    if "vocabulary" not in shared.value:
        shared.value["vocabulary"] = Vocabulary(shared.value["definition"])
    return shared.value["vocabulary"]


def _decode_batches(
    shared: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        token_counts = batch["token_ids"].value_lengths().fill_null(0).to_numpy()
        for row_slice in slice_by_size(token_counts, SLICE_BYTES):
            ids = batch["token_ids"][row_slice].flatten().fill_null(-1).to_numpy()
            texts = _get_cached_vocabulary(shared).decode(
                ids, sizes_to_offsets(token_counts[row_slice])
            )
            yield pa.record_batch({"doc_id": batch["doc_id"][row_slice], "text": texts})


def _encode_batches(
    shared: Broadcast, make: ColumnBuilder, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, "text", 2 * SLICE_BYTES):
        passthrough_columns = {
            name: batch[name] for name in batch.column_names if name != "text"
        }
        yield pa.record_batch(
            passthrough_columns
            | make(*_get_cached_vocabulary(shared).encode(batch["text"]))
        )


def _build_token_id_columns(ids: np.ndarray, offsets: np.ndarray) -> Columns:
    return {"token_ids": to_list_array(ids, offsets)}


def _build_round_trip_columns(
    shared: Broadcast, ids: np.ndarray, offsets: np.ndarray
) -> Columns:
    return {
        "packed_ids": to_binary_array(ids, offsets).cast(pa.binary()),
        "decoded": _get_cached_vocabulary(shared).decode(ids, offsets),
    }
