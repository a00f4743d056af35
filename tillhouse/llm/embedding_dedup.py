"""Near-duplicate vector detection using random-hyperplane LSH, exact cosine similarity and connected components.

Two vectors at an angle ``a`` lie on the same side of a random hyperplane with probability ``1 - a / pi`` (Charikar,
2002). Each hash table buckets the vectors by the signs of a few random projections. Only a separate 128-bit sketch is
shuffled to every table; the full vector is sent just to the buckets that contain a similar sketch, where it is
compared exactly. A pair counts only in the first table where it collides, so links can be counted in place without
materializing the pairs as rows.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    exists,
    explode,
    expr,
    first,
    get,
    lit,
    sequence,
    size,
    when,
    xxhash64,
)

from tillhouse.llm.arrays import flatten_bytes, to_list_array, to_matrix
from tillhouse.llm.columns import is_finite_vector
from tillhouse.llm.tiles import partition_into_tiles, read_tiles
from tillhouse.operators.frames import select_columns, aggregate_by
from tillhouse.operators.graphs import connected_components
from tillhouse.operators.skew import lookup_join
from tillhouse.scratch import materialize

# Comparing a sketch with this many others costs about as much as shuffling it once more.
_MEAN_BUCKET_ROWS = 256
_LEAST_PLANES, _MOST_PLANES = 4, 31
_SKETCH_BITS = 128
# Fraction of the false negative budget allocated to the sketch filter. The hash tables get the rest.
_SKETCH_SHARE = 0.05


@dataclass(frozen=True)
class HyperplaneLsh:
    """LSH family of ``tables`` hashes of ``planes`` bits each. Sketches match within Hamming distance ``slack``."""

    tables: int
    planes: int
    slack: int
    seed: int

    @classmethod
    def sized_for(
        cls, vectors: int, threshold: float, miss_rate: float, seed: int
    ) -> HyperplaneLsh:
        """Choose enough planes to keep buckets small, then enough tables to meet ``miss_rate`` at any input size."""
        planes = min(
            _MOST_PLANES,
            max(_LEAST_PLANES, (vectors // _MEAN_BUCKET_ROWS).bit_length()),
        )
        flip_prob = math.acos(threshold) / math.pi
        sketch_miss_rate = _SKETCH_SHARE * miss_rate
        table_miss_rate = max(1 - (1 - flip_prob) ** planes, sketch_miss_rate)
        bits = _SKETCH_BITS
        hamming_cdf = accumulate(
            math.comb(bits, n) * flip_prob**n * (1 - flip_prob) ** (bits - n)
            for n in range(bits)
        )
        slack = sum(prob < 1 - sketch_miss_rate for prob in hamming_cdf)
        return cls(
            math.ceil(math.log(miss_rate - sketch_miss_rate, table_miss_rate)),
            planes,
            slack,
            seed,
        )

    def signatures(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket in each hash table."""
        normals = np.random.default_rng([self.seed, 0]).standard_normal(
            (self.tables, vectors.shape[1], self.planes)
        )
        bit_weights = 1 << np.arange(self.planes, dtype=np.int32)
        return np.column_stack(
            [(vectors @ table_normals > 0) @ bit_weights for table_normals in normals]
        )

    def sketches(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's sketch as packed bytes."""
        normals = np.random.default_rng([self.seed, 1]).standard_normal(
            (vectors.shape[1], _SKETCH_BITS)
        )
        return np.packbits(vectors @ normals > 0, axis=1)


def near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.95,
    *,
    miss_rate: float = 0.001,
    block_rows: int = 2048,
    seed: int = 0,
) -> DataFrame:
    """Cluster rows of ``vec_id`` and ``embedding``, linking pairs with cosine similarity of at least ``threshold``.

    Returns, for every input row, ``vec_id``, ``n_links`` (the number of directly linked rows), ``component_id`` (the
    minimum id in its connected component) and ``kept`` (whether that is its own id). No pair below the threshold is
    linked. A pair at the threshold is missed with probability at most ``miss_rate``, and closer pairs far less often.

    A vector that is null, empty, zero or has a null or non-finite element is never linked. Neither is a row with a
    null id, whose component is null. Vectors of different lengths never link. Identical vectors are deduplicated
    before comparison; a duplicate row counts as another copy. Other columns are ignored, and empty input gives empty
    output.
    """
    if not (0 < threshold <= 1 and 0 < miss_rate < 1):
        raise ValueError("threshold must be in (0, 1] and miss_rate in (0, 1)")
    is_valid = (
        col("vec_id").isNotNull()
        & is_finite_vector("embedding")
        & exists("embedding", lambda x: x != 0)
    )
    df = select_columns(
        embeddings,
        vec_id=col("vec_id").cast("bigint"),
        vector=when(is_valid, col("embedding")),
    )
    df = df.withColumn("content", arrow_udf(_content_hashes, "binary")("vector"))
    deduped = aggregate_by(
        df, "content", node=F.min("vec_id"), copies=count("*"), vector=first("vector")
    )
    deduped = materialize(deduped.filter("vector IS NOT NULL"))

    family = HyperplaneLsh.sized_for(deduped.count(), threshold, miss_rate, seed)
    tiles = partition_into_tiles(
        _find_candidates(deduped.drop("content"), family, block_rows),
        "node",
        block_rows,
    )
    matches = materialize(
        tiles.mapInArrow(
            partial(_verify_candidates, threshold),
            "node bigint, root bigint, links bigint",
        )
    )
    components = materialize(
        deduped.drop("vector")
        .join(aggregate_by(matches, "node", links=F.sum("links")), "node", "left")
        .join(connected_components(matches.select("node", "root")), "node", "left")
    )
    return select_columns(
        lookup_join(
            materialize(df.drop("vector")), components, "content", spread_by="vec_id"
        ),
        "vec_id",
        n_links=expr("coalesce(copies - 1, 0) + coalesce(links, 0)"),
        component_id=coalesce("component", "node", "vec_id"),
    ).withColumn("kept", expr("vec_id <=> component_id"))


def _find_candidates(
    deduped: DataFrame, family: HyperplaneLsh, block_rows: int
) -> DataFrame:
    """Return one row per vector and ``bucket`` containing a similar sketch, with signatures from ``earlier`` tables."""
    signature_columns = {
        "signatures": lit(None).cast("array<int>"),
        "sketch": lit(None).cast("binary"),
    }

    def add_signatures(df: DataFrame) -> DataFrame:
        return df.mapInArrow(
            partial(_compute_signatures, family),
            df.withColumns(signature_columns).schema,
        )

    exploded = add_signatures(deduped).withColumn(
        "table_no", explode(sequence(lit(0), lit(family.tables - 1)))
    )
    tiles = partition_into_tiles(
        select_columns(exploded, "node", "sketch", "table_no", bucket=_bucket_id()),
        "node",
        block_rows,
    )
    sketch_matches = tiles.mapInArrow(
        partial(_filter_by_sketch_distance, family.slack), "node bigint, table_no int"
    )
    candidates = deduped.join(
        materialize(
            aggregate_by(sketch_matches, "node", tables=collect_set("table_no"))
        ),
        "node",
    )
    postings = materialize(add_signatures(candidates)).withColumn(
        "table_no", explode("tables")
    )
    return select_columns(
        postings,
        *deduped.columns,
        bucket=_bucket_id(),
        earlier=F.slice("signatures", 1, col("table_no")),
    )


def _bucket_id() -> Column:
    return xxhash64("table_no", get("signatures", col("table_no")), size("vector"))


def _content_hashes(vectors: pa.Array) -> pa.Array:
    digests = [
        (
            hashlib.blake2b(vector.values.to_numpy(), digest_size=16).digest()
            if vector.is_valid
            else None
        )
        for vector in vectors
    ]
    return pa.array(digests, pa.binary())


def _compute_signatures(
    family: HyperplaneLsh, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = batch["vector"].value_lengths().to_numpy()
        for length in np.unique(lengths):
            sub_batch = batch.filter(lengths == length)
            vectors = _rescale_vectors(sub_batch["vector"])
            signatures = to_list_array(
                family.signatures(vectors).ravel(),
                np.arange(len(sub_batch) + 1) * family.tables,
            )
            sketches = pa.array([*map(bytes, family.sketches(vectors))], pa.binary())
            yield sub_batch.append_column("signatures", signatures).append_column(
                "sketch", sketches
            )


def _filter_by_sketch_distance(
    slack: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the rows whose sketch is within Hamming distance ``slack`` of another sketch in the same tile."""
    for tile in read_tiles(batches):
        words = (
            flatten_bytes(tile.rows["sketch"])[0]
            .view(np.uint64)
            .reshape(len(tile.rows), -1)
            .T
        )
        is_candidate = np.zeros(len(tile.rows), bool)
        for left, right, pair_mask in tile.strips():
            is_close = (
                sum(np.bitwise_count(word[left, None] ^ word[right]) for word in words)
                <= slack
            ) & pair_mask
            is_candidate[left[is_close.any(axis=1)]] = is_candidate[
                right[is_close.any(axis=0)]
            ] = True
        if is_candidate.any():
            yield tile.rows.select(["node", "table_no"]).filter(is_candidate)


def _verify_candidates(
    threshold: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Check exact cosines per tile, and yield each linked node's root and count of links not in an earlier table."""
    for tile in read_tiles(batches):
        nodes = tile.rows["node"].to_numpy()
        copies = tile.rows["copies"].to_numpy()
        vectors = _rescale_vectors(tile.rows["vector"])
        earlier_signatures = to_matrix(tile.rows["earlier"], np.int32)
        sq_norms = np.einsum("ij,ij->i", vectors, vectors)
        link_counts = np.zeros(len(nodes), np.int64)
        for left, right, pair_mask in tile.strips():
            cosines = (
                vectors[left]
                @ vectors[right].T
                / np.sqrt(np.outer(sq_norms[left], sq_norms[right]))
            )
            rows, columns = np.nonzero((cosines >= threshold) & pair_mask)
            src, dst = left[rows], right[columns]
            for signature in earlier_signatures.T:
                is_new_pair = signature[src] != signature[dst]
                src, dst = src[is_new_pair], dst[is_new_pair]
            np.add.at(link_counts, src, copies[dst])
            np.add.at(link_counts, dst, copies[src])
            tile.link(src, dst)
        members, roots = tile.forest()
        if len(members):
            yield pa.record_batch(
                {
                    "node": nodes[members],
                    "root": nodes[roots],
                    "links": link_counts[members],
                }
            )


def _rescale_vectors(vectors: pa.Array) -> np.ndarray:
    """Convert to doubles and scale each row by a power of two, which preserves cosines and avoids overflow in squares."""
    values = to_matrix(vectors)
    _, exponents = np.frexp(np.abs(values).max(axis=1, keepdims=True))
    return np.ldexp(values, -exponents)
