"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Hashable, Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

SCHEMAS = {
    "documents": {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()},
    "labels": {"doc_id": pa.int64(), "toxic": pa.int32()},
    "embeddings": {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())},
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
    "conversations": {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    },
}

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = (
    "_blob _fingerprint _id _origin _place _salt _spans _target blob bucket component_id content fingerprint host ids "
    "part path position rank row score shard size slot spans start tokens vector"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two Words",
    "ÄÖÜ straße İstanbul   漢字 🙂🙂 \x00 é",
    "it's  <|endoftext|> \n\n they'll\x1c 'S 1,000.5 ",
    "x" * 30_000,
    " ".join(f"word{number % 977}" for number in range(170_000)),
]


def write_corpus(
    output_dir: Path, num_files: int = 3, **tables: Sequence[tuple]
) -> str:
    """Write each table as ``num_files`` Parquet files, adding ``CONFLICTING_COLUMNS``. Short rows are null-padded."""
    for name, rows in tables.items():
        schema = pa.schema(SCHEMAS[name])
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        for column in CONFLICTING_COLUMNS:
            table = table.append_column(
                column, pa.array(["extra"] * len(table), pa.string())
            )
        (output_dir / f"{name}.parquet").mkdir(parents=True)
        chunk_size = -(-len(table) // num_files)
        for i in range(num_files):
            pq.write_table(
                table.slice(i * chunk_size, chunk_size),
                output_dir / f"{name}.parquet" / f"{i}.parquet",
            )
    return str(output_dir)


def random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(f"w{int(rng.paretovariate(0.4)) % 5000}" for _ in range(num_words))


def min_reachable_nodes(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
