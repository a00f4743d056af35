"""Build packed training sequences from raw documents: filter toxic text, deduplicate, redact secrets and pack.

Each stage takes a Spark session, the previous stage's output and the corpus directory. Each result is materialized
as Parquet under ``spark.checkpoint.dir`` before the next stage reads it, so losing an executor only requires
recomputing part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm import packing, secret_scans, simhash, toxicity
from tillhouse.llm.bpe import Tokenizer
from tillhouse.llm.corpus import read_table, train_toxicity_model
from tillhouse.scratch import materialize
from tillhouse.sources.layer import Layer


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scoring 0.7 or higher on a model trained on the corpus labels. Null text is treated as empty."""
    return toxicity.drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per SimHash cluster. Null and blank texts share a cluster, as do duplicate rows."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and update ``n_chars``. Keeps all rows; null and clean texts are unchanged."""
    return secret_scans.redact_secrets(docs, Layer(spark))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning segments with their token IDs. Null text yields only EOS."""
    return packing.with_checksums(packing.pack_documents(docs, Tokenizer(spark)))


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scans", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. An empty table produces no rows."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
