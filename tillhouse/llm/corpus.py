"""Helpers for a corpus stored as a directory of Parquet tables on any storage Spark can read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from tillhouse.files import literal_path
from tillhouse.llm import toxicity


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(literal_path(f"{data_dir}/{table_name}.parquet"))


def is_held_out() -> Column:
    """Match the third of ``doc_id`` values, selected by hash, whose labels are held out for model evaluation."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the corpus's ``documents`` and ``labels``, excluding held-out labels."""
    train_labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return toxicity.train(read_table(spark, data_dir, "documents"), train_labels)
