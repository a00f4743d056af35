"""Jobs that run each operator on a directory of Parquet tables and return a report verifiable without the texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
)

from tillhouse.llm import (
    chat,
    embedding_dedup,
    extraction,
    packing,
    search,
    secret_scans,
    sharding,
    simhash,
    toxicity,
)
from tillhouse.llm.bpe import Tokenizer
from tillhouse.llm.columns import empty_if_null
from tillhouse.llm.corpus import is_held_out, read_table, train_toxicity_model
from tillhouse.llm.secret_rules import BASE_RULES
from tillhouse.operators.frames import select_columns
from tillhouse.sources.layer import Layer


def embedding_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.95
) -> DataFrame:
    """Cluster near-duplicate ``embeddings`` by cosine similarity, and flag one vector per cluster to keep."""
    return embedding_dedup.near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the top ``k`` neighbours by inner product for each vector whose id is a multiple of ``query_every``."""
    vectors = select_columns(
        read_table(spark, data_dir, "embeddings"),
        "vec_id",
        vector=search.quantize(col("embedding")),
    )
    return search.top_inner_products(
        vectors.filter(col("vec_id") % query_every == 0), vectors, k
    )


def document_shards(
    spark: SparkSession, data_dir: str, shards: int = 8, seed: int = 0
) -> DataFrame:
    """Shuffle ``documents`` into shards of equal row counts, and report each one's shard, slot, size and checksum."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", empty_if_null("text")
    )
    return select_columns(
        sharding.shuffle_into_shards(docs, shards, seed),
        "doc_id",
        size=octet_length("text").cast("bigint") + 1,
        text_crc32=crc32("text"),
        law=lit("rows"),
        shard="shard",
        slot="slot",
        grown_shard=lit(None).cast("int"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all ``documents`` for toxicity, using a model trained without the ``labels`` of the held-out third."""
    return select_columns(
        toxicity.score_documents(
            read_table(spark, data_dir, "documents"),
            train_toxicity_model(spark, data_dir),
        ),
        "doc_id",
        held_out=is_held_out(),
        score="score",
        predicted=(col("score") >= toxicity.THRESHOLD).cast("int"),
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack ``documents`` into 2,048-token sequences that each match the source distribution of the corpus."""
    packed = packing.pack_documents(
        read_table(spark, data_dir, "documents"), Tokenizer(spark, tokenizer_file)
    )
    return packing.with_checksums(packed).drop("packed_ids")


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Encode and decode all ``documents``, and report the token count and hashes of the token ids and decoded text."""
    return select_columns(
        Tokenizer(spark, tokenizer_file).round_trip(
            read_table(spark, data_dir, "documents")
        ),
        "doc_id",
        n_tokens=expr("length(packed_ids) DIV 4"),
        ids_sha256=sha2("packed_ids", 256),
        decoded_sha256=sha2("decoded", 256),
    )


def secret_findings(
    spark: SparkSession, data_dir: str, ledger: str | None = None
) -> DataFrame:
    """Report the secrets found in all ``documents``. Given the ``ledger`` of an earlier run, scan incrementally."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return select_columns(
        secret_scans.find_secrets(
            read_table(spark, data_dir, "documents"), Layer(spark, ledger)
        ),
        "doc_id",
        **{f"n_{kind}": size(filter_spans(kind)).cast("bigint") for kind in base_kinds},
        base_sha256=sha2(format_spans(filter_spans(*base_kinds)), 256),
        spans=format_spans("spans"),
    )


def simhash_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Cluster near-duplicate ``documents``, linking SimHash fingerprints within Hamming distance ``max_distance``."""
    return select_columns(
        simhash.near_duplicate_texts(
            read_table(spark, data_dir, "documents"), shingle_words, max_distance
        ),
        "doc_id",
        fingerprint=lower(lpad(F.hex("fingerprint"), 16, "0")),
        component_id="component_id",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each of the ``pages``."""
    extracted = extraction.extract_main_text(read_table(spark, data_dir, "pages"))
    return select_columns(
        extracted, "page_id", "url", "text", n_chars=length("text").cast("bigint")
    )


def formatted_chats(
    spark: SparkSession, data_dir: str, add_generation_prompt: bool = False
) -> DataFrame:
    """Render all ``conversations`` as training text, with the spans that the loss is computed on."""
    template = chat.instruct_template(add_generation_prompt)
    return chat.format_conversations(
        read_table(spark, data_dir, "conversations"), template
    )
