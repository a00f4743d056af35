"""Jobs that clean incoming tables. See ``plans.jobs`` for the folder conventions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last

from tillhouse import schema
from tillhouse.functions.text import lower_case, upper_case
from tillhouse.sources.landing import open_landing
from tillhouse.sources.layer import Layer
from tillhouse.sources.shop import open_shop
from tillhouse.staging import cleaning, deliveries

USER_TEXT_CASE = {
    "email": lower_case,
    "traffic_source": lower_case,
    "gender": upper_case,
    "country": upper_case,
}
REQUIRED_USER_COLUMNS = ("email", "created_at")
USER_DEFAULTS = dict.fromkeys(
    ("gender", "city", "state", "country", "traffic_source"), "Unknown"
)


def stage_files(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    headerless: str | None = None,
) -> DataFrame:
    """Stage every delivered CSV table as cleaned Parquet, and return record counts by outcome."""
    landing = open_landing(spark, source, headerless)
    layer = Layer(spark, output)
    deliveries.stage(landing, layer)
    return deliveries.staging_report(landing, layer)


def stage_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize text in the user export: trim, collapse whitespace, normalize case, and convert blanks to null."""
    text_columns = [
        field.name for field in schema.USERS.fields if field.type == schema.TEXT
    ]
    raw_users_df = open_shop(spark, data_dir)["landing_users"].select(
        "line_id", *text_columns
    )
    return cleaning.standardize_text(raw_users_df, text_columns, USER_TEXT_CASE)


def stage_convert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cast the user export to its declared types, store the accepted rows and quarantine the rest."""
    table = schema.USERS.name
    quarantine_table = deliveries.quarantine_table_name(schema.USERS)
    typed_df = cleaning.cast_columns(
        open_shop(spark, data_dir)["landing_users"], schema.USERS
    )
    layer = Layer(spark, output)
    with layer.transaction() as txn:
        accepted_files, rejected_files = txn.write_apart(
            table, typed_df, col("accepted")
        )
        txn.drop(table, quarantine_table)
        txn.attach(table, accepted_files.keeping(["line_id", *schema.USERS.columns]))
        txn.attach(
            quarantine_table,
            rejected_files.keeping(["line_id", "original", "bad_columns"]),
        )
    return layer.scan(accepted_files.plus(rejected_files)).drop("original")


def stage_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop users without an email or signup time, and fill other missing text values with 'Unknown'."""
    users_df = open_shop(spark, data_dir).users.select(
        "id", *REQUIRED_USER_COLUMNS, "age", *USER_DEFAULTS
    )
    return cleaning.fill_missing(users_df, REQUIRED_USER_COLUMNS, USER_DEFAULTS)


def stage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the latest version of each order in the order feed."""
    latest_first = [desc_nulls_last(column) for column in ("batch_no", "shipped_at")]
    tie_breakers = [
        asc_nulls_last(column)
        for column in ("created_at", "status", "num_of_item", "user_id")
    ]
    return cleaning.deduplicate(
        open_shop(spark, data_dir)["order_feed"],
        "order_id",
        [*latest_first, *tie_breakers],
    )
