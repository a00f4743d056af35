"""Ad hoc SQL on a stored layer."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.times import time_literal
from tillhouse.session import clone_session
from tillhouse.sources.shop import open_shop, list_table_names


def run_sql(
    spark: SparkSession,
    location: str,
    statement: str,
    parameters: Mapping[str, Any] | Sequence[Any] = (),
) -> DataFrame:
    """Run a SQL query with the tables at ``location`` registered as temporary views.

    Parameters are bound to ``:name`` markers from a mapping or ``?`` markers from a sequence, never interpolated. The
    statement is passed to Spark unchanged and runs in a separate session, so the caller's views are unaffected.
    """
    if isinstance(parameters, Mapping):
        sql_args = {
            name: _to_sql_parameter(value) for name, value in parameters.items()
        }
    else:
        sql_args = [_to_sql_parameter(value) for value in parameters]

    session = clone_session(spark)
    shop = open_shop(session, location)
    for name in list_table_names(session, location):
        # Opening a table triggers a file listing, so skip tables that the query does not mention.
        if name.lower() in statement.lower():
            shop[name].createTempView(f"`{name}`")
    return session.sql(statement, sql_args)


def _to_sql_parameter(value: Any) -> Any:
    return (
        time_literal(value)
        if isinstance(value, datetime) and value.tzinfo is None
        else value
    )
