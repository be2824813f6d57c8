"""Helpers for the documents schema that operators expect: a long ``doc_id`` and a string ``text``.

Both columns are nullable, ids need not be unique, and additional columns are allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, lit, struct, xxhash64


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table from a data directory."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text"), lit(""))


def document_key() -> Column:
    """Return a key for joining results back to documents.

    The key is never null, and rows share it only if both their id and text are equal, so neither
    null ids nor heavily duplicated texts cause join skew.
    """
    return concat_ws(":", "doc_id", xxhash64("text"))


def wrap_rows(docs: DataFrame, **columns: Column) -> DataFrame:
    """Nest each row in a ``row`` struct so the added ``columns`` cannot cause name collisions."""
    return docs.select(struct("*").alias("row"), *_alias_columns(columns))


def unwrap_rows(rows: DataFrame, **results: Column) -> DataFrame:
    """Flatten the ``row`` struct and append ``results``, replacing columns of the same name."""
    names = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in results
    ]
    return rows.select(
        *(col("row")[name].alias(name) for name in names), *_alias_columns(results)
    )


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
