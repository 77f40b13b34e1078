"""Helpers for reading corpus tables, building row keys and preserving input columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimrisk.session import configure

WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]"


def read_table(
    spark: SparkSession, tables_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the Parquet table ``name`` from ``tables_dir``."""
    return configure(spark).read.parquet(
        f"{str(tables_dir).rstrip('/')}/{name}.parquet"
    )


def text_or_empty() -> Column:
    """Return ``text`` with nulls replaced by the empty string."""
    return F.coalesce("text", F.lit(""))


def text_key() -> Column:
    """Return a 128-bit digest of the text, used as a key to avoid shuffling the full text."""
    return F.unhex(F.substring(F.sha2(text_or_empty(), 256), 1, 32))


def document_key() -> Column:
    """Return a null-safe join key of document id and text digest that sorts by id."""
    return F.struct("doc_id", text_key().alias("digest"))


def row_key(docs: DataFrame) -> Column:
    """Return a key like ``document_key`` that hashes every column instead of only the text."""
    values = (F.struct("*")[name].cast("string") for name in docs.columns)
    hash_inputs = [expr for value in values for expr in (value, value.isNull())]
    hashes = (
        F.xxhash64(F.lit(salt), *hash_inputs).alias(salt) for salt in ("high", "low")
    )
    return F.struct("doc_id", *hashes)


def packed(docs: DataFrame, **extra_columns: Column) -> DataFrame:
    """Nest all columns in a ``row`` struct to avoid name collisions, and add ``extra_columns``."""
    aliased = (value.alias(name) for name, value in extra_columns.items())
    return docs.select(F.struct("*").alias("row"), *aliased)


def unpacked(rows: DataFrame, **result_columns: Column) -> DataFrame:
    """Flatten the ``row`` struct, adding or overwriting columns with ``result_columns``."""
    row = F.col("row")
    for name, value in result_columns.items():
        row = row.withField(name, value)
    return rows.select(row.alias("row")).select("row.*")


def join_rows(plan: DataFrame, docs: DataFrame) -> DataFrame:
    """Join the packed ``row`` struct onto a narrow ``plan`` whose ``key`` is a ``row_key``.

    This is the only shuffle of the full texts. Identical rows are deduplicated first.
    """
    # Matching the key types exactly lets the join reuse the partitioning from deduplication.
    key = row_key(docs).cast(plan.schema["key"].dataType)
    return plan.join(packed(docs, key=key).dropDuplicates(["key"]), "key")


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Otherwise the optimizer may inline the column into a higher-order function's lambda, where it
    would be recomputed for every array element.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]
