"""Column expressions and row keys that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """body(value) with value evaluated once, however often the body and its lambdas read it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """The words of a text; none for null."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def row_key(doc_id: Column, text: Column) -> Column:
    """A never-null key of a document: its id with a hash of its text.

    Rows with equal ids and different texts stay apart; exact repeats share a key.
    """
    return F.struct(doc_id.alias("id"), F.xxhash64(text).alias("hash"))


def read(spark: SparkSession, tables: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")
