"""Dropping lines that many documents share.

Line hashes are range-partitioned and sorted by document and position, so
each partition streams its hashes and flags a line's first occurrence in each
document. The counts of those flags say how many documents hold a line. What
comes back per document is a compressed keep bitmap, not text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardflow.llm.columns import read, row_key

BLANKS = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: A line that all documents share is streamed by this many groups of documents apart.
SALTS = 64


def split_lines(text: Column) -> Column:
    """The lines of a text; null and empty texts have one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_key(line: Column) -> Column:
    return F.translate(F.btrim(line, F.lit(BLANKS)), UPPER, LOWER)


def keep_bitmaps(docs: DataFrame, min_docs: int = 10, min_chars: int = 1, keep_first: bool = False) -> DataFrame:
    """(doc, keep) for each document of docs (doc_id, text) that loses lines.

    Lines whose key has min_chars code points and occurs in min_docs documents
    are dropped, all but the very first one if keep_first. Bit i % 64 of word
    i div 64 of `keep` is set where line i stays; words that lie after the
    last dropped line are left out. Rows that repeat id and text are one
    document. Tables without rows give no rows.
    """
    keys = F.filter(F.transform(split_lines(F.col("text")), lambda x, i: F.struct(line_key(x).alias("key"), i.alias("pos"))),
                    lambda x: F.length(x["key"]) >= max(min_chars, 1))
    hashed = F.transform(keys, lambda x: F.struct(F.xxhash64(x["key"]).alias("h1"), F.xxhash64(F.lit(1), x["key"]).alias("h2"), x["pos"].alias("pos")))
    lines = (docs.select(row_key(F.col("doc_id"), F.col("text")).alias("doc"), F.explode(hashed).alias("line"))
             .select("doc", "line.*", F.pmod(F.xxhash64("doc"), F.lit(SALTS)).alias("salt")).checkpoint())
    stream = Window.partitionBy("h1", "h2", "salt").orderBy("doc", "pos")
    starts = (lines.repartitionByRange("h1", "h2", "salt")
              .withColumn("first", F.coalesce(F.lag("doc").over(stream) != F.col("doc"), F.lit(True))).filter("first"))
    common = (starts.groupBy("h1", "h2").agg(F.count("*").alias("n"), F.min(F.struct("doc", "pos")).alias("origin"))
              .filter(F.col("n") >= min_docs).drop("n").checkpoint())  # apart from the join, so that Spark can split a frequent line
    dropped = lines.join(common, ["h1", "h2"])
    if keep_first:
        dropped = dropped.filter(F.struct("doc", "pos") != F.col("origin"))
    bits = dropped.groupBy("doc", F.expr("pos div 64").cast("int").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, pos % 64)")).alias("bits"))
    ordered = F.sort_array(F.collect_list(F.struct("word", "bits")))
    packed = F.aggregate(ordered, F.array().cast("array<bigint>"), lambda a, x: F.concat(
        a, F.array_repeat(F.lit(-1).cast("bigint"), x["word"] - F.size(a)), F.array(F.bitwise_not(x["bits"]))))
    return bits.groupBy("doc").agg(packed.alias("keep"))


def kept_text(text: Column, keep: Column) -> Column:
    """text without the lines that a keep bitmap clears; a null bitmap keeps all."""
    stays = lambda _, i: F.coalesce(F.getbit(F.get(keep, F.floor(i / 64).cast("int")), i % 64) == 1, F.lit(True))
    return F.when(keep.isNull(), F.coalesce(text, F.lit(""))).otherwise(F.array_join(F.filter(split_lines(text), stays), "\n"))


def drop_common_lines(docs: DataFrame, **options) -> DataFrame:
    """All rows of docs with their `row` as a struct, `kept_text`, and the counts `n_lines` and `n_dropped`."""
    keyed = docs.select(F.struct("*").alias("row"), row_key(F.col("doc_id"), F.col("text")).alias("doc"))
    found = keyed.join(keep_bitmaps(docs, **options), "doc", "left")
    gone = F.aggregate(F.col("keep"), F.lit(0), lambda a, x: a + F.bit_count(F.bitwise_not(x)))
    text = F.col("row.text")
    return found.select("row", kept_text(text, F.col("keep")).alias("kept_text"), F.size(split_lines(text)).cast("long").alias("n_lines"),
                        F.coalesce(gone, F.lit(0)).cast("long").alias("n_dropped"))


def common_line_removal(spark: SparkSession, tables: str) -> DataFrame:
    """How many lines each document loses because ten documents or more share them, and a digest of what stays."""
    docs = read(spark, tables).select("doc_id", "text")
    return drop_common_lines(docs).select("row.doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
