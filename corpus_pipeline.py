"""From raw documents to token ids: filter, remove shared lines, drop near copies, mix, encode.

Run `run(spark, tables)`; every stage's result is written to the shared
checkpoint folder, so a lost executor costs no more than the stage it ran. Null
and empty texts fail the quality rules, repeated rows count as copies, columns
that no stage knows pass through up to the last one, and no documents give none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.llm import bpe, columns, line_dedup, mixing, quality_rules, simhash
from cardflow.workspace import Workspace


def filter_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents that pass the quality rules of their language and source."""
    return quality_rules.keep_good(docs)


def drop_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, without the lines that ten or more of them share; a null text stays null, and n_chars follows where there is one."""
    kept = line_dedup.drop_common_lines(docs)
    text = F.when(F.col("row.text").isNotNull(), F.col("kept_text"))
    row = F.col("row").withField("text", text)
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.length(text).cast(docs.schema["n_chars"].dataType))
    return kept.select(row.alias("row")).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.keep_one_of_each(docs, shingle=4, distance=4)


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents in the target mixture; those of scarce sources repeat, once an epoch."""
    return mixing.mix(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Every document's token ids, with digests of the ids and of the text they decode to."""
    coded = bpe.encoded_documents(docs)
    return coded.select("doc_id", "ids", *bpe.digests(F.col("ids"), F.col("decoded")))


STAGES = [
    ("quality rules", filter_quality),
    ("line dedup", drop_lines),
    ("near copies", drop_near_copies),
    ("source mixture", mix_sources),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents table of a folder and return the last one's result."""
    work = Workspace(spark, label="corpus")
    docs = columns.read(spark, tables)
    for number, (_, stage) in enumerate(STAGES):
        docs = work.write_parquet(stage(spark, docs, tables), f"stage-{number}")
    return docs
