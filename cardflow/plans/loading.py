"""Checked loads of table sets into a serving store.

A set is validated whole before anything is written: primary keys (null or
repeated), references to parents, and declared text lengths. Only a fully
valid set is written, parents first, each table replacing its earlier
content, so reloading the same input leaves the same rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.functions.casts import text_to_long
from cardflow.operators.quality import conform_decision_log
from cardflow.schemas import DECISION_LOG_LENGTHS, TEXT_LENGTHS


class TableStore:
    """Serving tables as Parquet folders under one root owned by the run."""

    def __init__(self, spark, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def replace(self, name: str, df: DataFrame) -> None:
        """Replace all rows of a table; columns go to those of the same name, in the table's order."""
        try:
            columns = self.read(name).columns
        except AnalysisException:  # a new table takes over df's columns
            columns = df.columns
        if sorted(columns) != sorted(df.columns):
            raise ValueError(f"{name} has the columns {columns}, not {df.columns}")
        df.select(*columns).write.mode("overwrite").parquet(f"{self.root}/{name}")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}")


def _bad_key(df: DataFrame, key) -> DataFrame:
    """Adds _bad_key: the key is null or shared with another row."""
    k = df.withColumn("_k", key)
    repeated = (k.where(F.col("_k").isNotNull()).groupBy("_k").agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") > 1).select("_k", F.lit(True).alias("_rep")))
    return (k.join(repeated, "_k", "left")
            .withColumn("_bad_key", F.col("_k").isNull() | F.coalesce("_rep", F.lit(False)))
            .drop("_k", "_rep"))


def _bad_ref(df: DataFrame, ref, parent_keys: DataFrame, flag: str) -> DataFrame:
    """Adds flag: ref is non-null and matches no parent key."""
    keys = parent_keys.select(F.col(parent_keys.columns[0]).alias("_pk")).where(F.col("_pk").isNotNull()).distinct()
    j = df.withColumn("_ref", ref).join(keys.withColumn("_hit", F.lit(True)), F.col("_ref") == F.col("_pk"), "left")
    return j.withColumn(flag, F.col("_ref").isNotNull() & F.col("_hit").isNull()).drop("_ref", "_pk", "_hit")


def _too_long(lengths: dict[str, int]):
    if not lengths:
        return F.lit(False)
    return reduce(lambda a, b: a | b, [F.coalesce(F.length(c) > n, F.lit(False)) for c, n in lengths.items()])


def _summary(name: str, flagged: DataFrame, flags: list[str]) -> DataFrame:
    bad = reduce(lambda a, b: a | b, [F.coalesce(F.col(f), F.lit(False)) for f in flags])
    return flagged.agg(F.count(F.lit(1)).alias("input_rows"),
                       F.sum(F.when(bad, 1).otherwise(0)).alias("bad_rows")).select(
        F.lit(name).alias("table_name"), "input_rows", F.coalesce("bad_rows", F.lit(0)).cast("long").alias("bad_rows"))


def _finish(spark, summaries: list[DataFrame], tables: list[tuple[str, DataFrame]], store: TableStore | None):
    result = reduce(DataFrame.unionByName, summaries).collect()
    valid = all(r["bad_rows"] == 0 for r in result)
    if valid and store is not None:
        for name, df in tables:
            store.replace(name, df)
    return spark.createDataFrame([(r["table_name"], r["input_rows"], r["bad_rows"], valid) for r in result],
                                 "table_name string, input_rows long, bad_rows long, loaded boolean")


def load_initial_tables(customers: DataFrame, card_types: DataFrame, cards: DataFrame, txns: DataFrame,
                        store: TableStore | None) -> DataFrame:
    """Validate the four source tables as a set; write them, parents first, only if valid."""
    spark = customers.sparkSession
    cu = _bad_key(customers, F.col("customer_id")).withColumn("_long", _too_long(TEXT_LENGTHS["customers"]))
    ty = _bad_key(card_types, F.col("card_type_id")).withColumn("_long", _too_long(TEXT_LENGTHS["credit_card_types"]))
    ca = _bad_key(cards, F.col("card_id")).withColumn("_long", _too_long(TEXT_LENGTHS["cards"]))
    ca = _bad_ref(ca, F.col("customer_id"), customers.select("customer_id"), "_ref1")
    ca = _bad_ref(ca, F.col("card_type_id"), card_types.select("card_type_id"), "_ref2")
    tx = _bad_key(txns, F.col("transaction_id")).withColumn("_long", _too_long(TEXT_LENGTHS["card_transactions"]))
    tx = _bad_ref(tx, F.col("card_id"), cards.select("card_id"), "_ref1")
    summaries = [_summary("customers", cu, ["_bad_key", "_long"]),
                 _summary("credit_card_types", ty, ["_bad_key", "_long"]),
                 _summary("cards", ca, ["_bad_key", "_long", "_ref1", "_ref2"]),
                 _summary("card_transactions", tx, ["_bad_key", "_long", "_ref1"])]
    tables = [("customers", customers), ("credit_card_types", card_types), ("cards", cards),
              ("card_transactions", txns)]
    return _finish(spark, summaries, tables, store)


def load_stream_results(log: DataFrame, store: TableStore | None) -> DataFrame:
    """Cast the text decision log; write it as a keyed table only if every line is valid."""
    spark = log.sparkSession
    typed = conform_decision_log(log)
    flagged = _bad_key(typed, F.col("transaction_id")).withColumn("_cast", F.col("bad_columns").isNotNull())
    summaries = [_summary("stream_transactions", flagged, ["_bad_key", "_cast"])]
    return _finish(spark, summaries, [("stream_transactions", typed.drop("bad_columns"))], store)


def stage_decisions(decisions: DataFrame, store: TableStore) -> DataFrame:
    """Load live decisions as the table live_decisions and return it read back.

    A transaction can be delivered twice, so the key is the message's topic
    position; a repeated position raises. Over-long text is kept and named in too_long.
    """
    long = [F.when(F.length(F.col(c).cast("string")) > n, F.lit(c)) for c, n in DECISION_LOG_LENGTHS.items()]
    store.replace("live_decisions", decisions.withColumn("too_long", F.nullif(F.concat_ws(",", *long), F.lit(""))))
    staged = store.read("live_decisions")
    if not staged.groupBy("topic_partition", "msg_offset").count().where("count > 1").isEmpty():
        raise ValueError("two live decisions share a topic position")
    return staged


def serve_decisions(decisions: DataFrame, store: TableStore) -> DataFrame:
    """Write the table served_decisions, keyed by transaction_id, and return it read back.

    A transaction that was sent again keeps its earliest decision; later ones
    go to the table later_deliveries and are never settled.
    """
    arrival = F.struct("publish_time", "topic_partition", "msg_offset")
    first = decisions.groupBy("transaction_id").agg(F.min_by(F.struct(*decisions.columns), arrival).alias("d")).select("d.*")
    store.replace("served_decisions", first)
    served = store.read("served_decisions")
    store.replace("later_deliveries", decisions.join(served, ["topic_partition", "msg_offset"], "left_anti"))
    return served


def load_updated_tables(customers_updated: DataFrame, cards_updated: DataFrame, batch_transactions: DataFrame,
                        card_types: DataFrame, store: TableStore | None) -> DataFrame:
    """Validate settlement's three results as a set; write them, parents first, only if valid."""
    spark = customers_updated.sparkSession
    cu = _bad_key(customers_updated, F.col("customer_id"))
    ca = _bad_key(cards_updated, F.col("card_id"))
    ca = _bad_ref(ca, F.col("customer_id"), customers_updated.select("customer_id"), "_ref1")
    ca = _bad_ref(ca, F.col("card_type_id"), card_types.select("card_type_id"), "_ref2")
    ca = ca.withColumn("_ref1", F.col("_ref1") | F.col("customer_id").isNull())
    bt = _bad_key(batch_transactions, text_to_long(F.col("transaction_id")))
    bt = _bad_ref(bt, text_to_long(F.col("card_id")), cards_updated.select("card_id"), "_ref1")
    summaries = [_summary("customers_updated", cu, ["_bad_key"]),
                 _summary("cards_updated", ca, ["_bad_key", "_ref1", "_ref2"]),
                 _summary("batch_transactions", bt, ["_bad_key", "_ref1"])]
    tables = [("customers_updated", customers_updated), ("cards_updated", cards_updated),
              ("batch_transactions", batch_transactions)]
    return _finish(spark, summaries, tables, store)
