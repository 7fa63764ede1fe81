"""End-to-end runs: publish, authorize, settle, serve.

publish_history writes stored transactions to the topic in event-time
order. settle_files settles a decision log into three header-CSV results.
full_cycle loads the source tables, publishes, authorizes live, settles the
decisions and loads the results. monthly_cycles repeats authorize-and-settle
month by month, each month starting from the previous month's tables.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.functions.messages import encode_transaction, encode_transaction_as_text
from cardflow.operators import settlement
from cardflow.operators.authorize import AUTHORIZE_BATCH_SQL, authorize_history, decision_table
from cardflow.operators.ordering import number_rows
from cardflow.plans import loading
from cardflow.schemas import CARDS, CUSTOMERS, DECISION_LOG_COLUMNS, TRANSACTION_COLUMNS
from cardflow.sources.csv_files import read_typed_csv, write_csv
from cardflow.sources.topic import Topic, publish
from cardflow.streaming import authorizer
from cardflow.workspace import Workspace

log = logging.getLogger(__name__)


def event_order():
    """(timestamp, transaction_id) ascending, nulls first."""
    return [F.col("timestamp").asc_nulls_first(), F.col("transaction_id").asc_nulls_first()]


def publish_history(txns: DataFrame, topic: Topic, all_text: bool = False) -> DataFrame:
    """Publish stored transactions in (timestamp, transaction_id) order; returns the messages.

    A folder topic gets the columns of a topic read (partition 0, offsets in
    position order, one publish time) plus position and key. A Kafka topic
    gets key = card_id and the value; Kafka keeps order per key.
    """
    value = encode_transaction_as_text() if all_text else encode_transaction()
    msgs = txns.select("card_id", "timestamp", "transaction_id", value.alias("value"))
    numbered = number_rows(msgs, event_order(), out="position")
    out = numbered.select(
        F.lit(0).cast("int").alias("topic_partition"), (F.col("position") - 1).alias("msg_offset"),
        F.current_timestamp().alias("publish_time"), "value", "position",
        F.col("card_id").cast("string").alias("key"))
    if topic.is_kafka:
        publish(out.repartition("key").sortWithinPartitions("position"), topic)
        return out
    publish(out, topic)
    return txns.sparkSession.read.parquet(topic.path)


@dataclass
class SettledFiles:
    batch_transactions: str
    cards_updated: str
    customers_updated: str
    settlement: settlement.Settlement


def settle_files(log: DataFrame, cards: DataFrame, customers: DataFrame, ws: Workspace) -> SettledFiles:
    """Settle a text decision log; write the three results as header CSV in the run folder."""
    s = settlement.settle_log(log, cards, customers, materialize=ws.write_parquet)
    paths = SettledFiles(ws.path("batch_transactions"), ws.path("cards_updated"), ws.path("customers_updated"), s)
    write_csv(settlement.approve_pending(log), paths.batch_transactions)
    write_csv(s.cards_updated, paths.cards_updated)
    write_csv(s.customers_updated, paths.customers_updated)
    return paths


def read_cards_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_typed_csv(spark, path, CARDS)


def read_customers_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_typed_csv(spark, path, CUSTOMERS)


@dataclass
class CycleResult:
    initial_load: DataFrame
    decisions: DataFrame
    cards_updated: DataFrame
    customers_updated: DataFrame
    updated_load: DataFrame


def full_cycle(tables, ws: Workspace, stage_decisions: bool = False) -> CycleResult:
    """Load, publish in time order, authorize live, settle the decisions and load the results.

    With stage_decisions the live decisions are first loaded into the serving
    store, keyed by topic position, and settled from there. The run's table
    `loads` tells which tables were loaded; refused ones are also logged.
    """
    spark = ws.spark
    store = loading.TableStore(spark, ws.path("serving"))
    initial = loading.load_initial_tables(tables.customers, tables.credit_card_types, tables.cards,
                                          tables.card_transactions, store)
    topic = Topic(path=ws.path("topic"))
    publish_history(tables.card_transactions, topic)
    authorizer.run_authorizer(spark, topic, tables.cards, tables.customers, sink=ws.path("decisions"),
                              checkpoint=ws.path("checkpoint"), rejects_sink=ws.path("rejects"),
                              quarantine_sink=ws.path("quarantine"))
    decisions = authorizer.read_decisions(spark, ws.path("decisions"))
    if stage_decisions:
        decisions = loading.stage_decisions(decisions, store)
    amounts = settlement.pending_decision_amounts(decisions)
    s = settlement.settle(amounts, tables.cards, tables.customers, materialize=ws.write_parquet)
    batch = settlement.approve_pending(decisions.select(*[F.col(c).cast("string").alias(c) for c in DECISION_LOG_COLUMNS]))
    write_csv(s.cards_updated, ws.path("cards_updated"))
    write_csv(s.customers_updated, ws.path("customers_updated"))
    updated = loading.load_updated_tables(s.customers_updated, s.cards_updated, batch,
                                          tables.credit_card_types, store)
    loads = ws.write_parquet(initial.union(updated), "loads")
    for row in loads.where("not loaded and bad_rows > 0").collect():
        log.warning("%s was not loaded: %d of %d rows are invalid", row["table_name"], row["bad_rows"], row["input_rows"])
    return CycleResult(initial, decisions, read_cards_csv(spark, ws.path("cards_updated")),
                       read_customers_csv(spark, ws.path("customers_updated")), updated)


def settle_served(decisions: DataFrame, cards: DataFrame, customers: DataFrame, ws: Workspace) -> DataFrame:
    """Serve live decisions, one for each transaction, settle from the served table and serve the results; returns the cards."""
    store = loading.TableStore(ws.spark, ws.path("serving"))
    served = loading.serve_decisions(decisions, store)
    s = settlement.settle(settlement.pending_decision_amounts(served), cards, customers, materialize=ws.write_parquet)
    store.replace("customers_updated", s.customers_updated)
    store.replace("cards_updated", s.cards_updated)
    store.replace("batch_transactions", settlement.approve_pending(served))
    return store.read("cards_updated")


def monthly_cycles(txns: DataFrame, cards: DataFrame, customers: DataFrame, ws: Workspace) -> DataFrame:
    """Authorize and settle month by month; returns the cards after the last month.

    Rows without a timestamp join the first month. Each month's cards and
    customers are written as tables of the run and read back, which also
    cuts the lineage between months.
    """
    month = F.trunc(F.col("timestamp").cast("date"), "month")
    months = [r[0] for r in txns.where(F.col("timestamp").isNotNull()).select(month.alias("m"))
              .distinct().orderBy("m").collect()]
    start = lambda m: F.lit(f"{m} 00:00:00").cast("timestamp_ntz")
    cur_cards, cur_customers = cards, customers
    if not months:
        return cards.select(*settlement.CARD_COLUMNS)
    for i, m in enumerate(months):
        within = F.col("timestamp") >= start(m)
        if i + 1 < len(months):
            within = within & (F.col("timestamp") < start(months[i + 1]))
        if i == 0:
            within = within | F.col("timestamp").isNull()
        rows = txns.where(within).select(*TRANSACTION_COLUMNS)
        decisions = ws.write_parquet(decision_table(authorize_history(rows, cur_cards, cur_customers)),
                                     f"cycle{i + 1}/decisions")
        s = settlement.settle(settlement.pending_decision_amounts(decisions), cur_cards, cur_customers)
        cur_cards = ws.write_parquet(s.cards_updated, f"cycle{i + 1}/cards")
        cur_customers = ws.write_parquet(s.customers_updated, f"cycle{i + 1}/customers")
    return cur_cards


# DuckDB reference SQL: settlement of the decisions of the stored history.
# Publishing in event order makes the live decisions equal the batch ones, so
# the same query states the result of a full cycle.
_PENDING_AMOUNTS_SQL = f"SELECT card_id, amount FROM ({AUTHORIZE_BATCH_SQL}) WHERE status = 'pending'"
CREDIT_SCORE_AFTER_TRANSACTIONS_SQL = settlement.settlement_sql(_PENDING_AMOUNTS_SQL,
                                                                settlement.CUSTOMERS_UPDATED_FINAL)
FULL_CYCLE_SQL = settlement.settlement_sql(_PENDING_AMOUNTS_SQL, settlement.CARDS_UPDATED_FINAL)
