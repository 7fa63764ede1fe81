"""Named jobs over a folder of card tables.

Each job takes a SparkSession and the folder holding the tables
(`<folder>/<table>.parquet`) and returns its result as a DataFrame. Jobs
that write tables or sinks put them in a fresh run folder under the
session's spark.checkpoint.dir (see Workspace) and return what they read back.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.functions.casts import event_time as parse_time
from cardflow.functions.casts import text_to_long
from cardflow.functions.messages import encode_transaction
from cardflow.operators import authorize as auth_ops
from cardflow.operators import merchants, patterns, quality, reports, settlement
from cardflow.operators.ordering import number_rows
from cardflow.functions.zips import location_ok
from cardflow.operators.screening import attach_profile, home_zips, too_big
from cardflow.operators.screening import card_profile as profile_of
from cardflow.operators.screening import enrich_transactions as enrich
from cardflow.schemas import DECISION_LOG_COLUMNS, TRANSACTION_COLUMNS
from cardflow.plans import increments, loading, pipeline, scenarios
from cardflow.schemas import CUSTOMERS
from cardflow.sources.csv_files import read_typed_csv, write_csv
from cardflow.sources.tables import SourceTables
from cardflow.sources.topic import Topic, read_stream
from cardflow.streaming import authorizer, decoding, monitors, replay
from cardflow.workspace import Workspace


def _tables(spark: SparkSession, folder: str) -> SourceTables:
    return SourceTables(spark, folder)


# ---------------------------------------------------------------- authorization inputs

def extract_zip(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's home ZIP, the last token of the address."""
    return home_zips(_tables(spark, folder).customers)


def card_profile(spark: SparkSession, folder: str) -> DataFrame:
    """One row per card with owner, home ZIP, limit and opening balance."""
    t = _tables(spark, folder)
    return profile_of(t.cards, t.customers)


def enrich_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Stored transactions of known cards with the card profile and merchant ZIP."""
    t = _tables(spark, folder)
    return enrich(t.card_transactions, profile_of(t.cards, t.customers))


def amount_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions of known cards flagged when abs(amount) is at least half the limit."""
    t = _tables(spark, folder)
    limits = t.cards.select("card_id", "credit_limit")
    return (t.card_transactions.join(limits, "card_id", "inner")
            .select("transaction_id", "card_id", "amount", "credit_limit",
                    too_big(F.col("amount"), F.col("credit_limit")).alias("too_big")))


def location_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions of known cards flagged when made outside the holder's ZIP region."""
    e = enrich_transactions(spark, folder)
    return e.select("transaction_id", "card_id", "home_zip", "merchant_zip",
                    (~location_ok(F.col("home_zip"), F.col("merchant_zip"))).alias("too_far"))


def event_time_order(spark: SparkSession, folder: str) -> DataFrame:
    """Each card's transactions numbered in (timestamp, transaction_id) order."""
    t = _tables(spark, folder).card_transactions.where(F.col("card_id").isNotNull())
    t = t.select("card_id", "transaction_id", "timestamp")
    numbered = number_rows(t, ["card_id", "timestamp", "transaction_id"], out="card_seq", key="card_id")
    return numbered.select("card_id", "card_seq", "transaction_id", "timestamp")


def parse_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """The decision log's event-time text parsed into TIMESTAMP_NTZ."""
    log = _tables(spark, folder).stream_transactions
    return log.select("transaction_id", "timestamp", parse_time(F.col("timestamp")).alias("event_time"))


def decision_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Stored transactions the authorizer cannot decide, with the first failing reason."""
    t = _tables(spark, folder)
    a = attach_profile(t.card_transactions, profile_of(t.cards, t.customers))
    return a.where(F.col("reason").isNotNull()).select(*TRANSACTION_COLUMNS, "reason")


def _authorize(spark: SparkSession, folder: str) -> auth_ops.Authorization:
    t = _tables(spark, folder)
    return auth_ops.authorize_history(t.card_transactions, t.cards, t.customers)


def _written_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """authorize_batch's decisions (with screen flags), written as a table of this run."""
    ws = Workspace(spark, label="authorize")
    return ws.write_parquet(_authorize(spark, folder).decisions, "decisions")


def authorize_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Decisions over the stored history, card by card, with running balances."""
    return _written_decisions(spark, folder).select(*TRANSACTION_COLUMNS, "status", "pending_balance")


def decline_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and amounts of decisions that pass or decline for amount, location or limit."""
    return reports.decline_reasons(_written_decisions(spark, folder))


def customer_decline_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How often each customer's transactions are declined, and why, to find holders whose limits or regions do not fit."""
    return reports.customer_decline_rates(_written_decisions(spark, folder), _tables(spark, folder).cards)


def monthly_card_statements(spark: SparkSession, folder: str) -> DataFrame:
    """A statement for every card and month: balances, purchases, refunds and declined transactions."""
    return reports.monthly_statements(_written_decisions(spark, folder))


def refund_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Every passed refund traced to its purchase, to find refunds without one or beyond the amount paid."""
    return reports.refund_reconciliation(_written_decisions(spark, folder))


def rule_impact(spark: SparkSession, folder: str) -> DataFrame:
    """What each authorization rule costs and prevents: the history decided and settled again without it."""
    t = _tables(spark, folder)
    return scenarios.rule_impact(t.card_transactions, t.cards, t.customers, Workspace(spark, label="scenarios"))


def balance_at_times(spark: SparkSession, folder: str) -> DataFrame:
    """For each card and time in the decision log, the card's balance in the stored history, to compare the two records."""
    t = _tables(spark, folder)
    return patterns.balance_at_times(t.stream_transactions, _written_decisions(spark, folder), t.cards)


def retry_after_decline(spark: SparkSession, folder: str) -> DataFrame:
    """Declined purchases tried again for less at the same merchant, and whether one passed in the end."""
    return patterns.retries_after_decline(_written_decisions(spark, folder))


def region_hops(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases on one card in two ZIP regions within an hour, which may be fraud."""
    return patterns.region_hops(_tables(spark, folder).card_transactions)


def merchant_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Merchant names that are probably typos of a far more common name."""
    return merchants.merchant_spellings(_tables(spark, folder).card_transactions)


def decision_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Input rows against rejects, pending and declined decisions."""
    t = _tables(spark, folder)
    return reports.decision_reconciliation(t.card_transactions, decision_rejects(spark, folder),
                                           authorize_batch(spark, folder))


# ---------------------------------------------------------------- settlement of the decision log

def _settled(spark: SparkSession, folder: str) -> settlement.Settlement:
    t = _tables(spark, folder)
    return settlement.settle_log(t.stream_transactions, t.cards, t.customers)


def approve_pending(spark: SparkSession, folder: str) -> DataFrame:
    """The decision log with pending lines rewritten as approved."""
    return settlement.approve_pending(_tables(spark, folder).stream_transactions)


def approved_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Decision-log lines that count as approved."""
    return settlement.approved_transactions(_tables(spark, folder).stream_transactions)


def card_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Signed sum of approved log amounts per card."""
    return _settled(spark, folder).totals.select("card_id", "total", "n_lines")


def post_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Cards with approved totals added to their opening balances."""
    return _settled(spark, folder).posted


def customer_utilization(spark: SparkSession, folder: str) -> DataFrame:
    """Per card owner: posted balances, limits and utilization percent."""
    return _settled(spark, folder).utilization


def score_adjustment(spark: SparkSession, folder: str) -> DataFrame:
    """Per card owner: utilization and the credit-score change it earns."""
    return _settled(spark, folder).adjustments.select("customer_id", "bal", "lim", "pct", "change")


def rescore_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Old score, change and new score of every customer with a card."""
    return _settled(spark, folder).rescored.select("customer_id", "old_score", "change", "new_score")


def card_score_change(spark: SparkSession, folder: str) -> DataFrame:
    """Posted cards of known owners with the owner's score change."""
    return _settled(spark, folder).card_changes.select("card_id", "customer_id", "credit_limit",
                                                       "current_balance", "change")


def limit_adjustment(spark: SparkSession, folder: str) -> DataFrame:
    """Old and new limits of posted cards after score-driven cuts."""
    return _settled(spark, folder).limits.select("card_id", "change", "old_limit", "new_limit")


def cards_updated(spark: SparkSession, folder: str) -> DataFrame:
    """The settled card table."""
    return _settled(spark, folder).cards_updated


def customers_updated(spark: SparkSession, folder: str) -> DataFrame:
    """The settled customer table."""
    return _settled(spark, folder).customers_updated


def result_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The first five settled cards by card id."""
    return reports.preview(_settled(spark, folder).cards_updated, "card_id", 5)


def score_tier_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Customers and cards per score-change tier."""
    t = _tables(spark, folder)
    return reports.score_tier_counts(_settled(spark, folder).rescored, t.cards)


def limit_cuts(spark: SparkSession, folder: str) -> DataFrame:
    """Cards whose limit was cut, flagged when below the balance or the product minimum."""
    t = _tables(spark, folder)
    return reports.limit_cuts(_settled(spark, folder).limits, t.credit_card_types)


def card_limit_headroom(spark: SparkSession, folder: str) -> DataFrame:
    """What every card can still spend before and after the limit cuts, to check cuts that end below the balance."""
    return reports.card_limit_headroom(_settled(spark, folder).limits)


def idle_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Cards with no approved log line."""
    t = _tables(spark, folder)
    return reports.idle_cards(t.cards, _settled(spark, folder).totals)


def cardless_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers with no card."""
    t = _tables(spark, folder)
    return reports.cardless_customers(t.customers, t.cards)


def same_card_time_ties(spark: SparkSession, folder: str) -> DataFrame:
    """(card, second) pairs with several distinct transactions."""
    return reports.same_card_time_ties(_tables(spark, folder).card_transactions)


def settlement_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One-row totals of a settlement of the decision log."""
    t = _tables(spark, folder)
    return reports.settlement_summary(_settled(spark, folder), t.cards)


def credit_score_after_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """New credit scores after authorizing the stored history and settling the decisions."""
    t = _tables(spark, folder)
    decisions = authorize_batch(spark, folder)
    s = settlement.settle(settlement.pending_decision_amounts(decisions), t.cards, t.customers)
    return s.customers_updated


# ---------------------------------------------------------------- data quality

def conform_schema(spark: SparkSession, folder: str) -> DataFrame:
    """The decision log cast to its declared types; valid and rejected lines are written as two tables and read back."""
    ws = Workspace(spark, label="conform")
    typed = ws.write_parquet(quality.conform_decision_log(_tables(spark, folder).stream_transactions), "typed")
    valid = ws.write_parquet(typed.where("bad_columns is null"), "valid")
    return valid.union(ws.write_parquet(typed.where("bad_columns is not null"), "rejected"))


def primary_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Null or repeated primary keys of the source tables and the decision log."""
    t = _tables(spark, folder)
    return quality.primary_key_check({
        "customers": (t.customers, "customer_id"),
        "credit_card_types": (t.credit_card_types, "card_type_id"),
        "cards": (t.cards, "card_id"),
        "card_transactions": (t.card_transactions, "transaction_id"),
        "stream_transactions": (t.stream_transactions, "transaction_id"),
    })


def foreign_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """References to parents that do not exist."""
    t = _tables(spark, folder)
    return quality.foreign_key_check({"customers": t.customers, "credit_card_types": t.credit_card_types,
                                      "cards": t.cards, "card_transactions": t.card_transactions})


def numeric_id_order(spark: SparkSession, folder: str) -> DataFrame:
    """Decision-log lines numbered by transaction id read as a number.

    Lines with equal numbers (or none) follow their text, column by column.
    """
    log = _tables(spark, folder).stream_transactions
    keyed = log.withColumn("_id", text_to_long(F.col("transaction_id")))
    order = [F.col("_id").asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in DECISION_LOG_COLUMNS]
    numbered = number_rows(keyed, order)
    return numbered.select("position", "transaction_id", "card_id", "status")


# ---------------------------------------------------------------- messages and the topic

def encode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored transaction as the JSON text the database producer sends."""
    t = _tables(spark, folder).card_transactions
    return t.select("transaction_id", encode_transaction().alias("value"))


def decode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every topic message decoded into a typed row, or a problem code."""
    d = decoding.decode_messages(_tables(spark, folder).transaction_messages)
    return d.select("topic_partition", "msg_offset", *TRANSACTION_COLUMNS, "problem")


def message_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Topic messages that cannot be decoded, with the reason."""
    return decoding.quarantine(_tables(spark, folder).transaction_messages)


def publish_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Stored transactions published to a topic folder in event-time order."""
    ws = Workspace(spark, label="publish")
    topic = Topic(path=ws.path("topic"))
    published = pipeline.publish_history(_tables(spark, folder).card_transactions, topic)
    return published.select("position", "value")


def _table_topic(spark: SparkSession, folder: str) -> Topic:
    base, glob = _tables(spark, folder).message_glob()
    return Topic(path=glob, base_path=base)


def subscribe_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """The topic read as a stream of typed transactions, from the earliest offsets."""
    ws = Workspace(spark, label="subscribe")
    stream = decoding.decoded_transactions(read_stream(spark, _table_topic(spark, folder)))
    q = (stream.writeStream.format("parquet").option("checkpointLocation", ws.path("checkpoint"))
         .trigger(availableNow=True).start(ws.path("transactions")))
    q.awaitTermination()
    return spark.read.parquet(ws.path("transactions"))


def _live(spark: SparkSession, folder: str, label: str, cards: DataFrame | None = None) -> Workspace:
    """Authorize the whole topic live, from the stored cards unless others are given."""
    t = _tables(spark, folder)
    ws = Workspace(spark, label=label)
    authorizer.run_authorizer(spark, _table_topic(spark, folder), t.cards if cards is None else cards, t.customers,
                              sink=ws.path("decisions"), checkpoint=ws.path("checkpoint"),
                              rejects_sink=ws.path("rejects"), quarantine_sink=ws.path("quarantine"))
    return ws


def authorize_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The topic decided live, one running balance per card, in arrival order."""
    ws = _live(spark, folder, "live")
    return authorizer.read_decisions(spark, ws.path("decisions")).select(*authorizer.DECISION_COLUMNS)


def decision_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Live decisions appended to a checkpointed sink folder, read back after a resumed run."""
    t = _tables(spark, folder)
    ws = _live(spark, folder, "sink")
    # A second run over the same checkpoint finds no new message and appends nothing.
    authorizer.run_authorizer(spark, _table_topic(spark, folder), t.cards, t.customers,
                              sink=ws.path("decisions"), checkpoint=ws.path("checkpoint"))
    return authorizer.read_decisions(spark, ws.path("decisions")).select(*authorizer.DECISION_COLUMNS)


def stream_decision_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded messages the live authorizer sets aside, with the reason."""
    ws = _live(spark, folder, "rejects")
    return authorizer.read_decisions(spark, ws.path("rejects"))


def _monitor(spark: SparkSession, folder: str, build, label: str) -> DataFrame:
    ws = Workspace(spark, label=label)
    decoded = decoding.decoded_transactions(read_stream(spark, _table_topic(spark, folder)))
    q = (build(decoded).writeStream.format("parquet").option("checkpointLocation", ws.path("checkpoint"))
         .outputMode("append").trigger(availableNow=True).start(ws.path("out")))
    q.awaitTermination()
    return spark.read.parquet(ws.path("out"))


def late_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages whose event time is earlier than one already seen for the card."""
    return _monitor(spark, folder, monitors.late_messages, "late")


def duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Later deliveries of a transaction id already seen on the topic."""
    return _monitor(spark, folder, monitors.duplicate_deliveries, "dups")


def spending_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Three or more purchases on a card in quick succession, over all that the topic has brought so far."""
    return patterns.spending_bursts(_monitor(spark, folder, lambda decoded: decoded, "bursts"))


def late_event_replay(spark: SparkSession, folder: str) -> DataFrame:
    """The topic's transactions decided in event order, however late they came, with what was decided on arrival."""
    t = _tables(spark, folder)
    ws = Workspace(spark, label="replay")
    ledger = replay.Ledger(ws.path("ledger"))
    replay.replay_late_events(spark, _table_topic(spark, folder), t.cards, t.customers, ledger, ws.path("checkpoint"))
    return replay.replayed_decisions(ledger.read(spark))


def stream_card_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Each card's running balance and decision counts after the whole topic."""
    ws = _live(spark, folder, "balances")
    decisions = authorizer.read_decisions(spark, ws.path("decisions"))
    return reports.stream_card_balances(_tables(spark, folder).cards, decisions)


def live_available_credit(spark: SparkSession, folder: str) -> DataFrame:
    """What each card can still spend now: the settled decision log and the live topic together."""
    settled = Workspace(spark, label="settled").write_parquet(_settled(spark, folder).cards_updated, "cards_updated")
    ws = _live(spark, folder, "available", settled)
    return reports.available_credit(settled, authorizer.read_decisions(spark, ws.path("decisions")))


def settle_served_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """The cards after settling the topic's live decisions, each transaction once however often it was sent."""
    t = _tables(spark, folder)
    ws = _live(spark, folder, "served")
    return pipeline.settle_served(authorizer.read_decisions(spark, ws.path("decisions")), t.cards, t.customers, ws)


def settlement_increment(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of a card's balance and limit, from settling the topic's new decisions month by month on top of the days before."""
    t = _tables(spark, folder)
    ws = _live(spark, folder, "increment")
    served = loading.serve_decisions(authorizer.read_decisions(spark, ws.path("decisions")), loading.TableStore(spark, ws.path("serving")))
    cards = increments.Versions(ws.path("card_versions"), "card_id", ["credit_limit", "current_balance"])
    scores = increments.Versions(ws.path("score_versions"), "customer_id", ["credit_score"])
    day = increments.utc_day(F.col("publish_time"))
    first, last = t.transaction_messages.agg(F.min(day), F.max(day)).first()
    if first is None:
        return t.cards.select("card_id", F.lit(None).cast("date").alias("valid_from"), F.lit(None).cast("date").alias("valid_to"), "credit_limit", "current_balance").limit(0)
    start = first
    for run in range((last.year - first.year) * 12 + last.month - first.month + 1):
        after = (start.replace(day=1) + datetime.timedelta(days=32)).replace(day=1)
        increments.settle_days(served, first, (start, after), t.cards, t.customers, cards, scores, run)
        start = after
    return cards.read(spark)


def stream_batch_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions whose first live decision differs from the first batch decision."""
    ws = _live(spark, folder, "differences")
    live = authorizer.read_decisions(spark, ws.path("decisions"))
    batch = _written_decisions(spark, folder)
    return reports.stream_batch_differences(batch, live)


# ---------------------------------------------------------------- files, tables and full runs

def csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """customers written as header CSV, replacing the folder's content, and read back typed."""
    ws = Workspace(spark, label="export")
    customers = _tables(spark, folder).customers
    target = ws.path("customers_csv")
    write_csv(customers, target)
    write_csv(customers, target)
    return read_typed_csv(spark, target, CUSTOMERS)


def settle_files(spark: SparkSession, folder: str) -> DataFrame:
    """Settle the decision log into three header-CSV results; returns cards_updated."""
    t = _tables(spark, folder)
    ws = Workspace(spark, label="settle")
    out = pipeline.settle_files(t.stream_transactions, t.cards, t.customers, ws)
    return pipeline.read_cards_csv(spark, out.cards_updated)


def load_initial_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the four source tables as one set and load them only if all are valid."""
    t = _tables(spark, folder)
    store = loading.TableStore(spark, Workspace(spark, label="load").path("serving"))
    return loading.load_initial_tables(t.customers, t.credit_card_types, t.cards, t.card_transactions, store)


def load_stream_results(spark: SparkSession, folder: str) -> DataFrame:
    """Validate and load the decision log as a typed, keyed table."""
    store = loading.TableStore(spark, Workspace(spark, label="load").path("serving"))
    return loading.load_stream_results(_tables(spark, folder).stream_transactions, store)


def load_updated_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Validate and load settlement's three results as one set."""
    t = _tables(spark, folder)
    ws = Workspace(spark, label="load")
    s = settlement.settle_log(t.stream_transactions, t.cards, t.customers, materialize=ws.write_parquet)
    store = loading.TableStore(spark, ws.path("serving"))
    return loading.load_updated_tables(s.customers_updated, s.cards_updated,
                                       settlement.approve_pending(t.stream_transactions),
                                       t.credit_card_types, store)


def full_cycle(spark: SparkSession, folder: str) -> DataFrame:
    """Load, publish, authorize live, settle and serve; returns the settled cards."""
    ws = Workspace(spark, label="cycle")
    return pipeline.full_cycle(_tables(spark, folder), ws).cards_updated


def full_cycle_staged_serving(spark: SparkSession, folder: str) -> DataFrame:
    """The full cycle with the live decisions loaded into the serving store first."""
    ws = Workspace(spark, label="cycle-staged")
    return pipeline.full_cycle(_tables(spark, folder), ws, stage_decisions=True).cards_updated


def monthly_settlement_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """Authorize and settle month by month; the cards after the last month."""
    t = _tables(spark, folder)
    ws = Workspace(spark, label="monthly")
    return pipeline.monthly_cycles(t.card_transactions, t.cards, t.customers, ws)


def publish_transactions_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Stored transactions published as all-text JSON messages, ordered by event time."""
    ws = Workspace(spark, label="publish-text")
    topic = Topic(path=ws.path("topic"))
    published = pipeline.publish_history(_tables(spark, folder).card_transactions, topic, all_text=True)
    return published.select("position", "value")
