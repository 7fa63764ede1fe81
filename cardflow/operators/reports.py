"""Reports over decisions and settlements: outcome counts, tiers, cuts, ties.

Each report is an aggregate with partial (map-side) aggregation, or an
anti-join; fixed category lists are small literal tables joined on the left
so that empty categories still appear.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.functions.casts import text_to_long
from cardflow.operators.authorize import AUTHORIZE_BATCH_SQL
from cardflow.operators.settlement import Settlement
from cardflow.policy import DEFAULT_POLICY, Policy

OUTCOMES = ["pending", "declined_amount", "declined_location", "declined_limit"]


def outcome(status, too_big, too_far):
    return (F.when(status == "pending", F.lit("pending"))
            .when(too_big, F.lit("declined_amount"))
            .when(too_far, F.lit("declined_location"))
            .otherwise(F.lit("declined_limit")))


def decline_reasons(decisions: DataFrame) -> DataFrame:
    """Four rows: decided rows and their amounts per outcome (0 when none)."""
    spark = decisions.sparkSession
    counts = (decisions.select(outcome(F.col("status"), F.col("too_big"), F.col("too_far")).alias("outcome"),
                               "amount")
              .groupBy("outcome").agg(F.count(F.lit(1)).alias("n_rows"), F.sum("amount").alias("amount_total")))
    names = spark.createDataFrame([(o,) for o in OUTCOMES], "outcome string")
    return (names.join(counts, "outcome", "left")
            .select("outcome", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
                    F.coalesce("amount_total", F.lit(0)).cast("decimal(22,2)").alias("amount_total")))


def customer_decline_rates(decisions: DataFrame, cards: DataFrame) -> DataFrame:
    """Per card owner: decided and declined rows, and the declined ones' shares by reason (null when none)."""
    per_card = decisions.groupBy("card_id", outcome(F.col("status"), F.col("too_big"), F.col("too_far")).alias("outcome")).count()
    owned = per_card.join(cards.select("card_id", "customer_id"), "card_id")
    of = lambda reason: F.coalesce(F.sum(F.when(F.col("outcome") == reason, F.col("count"))), F.lit(0))
    reasons = {"amount": "declined_amount", "location": "declined_location", "limit": "declined_limit"}
    counts = owned.groupBy("customer_id").agg(F.sum("count").alias("n_decided"), *[of(o).alias(r) for r, o in reasons.items()])
    declined = F.col("amount") + F.col("location") + F.col("limit")
    share = lambda r: F.when(declined > 0, F.col(r) / declined).alias(f"{r}_share")
    return counts.select("customer_id", "n_decided", declined.alias("n_declined"), (declined / F.col("n_decided")).alias("decline_rate"),
                         *map(share, reasons))


def card_limit_headroom(limits: DataFrame) -> DataFrame:
    """Per settled card: room between limit and posted balance before and after the limit cuts."""
    room = lambda limit: (F.col(limit) - F.col("current_balance")).cast("decimal(13,2)")
    below = F.coalesce((F.col("change") < 0) & (room("new_limit") < 0), F.lit(False))
    return limits.select("card_id", "customer_id", "old_limit", "new_limit", F.col("current_balance").alias("posted_balance"),
                         room("old_limit").alias("headroom_before"), room("new_limit").alias("headroom"), below.alias("cut_below_balance"))


def _money(c):
    return F.coalesce(c, F.lit(0)).cast("decimal(22,2)")


def monthly_statements(decisions: DataFrame) -> DataFrame:
    """Per card and calendar month with a decision: balances before and after, purchases, refunds and counts.

    Rows without a time are decided first and form a statement with a null month.
    """
    passed, amount = F.col("status") == "pending", F.col("amount")
    months = decisions.groupBy("card_id", F.trunc(F.col("timestamp").cast("date"), "month").alias("month")).agg(
        _money(F.sum(F.when(passed & (amount > 0), amount))).alias("purchases"),
        _money(F.sum(F.when(passed & (amount <= 0), amount))).alias("refunds"),
        F.max_by("pending_balance", "fold_pos").alias("closing_balance"),
        F.count_if(passed).alias("n_pending"), F.count_if(~passed).alias("n_declined"))
    opening = (F.col("closing_balance") - F.col("purchases") - F.col("refunds")).cast("decimal(12,2)")
    return months.select("card_id", "month", opening.alias("opening_balance"), "purchases", "refunds", "closing_balance", "n_pending", "n_declined")


def refund_reconciliation(decisions: DataFrame) -> DataFrame:
    """Every passed refund with the purchase it names and a finding: ok, or the first thing that is wrong with it.

    Each transaction counts once, by its first decision.
    """
    first = decisions.groupBy("transaction_id").agg(
        F.min_by(F.struct("card_id", "amount", "related_transaction_id", "status"), "fold_pos").alias("d")).select("transaction_id", "d.*")
    refunds = (first.where((F.col("status") == "pending") & (F.col("amount") < 0))
               .select("transaction_id", "card_id", "amount", text_to_long(F.col("related_transaction_id")).alias("purchase_id")))
    refunded = refunds.where("purchase_id is not null").groupBy("purchase_id", F.col("card_id").alias("paid_card")).agg(_money(-F.sum("amount")).alias("total"))
    purchases = (first.where("amount > 0")
                 .select(F.col("transaction_id").alias("purchase_id"), F.col("card_id").alias("paid_card"), F.col("amount").alias("paid"), F.col("status").alias("paid_status"))
                 .join(refunded, ["purchase_id", "paid_card"], "left"))
    finding = (F.when(F.col("purchase_id").isNull(), "no_reference").when(F.col("paid_card").isNull(), "not_found")
               .when(F.col("paid_card") != F.col("card_id"), "other_card").when(F.col("paid_status") == "declined", "declined")
               .when(F.col("total") > F.col("paid"), "too_much").otherwise("ok"))
    same_card = F.col("paid_card") == F.col("card_id")
    return refunds.join(purchases, "purchase_id", "left").select(
        "transaction_id", "card_id", "amount", "purchase_id", F.when(same_card, F.col("paid")).alias("purchase_amount"),
        F.when(same_card, F.col("total")).alias("refunded_total"), finding.alias("finding"))


def available_credit(cards: DataFrame, decisions: DataFrame) -> DataFrame:
    """Per settled card: limit, settled balance, what live decisions added, and what is left to spend."""
    spent = decisions.where("status = 'pending'").groupBy("card_id").agg(F.sum("amount").alias("spent"))
    left = (F.col("credit_limit") - F.col("current_balance") - F.col("pending_total")).cast("decimal(22,2)")
    return (cards.join(spent, "card_id", "left").withColumn("pending_total", _money(F.col("spent")))
            .select("card_id", "customer_id", "credit_limit", F.col("current_balance").alias("settled_balance"), "pending_total", left.alias("available")))


def decision_reconciliation(txns: DataFrame, rejects: DataFrame, decisions: DataFrame) -> DataFrame:
    """One row: input rows, rejected, pending, declined and distinct ids."""
    inputs = txns.agg(F.count(F.lit(1)).alias("input_rows"),
                      F.countDistinct("transaction_id").alias("distinct_ids"))
    rej = rejects.agg(F.count(F.lit(1)).alias("rejected"))
    dec = decisions.agg(F.sum(F.when(F.col("status") == "pending", 1).otherwise(0)).alias("pending"),
                        F.sum(F.when(F.col("status") == "declined", 1).otherwise(0)).alias("declined"))
    return (inputs.crossJoin(rej).crossJoin(dec)
            .select("input_rows", "rejected", F.coalesce("pending", F.lit(0)).cast("long").alias("pending"),
                    F.coalesce("declined", F.lit(0)).cast("long").alias("declined"), "distinct_ids"))


def preview(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """The n rows with the smallest key (a top-n: each task keeps n, one task merges)."""
    return df.orderBy(F.col(key).asc_nulls_last()).limit(n)


def score_tier_counts(rescored: DataFrame, cards: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Customers and their cards per score change; all six tiers, plus null when present."""
    spark = rescored.sparkSession
    per_customer = cards.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("cards"))
    r = rescored.select("customer_id", "change").join(per_customer, "customer_id", "left")
    counts = r.groupBy("change").agg(F.count(F.lit(1)).alias("n_customers"),
                                     F.coalesce(F.sum("cards"), F.lit(0)).alias("n_cards"))
    tiers = [c for _, c in policy.score_bands] + [policy.top_change]
    names = spark.createDataFrame([(c,) for c in tiers], "change int")
    fixed = (names.join(counts, "change", "left")
             .select("change", F.coalesce("n_customers", F.lit(0)).cast("long").alias("n_customers"),
                     F.coalesce("n_cards", F.lit(0)).cast("long").alias("n_cards")))
    nulls = counts.where(F.col("change").isNull()).select(
        F.col("change").cast("int"), F.col("n_customers").cast("long"), F.col("n_cards").cast("long"))
    return fixed.unionByName(nulls)


def limit_cuts(limits: DataFrame, card_types: DataFrame) -> DataFrame:
    """Cards whose owner's score fell, with old and new limit and two warnings."""
    types = card_types.select("card_type_id", "credit_limit_min")
    cut = limits.where(F.col("change") < 0).join(types, "card_type_id", "left")
    return cut.select("card_id", "customer_id", "change", "old_limit", "new_limit",
                      F.col("current_balance").alias("posted_balance"),
                      (F.col("new_limit") < F.col("current_balance")).alias("below_balance"),
                      (F.col("new_limit") < F.col("credit_limit_min")).alias("below_type_min"))


def idle_cards(cards: DataFrame, totals: DataFrame) -> DataFrame:
    """Cards with no approved line; their posted balance is the opening balance."""
    return (cards.join(totals.select("card_id"), "card_id", "left_anti")
            .select("card_id", "customer_id", "credit_limit", "current_balance"))


def cardless_customers(customers: DataFrame, cards: DataFrame) -> DataFrame:
    """Customers that own no card; settlement drops them."""
    owners = cards.where(F.col("customer_id").isNotNull()).select("customer_id")
    return customers.join(owners, "customer_id", "left_anti").select("customer_id", "name", "credit_score")


def same_card_time_ties(txns: DataFrame) -> DataFrame:
    """(card_id, timestamp) pairs with at least two distinct transaction ids."""
    t = txns.where(F.col("card_id").isNotNull() & F.col("timestamp").isNotNull())
    per_id = t.groupBy("card_id", "timestamp", "transaction_id").agg(F.count(F.lit(1)).alias("copies"))
    g = per_id.groupBy("card_id", "timestamp").agg(
        F.count("transaction_id").alias("n_ids"), F.sum("copies").alias("n_rows"),
        F.min("transaction_id").alias("first_id"), F.max("transaction_id").alias("last_id"))
    return g.where(F.col("n_ids") >= 2).select(
        "card_id", "timestamp", "n_ids", F.col("n_rows").cast("long").alias("n_rows"), "first_id", "last_id")


def settlement_summary(s: Settlement, cards: DataFrame) -> DataFrame:
    """One row of settlement totals."""
    rescored = s.customers_updated.agg(F.count(F.lit(1)).alias("customers_rescored"))
    posted = s.limits.agg(
        F.count(F.lit(1)).alias("cards_posted"),
        F.sum(F.when(F.col("change") < 0, 1).otherwise(0)).alias("cards_cut"),
        F.sum("current_balance").cast("decimal(22,2)").alias("posted_total"))
    idle = idle_cards(cards, s.totals).agg(F.count(F.lit(1)).alias("idle_cards"))
    approved = s.totals.agg(F.sum("total").cast("decimal(22,2)").alias("approved_total"))
    return (rescored.crossJoin(posted).crossJoin(idle).crossJoin(approved)
            .select("customers_rescored", "cards_posted", "idle_cards",
                    F.coalesce("cards_cut", F.lit(0)).cast("long").alias("cards_cut"),
                    "posted_total", "approved_total"))


def stream_card_balances(cards: DataFrame, decisions: DataFrame) -> DataFrame:
    """Per decidable card: opening and final live balance, and decision counts."""
    arrival = F.struct("publish_time", "topic_partition", "msg_offset")
    per_card = decisions.groupBy("card_id").agg(
        F.max_by("pending_balance", arrival).alias("last_balance"),
        F.sum(F.when(F.col("status") == "pending", 1).otherwise(0)).alias("n_pending"),
        F.sum(F.when(F.col("status") == "declined", 1).otherwise(0)).alias("n_declined"))
    c = cards.where(F.col("credit_limit").isNotNull() & F.col("current_balance").isNotNull())
    return (c.join(per_card, "card_id", "left")
            .select("card_id", F.col("current_balance").alias("opening_balance"),
                    F.coalesce("last_balance", "current_balance").alias("final_balance"),
                    F.coalesce("n_pending", F.lit(0)).cast("long").alias("n_pending"),
                    F.coalesce("n_declined", F.lit(0)).cast("long").alias("n_declined")))


def stream_batch_differences(batch: DataFrame, live: DataFrame) -> DataFrame:
    """Ids whose first batch decision and first live decision differ in status or balance."""
    b = batch.groupBy("transaction_id").agg(
        F.min_by(F.struct("card_id", "status", "pending_balance"), F.col("fold_pos")).alias("b"))
    arrival = F.struct("publish_time", "topic_partition", "msg_offset")
    s = live.groupBy("transaction_id").agg(F.min_by(F.struct("status", "pending_balance"), arrival).alias("s"))
    j = b.join(s, "transaction_id", "inner")
    differs = ~(F.col("b.status").eqNullSafe(F.col("s.status"))
                & F.col("b.pending_balance").eqNullSafe(F.col("s.pending_balance")))
    return j.where(differs).select(
        "transaction_id", F.col("b.card_id").alias("card_id"), F.col("b.status").alias("batch_status"),
        F.col("b.pending_balance").alias("batch_balance"), F.col("s.status").alias("stream_status"),
        F.col("s.pending_balance").alias("stream_balance"))


# DuckDB reference SQL over the source tables.
CARDLESS_CUSTOMERS_SQL = """
SELECT customer_id, name, credit_score FROM customers
WHERE customer_id NOT IN (SELECT customer_id FROM cards WHERE customer_id IS NOT NULL)
"""
SAME_CARD_TIME_TIES_SQL = """
SELECT card_id, timestamp, count(DISTINCT transaction_id) AS n_ids, count(*) AS n_rows,
       min(transaction_id) AS first_id, max(transaction_id) AS last_id
FROM card_transactions WHERE card_id IS NOT NULL AND timestamp IS NOT NULL
GROUP BY card_id, timestamp HAVING count(DISTINCT transaction_id) >= 2
"""
MONTHLY_STATEMENTS_SQL = f"""
WITH m AS (
  SELECT card_id, CAST(date_trunc('month', timestamp) AS DATE) AS month,
         coalesce(sum(amount) FILTER (status = 'pending' AND amount > 0), 0) AS purchases,
         coalesce(sum(amount) FILTER (status = 'pending' AND amount <= 0), 0) AS refunds,
         count(*) FILTER (status = 'pending') AS n_pending, count(*) FILTER (status = 'declined') AS n_declined
  FROM ({AUTHORIZE_BATCH_SQL}) GROUP BY ALL
), r AS (
  SELECT m.*, c.current_balance + sum(purchases + refunds) OVER (PARTITION BY m.card_id ORDER BY month NULLS FIRST) AS closing
  FROM m JOIN cards c ON c.card_id = m.card_id
)
SELECT card_id, month, closing - purchases - refunds AS opening_balance, purchases, refunds, closing AS closing_balance, n_pending, n_declined
FROM r
"""
# Copies of a transaction are decided one after another, so the first one passed if any did.
REFUND_RECONCILIATION_SQL = rf"""
WITH d AS (
  SELECT transaction_id, any_value(card_id) AS card_id, any_value(amount) AS amount, max(status) AS status,
         any_value(regexp_replace(related_transaction_id, '^\s+|\s+$', '', 'g')) AS named
  FROM ({AUTHORIZE_BATCH_SQL}) GROUP BY transaction_id
), refunds AS (
  SELECT transaction_id, card_id, amount, CASE WHEN regexp_full_match(named, '[+-]?[0-9]+') THEN TRY_CAST(named AS BIGINT) END AS purchase_id
  FROM d WHERE status = 'pending' AND amount < 0
)
SELECT r.transaction_id, r.card_id, r.amount, r.purchase_id,
       CASE WHEN p.card_id = r.card_id THEN p.amount END AS purchase_amount,
       CASE WHEN p.card_id = r.card_id THEN t.total END AS refunded_total,
       CASE WHEN r.purchase_id IS NULL THEN 'no_reference' WHEN p.card_id IS NULL THEN 'not_found'
            WHEN p.card_id <> r.card_id THEN 'other_card' WHEN p.status = 'declined' THEN 'declined'
            WHEN t.total > p.amount THEN 'too_much' ELSE 'ok' END AS finding
FROM refunds r LEFT JOIN d p ON p.transaction_id = r.purchase_id AND p.amount > 0
LEFT JOIN (SELECT purchase_id, card_id, -sum(amount) AS total FROM refunds GROUP BY ALL) t
  ON t.purchase_id = r.purchase_id AND t.card_id = r.card_id
"""
EVENT_TIME_ORDER_SQL = """
SELECT card_id, row_number() OVER (PARTITION BY card_id ORDER BY timestamp NULLS FIRST, transaction_id) AS card_seq,
       transaction_id, timestamp
FROM card_transactions WHERE card_id IS NOT NULL
"""
NUMERIC_ID_ORDER_SQL = r"""
SELECT row_number() OVER (ORDER BY
         CASE WHEN regexp_full_match(regexp_replace(transaction_id, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
              THEN TRY_CAST(regexp_replace(transaction_id, '^\s+|\s+$', '', 'g') AS BIGINT) END NULLS FIRST,
         transaction_id NULLS FIRST, card_id NULLS FIRST, merchant_name NULLS FIRST, timestamp NULLS FIRST,
         amount NULLS FIRST, location NULLS FIRST, transaction_type NULLS FIRST,
         related_transaction_id NULLS FIRST, status NULLS FIRST, pending_balance NULLS FIRST) AS position,
       transaction_id, card_id, status
FROM stream_transactions
"""
