"""Settlement: post approved amounts, re-score customers, cut limits.

Approved amounts are summed per card (map-side partial aggregation keeps a
busy card cheap), added to the opening balances, and summed again per
customer to a utilization percent over the pre-cut limits. The utilization
sets a score change, and a fall in score cuts every card of the customer by
5, 10 or 15 percent, rounded to a multiple of 100 with halves to even.
Every step is a native expression, so the plan has no Python node.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.functions.casts import text_to_cents_decimal, text_to_long
from cardflow.policy import DEFAULT_POLICY, Policy
from cardflow.schemas import DECISION_LOG_COLUMNS

CARD_COLUMNS = ["card_id", "customer_id", "card_type_id", "card_number", "expiration_date",
                "credit_limit", "current_balance", "issue_date"]
CUSTOMER_COLUMNS = ["customer_id", "name", "phone_number", "address", "email", "credit_score",
                    "annual_income"]


def approve_pending(log: DataFrame) -> DataFrame:
    """Rewrite status 'pending' (exactly) to 'approved'; every other value stays."""
    status = F.when(F.col("status") == "pending", F.lit("approved")).otherwise(F.col("status"))
    return log.select(*[status.alias(c) if c == "status" else F.col(c) for c in DECISION_LOG_COLUMNS])


def approved_transactions(log: DataFrame) -> DataFrame:
    """Log lines that count as approved once pending lines are approved."""
    return approve_pending(log).where(F.col("status") == "approved")


def approved_log_amounts(log: DataFrame) -> DataFrame:
    """card_id, amount of approved log lines, cast from text; uncastable lines drop out."""
    return (approved_transactions(log)
            .select(text_to_long(F.col("card_id")).alias("card_id"),
                    text_to_cents_decimal(F.col("amount")).alias("amount"))
            .where(F.col("card_id").isNotNull() & F.col("amount").isNotNull()))


def pending_decision_amounts(decisions: DataFrame) -> DataFrame:
    """card_id, amount of typed decisions that moved a balance (status 'pending')."""
    return decisions.where(F.col("status") == "pending").select("card_id", "amount")


def card_totals(amounts: DataFrame) -> DataFrame:
    """Signed sum and count of approved amounts per card."""
    return amounts.groupBy("card_id").agg(F.sum("amount").alias("total"),
                                         F.count(F.lit(1)).alias("n_lines"))


def post_balances(cards: DataFrame, totals: DataFrame) -> DataFrame:
    """Cards with current_balance replaced by opening balance + approved total; a balance that does not fit raises."""
    t = totals.select("card_id", "total")
    posted_total = F.coalesce(F.col("total"), F.lit(0).cast("decimal(22,2)"))
    balance = (F.col("current_balance") + posted_total).cast("decimal(12,2)")
    return (cards.join(t, "card_id", "left")
            .select(*[balance.alias(c) if c == "current_balance" else F.col(c) for c in CARD_COLUMNS],
                    posted_total.cast("decimal(22,2)").alias("posted_total")))


def customer_utilization(posted: DataFrame) -> DataFrame:
    """Per card owner: summed posted balances, summed limits and utilization percent."""
    agg = posted.groupBy("customer_id").agg(F.sum("current_balance").alias("bal"),
                                            F.sum("credit_limit").alias("lim"))
    pct = F.when(F.col("lim") != 0, F.col("bal").cast("double") / F.col("lim").cast("double") * 100)
    return agg.select("customer_id", "bal", "lim", pct.alias("pct"))


def score_change(bal, lim, policy: Policy = DEFAULT_POLICY):
    """Score change by the exact ratio bal / lim; null when lim is null or 0 or bal is null."""
    usable = lim.isNotNull() & (lim != 0) & bal.isNotNull()
    expr = None
    for bound, change in policy.score_bands:
        test = bal * 100 <= lim * bound
        expr = F.when(test, F.lit(change)) if expr is None else expr.when(test, F.lit(change))
    expr = expr.otherwise(F.lit(policy.top_change))
    return F.when(usable, expr).cast("int")


def score_adjustment(utilization: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return utilization.withColumn("change", score_change(F.col("bal"), F.col("lim"), policy))


def rescore_customers(customers: DataFrame, adjustments: DataFrame) -> DataFrame:
    """Customers with at least one card, with old score, change and new score."""
    a = adjustments.where(F.col("customer_id").isNotNull()).select("customer_id", "change")
    return (customers.join(a, "customer_id", "inner")
            .withColumn("old_score", F.col("credit_score"))
            .withColumn("new_score", (F.col("credit_score") + F.col("change")).cast("int")))


def card_score_change(posted: DataFrame, rescored: DataFrame) -> DataFrame:
    """Posted cards of known owners, each with the owner's score change."""
    return posted.join(rescored.select("customer_id", "change"), "customer_id", "inner")


def new_limit(credit_limit, change, policy: Policy = DEFAULT_POLICY):
    """Cut limit for a fall in score, rounded half to even; unchanged otherwise."""
    expr = None
    for bound, factor in policy.limit_cuts:
        test = change <= bound
        cut = F.bround(credit_limit * F.lit(factor).cast("decimal(3,2)"), policy.limit_round_scale)
        expr = F.when(test, cut) if expr is None else expr.when(test, cut)
    mild = F.bround(credit_limit * F.lit(policy.mild_factor).cast("decimal(3,2)"), policy.limit_round_scale)
    expr = expr.when(change < 0, mild)
    return F.when(change.isNotNull() & (change < 0), expr).otherwise(credit_limit).try_cast("decimal(12,2)")


def limit_adjustment(changes: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    return (changes.withColumn("old_limit", F.col("credit_limit"))
            .withColumn("new_limit", new_limit(F.col("credit_limit"), F.col("change"), policy)))


def cards_updated(adjusted: DataFrame) -> DataFrame:
    """The eight card columns with posted balances and cut limits."""
    return adjusted.select(*[F.col("new_limit").alias(c) if c == "credit_limit" else F.col(c)
                             for c in CARD_COLUMNS])


def customers_updated(rescored: DataFrame) -> DataFrame:
    """The seven customer columns with the new score in place of the old."""
    return rescored.select(*[F.col("new_score").alias(c) if c == "credit_score" else F.col(c)
                             for c in CUSTOMER_COLUMNS])


@dataclass
class Settlement:
    totals: DataFrame
    posted: DataFrame
    utilization: DataFrame
    adjustments: DataFrame
    rescored: DataFrame
    card_changes: DataFrame
    limits: DataFrame
    cards_updated: DataFrame
    customers_updated: DataFrame


def settle(amounts: DataFrame, cards: DataFrame, customers: DataFrame,
           policy: Policy = DEFAULT_POLICY, materialize=None) -> Settlement:
    """Settle approved amounts (card_id, amount) against the input cards and customers.

    materialize(df, name), when given, writes the card totals and posted
    cards once so that the three results do not recompute them.
    """
    totals = card_totals(amounts)
    if materialize is not None:
        totals = materialize(totals, "card_totals")
    posted = post_balances(cards, totals)
    if materialize is not None:
        posted = materialize(posted, "posted_cards")
    utilization = customer_utilization(posted)
    adjustments = score_adjustment(utilization, policy)
    rescored = rescore_customers(customers, adjustments)
    changes = card_score_change(posted, rescored)
    limits = limit_adjustment(changes, policy)
    return Settlement(totals, posted, utilization, adjustments, rescored, changes, limits,
                      cards_updated(limits), customers_updated(rescored))


def settle_log(log: DataFrame, cards: DataFrame, customers: DataFrame,
               policy: Policy = DEFAULT_POLICY, materialize=None) -> Settlement:
    """Settle a text decision log: pending and approved lines count."""
    return settle(approved_log_amounts(log), cards, customers, policy, materialize)


# DuckDB reference SQL of settlement over the tables stream_transactions,
# cards and customers. One template, with the approved amounts as a
# subquery, gives every step's result.
_TRIM = r"regexp_replace({0}, '^\s+|\s+$', '', 'g')"
LOG_APPROVED_AMOUNTS_SQL = (
    "SELECT CASE WHEN regexp_full_match(" + _TRIM.format("card_id") + r", '[+-]?[0-9]+') "
    "THEN TRY_CAST(" + _TRIM.format("card_id") + " AS BIGINT) END AS card_id, "
    "CASE WHEN regexp_full_match(" + _TRIM.format("amount") + r", '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') "
    "THEN TRY_CAST(round(TRY_CAST(" + _TRIM.format("amount") + " AS DECIMAL(38,18)), 2) AS DECIMAL(12,2)) END "
    "AS amount FROM stream_transactions WHERE status IN ('pending', 'approved')"
)


def settlement_sql(amounts_sql: str, final: str) -> str:
    """DuckDB query: settlement CTEs over the given approved amounts, then `final`."""
    return f"""
WITH amounts AS ({amounts_sql}),
totals AS (
  SELECT card_id, sum(amount) AS total, count(*) AS n_lines FROM amounts
  WHERE card_id IS NOT NULL AND amount IS NOT NULL GROUP BY card_id
),
posted AS (
  SELECT c.card_id, c.customer_id, c.card_type_id, c.card_number, c.expiration_date, c.credit_limit,
         CAST(c.current_balance + coalesce(t.total, 0) AS DECIMAL(12,2)) AS current_balance, c.issue_date,
         CAST(coalesce(t.total, 0) AS DECIMAL(22,2)) AS posted_total
  FROM cards c LEFT JOIN totals t ON t.card_id = c.card_id
),
util AS (
  SELECT customer_id, sum(current_balance) AS bal, sum(credit_limit) AS lim,
         CASE WHEN sum(credit_limit) <> 0
              THEN CAST(sum(current_balance) AS DOUBLE) / CAST(sum(credit_limit) AS DOUBLE) * 100 END AS pct
  FROM posted GROUP BY customer_id
),
adj AS (
  SELECT *, CAST(CASE WHEN lim IS NULL OR lim = 0 OR bal IS NULL THEN NULL
              WHEN bal * 100 <= lim * 10 THEN 15 WHEN bal * 100 <= lim * 20 THEN 10
              WHEN bal * 100 <= lim * 30 THEN 5 WHEN bal * 100 <= lim * 50 THEN -5
              WHEN bal * 100 <= lim * 70 THEN -15 ELSE -25 END AS INTEGER) AS change
  FROM util
),
rescored AS (
  SELECT u.*, u.credit_score AS old_score, a.change, u.credit_score + a.change AS new_score
  FROM customers u JOIN adj a ON a.customer_id = u.customer_id
),
changes AS (
  SELECT p.*, r.change FROM posted p JOIN rescored r ON r.customer_id = p.customer_id
),
limits AS (
  SELECT *, credit_limit AS old_limit,
         CAST(CASE WHEN change IS NULL OR change >= 0 THEN credit_limit
                   WHEN change <= -20 THEN round_even(credit_limit * 0.85, -2)
                   WHEN change <= -10 THEN round_even(credit_limit * 0.90, -2)
                   ELSE round_even(credit_limit * 0.95, -2) END AS DECIMAL(12,2)) AS new_limit
  FROM changes
)
{final}
"""


CARDS_UPDATED_FINAL = ("SELECT card_id, customer_id, card_type_id, card_number, expiration_date, "
                       "new_limit AS credit_limit, current_balance, issue_date FROM limits")
CUSTOMERS_UPDATED_FINAL = ("SELECT customer_id, name, phone_number, address, email, new_score AS credit_score, "
                           "annual_income FROM rescored")

APPROVE_PENDING_SQL = """
SELECT transaction_id, card_id, merchant_name, timestamp, amount, location, transaction_type,
       related_transaction_id, CASE WHEN status = 'pending' THEN 'approved' ELSE status END AS status,
       pending_balance
FROM stream_transactions
"""
APPROVED_TRANSACTIONS_SQL = f"SELECT * FROM ({APPROVE_PENDING_SQL}) WHERE status = 'approved'"
CARD_TOTALS_SQL = settlement_sql(LOG_APPROVED_AMOUNTS_SQL, "SELECT card_id, total, n_lines FROM totals")
POST_BALANCES_SQL = settlement_sql(LOG_APPROVED_AMOUNTS_SQL, "SELECT * FROM posted")
CUSTOMER_UTILIZATION_SQL = settlement_sql(LOG_APPROVED_AMOUNTS_SQL, "SELECT customer_id, bal, lim, pct FROM util")
SCORE_ADJUSTMENT_SQL = settlement_sql(LOG_APPROVED_AMOUNTS_SQL,
                                      "SELECT customer_id, bal, lim, pct, change FROM adj")
RESCORE_CUSTOMERS_SQL = settlement_sql(LOG_APPROVED_AMOUNTS_SQL,
                                       "SELECT customer_id, old_score, change, new_score FROM rescored")
CARD_SCORE_CHANGE_SQL = settlement_sql(
    LOG_APPROVED_AMOUNTS_SQL, "SELECT card_id, customer_id, credit_limit, current_balance, change FROM changes")
LIMIT_ADJUSTMENT_SQL = settlement_sql(LOG_APPROVED_AMOUNTS_SQL,
                                      "SELECT card_id, change, old_limit, new_limit FROM limits")
CARDS_UPDATED_SQL = settlement_sql(LOG_APPROVED_AMOUNTS_SQL, CARDS_UPDATED_FINAL)
CUSTOMERS_UPDATED_SQL = settlement_sql(LOG_APPROVED_AMOUNTS_SQL, CUSTOMERS_UPDATED_FINAL)
RESULT_PREVIEW_SQL = settlement_sql(LOG_APPROVED_AMOUNTS_SQL, CARDS_UPDATED_FINAL + " ORDER BY card_id LIMIT 5")
IDLE_CARDS_SQL = settlement_sql(
    LOG_APPROVED_AMOUNTS_SQL,
    "SELECT card_id, customer_id, credit_limit, current_balance FROM cards "
    "WHERE card_id NOT IN (SELECT card_id FROM totals)")
LIMIT_CUTS_SQL = settlement_sql(
    LOG_APPROVED_AMOUNTS_SQL,
    "SELECT l.card_id, l.customer_id, l.change, l.old_limit, l.new_limit, l.current_balance AS posted_balance, "
    "l.new_limit < l.current_balance AS below_balance, l.new_limit < t.credit_limit_min AS below_type_min "
    "FROM limits l LEFT JOIN credit_card_types t ON t.card_type_id = l.card_type_id WHERE l.change < 0")
SCORE_TIER_COUNTS_SQL = settlement_sql(
    LOG_APPROVED_AMOUNTS_SQL,
    "SELECT t.change, count(r.customer_id) AS n_customers, coalesce(sum(k.n), 0) AS n_cards "
    "FROM (SELECT unnest([15, 10, 5, -5, -15, -25]) AS change) t "
    "LEFT JOIN rescored r ON r.change = t.change "
    "LEFT JOIN (SELECT customer_id, count(*) AS n FROM cards GROUP BY customer_id) k "
    "ON k.customer_id = r.customer_id GROUP BY t.change "
    "UNION ALL SELECT NULL, count(*), coalesce(sum(k.n), 0) FROM rescored r "
    "LEFT JOIN (SELECT customer_id, count(*) AS n FROM cards GROUP BY customer_id) k "
    "ON k.customer_id = r.customer_id WHERE r.change IS NULL HAVING count(*) > 0")
SETTLEMENT_SUMMARY_SQL = settlement_sql(
    LOG_APPROVED_AMOUNTS_SQL,
    "SELECT (SELECT count(*) FROM rescored) AS customers_rescored, (SELECT count(*) FROM limits) AS cards_posted, "
    "(SELECT count(*) FROM cards WHERE card_id NOT IN (SELECT card_id FROM totals)) AS idle_cards, "
    "(SELECT count(*) FROM limits WHERE change < 0) AS cards_cut, "
    "(SELECT sum(current_balance) FROM limits) AS posted_total, (SELECT sum(total) FROM totals) AS approved_total")
