"""Card profiles and the balance-independent screens of authorization.

The amount and location tests do not depend on the running balance, so they
are plain columns computed before the sequential fold; only the limit test
needs the fold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.functions.zips import location_ok, zip_of
from cardflow.policy import DEFAULT_POLICY, Policy
from cardflow.schemas import TRANSACTION_COLUMNS


def home_zips(customers: DataFrame) -> DataFrame:
    """customer_id, home_zip: the last token of each customer's address."""
    return customers.select("customer_id", zip_of(F.col("address")).alias("home_zip"))


def card_profile(cards: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per card: owner, owner's home ZIP, limit and opening balance."""
    owners = home_zips(customers).where(F.col("customer_id").isNotNull())
    return (cards.select("card_id", "customer_id", "credit_limit",
                         F.col("current_balance").alias("opening_balance"))
            .join(owners, "customer_id", "left")
            .select("card_id", "customer_id", "home_zip", "credit_limit", "opening_balance"))


def enrich_transactions(txns: DataFrame, profile: DataFrame) -> DataFrame:
    """Transactions whose card exists, with the card profile and merchant ZIP."""
    return (txns.join(profile.drop("customer_id"), "card_id", "inner")
            .select(*TRANSACTION_COLUMNS, zip_of(F.col("location")).alias("merchant_zip"),
                    "home_zip", "credit_limit", "opening_balance"))


def too_big(amount, credit_limit, policy: Policy = DEFAULT_POLICY):
    """abs(amount) is at least 1/divisor of the limit (exact decimals)."""
    return F.abs(amount) * policy.amount_limit_divisor >= credit_limit


def reject_reason(card_known, amount, credit_limit, opening_balance):
    """First failing check of a row the authorizer cannot decide, else null."""
    return (F.when(~F.coalesce(card_known, F.lit(False)), F.lit("no_card"))
            .when(amount.isNull(), F.lit("no_amount"))
            .when(credit_limit.isNull(), F.lit("no_limit"))
            .when(opening_balance.isNull(), F.lit("no_balance")))


def attach_profile(txns: DataFrame, profile: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Every transaction with its profile, screens and reject reason (left join)."""
    prof = profile.drop("customer_id").withColumn("_known", F.lit(True))
    t = txns.join(prof, "card_id", "left")
    t = t.withColumn("merchant_zip", zip_of(F.col("location")))
    t = t.withColumn("reason", reject_reason(F.col("_known"), F.col("amount"),
                                             F.col("credit_limit"), F.col("opening_balance")))
    applies = lambda rule: F.lit(rule in policy.rules)
    t = t.withColumn("too_big", applies("amount") & too_big(F.col("amount"), F.col("credit_limit"), policy))
    t = t.withColumn("too_far", applies("location") & ~location_ok(F.col("home_zip"), F.col("merchant_zip"), policy))
    return t.drop("_known")


# DuckDB reference SQL over the tables customers, cards and card_transactions.
_ZIP = r"nullif(regexp_extract({0}, '(\S+)\s*$', 1), '')"
EXTRACT_ZIP_SQL = f"SELECT customer_id, {_ZIP.format('address')} AS home_zip FROM customers"
CARD_PROFILE_SQL = f"""
SELECT c.card_id, c.customer_id, {_ZIP.format('u.address')} AS home_zip, c.credit_limit,
       c.current_balance AS opening_balance
FROM cards c LEFT JOIN customers u ON u.customer_id = c.customer_id
"""
ENRICH_TRANSACTIONS_SQL = f"""
SELECT t.*, {_ZIP.format('t.location')} AS merchant_zip, p.home_zip, p.credit_limit, p.opening_balance
FROM card_transactions t JOIN ({CARD_PROFILE_SQL}) p ON p.card_id = t.card_id
"""
AMOUNT_SCREEN_SQL = """
SELECT t.transaction_id, t.card_id, t.amount, c.credit_limit, abs(t.amount) * 2 >= c.credit_limit AS too_big
FROM card_transactions t JOIN cards c ON c.card_id = t.card_id
"""
LOCATION_SCREEN_SQL = f"""
SELECT transaction_id, card_id, home_zip, merchant_zip,
       NOT coalesce(length(home_zip) >= 5 AND length(merchant_zip) >= 5
                    AND left(home_zip, 1) = left(merchant_zip, 1), false) AS too_far
FROM ({ENRICH_TRANSACTIONS_SQL})
"""
DECISION_REJECTS_SQL = """
SELECT t.*, CASE WHEN c.card_id IS NULL THEN 'no_card' WHEN t.amount IS NULL THEN 'no_amount'
                 WHEN c.credit_limit IS NULL THEN 'no_limit' WHEN c.current_balance IS NULL THEN 'no_balance'
            END AS reason
FROM card_transactions t LEFT JOIN cards c ON c.card_id = t.card_id
WHERE c.card_id IS NULL OR t.amount IS NULL OR c.credit_limit IS NULL OR c.current_balance IS NULL
"""
