"""Batch authorization of a stored transaction history.

Rows that cannot be decided (unknown card, missing amount, limit or opening
balance) are set aside with a reason. The others are decided per card in
(timestamp, transaction_id) order, nulls first, starting from the card's
current balance: declined when the amount is at least half the limit, when
the location test fails, or when the balance would go over the limit;
otherwise pending, and the balance moves. Money is exact (integer cents).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardflow.operators import fold
from cardflow.operators.screening import attach_profile, card_profile
from cardflow.policy import DEFAULT_POLICY, Policy
from cardflow.schemas import TRANSACTION_COLUMNS

#: Cents that no balance reaches.
NO_LIMIT = 1 << 62
ORDER_COLUMNS = ["card_id", "timestamp", "transaction_id"]


@dataclass
class Authorization:
    decisions: DataFrame  # transaction columns, status, pending_balance, too_big, too_far, fold_pos
    rejects: DataFrame    # transaction columns, reason


def cents(c):
    return (c * 100).cast("long")


def from_cents(c):
    return (c.cast("decimal(20,0)") / 100).cast("decimal(12,2)")


def order_for_fold(prepared: DataFrame, num_chunks: int | None = None, order_columns: list[str] | None = None) -> DataFrame:
    """The rows checkpointed in fold order, each partition a chunk with its number.

    Rows are range-partitioned on card_id and the order columns, so busy
    cards are split over several tasks.
    """
    order = order_columns or ORDER_COLUMNS
    n = num_chunks or int(prepared.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (prepared.repartitionByRange(n, *order).sortWithinPartitions(*order)
               .withColumn("chunk", F.spark_partition_id()))
    return ordered.checkpoint(eager=True)


def fold_ordered(ordered: DataFrame) -> DataFrame:
    """Run the per-card balance fold over rows of order_for_fold, whose chunks are stitched exactly (see fold)."""
    spark = ordered.sparkSession
    narrow = ordered.select("chunk", "card_id", "amount_c", "limit_c", "open_c", "screened")
    summaries = [r.asDict() for r in narrow.mapInArrow(fold.summarize_chunks, fold.SUMMARY_SCHEMA).collect()]

    def exact_end(requests):
        ends = narrow.mapInArrow(fold.first_segment_ends(requests), "chunk int, card_id long, end_c long")
        # A chunk is a partition, so only the asked ones are read, however large the table is.
        rows = spark.sparkContext.runJob(ends.rdd, list, sorted(requests))
        return {r["chunk"]: r["end_c"] for r in rows}

    starts = fold.resolve_starts(summaries, exact_end)
    out_schema = T.StructType(ordered.schema.fields + [
        T.StructField("approved", T.BooleanType()), T.StructField("bal_c", T.LongType())])
    return ordered.mapInArrow(fold.fold_chunks(starts), out_schema)


def fold_balances(prepared: DataFrame, num_chunks: int | None = None,
                  order_columns: list[str] | None = None) -> DataFrame:
    """Order rows carrying amount_c, limit_c, open_c, screened and run the per-card balance fold over them.

    Adds approved (boolean) and bal_c (balance after the row, in cents).
    """
    return fold_ordered(order_for_fold(prepared, num_chunks, order_columns))


def prepare_for_fold(screened: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Adds the integer-cent columns the fold reads."""
    limit = cents(F.col("credit_limit")) if "limit" in policy.rules else F.lit(NO_LIMIT)
    return (screened
            .withColumn("amount_c", cents(F.col("amount")))
            .withColumn("limit_c", limit)
            .withColumn("open_c", cents(F.col("opening_balance")))
            .withColumn("screened", F.col("too_big") | F.col("too_far")))


def decisions_from_fold(folded: DataFrame, keep: list[str]) -> DataFrame:
    status = F.when(F.col("approved"), F.lit("pending")).otherwise(F.lit("declined"))
    # fold_pos follows the fold order: partitions are key ranges, rows are sorted within them.
    return folded.select(*keep, status.alias("status"),
                         from_cents(F.col("bal_c")).alias("pending_balance"), "too_big", "too_far",
                         F.monotonically_increasing_id().alias("fold_pos"))


@dataclass
class History:
    """A stored history in fold order, to be decided under any of its policy's rules."""

    ordered: DataFrame
    rejects: DataFrame

    def decide(self, rules: frozenset, keep: list[str] = TRANSACTION_COLUMNS) -> DataFrame:
        """The decisions when only these rules count, with the columns to keep."""
        ignored = lambda rule, column, instead: F.col(column) if rule in rules else F.lit(instead).alias(column)
        rows = self.ordered.select(*dict.fromkeys(["card_id", *keep]), "chunk", "amount_c", "open_c", ignored("limit", "limit_c", NO_LIMIT),
                                   ignored("amount", "too_big", False), ignored("location", "too_far", False))
        return decisions_from_fold(fold_ordered(rows.withColumn("screened", F.col("too_big") | F.col("too_far"))), keep)


def order_history(txns: DataFrame, cards: DataFrame, customers: DataFrame,
                  policy: Policy = DEFAULT_POLICY, num_chunks: int | None = None) -> History:
    """Screen the stored transactions and put the decidable ones in fold order; set the rest aside."""
    t = attach_profile(txns, card_profile(cards, customers), policy)
    rejects = t.where(F.col("reason").isNotNull()).select(*TRANSACTION_COLUMNS, "reason")
    decidable = prepare_for_fold(t.where(F.col("reason").isNull()), policy).select(
        *TRANSACTION_COLUMNS, "too_big", "too_far", "amount_c", "limit_c", "open_c")
    return History(order_for_fold(decidable, num_chunks), rejects)


def authorize_history(txns: DataFrame, cards: DataFrame, customers: DataFrame,
                      policy: Policy = DEFAULT_POLICY, num_chunks: int | None = None) -> Authorization:
    """Decide every decidable stored transaction; set the rest aside."""
    history = order_history(txns, cards, customers, policy, num_chunks)
    return Authorization(history.decide(policy.rules), history.rejects)


def decision_table(auth: Authorization) -> DataFrame:
    """The decisions with the eight transaction columns, status and pending_balance."""
    return auth.decisions.select(*TRANSACTION_COLUMNS, "status", "pending_balance")



# DuckDB reference for authorize_batch: the same fold as a recursive query
# over the tables card_transactions, cards and customers. `place` numbers a card's decisions.
DECISIONS_IN_ORDER_SQL = r"""
WITH RECURSIVE prof AS (
  SELECT c.card_id, c.credit_limit, c.current_balance,
         nullif(regexp_extract(u.address, '(\S+)\s*$', 1), '') AS home_zip
  FROM cards c LEFT JOIN customers u ON u.customer_id = c.customer_id
), e AS (
  SELECT t.transaction_id, t.card_id, t.merchant_name, t.timestamp, t.amount, t.location,
         t.transaction_type, t.related_transaction_id, p.credit_limit,
         abs(t.amount) * 2 >= p.credit_limit
           OR NOT coalesce(length(p.home_zip) >= 5
                           AND length(nullif(regexp_extract(t.location, '(\S+)\s*$', 1), '')) >= 5
                           AND left(p.home_zip, 1)
                               = left(nullif(regexp_extract(t.location, '(\S+)\s*$', 1), ''), 1), false)
           AS screened,
         row_number() OVER (PARTITION BY t.card_id
                            ORDER BY t.timestamp NULLS FIRST, t.transaction_id) AS rn
  FROM card_transactions t JOIN prof p ON p.card_id = t.card_id
  WHERE t.amount IS NOT NULL AND p.credit_limit IS NOT NULL AND p.current_balance IS NOT NULL
), f AS (
  SELECT p.card_id, 0::BIGINT AS rn, p.current_balance::DECIMAL(18,2) AS bal, NULL::VARCHAR AS status
  FROM prof p WHERE p.card_id IN (SELECT card_id FROM e)
  UNION ALL
  SELECT e.card_id, e.rn,
         CASE WHEN e.screened OR f.bal + e.amount > e.credit_limit THEN f.bal ELSE f.bal + e.amount END,
         CASE WHEN e.screened OR f.bal + e.amount > e.credit_limit THEN 'declined' ELSE 'pending' END
  FROM f JOIN e ON e.card_id = f.card_id AND e.rn = f.rn + 1
)
SELECT e.transaction_id, e.card_id, e.merchant_name, e.timestamp, e.amount, e.location,
       e.transaction_type, e.related_transaction_id, f.status,
       CAST(f.bal AS DECIMAL(12,2)) AS pending_balance, f.rn AS place
FROM f JOIN e ON e.card_id = f.card_id AND e.rn = f.rn
"""
AUTHORIZE_BATCH_SQL = f"SELECT * EXCLUDE (place) FROM ({DECISIONS_IN_ORDER_SQL})"

