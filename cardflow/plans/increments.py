"""Settling day by day: each run adds the days since the last one and keeps every version of cards and scores.

Only the cards of customers whose cards moved are settled again, from the
totals that their latest versions carry. Runs write batches of versions, so a
repeated run replaces what it wrote before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardflow.operators.settlement import new_limit, score_change
from cardflow.policy import DEFAULT_POLICY, Policy
from cardflow.streaming.batches import BatchTable

DAY = 86_400


def utc_day(time: Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / DAY).cast("int"))


class Versions:
    """Versions of keyed rows: a row for each key and day on which its state became another."""

    def __init__(self, root: str, key: str, state: list[str]):
        self.table, self.key, self.state = BatchTable(root), key, state

    def latest(self, spark, run: int) -> DataFrame:
        """Each key's state before a run."""
        columns = [c for c in ("total", *self.state) if c != self.key]
        newest = F.max_by(F.struct(*columns), "valid_from").alias("s")
        return self.table.read(spark, range(run)).groupBy(self.key).agg(newest).select(self.key, *[F.col(f"s.{c}").alias(f"old_{c}") for c in columns])

    def add(self, states: DataFrame, run: int) -> None:
        """Write those of the states (key, day, total, old_*) that differ from the one before."""
        each = Window.partitionBy(self.key).orderBy("day")
        before = lambda c: F.when(F.row_number().over(each) == 1, F.col(f"old_{c}")).otherwise(F.lag(c).over(each))
        known = (F.row_number().over(each) > 1) | F.col("old_total").isNotNull()
        same = known
        for c in self.state:
            same = same & F.col(c).eqNullSafe(before(c))
        self.table.write(states.withColumn("_same", same).where("not _same").select(self.key, F.col("day").alias("valid_from"), "total", *self.state), run)

    def read(self, spark) -> DataFrame:
        """All versions with their first and last day; the newest has no last day."""
        after = F.lead("valid_from").over(Window.partitionBy(self.key).orderBy("valid_from"))
        return self.table.read(spark).select(self.key, "valid_from", F.date_sub(after, 1).alias("valid_to"), *self.state)


def settle_days(decisions: DataFrame, first_day, days: tuple, cards: DataFrame, customers: DataFrame, card_versions: Versions,
                score_versions: Versions, run: int, policy: Policy = DEFAULT_POLICY) -> None:
    """Add the days from days[0] up to before days[1] to the versions, as the run with that number (the first is 0).

    decisions are served ones, one for each transaction, with their publish_time.
    Score changes and limit cuts always start from the given cards and customers.
    """
    spark = cards.sparkSession
    owned = cards.select("card_id", "customer_id", F.col("credit_limit").alias("limit"), F.col("current_balance").alias("opening")).join(
        customers.select("customer_id", "credit_score"), "customer_id")
    day = utc_day(F.col("publish_time"))
    new = decisions.where((day >= F.lit(days[0])) & (day < F.lit(days[1]))).withColumn("day", day)
    moves = new.where("status = 'pending'").groupBy("card_id", "day").agg(F.sum("amount").alias("moved"))
    touched = moves.join(owned.select("card_id", "customer_id"), "card_id").select("customer_id", "day")
    if run:
        owned = owned.join(card_versions.latest(spark, run), "card_id", "left")
    else:  # every card has a version from the first day on
        touched = touched.union(owned.select("customer_id", F.lit(first_day).alias("day")))
        owned = owned.withColumns({"old_total": F.lit(None).cast("decimal(22,2)"), "old_credit_limit": F.lit(None), "old_current_balance": F.lit(None)})
    so_far = F.sum(F.coalesce("moved", F.lit(0))).over(Window.partitionBy("card_id").orderBy("day"))
    posted = (touched.distinct().join(owned, "customer_id").join(moves, ["card_id", "day"], "left")
              .withColumn("total", (F.coalesce("old_total", F.lit(0)) + so_far).cast("decimal(22,2)"))
              .withColumn("current_balance", (F.col("opening") + F.col("total")).cast("decimal(12,2)"))).checkpoint()
    change = score_change(F.sum("current_balance"), F.sum("limit"), policy)
    scores = posted.groupBy("customer_id", "day").agg(change.alias("change"), F.first("credit_score").alias("score")).checkpoint()
    card_versions.add(posted.join(scores.select("customer_id", "day", "change"), ["customer_id", "day"])
                      .withColumn("credit_limit", new_limit(F.col("limit"), F.col("change"), policy)), run)
    scores = scores.select("customer_id", "day", F.lit(0).alias("total"), (F.col("score") + F.col("change")).cast("int").alias("credit_score"))
    old = score_versions.latest(spark, run) if run else scores.select("customer_id", F.lit(None).alias("old_total"), F.lit(None).alias("old_credit_score")).distinct()
    score_versions.add(scores.join(old, "customer_id", "left"), run)
