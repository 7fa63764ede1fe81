"""What a card's transactions show one after another: balances in time, retries, region hops and bursts.

Each looks at a row's neighbours in time. Busy cards are split: runs of rows go
through ordering.last_seen, and pairs within an hour meet in time bins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardflow.functions.casts import trim_space
from cardflow.functions.zips import zip_of
from cardflow.operators.authorize import DECISIONS_IN_ORDER_SQL
from cardflow.operators.ordering import last_seen
from cardflow.operators.quality import conform_decision_log

HOUR = 3600
#: Seconds of a bin in which purchases of one card meet.
BIN = 3 * HOUR


def balance_at_times(log: DataFrame, decisions: DataFrame, cards: DataFrame) -> DataFrame:
    """Per card and time asked for in a text decision log: the balance that the card's last decision until then left.

    decisions are those of authorize_history, with their fold_pos. Before a
    card's first decision its opening balance counts.
    """
    asked = (conform_decision_log(log).where(F.col("card_id").isNotNull() & F.col("timestamp").isNotNull())
             .select("card_id", F.col("timestamp").alias("asked_time")).distinct())
    known = decisions.select("card_id", F.col("timestamp").alias("asked_time"), F.lit(0).alias("asks"), "fold_pos",
                             F.struct("pending_balance", "transaction_id").alias("decision"))
    both = known.unionByName(asked.withColumn("asks", F.lit(1)), allowMissingColumns=True)
    answers = last_seen(both, ["card_id"], ["asked_time", "asks", "fold_pos"], "decision", "last").where("asks = 1")
    opening = cards.select("card_id", "current_balance")
    balance = F.when(F.col("last").isNull(), F.col("current_balance")).otherwise(F.col("last.pending_balance"))
    return (answers.join(opening, "card_id", "left")
            .select("card_id", "asked_time", balance.alias("balance"), F.col("last.transaction_id").alias("last_transaction_id")))


def retries_after_decline(decisions: DataFrame, within: str = "24 hours") -> DataFrame:
    """Chains of a declined purchase and smaller tries at the same merchant, each after another decline."""
    first = decisions.groupBy("transaction_id").agg(F.min_by(F.struct(
        "card_id", F.lower(trim_space(F.col("merchant_name"))).alias("merchant"), "timestamp", "amount", "status"), "fold_pos").alias("d"))
    tries = (first.select("transaction_id", "d.*").where("amount > 0 and timestamp is not null and merchant != ''")
             .withColumn("this", F.struct("timestamp", "amount", "status")))
    place = ["card_id", "merchant"], ["timestamp", "transaction_id"]
    tries = last_seen(tries, *place, "this", "previous", before=True)
    again = ((F.col("previous.status") == "declined") & (F.col("previous.amount") > F.col("amount"))
             & (F.col("timestamp") <= F.col("previous.timestamp") + F.expr(f"interval {within}")))
    tries = (tries.withColumn("again", F.coalesce(again, F.lit(False)))
             .withColumn("start", F.when(~F.col("again"), F.struct("transaction_id", "amount"))))
    chained = last_seen(tries, *place, "start", "first").where("again")
    last = F.max_by(F.struct("transaction_id", "amount", "status"), F.struct("timestamp", "transaction_id")).alias("last")
    chains = chained.groupBy("card_id", "first").agg(F.count(F.lit(1)).alias("n_retries"), last)
    return chains.select(F.col("first.transaction_id").alias("first_id"), "card_id", F.col("first.amount").alias("first_amount"), "n_retries",
                         F.col("last.transaction_id").alias("last_id"), F.col("last.amount").alias("last_amount"),
                         (F.col("last.status") == "pending").alias("passed"))


def region_hops(txns: DataFrame, seconds: int = HOUR) -> DataFrame:
    """Purchases with others of the same card in another ZIP region within so many seconds: their count and the nearest.

    Purchases enter every bin of time that they can reach. Within a bin, running
    counts at both ends of a purchase's span tell how many lie in it, and the
    latest purchase of every region tells the nearest, so no pair is made.
    """
    code = zip_of(F.col("location"))
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("timestamp"))
    bought = (txns.where("amount > 0 and card_id is not null and timestamp is not null")
              .select("transaction_id", "card_id", "timestamp", F.substring(code, 1, 1).alias("region"), micros.alias("at"), F.length(code).alias("n"))
              .where(F.col("region").rlike("^[0-9]$") & (F.col("n") >= 5)).drop("n").dropDuplicates(["transaction_id"]))
    reach, width = seconds * 1_000_000, max(BIN, seconds) * 1_000_000
    bin_of = lambda at: F.floor(at / F.lit(width))
    met = bought.withColumn("bin", F.explode(F.sequence(bin_of(F.col("at") - reach), bin_of(F.col("at") + reach))))
    own = F.col("bin") == bin_of(F.col("at"))
    # Each purchase is counted at its own time (edge 0); its span's ends (edges -1 and 1) read the counts before and after.
    edge = F.explode(F.when(own, F.array(F.lit(-1), F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0))))
    marks = met.withColumn("own", own).withColumn("edge", edge).withColumn("mark", F.col("at") + F.col("edge") * reach)
    until = lambda *key: F.count_if(F.col("edge") == 0).over(
        Window.partitionBy("card_id", "bin", *key).orderBy("mark", "edge").rowsBetween(Window.unboundedPreceding, 0))
    others = (marks.withColumn("others", until() - until("region")).where("own and edge != 0")
              .groupBy("transaction_id").agg(F.sum(F.col("others") * F.col("edge")).alias("n_other")))

    digits = [str(d) for d in range(10)]
    sides = []
    for sign in (1, -1):  # the latest purchase before, and the first one after
        span = Window.partitionBy("card_id", "bin").orderBy((F.col("at") * sign).asc()).rangeBetween(Window.unboundedPreceding, 0)
        seen = lambda d: F.max(F.when(F.col("region") == d, F.struct((F.col("at") * sign).alias("at"), (-F.col("transaction_id")).alias("id")))).over(span)
        gap = lambda d: F.when((F.col("region") != d) & F.col(f"seen{d}").isNotNull(), F.struct(
            (F.col("at") * sign - F.col(f"seen{d}.at")).alias("gap"), (-F.col(f"seen{d}.id")).alias("id"), F.lit(d).alias("region")))
        sides.append(met.select("*", *[seen(d).alias(f"seen{d}") for d in digits]).where(own)
                     .select("transaction_id", "card_id", "timestamp", "region", F.least(*map(gap, digits)).alias("near")))
    near = sides[0].union(sides[1]).groupBy("transaction_id").agg(*[F.first(c).alias(c) for c in ("card_id", "timestamp", "region")], F.min("near").alias("near"))
    return near.where(F.col("near.gap") <= reach).join(others, "transaction_id").select(
        "transaction_id", "card_id", "timestamp", "region", "n_other", F.col("near.id").alias("nearest_id"), F.col("near.region").alias("nearest_region"),
        F.floor(F.col("near.gap") / 1_000_000).alias("gap_seconds"))


def spending_bursts(arrived: DataFrame, gap: str = "600 seconds", least: int = 3) -> DataFrame:
    """Runs of at least so many purchases on a card, each within `gap` of the one before.

    arrived has decoded transactions with their arrival; one that was sent again
    counts as it first arrived.
    """
    arrival = F.struct("publish_time", "topic_partition", "msg_offset")
    bought = (arrived.groupBy("transaction_id").agg(F.min_by(F.struct("card_id", "timestamp", "amount"), arrival).alias("t")).select("transaction_id", "t.*")
              .where("amount > 0 and card_id is not null and timestamp is not null").withColumn("time", F.col("timestamp")))
    place = ["card_id"], ["timestamp", "transaction_id"]
    bought = last_seen(bought, *place, "time", "previous", before=True)
    goes_on = F.coalesce(F.col("timestamp") <= F.col("previous") + F.expr(f"interval {gap}"), F.lit(False))
    runs = last_seen(bought.withColumn("start", F.when(~goes_on, F.struct("timestamp", "transaction_id"))), *place, "start", "first")
    return (runs.groupBy("card_id", "first").agg(F.max("timestamp").alias("ended"), F.count(F.lit(1)).alias("n_purchases"), F.sum("amount").alias("total"))
            .where(F.col("n_purchases") >= least)
            .select("card_id", F.col("first.timestamp").alias("started"), "ended", "n_purchases", F.col("total").cast("decimal(22,2)").alias("total")))


# DuckDB reference SQL over the tables card_transactions, cards, customers and stream_transactions.
BALANCE_AT_TIMES_SQL = rf"""
WITH d AS ({DECISIONS_IN_ORDER_SQL}),
q AS (SELECT DISTINCT TRY_CAST(trim(card_id) AS BIGINT) AS card_id, try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') AS asked_time FROM stream_transactions),
a AS (SELECT q.card_id, q.asked_time, max_by(struct_pack(b := d.pending_balance, t := d.transaction_id), d.place) AS last
      FROM q LEFT JOIN d ON d.card_id = q.card_id AND (d.timestamp IS NULL OR d.timestamp <= q.asked_time)
      WHERE q.card_id IS NOT NULL AND q.asked_time IS NOT NULL GROUP BY ALL)
SELECT a.card_id, asked_time, CASE WHEN last IS NULL THEN c.current_balance ELSE last.b END AS balance, last.t AS last_transaction_id
FROM a LEFT JOIN cards c ON c.card_id = a.card_id
"""
RETRY_AFTER_DECLINE_SQL = rf"""
WITH d AS ({DECISIONS_IN_ORDER_SQL}),
p AS (SELECT *, lower(regexp_replace(merchant_name, '^\s+|\s+$', '', 'g')) AS merchant FROM d
      QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY place) = 1),
r AS (SELECT *, coalesce(lag(status) OVER w = 'declined' AND lag(amount) OVER w > amount AND timestamp <= lag(timestamp) OVER w + INTERVAL 24 HOUR, false) AS again
      FROM p WHERE amount > 0 AND timestamp IS NOT NULL AND merchant != ''
      WINDOW w AS (PARTITION BY card_id, merchant ORDER BY timestamp, transaction_id)),
c AS (SELECT *, sum(CASE WHEN again THEN 0 ELSE 1 END) OVER (PARTITION BY card_id, merchant ORDER BY timestamp, transaction_id) AS chain FROM r)
SELECT first(transaction_id ORDER BY place), card_id, first(amount ORDER BY place), count(*) - 1, last(transaction_id ORDER BY place),
       last(amount ORDER BY place), last(status ORDER BY place) = 'pending'
FROM c GROUP BY card_id, merchant, chain HAVING count(*) > 1
"""
REGION_HOPS_SQL = r"""
WITH p AS (SELECT DISTINCT transaction_id, card_id, timestamp, left(regexp_extract(location, '(\S+)\s*$', 1), 1) AS region
           FROM card_transactions
           WHERE amount > 0 AND card_id IS NOT NULL AND timestamp IS NOT NULL AND regexp_matches(location, '(^|\s)[0-9]\S{4,}\s*$')),
m AS (SELECT a.*, b.transaction_id AS other, b.region AS other_region, abs(epoch_us(a.timestamp) - epoch_us(b.timestamp)) AS gap
      FROM p a JOIN p b ON a.card_id = b.card_id AND a.region != b.region AND b.timestamp BETWEEN a.timestamp - INTERVAL 1 HOUR AND a.timestamp + INTERVAL 1 HOUR)
SELECT transaction_id, card_id, timestamp, region, count(*), first(other ORDER BY gap, other), first(other_region ORDER BY gap, other), min(gap) // 1000000
FROM m GROUP BY transaction_id, card_id, timestamp, region
"""
