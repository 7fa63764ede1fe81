"""Authorization boundary cases, chunking independence and the live/batch law."""

from __future__ import annotations

import datetime
import decimal

import pytest
from pyspark.sql import functions as F

from cardflow.operators import fold
from cardflow import jobs
from cardflow.operators.authorize import authorize_history, decision_table, fold_balances
from cardflow.schemas import CARDS, CUSTOMERS, TRANSACTIONS
from cardflow.sources.tables import SourceTables

D = decimal.Decimal
T0 = datetime.datetime(2026, 1, 5, 12, 0, 0)

# Invented cards: limit 1000.00, owner ZIP 11513, opening balances per card.
OPENING = {1: "100.00", 2: "1200.00", 3: "10.00", 4: "300.04", 5: "400.00"}
# (id, card, amount, merchant ZIP, expected status, expected balance)
CASES = [
    (1, 1, "500.00", "11513", "declined", "100.00"),
    (2, 1, "499.99", "19999", "pending", "599.99"),
    (3, 1, "10.00", "21513", "declined", "599.99"),
    (4, 1, "10.00", "1151", "declined", "599.99"),
    (5, 1, "400.02", "11513", "declined", "599.99"),
    (6, 1, "400.01", "11513-1234", "pending", "1000.00"),
    (7, 1, "-500.00", "11513", "declined", "1000.00"),
    (8, 1, "-499.99", "1ABCD", "pending", "500.01"),
    (9, 1, "0.00", "11513", "pending", "500.01"),
    (10, 2, "-100.00", "11513", "declined", "1200.00"),
    (11, 2, "-200.00", "11513", "pending", "1000.00"),
    (12, 3, "-50.00", "11513", "pending", "-40.00"),
    (13, 4, "350.10", "11513", "pending", "650.14"),
    (14, 4, "349.86", "11513", "pending", "1000.00"),
    (99, 5, "400.00", "11513", "pending", "800.00"),
    (100, 5, "300.00", "11513", "declined", "800.00"),
]


def _inputs(spark):
    customers = spark.createDataFrame(
        [(1, "A Holder", None, "1 Main St, Town, QB 11513\t ", None, 700, None)], CUSTOMERS)
    cards = spark.createDataFrame(
        [(c, 1, 1, f"0000-{c}", "01/30", D("1000.00"), D(b), "2024-01-01") for c, b in OPENING.items()], CARDS)
    txns = spark.createDataFrame(
        [(i, c, "Shop", T0, D(a), f"9 Side Rd, Town, QB {z}", "purchase", None) for i, c, a, z, _, _ in CASES],
        TRANSACTIONS)
    return txns, cards, customers


@pytest.mark.parametrize("chunks", [1, 3, 16])
def test_boundary_cases(spark, chunks):
    txns, cards, customers = _inputs(spark)
    got = {r["transaction_id"]: (r["status"], r["pending_balance"])
           for r in decision_table(authorize_history(txns, cards, customers, num_chunks=chunks)).collect()}
    assert got == {i: (s, D(b)) for i, _, _, _, s, b in CASES}


def test_rejects_and_decisions_cover_the_input(spark):
    txns, cards, customers = _inputs(spark)
    extra = spark.createDataFrame([
        (200, 77, "Shop", T0, D("1.00"), "QB 11513", "purchase", None),   # unknown card
        (201, None, "Shop", T0, D("1.00"), "QB 11513", "purchase", None),  # no card
        (202, 1, "Shop", T0, None, "QB 11513", "purchase", None),          # no amount
        (203, 1, "Shop", None, D("1.00"), None, "purchase", None),         # no location: declined
    ], TRANSACTIONS)
    a = authorize_history(txns.unionByName(extra), cards, customers, num_chunks=4)
    reasons = {r["transaction_id"]: r["reason"] for r in a.rejects.collect()}
    assert reasons == {200: "no_card", 201: "no_card", 202: "no_amount"}
    decided = {r["transaction_id"]: r["status"] for r in a.decisions.collect()}
    assert decided[203] == "declined" and len(decided) == len(CASES) + 1


def test_busy_card_split_over_chunks_matches_one_chunk(spark, sf001):
    t = SourceTables(spark, sf001)
    cols = ["transaction_id", "status", "pending_balance"]
    one = authorize_history(t.card_transactions, t.cards, t.customers, num_chunks=1).decisions.select(cols)
    many = authorize_history(t.card_transactions, t.cards, t.customers, num_chunks=48).decisions.select(cols)
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, many.collect()))


def test_each_card_ends_at_opening_plus_pending(spark, sf001):
    t = SourceTables(spark, sf001)
    d = authorize_history(t.card_transactions, t.cards, t.customers).decisions
    last = d.groupBy("card_id").agg(F.max_by("pending_balance", "fold_pos").alias("last"),
                                    F.sum(F.when(F.col("status") == "pending", F.col("amount"))).alias("moved"))
    check = last.join(t.cards.select("card_id", "current_balance"), "card_id").where(
        F.col("last") != F.col("current_balance") + F.coalesce("moved", F.lit(0)))
    assert check.count() == 0


def test_a_card_at_its_limit_reads_only_the_chunks_it_asks_for(spark, monkeypatch):
    read, asked, first_segment_ends = spark.sparkContext.accumulator(0), [], fold.first_segment_ends

    def counted(requests):
        asked.extend(requests)
        run = first_segment_ends(requests)

        def reads(batches):
            read.add(1)
            yield from run(batches)
        return reads

    monkeypatch.setattr(fold, "first_segment_ends", counted)
    amounts = [40, 70, -30] * 200
    rows = spark.createDataFrame([(1, i, a, 100, 0, False) for i, a in enumerate(amounts)],
                                 "card_id long, at long, amount_c long, limit_c long, open_c long, screened boolean")
    balance, expected = 0, []
    for a in amounts:
        balance += a if balance + a <= 100 else 0
        expected.append(balance)
    folded = fold_balances(rows, 8, ["card_id", "at"])
    assert [r["bal_c"] for r in folded.orderBy("at").collect()] == expected
    assert len(asked) > 3 and read.value == len(asked)


def test_what_if_runs_order_the_history_once(spark, sf0001, monkeypatch):
    frame, orders = type(spark.range(1)), []
    deal = frame.repartitionByRange
    monkeypatch.setattr(frame, "repartitionByRange", lambda df, *by: orders.append(by) or deal(df, *by))
    assert jobs.rule_impact(spark, sf0001).count() == 4
    assert len(orders) == 1
