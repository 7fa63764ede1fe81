"""Score tiers, limit cuts with half-to-even rounding, and replays of saved runs."""

from __future__ import annotations

import decimal

import pytest
from pyspark.sql import functions as F

from cardflow.operators import settlement
from cardflow.schemas import CARDS, CUSTOMERS

D = decimal.Decimal

TIERS = [("-5", 15), ("10", 15), ("10.01", 10), ("20", 10), ("20.01", 5), ("30", 5), ("30.01", -5),
         ("50", -5), ("50.01", -15), ("70", -15), ("70.01", -25), ("120", -25)]


def test_score_tiers(spark):
    # Utilization pct is bal / lim * 100 with lim = 100.00, so bal equals pct.
    df = spark.createDataFrame([(D(p), D("100.00")) for p, _ in TIERS], "bal decimal(22,2), lim decimal(22,2)")
    got = [r[0] for r in df.select(settlement.score_change(F.col("bal"), F.col("lim"))).collect()]
    assert got == [c for _, c in TIERS]


def test_null_or_zero_limit_gives_no_change(spark):
    df = spark.createDataFrame([(D("5"), D("0")), (D("5"), None), (None, D("10"))],
                               "bal decimal(22,2), lim decimal(22,2)")
    assert [r[0] for r in df.select(settlement.score_change(F.col("bal"), F.col("lim"))).collect()] == [None] * 3


CUTS = [("1000", -25, "800"), ("3000", -5, "2800"), ("1000", -5, "1000"), ("160", -5, "200"),
        ("50", -25, "0"), ("1234.56", 0, "1234.56"), ("10000", -9, "9500"), ("10000", -10, "9000"),
        ("10000", -19, "9000"), ("10000", -20, "8500"), ("1234.56", None, "1234.56")]


@pytest.mark.parametrize("limit,change,expected", CUTS)
def test_limit_cuts(spark, limit, change, expected):
    df = spark.createDataFrame([(D(limit), change)], "credit_limit decimal(12,2), change int")
    got = df.select(settlement.new_limit(F.col("credit_limit"), F.col("change"))).first()[0]
    assert got == D(expected)


# Saved-run replays: (customer, opening, posted, limit, old score, new score, new limit).
SAVED = [
    (16, "271.08", "43.70", "8300", 695, 710, "8300"),
    (1, "231.03", "811.79", "7500", 685, 695, "7500"),
    (26, "284.27", "2006.39", "6600", 680, 675, "6300"),
    (15, "299.86", "3421.09", "8400", 684, 679, "8000"),
    (9, "23.27", "3433.99", "5400", 675, 660, "4900"),
    (25, "78.46", "1807.20", "2100", 660, 635, "1800"),
]


def test_saved_runs_replay(spark):
    customers = spark.createDataFrame([(c, f"Holder {c}", None, None, None, s, None) for c, _, _, _, s, _, _ in SAVED],
                                      CUSTOMERS)
    cards = spark.createDataFrame([(c * 10, c, 1, f"n{c}", "01/30", D(lim), D(o), "2024-01-01")
                                   for c, o, _, lim, _, _, _ in SAVED], CARDS)
    amounts = spark.createDataFrame([(c * 10, D(p) - D(o)) for c, o, p, _, _, _, _ in SAVED],
                                    "card_id long, amount decimal(12,2)")
    s = settlement.settle(amounts, cards, customers)
    scores = {r["customer_id"]: r["credit_score"] for r in s.customers_updated.collect()}
    limits = {r["customer_id"]: (r["credit_limit"], r["current_balance"]) for r in s.cards_updated.collect()}
    for c, _, p, _, _, new_score, new_lim in SAVED:
        assert scores[c] == new_score
        assert limits[c] == (D(new_lim), D(p))


def test_two_cards_share_a_cut_and_cardless_customer_drops(spark):
    customers = spark.createDataFrame([(1, "A", None, None, None, 845, None), (2, "B", None, None, None, 700, None),
                                       (3, "C", None, None, None, 600, None)], CUSTOMERS)
    cards = spark.createDataFrame([(10, 1, 1, "a", None, D("1000"), D("900"), None),
                                   (11, 1, 1, "b", None, D("3000"), D("2000"), None),
                                   (20, 2, 1, "c", None, D("1000"), D("0"), None)], CARDS)
    amounts = spark.createDataFrame([], "card_id long, amount decimal(12,2)")
    s = settlement.settle(amounts, cards, customers)
    scores = {r["customer_id"]: r["credit_score"] for r in s.customers_updated.collect()}
    assert scores == {1: 845 - 25, 2: 700 + 15}
    limits = {r["card_id"]: r["credit_limit"] for r in s.cards_updated.collect()}
    assert limits == {10: D("800"), 11: D("2600"), 20: D("1000")}
