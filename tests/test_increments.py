"""Versions of settled cards against settling all decisions up to a day at once."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from cardflow import jobs
from cardflow.operators import settlement
from cardflow.plans import increments
from cardflow.sources.tables import SourceTables
from cardflow.workspace import Workspace


def test_versions_equal_settling_up_to_each_day(spark, sf0001, monkeypatch):
    runs = []
    live = jobs._live
    monkeypatch.setattr(jobs, "_live", lambda *a: runs.append(live(*a)) or runs[-1])
    versions = jobs.settlement_increment(spark, sf0001).cache()
    t = SourceTables(spark, sf0001)
    served = spark.read.parquet(runs[0].path("serving/served_decisions"))
    day = increments.utc_day(F.col("publish_time"))
    first, last = t.transaction_messages.agg(F.min(day), F.max(day)).first()
    for at in (first, first + (last - first) / 3, last - datetime.timedelta(days=20), last):
        s = settlement.settle(settlement.pending_decision_amounts(served.where(day <= F.lit(at))), t.cards, t.customers)
        then = versions.where((F.col("valid_from") <= F.lit(at)) & (F.col("valid_to").isNull() | (F.col("valid_to") >= F.lit(at))))
        columns = ["card_id", "credit_limit", "current_balance"]
        assert sorted(map(tuple, then.select(*columns).collect()), key=str) == sorted(map(tuple, s.cards_updated.select(*columns).collect()), key=str)
    assert versions.where("valid_to < valid_from").isEmpty()
    scores = increments.Versions(runs[0].path("score_versions"), "customer_id", ["credit_score"]).read(spark).where("valid_to is null")
    assert sorted(map(tuple, scores.select("customer_id", "credit_score").collect()), key=str) == sorted(
        map(tuple, s.customers_updated.select("customer_id", "credit_score").collect()), key=str)


def test_running_a_day_again_changes_nothing(spark):
    # Invented cards: one moves on two days, one stays idle.
    cards = spark.createDataFrame([(1, 10, 1000, 100), (2, 10, 500, None), (3, 11, 700, 0)], "card_id long, customer_id long, credit_limit int, current_balance int").selectExpr(
        "card_id", "customer_id", "cast(credit_limit as decimal(12,2)) credit_limit", "cast(current_balance as decimal(12,2)) current_balance")
    customers = spark.createDataFrame([(10, 700), (11, None)], "customer_id long, credit_score int")
    start = datetime.date(2026, 1, 1)
    decisions = spark.createDataFrame([(1, 1, 500, "pending"), (1, 1, -500, "pending"), (1, 3, 900, "pending"), (3, 3, 5, "declined")], "card_id long, d int, amount int, status string").selectExpr(
        "card_id", "cast(amount as decimal(12,2)) amount", "status", "timestamp_seconds(unix_date(date'2026-01-01') * 86400L + d * 86400L) publish_time")
    ws = Workspace(spark, label="days")
    versions = increments.Versions(ws.path("cards"), "card_id", ["credit_limit", "current_balance"]), increments.Versions(ws.path("scores"), "customer_id", ["credit_score"])
    found = []
    for run in (0, 1, 1, 2):
        days = start + datetime.timedelta(days=2 * run), start + datetime.timedelta(days=2 * run + 2)
        increments.settle_days(decisions, start, days, cards, customers, *versions, run)
        found.append({(r[0], r[1].day, r[2] and r[2].day, int(r[3]), r[4] and int(r[4])) for r in versions[0].read(spark).collect()})
    assert found[0] == {(1, 1, None, 1000, 100), (2, 1, None, 500, None), (3, 1, None, 700, 0)}
    assert found[1] == found[2] == found[3] == {(1, 1, 3, 1000, 100), (1, 4, None, 900, 1000), (2, 1, 3, 500, None), (2, 4, None, 400, None), (3, 1, None, 700, 0)}
