"""Live decisions joined with settlement: what cards can spend, and transactions that were sent twice."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from cardflow import jobs
from cardflow.operators import settlement
from cardflow.sources.tables import SourceTables


def test_available_credit_starts_from_the_settled_cards(spark, sf0001):
    settled = {r["card_id"]: r for r in jobs.cards_updated(spark, sf0001).collect()}
    rows = jobs.live_available_credit(spark, sf0001).collect()
    assert {r["card_id"] for r in rows} == set(settled) and len(rows) == len(settled)
    assert any(r["pending_total"] for r in rows)
    for r in rows:
        card = settled[r["card_id"]]
        assert (r["credit_limit"], r["settled_balance"]) == (card["credit_limit"], card["current_balance"])
        if None in (r["credit_limit"], r["settled_balance"]):
            assert r["available"] is None and r["pending_total"] == 0
        else:
            assert r["available"] == r["credit_limit"] - r["settled_balance"] - r["pending_total"]


def test_a_transaction_sent_twice_is_settled_once(spark, sf0001):
    tables = SourceTables(spark, sf0001)
    live = jobs.authorize_stream(spark, sf0001)
    arrival = tables.transaction_messages.select("topic_partition", "msg_offset", "publish_time")
    decided = live.join(arrival, ["topic_partition", "msg_offset"]).orderBy("publish_time", "topic_partition", "msg_offset").collect()
    seen, posted = set(), defaultdict(int)
    for r in decided:
        if r["transaction_id"] not in seen and r["status"] == "pending":
            posted[r["card_id"]] += r["amount"]
        seen.add(r["transaction_id"])
    assert len(seen) < len(decided)
    amounts = spark.createDataFrame(list(posted.items()), "card_id long, amount decimal(22,2)").select("card_id", F.col("amount").cast("decimal(12,2)").alias("amount"))
    want = settlement.settle(amounts, tables.cards, tables.customers).cards_updated
    got = jobs.settle_served_decisions(spark, sf0001)
    assert got.columns == want.columns
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
