"""Zone-free times, strict messages, overflow, and table loads, on small made-up rows."""

from __future__ import annotations

import tempfile
from datetime import datetime
from decimal import Decimal
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from cardflow.functions import casts, messages
from cardflow.operators import reports, settlement
from cardflow.plans import loading, pipeline
from cardflow.sources.tables import SourceTables
from cardflow.workspace import Workspace

TXN = "transaction_id long, card_id long, merchant_name string, timestamp timestamp_ntz, amount decimal(12,2), location string, transaction_type string, related_transaction_id string"


@pytest.fixture
def new_york(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", zone)


def test_second_60_is_no_time(spark):
    rows = spark.createDataFrame([("2026-01-01 10:00:60",), ("2026-01-01 10:00:59",)], "t string")
    assert [r[0] for r in rows.select(casts.event_time(F.col("t"))).collect()] == [None, datetime(2026, 1, 1, 10, 0, 59)]


def test_only_the_third_decimal_rounds(spark):
    rows = spark.createDataFrame([("0.00499999999999999999999",), ("-1.005",), ("7",)], "t string")
    assert [r[0] for r in rows.select(casts.text_to_cents_decimal(F.col("t"))).collect()] == [Decimal("0.00"), Decimal("-1.01"), Decimal("7.00")]


def test_times_keep_their_text_in_any_session_zone(new_york):
    row = [(1, 2, "a", datetime(2026, 3, 8, 2, 30), Decimal("1.00"), "x", "purchase", None)]
    df = new_york.createDataFrame(row, TXN)
    for encode in (messages.encode_transaction, messages.encode_transaction_as_text):
        assert '"timestamp": "2026-03-08 02:30:00"' in df.select(encode()).first()[0]


def test_only_one_json_object_decodes(spark):
    values = ["{'transaction_id': 1}", '{"transaction_id": 2} xyz', '{"transaction_id": 3, "location": "a\tb"}', '{"transaction_id": 4},{}',
              "[1]", "7", "", None, '{"transaction_id": "x"}', ' {"transaction_id": 5} ']
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, value string")
    got = [r[0] for r in messages.decode_frame(df).orderBy("i").select("problem").collect()]
    assert got == ["malformed"] * 7 + ["empty", "bad_id", None]


def test_a_balance_that_does_not_fit_raises(spark):
    cards = spark.createDataFrame([(1, 1, 1, "n", "01/30", Decimal("100.00"), Decimal("9999999999.00"), "2020-01-01")],
                                  "card_id long, customer_id long, card_type_id long, card_number string, expiration_date string, "
                                  "credit_limit decimal(12,2), current_balance decimal(12,2), issue_date string")
    totals = spark.createDataFrame([(1, Decimal("5.00"))], "card_id long, total decimal(22,2)")
    with pytest.raises(Exception, match="NUMERIC_VALUE_OUT_OF_RANGE"):
        settlement.post_balances(cards, totals).collect()


def test_tables_are_replaced_by_column_name(spark):
    store = loading.TableStore(spark, tempfile.mkdtemp(prefix="cardflow-store-"))
    store.replace("t", spark.createDataFrame([(1, "a")], "id int, name string"))
    store.replace("t", spark.createDataFrame([("b", 2)], "name string, id int"))
    assert [tuple(r) for r in store.read("t").collect()] == [(2, "b")]
    with pytest.raises(ValueError):
        store.replace("t", spark.createDataFrame([(1,)], "id int"))


def test_redelivered_decisions_are_staged_whole(spark):
    row = (1, 2, "m" * 300, datetime(2026, 1, 1), Decimal("1.00"), "x", "purchase", None, "pending", Decimal("1.00"))
    schema = f"topic_partition int, msg_offset long, {TXN}, status string, pending_balance decimal(12,2)"
    store = loading.TableStore(spark, tempfile.mkdtemp(prefix="cardflow-store-"))
    staged = loading.stage_decisions(spark.createDataFrame([(0, 0, *row), (0, 1, *row)], schema), store)
    assert [r["too_long"] for r in staged.collect()] == ["merchant_name"] * 2
    with pytest.raises(ValueError):
        loading.stage_decisions(spark.createDataFrame([(0, 0, *row), (0, 0, *row)], schema), store)


def test_decline_shares_and_headroom(spark):
    decided = spark.createDataFrame([(1, "pending", False, False), (1, "declined", True, True), (2, "declined", False, True), (3, "pending", False, False)],
                                    "card_id long, status string, too_big boolean, too_far boolean")
    cards = spark.createDataFrame([(1, 7), (2, 7), (3, None)], "card_id long, customer_id long")
    got = {r["customer_id"]: tuple(r)[1:] for r in reports.customer_decline_rates(decided, cards).collect()}
    assert got == {7: (3, 2, 2 / 3, 0.5, 0.5, 0.0), None: (1, 0, 0.0, None, None, None)}
    limits = spark.createDataFrame([(1, 7, Decimal("100"), Decimal("90"), Decimal("95"), -5), (2, 7, Decimal("100"), Decimal("100"), None, None)],
                                   "card_id long, customer_id long, old_limit decimal(12,2), new_limit decimal(12,2), current_balance decimal(12,2), change int")
    rows = {r["card_id"]: r for r in reports.card_limit_headroom(limits).collect()}
    assert (rows[1]["headroom_before"], rows[1]["headroom"], rows[1]["cut_below_balance"]) == (5, -5, True)
    assert (rows[2]["headroom"], rows[2]["cut_below_balance"]) == (None, False)


def test_full_cycle_tells_what_it_loaded(spark, sf0001, caplog):
    t = SourceTables(spark, sf0001)
    one_card = t.cards.where("customer_id is not null and credit_limit > 1000 and current_balance is not null").join(t.customers.select("customer_id"), "customer_id").join(
        t.credit_card_types.select("card_type_id"), "card_type_id").select(*t.cards.columns).limit(1).cache()
    clean = t.card_transactions.limit(3).withColumns({"card_id": F.lit(one_card.first()["card_id"]), "transaction_id": F.monotonically_increasing_id()}).cache()
    owner = t.customers.join(one_card.select("customer_id"), "customer_id", "left_semi")
    for history, refused in ((clean, set()), (clean.union(clean), {"card_transactions", "batch_transactions"})):
        ws, tables = Workspace(spark, label="told"), SimpleNamespace(customers=owner, credit_card_types=t.credit_card_types, cards=one_card, card_transactions=history)
        caplog.clear()
        pipeline.full_cycle(tables, ws)
        loads = {r["table_name"]: r["bad_rows"] > 0 for r in spark.read.parquet(ws.path("loads")).collect()}
        assert len(loads) == 7 and {name for name, bad in loads.items() if bad} == refused
        assert {r.args[0] for r in caplog.records if r.name == pipeline.__name__} == refused
        if not refused:
            assert spark.read.parquet(ws.path("serving/batch_transactions")).where("status = 'pending'").isEmpty()
