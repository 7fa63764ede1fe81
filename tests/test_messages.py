"""Message encoding against Python's json module, decoding against a plain reference."""

from __future__ import annotations

import datetime
import decimal
import json
import os
import re

from pyspark.sql import functions as F

from cardflow.functions.messages import PLAIN_OBJECT, encode_transaction
from cardflow.schemas import TRANSACTIONS
from cardflow.sources.tables import SourceTables
from cardflow.streaming.decoding import decode_messages

D = decimal.Decimal
FIELDS = ["transaction_id", "card_id", "merchant_name", "timestamp", "amount", "location", "transaction_type",
          "related_transaction_id"]


def _python_encoding(r):
    d = {"transaction_id": r[0], "card_id": r[1], "merchant_name": r[2],
         "timestamp": None if r[3] is None else r[3].strftime("%Y-%m-%d %H:%M:%S"),
         "amount": None if r[4] is None else f"{r[4]:.2f}", "location": r[5], "transaction_type": r[6],
         "related_transaction_id": r[7]}
    return json.dumps(d)


def test_encoding_equals_json_dumps(spark):
    # Invented rows with quotes, control characters, accents, CJK and an emoji.
    rows = [(1, 2, 'Café "Q"\\', datetime.datetime(2026, 1, 2, 3, 4, 5), D("12.5"), "a\tb\nc\r\b\f\x01\x7f",
             "purchase", ""),
            (3, None, "東京 \U0001F600", None, D("-3"), None, None, None),
            (4, 5, None, datetime.datetime(2026, 3, 31, 23, 59, 59), None, "  Online  ", "refund", "3")]
    df = spark.createDataFrame(rows, TRANSACTIONS)
    got = [r[0] for r in df.select(encode_transaction().alias("v")).collect()]
    assert got == [_python_encoding(r) for r in rows]


def test_encoding_of_stored_history_round_trips(spark):
    sf = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    t = SourceTables(spark, sf).card_transactions
    rows = t.select(*FIELDS, encode_transaction().alias("v")).collect()
    for r in rows:
        assert r["v"] == _python_encoding(r)


def _plain_decode(v):
    if v is None:
        return "empty"
    try:
        o = json.loads(v)
    except ValueError:
        return "malformed"
    if not isinstance(o, dict):
        return "malformed"
    tid = o.get("transaction_id")
    if isinstance(tid, bool) or not (isinstance(tid, int) or
                                     (isinstance(tid, str) and re.fullmatch(r"[+-]?[0-9]+", tid.strip()))):
        return "bad_id"
    return None


def test_problem_codes_match_plain_json(spark):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(odd):
        odd = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    msgs = SourceTables(spark, odd).transaction_messages
    got = {(r["topic_partition"], r["msg_offset"]): r["problem"]
           for r in decode_messages(msgs).select("topic_partition", "msg_offset", "problem").collect()}
    want = {(r["topic_partition"], r["msg_offset"]): _plain_decode(r["value"]) for r in msgs.collect()}
    assert got == want


def test_both_producer_shapes_decode_alike(spark):
    # Invented messages of the two producer shapes, plus a missing amount.
    vals = ['{"transaction_id": "7", "card_id": "3", "merchant_name": "Shop", "timestamp": "2025-04-01 10:00:00", '
            '"amount": "12.5", "location": "1 Market St, Town, ST 12345", "transaction_type": "purchase", '
            '"related_transaction_id": ""}',
            '{"transaction_id": 7, "card_id": 3, "merchant_name": "Shop", "timestamp": "2025-04-01 10:00:00", '
            '"amount": "12.50", "location": "1 Market St, Town, ST 12345", "transaction_type": "purchase", '
            '"related_transaction_id": null}',
            '{"transaction_id": 8, "card_id": "", "extra": 1}',
            '{"transaction_id": 9.5}', '[1]', '{"transaction_id": 1', None]
    df = spark.createDataFrame([(0, i, None, v) for i, v in enumerate(vals)],
                               "topic_partition int, msg_offset long, publish_time timestamp, value string")
    out = decode_messages(df).orderBy("msg_offset").collect()
    a, b = out[0], out[1]
    assert [a[c] for c in FIELDS] == [b[c] for c in FIELDS]
    assert a["amount"] == D("12.50") and a["related_transaction_id"] is None
    assert out[2]["amount"] == D("0.00") and out[2]["card_id"] is None and out[2]["problem"] is None
    assert [r["problem"] for r in out[3:]] == ["bad_id", "malformed", "malformed", "empty"]


def test_one_whole_object_decodes_and_nothing_else(spark):
    # Invented messages: text after the object, wrong quotes and other slips, and keys that come twice.
    good = '{"transaction_id": 4, "amount": "1.25", "more": {"a": [1, {"a": 2}]}}'
    wrong = [good + x for x in ("]", "] xyz", "}", "} xyz", "]}", "}]", ",", ", 5", " 5", ", {}", "{}", '"')]
    wrong += ["{'transaction_id': 4}", '{"transaction_id": 4,}', '{"transaction_id": 04}', "{transaction_id: 4}", '{"transaction_id": 4} // x', "", "4", "null"]
    fine = [good, f" {good}\n", '{"transaction_id": 1, "transaction_id": 4, "amount": "1.25"}', '{"transaction_id": 4, "amount": "1.25", "x": {"y": 1, "y": 2}, "x": 3}']
    df = spark.createDataFrame([(0, i, None, v) for i, v in enumerate(fine + wrong)],
                               "topic_partition int, msg_offset long, publish_time timestamp, value string")
    out = decode_messages(df).orderBy("msg_offset").collect()
    assert [(r["transaction_id"], r["amount"], r["problem"]) for r in out] == [(4, D("1.25"), None)] * len(fine) + [(None, None, "malformed")] * len(wrong)


def test_plain_messages_need_no_second_parse_and_broken_ones_get_it(spark, sf0001):
    sent = spark.read.parquet(f"{sf0001}/card_transactions.parquet").select(encode_transaction().alias("value"))
    unescaped = sent.where(~F.col("value").contains("\\"))
    assert unescaped.count() > 800 and unescaped.where(~F.col("value").rlike(PLAIN_OBJECT)).isEmpty()
    # Made up for the test: broken JSON, and JSON that only a parser can read.
    others = ['{"transaction_id": 1, }', '{"transaction_id": 01}', '{"transaction_id": 1} ', '{"transaction_id": 1}{}', '{"transaction_id" 1}', "{'transaction_id': 1}",
              '{"transaction_id": 1}\n', '{}', '{"amoun\\u0074": "1", "transaction_id": 1}', '{"transaction_id": 1, "merchant_name": "\\"amount\\":"}', '{"transaction_id": [1]}']
    assert spark.createDataFrame([(v,) for v in others], "value string").where(F.col("value").rlike(PLAIN_OBJECT)).isEmpty()
    texts = ['{"transaction_id": 1, "merchant_name": "amount"}', '{"transaction_id":1,"amount":null}', '{"transaction_id": 1, "amount": "2.5"}', *others[-3:-1]]
    rows = spark.createDataFrame([(0, i, datetime.datetime(2026, 1, 1), v) for i, v in enumerate(texts)], "topic_partition int, msg_offset long, publish_time timestamp, value string")
    assert [r["amount"] for r in decode_messages(rows).orderBy("msg_offset").collect()] == [0, None, decimal.Decimal("2.5"), 1, 0]
