"""Merchant typos, spending bursts and earlier values against brute force, on made-up rows."""

from __future__ import annotations

import datetime
import os
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from cardflow import jobs
from cardflow.operators import merchants, patterns
from cardflow.operators.ordering import last_seen
from cardflow.sources.tables import SourceTables
from cardflow.streaming import decoding


def _one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[i:] == b[i + 1:] or (len(a) == len(b) and a[i + 1:] == b[i + 1:]))


def test_merchant_typos_point_to_the_common_name(spark):
    # Invented merchants.
    counts = {"Café Río": 30, " CAFE  RIO ": 12, "Cafe Roi": 2, "Caf Rio": 4, "Cafe Rios": 5, "cafe riox": 1, "Cafee Rio": 2, "Rio": 100, "Ri": 3, "R": 1,
              "日本橋": 20, "日本": 2, "\U0001f600 bar": 40, "bar": 4, " bar": 1, "xbar": 1, "": 5, None: 5, "x" * 300: 20, "x" * 299: 2}
    rows = [name for name, n in counts.items() for _ in range(n)]
    txns = spark.createDataFrame([*enumerate(rows), (0, rows[0])], "transaction_id long, merchant_name string")
    plain = defaultdict(int)
    for name in rows:
        plain[merchants.plain_form(name)] += 1
    plain.pop("")
    want = set()
    for a, n in plain.items():
        near = [(-m, b) for b, m in plain.items() if m >= 10 * n and _one_edit(a, b)]
        if near:
            want.add((a, n, min(near)[1], -min(near)[0]))
    assert ("caf rio", 4, "cafe rio", 42) in want
    assert {tuple(r) for r in merchants.merchant_spellings(txns).collect()} == want


def _bursts(rows) -> set[tuple]:
    first = {}
    for r in sorted(rows, key=lambda r: (r["publish_time"], r["topic_partition"], r["msg_offset"])):
        first.setdefault(r["transaction_id"], r)
    cards = defaultdict(list)
    for r in first.values():
        if r["card_id"] is not None and r["timestamp"] is not None and r["amount"] is not None and r["amount"] > 0:
            cards[r["card_id"]].append((r["timestamp"], r["transaction_id"], r["amount"]))
    out = set()
    for card, bought in cards.items():
        runs = []
        for t in sorted(bought):
            if runs and t[0] - runs[-1][-1][0] <= datetime.timedelta(seconds=600):
                runs[-1].append(t)
            else:
                runs.append([t])
        out |= {(card, run[0][0], run[-1][0], len(run), sum(t[2] for t in run)) for run in runs if len(run) > 2}
    return out


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_bursts_on_the_topic(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    if not os.path.isdir(folder):
        pytest.skip(f"no {name} tables")
    rows = decoding.decoded_transactions(SourceTables(spark, folder).transaction_messages).collect()
    assert {tuple(r) for r in jobs.spending_bursts(spark, folder).collect()} == _bursts(rows)


def test_bursts_join_over_late_purchases_and_midnight(spark):
    # Invented purchases: the last to arrive joins two runs, and one is sent again with another amount.
    day = datetime.datetime(2026, 1, 1, 23, 50)
    rows = [(i, 7, day + datetime.timedelta(seconds=s), Decimal(a), day + datetime.timedelta(days=i), 0, i)
            for i, (s, a) in enumerate([(0, 1), (600, 2), (1800, 4), (2400, 8), (1200, 16), (3001, 32), (-601, 64), (900, -5)])]
    rows += [(0, 7, day, Decimal(100), day + datetime.timedelta(days=50), 0, 50)]
    df = spark.createDataFrame(rows, "transaction_id long, card_id long, timestamp timestamp_ntz, amount decimal(12,2), publish_time timestamp, topic_partition int, msg_offset long")
    assert [tuple(r) for r in patterns.spending_bursts(df).collect()] == [(7, day, day + datetime.timedelta(seconds=2400), 5, Decimal(31))]


@pytest.mark.parametrize("before", [True, False])
def test_values_are_carried_over_chunks(spark, before):
    rng = random.Random(4)
    rows = [(rng.choice([1, 1, 1, 2, 3]), i, rng.choice([None, None, i])) for i in range(400)]
    got = last_seen(spark.createDataFrame(rows, "key long, at long, value long"), ["key"], ["at"], "value", "seen", before=before, num_chunks=9)
    want, last = set(), {}
    for key, at, value in rows:
        earlier = last.get(key)
        last[key] = value if value is not None else earlier
        want.add((key, at, value, earlier if before else last[key]))
    assert {tuple(r) for r in got.collect()} == want
