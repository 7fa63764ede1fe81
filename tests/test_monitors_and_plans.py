"""Stream monitors against batch window queries, and plan shape checks."""

from __future__ import annotations

import contextlib
import datetime
import io
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from cardflow import jobs
from cardflow.operators import settlement
from cardflow.sources.tables import SourceTables
from cardflow.sources.topic import Topic, read_stream
from cardflow.streaming import decoding, monitors

ARRIVAL = ["publish_time", "topic_partition", "msg_offset"]


def _stream(spark, sf, build):
    root = tempfile.mkdtemp(prefix="cardflow-monitor-")
    topic = Topic(path=f"{sf}/transaction_messages.parq[u]et", base_path=sf)
    q = (build(decoding.decoded_transactions(read_stream(spark, topic))).writeStream.format("parquet")
         .option("checkpointLocation", f"{root}/ck").trigger(availableNow=True).start(f"{root}/out"))
    q.awaitTermination()
    return {tuple(r) for r in spark.read.parquet(f"{root}/out").collect()}


def test_late_messages_match_a_window_query(spark, sf0001):
    d = decoding.decoded_transactions(SourceTables(spark, sf0001).transaction_messages)
    d = d.where(F.col("card_id").isNotNull() & F.col("timestamp").isNotNull())
    w = Window.partitionBy("card_id").orderBy(*ARRIVAL).rowsBetween(Window.unboundedPreceding, -1)
    seen = d.withColumn("seen_max", F.max("timestamp").over(w)).where(F.col("timestamp") < F.col("seen_max"))
    secs = (F.unix_seconds(F.col("seen_max").cast("timestamp")) - F.unix_seconds(F.col("timestamp").cast("timestamp")))
    want = {tuple(r) for r in seen.select("topic_partition", "msg_offset", "card_id", "timestamp", "seen_max",
                                          secs.alias("late_seconds")).collect()}
    assert _stream(spark, sf0001, monitors.late_messages) == want


def test_duplicate_deliveries_match_a_window_query(spark, sf0001):
    d = decoding.decoded_transactions(SourceTables(spark, sf0001).transaction_messages)
    w = Window.partitionBy("transaction_id").orderBy(*ARRIVAL)
    first = d.withColumn("rn", F.row_number().over(w)).withColumn(
        "first_partition", F.first("topic_partition").over(w)).withColumn("first_offset", F.first("msg_offset").over(w))
    want = {tuple(r) for r in first.where(F.col("rn") > 1).select(
        "topic_partition", "msg_offset", "transaction_id", "first_partition", "first_offset").collect()}
    assert _stream(spark, sf0001, monitors.duplicate_deliveries) == want


def test_monitors_keep_few_entries_and_remember_earlier_batches(spark, tmp_path, monkeypatch):
    # Made-up messages: 60 transactions on 12 cards, sent twice; the second batch is an hour early.
    monkeypatch.setattr(monitors, "BUCKETS", 4)
    start = datetime.datetime(2026, 1, 1)
    for build, late in ((monitors.late_messages, True), (monitors.duplicate_deliveries, False)):
        root = f"{tmp_path}/{late}"
        for batch in range(2):
            sent = [(i % 3, 100 * batch + i, start + datetime.timedelta(days=batch, minutes=i), i, i % 12, start + datetime.timedelta(minutes=i - 60 * batch)) for i in range(60)]
            schema = "topic_partition int, msg_offset long, publish_time timestamp, transaction_id long, card_id long, timestamp timestamp_ntz"
            spark.createDataFrame(sent, schema).write.mode("append").parquet(f"{root}/in")
            q = (build(spark.readStream.schema(schema).parquet(f"{root}/in")).writeStream.format("parquet")
                 .option("checkpointLocation", f"{root}/ck").trigger(availableNow=True).start(f"{root}/out"))
            q.awaitTermination()
            assert 0 < q.lastProgress["stateOperators"][0]["numRowsTotal"] <= 4
        got = {tuple(r) for r in spark.read.parquet(f"{root}/out").collect()}
        if late:
            time = lambda i: start + datetime.timedelta(minutes=i)
            assert got == {(i % 3, 100 + i, i % 12, time(i - 60), time(48 + i % 12), (108 + i % 12 - i) * 60) for i in range(60)}
        else:
            assert got == {(i % 3, 100 + i, i, i % 3, i) for i in range(60)}


def _plan(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_settlement_plan_has_no_python_and_prunes_the_scan(spark, sf0001):
    t = SourceTables(spark, sf0001)
    s = settlement.settle_log(t.stream_transactions, t.cards, t.customers)
    plan = _plan(s.cards_updated)
    for node in ("ArrowEvalPython", "BatchEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan
    scan = _plan(jobs.card_totals(spark, sf0001))
    assert "ReadSchema: struct<card_id:string,amount:string,status:string>" in scan
