"""Stateful monitors of the topic: late events and re-delivered transactions.

Both compare each micro-batch's rows, in arrival order, against what came
before: the latest event time of each card, or the first position of each
transaction id. Keys are dealt into buckets, and the state store holds one
entry for each bucket, so that a task looks at many keys at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from cardflow._shipping import ship_by_value

ARRIVAL = ["publish_time", "topic_partition", "msg_offset"]

LATE_OUT = T.StructType([
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("card_id", T.LongType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("seen_max", T.TimestampNTZType()),
])
DUP_OUT = T.StructType([
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("transaction_id", T.LongType()),
    T.StructField("first_partition", T.IntegerType()),
    T.StructField("first_offset", T.LongType()),
])
#: What a bucket knows: rows of 64-bit integers, the key first.
STATE = T.StructType([T.StructField("known", T.BinaryType())])
#: A stream keeps its number of buckets for as long as its checkpoint lives.
BUCKETS = 2048


def _after_known(pdfs: Iterator[pd.DataFrame], state, columns: list[str]) -> tuple[pd.DataFrame, int]:
    """The bucket's known rows with its new ones in arrival order behind them, and how many are known."""
    new = pd.concat(list(pdfs), ignore_index=True).sort_values(ARRIVAL, kind="stable")
    if not state.exists:
        return new.reset_index(drop=True), 0
    known = pd.DataFrame(np.frombuffer(state.get[0], np.int64).reshape(-1, len(columns)), columns=columns)
    return pd.concat([known, new], ignore_index=True), len(known)


def _late_in_bucket(key, pdfs: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    pdfs = (x.assign(time=x["timestamp"].astype("datetime64[ns]").astype("int64")) for x in pdfs)
    rows, n_known = _after_known(pdfs, state, ["card_id", "time"])
    latest = rows.groupby("card_id")["time"].cummax()
    newest = ~rows["card_id"].duplicated(keep="last")
    state.update((np.column_stack([rows["card_id"][newest], latest[newest]]).astype(np.int64).tobytes(),))
    late = rows["time"] < latest  # then the latest time is that of an earlier row
    late[:n_known] = False
    out = rows.loc[late, ["topic_partition", "msg_offset", "card_id", "timestamp"]].astype({"topic_partition": "int32", "msg_offset": "int64"})
    out["seen_max"] = latest[late].astype("datetime64[ns]")
    yield out


def _dups_in_bucket(key, pdfs: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    first = ["transaction_id", "first_partition", "first_offset"]
    pdfs = (x.assign(first_partition=x["topic_partition"], first_offset=x["msg_offset"]) for x in pdfs)
    rows, _ = _after_known(pdfs, state, first)
    again = rows["transaction_id"].duplicated()
    firsts = rows.loc[~again, first]
    state.update((firsts.to_numpy(np.int64).tobytes(),))
    dups = rows.loc[again, ["topic_partition", "msg_offset", "transaction_id"]].merge(firsts, on="transaction_id")
    yield dups.astype({"topic_partition": "int32", "msg_offset": "int64", "first_partition": "int32", "first_offset": "int64"})


def _by_bucket(rows: DataFrame, key: str, look, out: T.StructType) -> DataFrame:
    dealt = rows.withColumn("bucket", F.pmod(F.xxhash64(key), F.lit(BUCKETS)))
    return dealt.groupBy("bucket").applyInPandasWithState(look, out, STATE, "append", GroupStateTimeout.NoTimeout)


def late_messages(decoded: DataFrame) -> DataFrame:
    """Decoded messages whose event time is before the latest one seen earlier for the card."""
    rows = decoded.where(F.col("card_id").isNotNull() & F.col("timestamp").isNotNull()).select(
        "topic_partition", "msg_offset", "publish_time", "card_id", "timestamp")
    late = _by_bucket(rows, "card_id", _late_in_bucket, LATE_OUT)
    seconds = F.timestamp_diff("SECOND", F.col("timestamp"), F.col("seen_max"))
    return late.select("topic_partition", "msg_offset", "card_id", "timestamp", "seen_max",
                       seconds.cast("long").alias("late_seconds"))


def duplicate_deliveries(decoded: DataFrame) -> DataFrame:
    """Decoded messages whose transaction_id arrived before, with the first arrival's position."""
    rows = decoded.select("topic_partition", "msg_offset", "publish_time", "transaction_id")
    return _by_bucket(rows, "transaction_id", _dups_in_bucket, DUP_OUT)


ship_by_value(__name__)
