"""Decoding topic messages into typed transactions, batch or stream alike."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.functions.messages import decode_frame
from cardflow.schemas import TRANSACTION_COLUMNS


def decode_messages(messages: DataFrame) -> DataFrame:
    """Every message with its decoded transaction columns and problem code."""
    d = decode_frame(messages.select("topic_partition", "msg_offset", "publish_time", "value"))
    return d.select("topic_partition", "msg_offset", "publish_time", "value", *TRANSACTION_COLUMNS, "problem")


def decoded_transactions(messages: DataFrame) -> DataFrame:
    """Messages that decode, as typed transactions with their topic position."""
    return (decode_messages(messages).where(F.col("problem").isNull())
            .select("topic_partition", "msg_offset", "publish_time", *TRANSACTION_COLUMNS))


def quarantine(messages: DataFrame) -> DataFrame:
    """Messages that do not decode, verbatim, with the reason."""
    return (decode_messages(messages).where(F.col("problem").isNotNull())
            .select("topic_partition", "msg_offset", "value", "problem"))
