"""Declared schemas, keys and text lengths of the card data model.

Identifiers are 64-bit, money is DECIMAL(12,2) and event time is zone-less
TIMESTAMP_NTZ. Text columns keep the length limits of the tables they are
loaded into, so quality checks can flag values that would not fit.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
MONEY_SUM = T.DecimalType(22, 2)

CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("phone_number", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("credit_score", T.IntegerType()),
    T.StructField("annual_income", MONEY),
])

CREDIT_CARD_TYPES = T.StructType([
    T.StructField("card_type_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("credit_score_min", T.IntegerType()),
    T.StructField("credit_score_max", T.IntegerType()),
    T.StructField("credit_limit_min", MONEY),
    T.StructField("credit_limit_max", MONEY),
    T.StructField("annual_fee", MONEY),
    T.StructField("rewards_rate", T.DecimalType(6, 4)),
])

CARDS = T.StructType([
    T.StructField("card_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("card_type_id", T.LongType()),
    T.StructField("card_number", T.StringType()),
    T.StructField("expiration_date", T.StringType()),
    T.StructField("credit_limit", MONEY),
    T.StructField("current_balance", MONEY),
    T.StructField("issue_date", T.StringType()),
])

TRANSACTIONS = T.StructType([
    T.StructField("transaction_id", T.LongType()),
    T.StructField("card_id", T.LongType()),
    T.StructField("merchant_name", T.StringType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("amount", MONEY),
    T.StructField("location", T.StringType()),
    T.StructField("transaction_type", T.StringType()),
    T.StructField("related_transaction_id", T.StringType()),
])

TRANSACTION_COLUMNS = [f.name for f in TRANSACTIONS.fields]

MESSAGES = T.StructType([
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("publish_time", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

DECISION_LOG_COLUMNS = TRANSACTION_COLUMNS + ["status", "pending_balance"]
DECISION_LOG = T.StructType([T.StructField(c, T.StringType()) for c in DECISION_LOG_COLUMNS])

# Declared text lengths of the loaded tables (characters).
TEXT_LENGTHS = {
    "customers": {"name": 255, "phone_number": 50, "address": 500, "email": 255},
    "credit_card_types": {"name": 100},
    "cards": {"card_number": 50, "expiration_date": 10, "issue_date": 10},
    "card_transactions": {"merchant_name": 255, "location": 500,
                          "transaction_type": 50, "related_transaction_id": 50},
}

# Text lengths of the decision log columns once typed.
DECISION_LOG_LENGTHS = {c: 50 for c in DECISION_LOG_COLUMNS}
DECISION_LOG_LENGTHS.update({"merchant_name": 255, "location": 500})

# (constraint name, child table, child key, reference column, parent table, parent key)
FOREIGN_KEYS = [
    ("cards.customer_id", "cards", "card_id", "customer_id", "customers", "customer_id"),
    ("cards.card_type_id", "cards", "card_id", "card_type_id", "credit_card_types", "card_type_id"),
    ("card_transactions.card_id", "card_transactions", "transaction_id", "card_id", "cards", "card_id"),
]

SOURCE_TABLES = {
    "customers": CUSTOMERS,
    "credit_card_types": CREDIT_CARD_TYPES,
    "cards": CARDS,
    "card_transactions": TRANSACTIONS,
    "transaction_messages": MESSAGES,
    "stream_transactions": DECISION_LOG,
}
