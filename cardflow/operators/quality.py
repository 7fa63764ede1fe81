"""Schema and key checks that a loading database would enforce.

Spark does not enforce keys, so each constraint is a job that returns the
offending rows: casts that fail or text that is too long (conform_schema),
null or repeated primary keys (a grouped count), and references without a
parent (a left anti-join).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.functions.casts import event_time, text_to_cents_decimal, text_to_long
from cardflow.schemas import DECISION_LOG_COLUMNS, DECISION_LOG_LENGTHS, FOREIGN_KEYS

_LONG_COLUMNS = ("transaction_id", "card_id")
_MONEY_COLUMNS = ("amount", "pending_balance")


def conform_decision_log(log: DataFrame) -> DataFrame:
    """Typed decision log with bad_columns: columns whose non-empty text failed or is too long."""
    typed = []
    bad = []
    for c in DECISION_LOG_COLUMNS:
        raw = F.col(c)
        text = F.nullif(raw, F.lit(""))
        if c in _LONG_COLUMNS:
            value = text_to_long(text)
        elif c in _MONEY_COLUMNS:
            value = text_to_cents_decimal(text)
        elif c == "timestamp":
            value = event_time(text)
        else:
            value = text
        failed = text.isNotNull() & value.isNull()
        too_long = F.length(raw) > DECISION_LOG_LENGTHS[c]
        bad.append(F.when(failed | F.coalesce(too_long, F.lit(False)), F.lit(c)))
        typed.append(value.alias(c))
    bad_columns = F.nullif(F.concat_ws(",", *bad), F.lit(""))
    return log.select(*typed, bad_columns.alias("bad_columns"))


def key_problems(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Null or repeated key values of one table, with their row counts."""
    counts = df.groupBy(F.col(key).cast("string").alias("key_value")).agg(F.count(F.lit(1)).alias("n_rows"))
    return (counts.where(F.col("key_value").isNull() | (F.col("n_rows") > 1))
            .select(F.lit(table_name).alias("table_name"), "key_value", "n_rows"))


def primary_key_check(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Union of key_problems over {table_name: (df, key)}."""
    parts = [key_problems(df, name, key) for name, (df, key) in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def orphans(child: DataFrame, child_key: str, ref: str, parent: DataFrame, parent_key: str,
            constraint: str) -> DataFrame:
    """Child rows whose non-null reference matches no parent key."""
    keys = parent.select(F.col(parent_key).alias(ref)).where(F.col(ref).isNotNull())
    return (child.where(F.col(ref).isNotNull()).join(keys, ref, "left_anti")
            .select(F.lit(constraint).alias("constraint_name"), F.col(child_key).alias("child_id"),
                    F.col(ref).alias("ref_value")))


def foreign_key_check(tables: dict[str, DataFrame]) -> DataFrame:
    """Orphans of every declared reference among the given tables."""
    parts = [orphans(tables[child], ck, ref, tables[parent], pk, name)
             for name, child, ck, ref, parent, pk in FOREIGN_KEYS
             if child in tables and parent in tables]
    return reduce(DataFrame.unionByName, parts)


# DuckDB reference SQL over the source tables.
PRIMARY_KEY_CHECK_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST({k} AS VARCHAR) AS key_value, count(*) AS n_rows FROM {t} "
    f"GROUP BY {k} HAVING {k} IS NULL OR count(*) > 1"
    for t, k in [("customers", "customer_id"), ("credit_card_types", "card_type_id"), ("cards", "card_id"),
                 ("card_transactions", "transaction_id"), ("stream_transactions", "transaction_id")])
FOREIGN_KEY_CHECK_SQL = """
SELECT 'cards.customer_id' AS constraint_name, card_id AS child_id, customer_id AS ref_value FROM cards
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
UNION ALL
SELECT 'cards.card_type_id', card_id, card_type_id FROM cards
WHERE card_type_id IS NOT NULL
  AND card_type_id NOT IN (SELECT card_type_id FROM credit_card_types WHERE card_type_id IS NOT NULL)
UNION ALL
SELECT 'card_transactions.card_id', transaction_id, card_id FROM card_transactions
WHERE card_id IS NOT NULL AND card_id NOT IN (SELECT card_id FROM cards WHERE card_id IS NOT NULL)
"""
PARSE_EVENT_TIME_SQL = r"""
SELECT transaction_id, timestamp,
       CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') END AS event_time
FROM stream_transactions
"""
