"""JSON text of transaction messages, both directions.

Encoding writes the database producer's shape: keys in column order, ', '
and ': ' separators, ids as JSON integers, amount as two-decimal text,
time as 'yyyy-MM-dd HH:mm:ss', nulls as null, and every character outside
printable ASCII escaped. Decoding accepts both producer shapes: ids and
amounts as JSON numbers or as text, missing values as null or empty text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardflow.functions.casts import INTEGER_TEXT, event_time, event_time_text, text_to_cents_decimal, trim_space

PRINTABLE_ASCII = r"\A[\x20-\x7E]*\z"

# Short escapes of JSON string characters; any other character outside
# U+0020..U+007E becomes a lowercase \uXXXX escape (two for code points above U+FFFF).
SHORT_ESCAPES = {'"': '\\"', "\\": "\\\\", "\n": "\\n", "\r": "\\r", "\t": "\\t",
                 "\b": "\\b", "\f": "\\f"}


def _escape_char(c: Column) -> Column:
    out = F.when(c.rlike(PRINTABLE_ASCII) & ~c.isin('"', "\\"), c)
    for raw, esc in SHORT_ESCAPES.items():
        out = out.when(c == F.lit(raw), F.lit(esc))
    utf16 = F.lower(F.hex(F.encode(c, "UTF-16BE")))
    return out.otherwise(F.regexp_replace(utf16, "(.{4})", r"\\u$1"))


def json_string(text: Column) -> Column:
    """A JSON string literal for text (null gives the JSON null)."""
    plain = text.rlike(PRINTABLE_ASCII) & ~text.contains('"') & ~text.contains("\\")
    chars = F.split(text, "")
    escaped = F.array_join(F.transform(chars, _escape_char), "")
    body = F.when(plain, text).otherwise(escaped)
    return F.when(text.isNull(), F.lit("null")).otherwise(F.concat(F.lit('"'), body, F.lit('"')))


def _json_number(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit("null"))


def encode_transaction(row: dict[str, Column] | None = None) -> Column:
    """JSON message text of a transaction row, keys in declared order."""
    def col(name):
        return F.col(name) if row is None else row[name]

    amount_text = F.when(col("amount").isNotNull(), col("amount").cast("decimal(12,2)").cast("string"))
    time_text = event_time_text(col("timestamp"))
    fields = [
        ("transaction_id", _json_number(col("transaction_id"))),
        ("card_id", _json_number(col("card_id"))),
        ("merchant_name", json_string(col("merchant_name"))),
        ("timestamp", json_string(time_text)),
        ("amount", json_string(amount_text)),
        ("location", json_string(col("location"))),
        ("transaction_type", json_string(col("transaction_type"))),
        ("related_transaction_id", json_string(col("related_transaction_id"))),
    ]
    parts = []
    for i, (name, value) in enumerate(fields):
        parts.append(F.lit(("{" if i == 0 else ", ") + f'"{name}": '))
        parts.append(value)
    parts.append(F.lit("}"))
    return F.concat(*parts)


def encode_transaction_as_text(row: dict[str, Column] | None = None) -> Column:
    """All-text JSON message of a transaction, as a file producer writes it.

    Every field is a JSON string, missing values are empty text and the
    amount keeps the text of the decimal.
    """
    def col(name):
        return F.col(name) if row is None else row[name]

    names = ["transaction_id", "card_id", "merchant_name", "timestamp", "amount",
             "location", "transaction_type", "related_transaction_id"]
    parts = []
    for i, name in enumerate(names):
        c = col(name)
        if name == "timestamp":
            c = event_time_text(c)
        text = F.coalesce(c.cast("string"), F.lit(""))
        parts.append(F.lit(("{" if i == 0 else ", ") + f'"{name}": '))
        parts.append(json_string(text))
    parts.append(F.lit("}"))
    return F.concat(*parts)


MESSAGE_FIELDS = T.StructType([
    T.StructField(n, T.StringType()) for n in
    ["transaction_id", "card_id", "merchant_name", "timestamp", "amount", "location",
     "transaction_type", "related_transaction_id"]
])


def is_one_json_value(text: Column) -> Column:
    """Whether text is one strict JSON value with nothing after it; objects may repeat a key.

    Spark's parser stops where the first value closes. Text that closes a list
    around it early fails inside an object, and the other way round.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", strict)
    held = F.from_json(F.concat(F.lit('{"v": '), text, F.lit("}")), "v string", strict)
    return F.coalesce((F.size(listed) == 1) & held["v"].isNotNull(), F.lit(False))


#: A JSON object of plain texts, whole numbers and nulls, as producers write them; other valid JSON does not match.
_PLAIN_TEXT = r'"[ !#-\[\]-~]{0,5000}+"'
_PLAIN_FIELD = rf"{_PLAIN_TEXT}: ?(?:{_PLAIN_TEXT}|-?(?:0|[1-9][0-9]{{0,17}}+)|null)"
PLAIN_OBJECT = rf"\A\{{{_PLAIN_FIELD}(?:, ?{_PLAIN_FIELD}){{0,50}}+\}}\z"


def decode_frame(df: DataFrame, value: str = "value") -> DataFrame:
    """Adds the typed transaction fields and a problem code decoded from column `value`.

    problem is 'empty' for a null value, 'malformed' when the value is not a
    JSON object, 'bad_id' when transaction_id is missing or not an integer,
    and null when the message decodes; the other fields are null unless it
    decodes. An absent amount key means 0.00. The JSON is parsed once, in
    its own projection, and the fields are read from the parsed struct. Only
    text that is no PLAIN_OBJECT is parsed again for its keys and strictness.
    """
    plain = df.select("*", F.coalesce(F.col(value).rlike(PLAIN_OBJECT), F.lit(False)).alias("_plain"))
    # No text of a plain object holds a quote, so this finds the key and nothing else.
    has_amount = F.when(F.col("_plain"), F.col(value).contains('"amount":')).otherwise(F.array_contains(F.json_object_keys(F.col(value)), "amount"))
    parsed = plain.select("*", F.from_json(F.col(value), MESSAGE_FIELDS).alias("_f"), has_amount.alias("_has_amount"))
    tid_text = trim_space(F.col("_f.transaction_id"))
    staged = parsed.select("*", F.when(tid_text.rlike(INTEGER_TEXT), tid_text.try_cast("bigint")).alias("_tid"))
    problem = (F.when(F.col(value).isNull(), F.lit("empty"))
               .when(~F.col("_plain") & (F.col("_has_amount").isNull() | ~is_one_json_value(F.col(value))), F.lit("malformed"))
               .when(F.col("_tid").isNull(), F.lit("bad_id")))
    staged = staged.select("*", problem.alias("problem"))
    ok = F.col("problem").isNull()

    def text(name):
        return F.when(ok, F.nullif(F.col(f"_f.{name}"), F.lit("")))

    card_text = trim_space(F.col("_f.card_id"))
    amount = F.when(~F.col("_has_amount"), F.lit(0).cast("decimal(12,2)")).otherwise(
        text_to_cents_decimal(F.col("_f.amount")))
    fields = [
        F.when(ok, F.col("_tid")).alias("transaction_id"),
        F.when(ok & card_text.rlike(INTEGER_TEXT), card_text.try_cast("bigint")).alias("card_id"),
        text("merchant_name").alias("merchant_name"),
        F.when(ok, event_time(F.col("_f.timestamp"))).alias("timestamp"),
        F.when(ok, amount).alias("amount"),
        text("location").alias("location"),
        text("transaction_type").alias("transaction_type"),
        text("related_transaction_id").alias("related_transaction_id"),
    ]
    keep = [c for c in df.columns]
    return staged.select(*keep, *fields, "problem")
