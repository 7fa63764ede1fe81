"""Rebuilding conversations from messages that quote each other.

Mail and forum messages repeat what they answer behind `>` marks. A quoted
passage is hashed together with the deeper levels that it quotes itself, and
joined to the nearest earlier message that wrote the same. So an answer to one
of many messages that only say "Thanks!" finds the one with the right history.
Where a passage is quoted in part, its single lines tell. Following the replies
to their start gives conversations in reply order, free of quotes.
"""

from __future__ import annotations

import re
from collections import defaultdict

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow._shipping import ship_by_value
from cardflow.operators.ordering import last_seen

ship_by_value(__name__)

MARKS = r"\s{0,3}(?:>\s?)+"


def parse(text: str | None) -> tuple[str, list[int], list[dict]]:
    """What a message says itself, the hashes of all that it wrote, and those of what it quotes.

    Both have a hash for every line and, for every level, one of all lines down to
    that level; blank lines don't count. Of quotes, a lower rank tells more: more
    levels that agree come first, then lines of shallow levels. Longer lines weigh more.
    """
    own, levels = [], defaultdict(list)
    for line in (text or "").split("\n"):
        marks = re.match(MARKS, line)
        words = " ".join(line[marks.end() if marks else 0:].lower().split())
        if not marks:
            own.append(line)
        if words:
            levels[marks[0].count(">") if marks else 0].append(words)
    key = lambda digest: digest.intdigest() - (1 << 63)
    written = {key(xxhash.xxh64(x)) for x in levels[0]}
    quoted = [{"rank": level, "weight": len(x), "key": key(xxhash.xxh64(x))} for level in levels if level for x in levels[level]]
    for top in (0, 1):  # as others would quote this message, and as the message that this one answers
        passages = xxhash.xxh64(seed=1)
        for level in sorted(x for x in levels if x >= top) if levels[top] else []:
            passages.update("\n".join([f"\n{level - top}", *levels[level]]))
            if top:
                quoted.append({"rank": -level, "weight": 1, "key": key(passages)})
            else:
                written.add(key(passages))
    return "\n".join(own).strip(), sorted(written), quoted


def find_parents(parsed: DataFrame) -> DataFrame:
    """(message_id, parent_id): the earlier message that a message answers.

    Each thing quoted points to the nearest earlier message that wrote it. The
    lowest rank decides, then the most weight, then the latest message.
    """
    quotes = parsed.select("message_id", F.explode("quoted").alias("quote")).select("message_id", "quote.*")
    writers = parsed.select("message_id", F.explode("written").alias("key")).join(quotes.select("key").distinct(), "key", "left_semi")
    both = quotes.withColumn("writes", F.lit(0)).unionByName(
        writers.withColumns({"writes": F.lit(1), "writer": F.col("message_id")}), allowMissingColumns=True)
    # A message's quotes come before what it writes, so it never answers itself.
    found = last_seen(both, ["key"], ["message_id", "writes"], "writer", "parent").where("writes = 0 and parent is not null")
    votes = found.groupBy("message_id", "rank", "parent").agg(F.sum("weight").alias("weight"))
    best = F.min_by("parent", F.struct("rank", -F.col("weight"), -F.col("parent")))
    return votes.groupBy("message_id").agg(best.alias("parent_id"))


def link_conversations(messages: DataFrame) -> DataFrame:
    """(conversation_id, turn, message_id, parent_id, role, text) for each row of messages (message_id, role, text).

    message_id is a number that rises with the time of sending. A conversation is
    named after its first message and ordered by turn, then message_id. Messages
    that quote nothing known start one. Null texts are empty. Rows without a
    message_id cannot be ordered or answered: each is left as a turn 0 with a null
    conversation_id. Repeated rows stay. No rows give no rows.
    """

    @F.pandas_udf("body string, written array<long>, quoted array<struct<rank:int,weight:long,key:long>>")
    def parts(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([parse(t) for t in texts], columns=["body", "written", "quoted"])

    parsed = messages.select("message_id", "role", parts("text").alias("p")).select("message_id", "role", "p.*").checkpoint()
    parents = find_parents(parsed.filter("message_id is not null"))
    ids = parsed.select("message_id").filter("message_id is not null").distinct()
    # Each round doubles how far a message sees up its chain of replies; those that see its start are done.
    chain = (ids.join(parents, "message_id", "left")
             .select("message_id", "parent_id", F.coalesce("parent_id", "message_id").alias("top"), F.col("parent_id").isNotNull().cast("int").alias("turn"),
                     F.col("parent_id").isNull().alias("done")).checkpoint())
    done, going = chain.filter("done"), chain.filter("not done")
    while not going.isEmpty():
        above = done.union(going).select(F.col("message_id").alias("top"), F.col("top").alias("higher"), F.col("turn").alias("more"), F.col("done").alias("last"))
        seen = going.join(above, "top").select("message_id", "parent_id", F.col("higher").alias("top"), (F.col("turn") + F.col("more")).alias("turn"), F.col("last").alias("done")).checkpoint()
        done, going = done.union(seen.filter("done")), seen.filter("not done")
    return parsed.join(done, "message_id", "left").select(
        F.col("top").alias("conversation_id"), F.coalesce("turn", F.lit(0)).alias("turn"), "message_id", "parent_id", "role", F.col("body").alias("text"))
