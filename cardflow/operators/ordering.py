"""Row numbers and earlier values in a sort order, without funnelling a key or the table into one task.

A window with no PARTITION BY, or one partitioned by a hot card, runs in a
single task. Here rows are range-partitioned on the sort key instead and
sorted within partitions, where Spark numbers them. The sizes of the earlier
partitions, a list bounded by the partition count, turn that into positions.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: monotonically_increasing_id keeps the partition above this bit and the row's place below.
PLACE_BITS = 33


def number_rows(df: DataFrame, order: list, out: str = "position", key: str | None = None,
                num_chunks: int | None = None) -> DataFrame:
    """Adds `out`, numbering rows from 1 in `order`; per value of `key` when given.

    With key, order must start with key and key must be non-null.
    """
    n = num_chunks or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
               .withColumn("_id", F.monotonically_increasing_id())).checkpoint()
    chunk = F.shiftright("_id", PLACE_BITS).cast("int")
    sizes = {r["chunk"]: r["count"] for r in ordered.groupBy(chunk.alias("chunk")).count().collect()}
    earlier = list(accumulate((sizes.get(i, 0) for i in range(max(sizes, default=0) + 1)), initial=0))
    place = F.col("_id").bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    numbered = ordered.withColumn(out, F.get(F.array(*[F.lit(x).cast("long") for x in earlier]), chunk) + place + 1).drop("_id")
    if key is None:
        return numbered
    firsts = numbered.groupBy(key).agg(F.min(out).alias("_first"))
    return numbered.join(firsts, key).withColumn(out, F.col(out) - F.col("_first") + 1).drop("_first").select(*df.columns, out)


def last_seen(df: DataFrame, key: list[str], order: list[str], value: str, out: str, before: bool = False,
              num_chunks: int | None = None) -> DataFrame:
    """Adds `out`: the last non-null `value` of the same key at each row or, with before, at an earlier one.

    Rows of a key follow each other by `order`, nulls first; keys are non-null.
    Each chunk of a busy key is looked through on its own, and then takes over
    what the key's earlier chunks saw last: one row for each key and chunk.
    """
    n = num_chunks or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = df.repartitionByRange(n, *key, *order).withColumn("_chunk", F.spark_partition_id()).checkpoint()
    inside = Window.partitionBy("_chunk", *key).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1 if before else 0)
    last = dealt.groupBy(*key, "_chunk").agg(F.max_by(value, F.when(F.col(value).isNotNull(), F.struct(*order))).alias("_last"))
    earlier = Window.partitionBy(*key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = (last.select(*key, "_chunk", F.last("_last", ignorenulls=True).over(earlier).alias("_carried"))
               .where(F.col("_carried").isNotNull()))
    seen = dealt.withColumn("_seen", F.last(value, ignorenulls=True).over(inside)).join(carried, [*key, "_chunk"], "left")
    return seen.select(*df.columns, F.coalesce("_seen", "_carried").alias(out))
