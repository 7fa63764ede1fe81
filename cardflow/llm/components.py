"""Connected components of links, inside a task and over a whole table."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give the linked elements a[k] and b[k] one label, in place; label[i] is the index of i's root."""
    while True:
        x, y = label[a], label[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        label[np.maximum(x, y)] = np.minimum(x, y)
        while not np.array_equal(up := label[label], label):
            label[:] = up


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of links (a, b): root is the smallest node that links reach.

    Alternates two steps until nothing changes: every node hands its least
    neighbour to its larger neighbours, then to its smaller ones. The number of
    steps grows with the logarithm of the longest chain, and each result is
    checkpointed. No component is ever gathered in one place.
    """
    edges = (links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
             .filter("u != v").distinct().checkpoint())
    seen = None
    while seen != (now := edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()):
        seen = now
        if not now[0]:
            break
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        edges = small.select("e.*").filter("u != v").distinct().checkpoint()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
        edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())


def spread_groups(rows: DataFrame, key: str, item: str, limit: int) -> DataFrame:
    """rows of groups of two or more, with columns part, low and high, so that no (key, low, high) holds much over 2 * limit rows.

    A larger group is dealt into parts, and each pair of parts meets in a cell
    of its own; two rows of one group always meet in the cell of their parts.
    """
    shared = (rows.groupBy(key).agg(F.count("*").alias("n")).filter("n > 1")
              .select(key, F.ceil(F.col("n") / limit).cast("int").alias("parts")).checkpoint())  # apart from the join, so that Spark can split a large group
    dealt = (rows.join(shared, key)
             .withColumn("part", F.pmod(F.xxhash64(F.lit(7), F.col(item)), F.col("parts")).cast("int")))
    return (dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")}).drop("parts", "other"))
