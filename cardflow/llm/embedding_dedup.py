"""Near-duplicate vectors by cross-polytope hashing.

A vector is rotated pseudo-randomly with sign flips and fast Hadamard
transforms, and hashed to the nearest signed axis. Each table joins three such
hashes, and a vector also enters the buckets of its next nearest axes. Only
vectors that share a bucket move, and pairs that meet in one are verified by
their cosine. Identical vectors are one class, and links are counted where they
are found, so no pair leaves a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow._shipping import ship_by_value
from cardflow.llm import components
from cardflow.llm.columns import read

ship_by_value(__name__)
ship_by_value(components.__name__)

TABLES, SEED = 12, 42
#: Ranks of the hashes' axes that make a table's buckets: all nearest, or one hash's next nearest.
PROBES = ((0, 0, 0), (1, 0, 0), (0, 1, 0), (0, 0, 1))
#: An odd multiplier that spreads bucket numbers over 32 bits; buckets that fall together only bring needless comparisons.
SPREAD = 0x9E3779B97F4A7C15
CELL = 1024
#: Near pairs that a task holds before it counts them.
PAIRS = 1 << 20


def rotate(x: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Columns of x after one Hadamard transform for each row of signs, unscaled; their height is a power of two."""
    n, count = x.shape
    for flips in signs:
        x, h = x * flips[:, None], 1
        while h < n:
            halves = x.reshape(n // (2 * h), 2, h * count)
            x = np.stack((halves[:, 0] + halves[:, 1], halves[:, 0] - halves[:, 1]), 1)
            h *= 2
        x = x.reshape(n, count)
    return x


def nearest_axes(y: np.ndarray) -> np.ndarray:
    """The nearest and the next nearest signed axis of every column of y."""
    size, column, out = np.abs(y), np.arange(y.shape[1]), []
    for _ in range(2):
        top = size.argmax(0)
        out.append(2 * top + (y[top, column] < 0))
        size[top, column] = -1
    return np.array(out, np.uint64)


def buckets(x: np.ndarray, block: int = 512) -> np.ndarray:
    """The buckets of every row of x, len(PROBES) for each table; a block of rows stays in the processor's cache."""
    size = x.shape[1]
    width = 1 << max(size - 1, 1).bit_length()
    flips = np.random.default_rng(SEED).choice((-1.0, 1.0), (TABLES, len(PROBES[0]), 3, width))
    out = np.empty((len(x), TABLES, len(PROBES)), np.int32)
    for at in range(0, len(x), block):
        rows = x[at: at + block]
        padded = np.zeros((width, len(rows)))
        padded[:size] = (rows / np.abs(rows).max(1, keepdims=True)).T
        for t in range(TABLES):
            axes = [nearest_axes(rotate(padded, signs)) for signs in flips[t]]
            for p, ranks in enumerate(PROBES):
                bucket = np.full(len(rows), size * TABLES + t, np.uint64)
                for axis, rank in zip(axes, ranks):
                    bucket = bucket * np.uint64(2 * width) + axis[rank]
                out[at: at + block, t, p] = (bucket * np.uint64(SPREAD) >> np.uint64(32)).astype(np.uint32).view(np.int32)
    return out.reshape(len(x), -1)


def _near_pairs(v: np.ndarray, cell: np.ndarray, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs a < b of unit vectors in v that lie in one cell and are near enough; cell's equal rows stand together."""
    edges = np.flatnonzero(np.concatenate(([True], (cell[1:] != cell[:-1]).any(1), [True]))).tolist()
    held, a, b = 0, [], []
    for low, high in zip(edges, edges[1:]):
        if high - low > 1:
            x, y = np.nonzero(v[low:high] @ v[low:high].T >= cosine)
            a.append(x + low)
            b.append(y + low)
            held += len(x)
        if held > PAIRS or high == len(v) and a:
            x, y = np.concatenate(a), np.concatenate(b)
            yield x[x < y], y[x < y]
            held, a, b = 0, [], []


def _first_met(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The least bucket that two vectors with the keys x and y have in common in a table, row by row."""
    x, y = (k.reshape(-1, TABLES, len(PROBES)) for k in (x, y))
    met = np.where((x[:, :, :, None] == y[:, :, None, :]).any(3), x, np.iinfo(x.dtype).max)
    return met.reshape(len(x), -1).min(1)


def _links(frame: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """node, links and root of the rows of whole cells that link; a pair counts in the first bucket that it shares."""
    cell, part, size, node = (frame[c].to_numpy() for c in (["bucket", "low", "high"], "part", "size", "node"))
    links, label = np.zeros(len(frame), np.int64), np.arange(len(frame))
    lengths = frame["vector"].map(len).to_numpy()
    for n in np.unique(lengths):
        at = np.flatnonzero(lengths == n)
        v, keys = np.stack(frame["vector"].to_numpy()[at]).astype(float), np.stack(frame["keys"].to_numpy()[at])
        v /= np.abs(v).max(1, keepdims=True)
        v /= np.linalg.norm(v, axis=1, keepdims=True)
        for pairs in _near_pairs(v, cell[at], cosine):
            for start in range(0, len(pairs[0]), 1 << 16):
                x, y = (side[start: start + (1 << 16)] for side in pairs)
                first = _first_met(keys[x], keys[y]) == cell[at[x], 0]
                a, b = at[x[first]], at[y[first]]
                apart = (cell[a, 1] == cell[a, 2]) | (part[a] != part[b])
                a, b = a[apart], b[apart]
                components.merge_labels(label, a, b)
                links += (np.bincount(a, size[b], len(frame)) + np.bincount(b, size[a], len(frame))).astype(np.int64)
    return pd.DataFrame({"node": node, "links": links, "root": node[label]})[links > 0]


def with_buckets(classes: DataFrame) -> DataFrame:
    """classes (vector) with `keys`, the buckets of each vector."""

    @F.pandas_udf("array<int>")
    def hashes(vectors: pd.Series) -> pd.Series:
        out = pd.Series([None] * len(vectors), dtype=object)
        lengths = vectors.map(len)
        for n in lengths.unique():
            at = np.flatnonzero(lengths == n)
            out.iloc[at] = list(buckets(np.stack(vectors.iloc[at].to_list()).astype(float)))
        return out

    return classes.withColumn("keys", hashes("vector"))


def near_links(classes: DataFrame, cosine: float) -> DataFrame:
    """classes (node, vector, size, keys) as (node, links, root): links met in one cell, counted, and a node they lead to."""
    cells = components.spread_groups(classes.select("node", F.explode(F.array_distinct("keys")).alias("bucket")), "bucket", "node", CELL)

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links_of(frame: pd.DataFrame) -> pa.RecordBatch:
            return pa.RecordBatch.from_pandas(_links(frame, cosine), preserve_index=False)

        rest = pd.DataFrame()
        for batch in batches:
            rest = pd.concat([rest, batch.to_pandas()], ignore_index=True) if len(rest) else batch.to_pandas()
            if len(rest):
                last = rest[["bucket", "low", "high"]].iloc[-1]  # its cell may go on in the next batch
                goes_on = (rest[["bucket", "low", "high"]] == last).all(axis=1)
                if not goes_on.all():
                    yield links_of(rest[~goes_on])
                rest = rest[goes_on]
        if len(rest):
            yield links_of(rest)

    cell = ["bucket", "low", "high"]
    return (cells.join(classes, "node").select("node", "vector", "size", "keys", "part", *cell).repartition(*cell).sortWithinPartitions(*cell)
            .mapInArrow(verify, "node long, links long, root long"))


def link_vectors(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of vectors (vec_id, embedding).

    Vectors that are null, empty or zero, or hold a null or non-finite component,
    link with nothing, and vectors of different lengths don't link. Rows with
    equal vectors link with each other. A null vec_id gets its group's smallest
    id, or null. No rows give no rows.
    """
    sound = F.coalesce(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                       & F.exists("embedding", lambda x: x != 0), F.lit(False))
    kind = vectors.schema["embedding"].dataType.simpleString()
    exact = F.col("embedding").cast(kind if kind == "array<float>" else "array<double>")  # single precision moves as it is, and is compared in double
    rows = vectors.select("vec_id", F.when(sound, exact).alias("vector"))
    classes = with_buckets(rows.filter(F.col("vector").isNotNull()).groupBy("vector").agg(F.count("*").alias("size"), F.min("vec_id").alias("first"))
                           .withColumn("node", F.monotonically_increasing_id())).checkpoint()
    found = near_links(classes.select("node", "vector", "size", "keys"), cosine).checkpoint()
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    roots = components.connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    grouped = (classes.join(counts, "node", "left").join(roots, "node", "left")
               .select("vector", "first", (F.col("size") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("root", "node").alias("root")))
    firsts = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    named = grouped.join(firsts, "root").select("vector", "n_links", "component_id")
    linked = rows.join(named, "vector").select("vec_id", "n_links", "component_id")
    alone = rows.filter(F.col("vector").isNull()).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def near_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Every vector's count of near copies and the smallest vec_id that they reach."""
    return link_vectors(read(spark, tables, "embeddings"))
