"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

Distinct fingerprints meet in buckets of agreeing bit blocks: with two blocks
more than the allowed distance, any close pair agrees on two whole blocks. In
a bucket, the distances to reference fingerprints (pivots) come first. As
distances obey the triangle inequality, a pair whose distances to any pivot
differ by more than the limit is discarded, and survivors are verified. Only a
spanning forest of each bucket's links leaves the task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow._shipping import ship_by_value
from cardflow.llm import components
from cardflow.llm.columns import read, row_key

ship_by_value(__name__)
ship_by_value(components.__name__)

SEED = 42
PIVOTS = np.random.default_rng(SEED).integers(0, 2**64, 16, dtype=np.uint64)
#: Fingerprints of one bucket that one task compares at most with as many others.
CELL = 4096


def fingerprint(text: str | None, shingle: int) -> int:
    """The 64-bit SimHash of a text's word shingles; zero for a text without words."""
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens])
    starts = np.concatenate(([0], ends[:-1]))
    k = min(shingle, len(tokens))
    spans = zip(starts[: len(tokens) - k + 1].tolist(), (ends[k - 1:] - 1).tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in spans), np.uint64, len(tokens) - k + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 15):
        block = hashes[at: at + (1 << 15)]
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """docs (doc_id, text) as (doc_id, doc, fingerprint): doc is the row's key, the bits are held in a signed long."""

    @F.pandas_udf("long")
    def bits(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    return docs.select("doc_id", row_key(F.col("doc_id"), F.col("text")).alias("doc"), bits("text").alias("fingerprint"))


def _forest(bucket: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Linked fingerprints and their roots, of rows that lie bucket by bucket."""
    table = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    order = np.lexsort((table[:, 0], bucket))
    bucket, prints, table = bucket[order], prints[order], table[order]
    label = np.arange(len(prints))
    left, lag = label[:-1], 1
    while len(left):
        right = left + lag
        # Rows are sorted by the first pivot's distance, so a row that is too far here is too far for all later ones.
        near = (bucket[left] == bucket[right]) & (table[right, 0] - table[left, 0] <= distance)
        left, right = left[near], right[near]
        close = np.abs(table[left] - table[right]).max(1, initial=0) <= distance
        a, b = left[close], right[close]
        same = np.bitwise_count(prints[a] ^ prints[b]) <= distance
        components.merge_labels(label, a[same], b[same])
        lag += 1
        left = left[left + lag < len(prints)]
    linked = label != np.arange(len(prints))
    return prints[linked], prints[label[linked]]


def close_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints of prints that differ in `distance` bits or fewer."""
    edges = np.linspace(0, 64, distance + 3).astype(int)
    blocks = [((1 << int(b - a)) - 1) << int(a) for a, b in zip(edges, edges[1:])]
    masks = [int(np.uint64(x | y).view(np.int64)) for x, y in combinations(blocks, 2)]
    buckets = F.array(*[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m))) for i, m in enumerate(masks)])
    rows = prints.select("fingerprint", F.explode(buckets).alias("bucket"))
    cells = (components.spread_groups(rows, "bucket", "fingerprint", CELL)
             .select("fingerprint", F.xxhash64("bucket", "low", "high").alias("cell")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = (np.empty(0, np.int64), np.empty(0, np.uint64))

        def found(cell: np.ndarray, bits: np.ndarray) -> pa.RecordBatch:
            a, b = _forest(cell, bits, distance)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        for batch in batches:
            cell = np.concatenate((rest[0], batch.column("cell").to_numpy()))
            bits = np.concatenate((rest[1], batch.column("fingerprint").to_numpy().view(np.uint64)))
            cut = int(np.searchsorted(cell, cell[-1])) if len(cell) else 0  # the last cell may go on in the next batch
            yield found(cell[:cut], bits[:cut])
            rest = cell[cut:], bits[cut:]
        yield found(*rest)

    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(compare, "a long, b long")


def group_near_copies(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """(doc_id, doc, fingerprint, component_id, keeper) for every row of docs (doc_id, text).

    keeper is the key of the row that stands for the group. component_id is the smallest doc_id that links of `distance` differing bits
    or fewer reach. Texts that are null or hold no word have fingerprint zero and
    link like others. A null doc_id gets its group's smallest id, or null where the
    group has none. Repeated rows each get a row; no rows give no rows.
    """
    marked = fingerprints(docs, shingle).checkpoint()
    classes = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first"), F.min(F.struct(F.col("doc_id").isNull(), "doc")).alias("stays"))
    roots = components.connected_components(close_links(classes.select("fingerprint"), distance))
    grouped = (classes.join(roots, F.col("fingerprint") == F.col("node"), "left")
               .select("fingerprint", "first", "stays", F.coalesce("root", "fingerprint").alias("root")))
    firsts = grouped.groupBy("root").agg(F.min("first").alias("component_id"), F.min("stays").alias("stays"))
    named = grouped.drop("stays").join(firsts, "root").select("fingerprint", "component_id", F.col("stays.doc").alias("keeper"))
    return marked.join(named, "fingerprint").select("doc_id", "doc", "fingerprint", "component_id", "keeper")


def keep_one_of_each(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """One row of every group of near copies in docs (doc_id, text), with all its columns."""
    stays = group_near_copies(docs, shingle, distance).filter(F.col("doc") == F.col("keeper")).select("doc").distinct()
    keyed = docs.select(F.struct("*").alias("row"), row_key(F.col("doc_id"), F.col("text")).alias("doc"))
    return keyed.join(stays, "doc", "left_semi").dropDuplicates(["doc"]).select("row.*")


def near_copy_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest doc_id among its near copies."""
    return group_near_copies(read(spark, tables)).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
