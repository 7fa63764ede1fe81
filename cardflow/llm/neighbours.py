"""Nearest neighbours by inner product, found with one-bit codes of randomly rotated vectors.

Rotated by random sign flips and Hadamard transforms, a vector is nearly as long
in one direction as in any other, so the signs of its components, packed in bits,
and two correction numbers tell its inner product with a query up to an error of
known size. Queries meet all codes in blocks. Where an estimate and its error
bound could still reach a query's best finds so far, the vectors themselves are
compared. So every row is in the index, and only the error bound can miss one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardflow._shipping import ship_by_value
from cardflow.llm.columns import read
from cardflow.llm.embedding_dedup import rotate
from cardflow.workspace import Workspace

ship_by_value(__name__)

SEED, TURNS = 42, 3
#: Vectors and queries that meet in one task, vectors looked at between two updates of the best finds, and pairs compared at once.
VECTORS, QUERIES, STEP, PAIRS = 8_192, 4_096, 512, 1 << 16
#: Bits that a component of a rotated query keeps.
QUERY_BITS = 4
#: An estimate's standard errors within which a pair still counts as possible.
ERRORS = 3.0
FOUND = "query_id long, vec_id long, score double"


def rotated(x: np.ndarray) -> np.ndarray:
    """The rows of x, filled up to a power of two of at least 64 components and rotated at random; lengths stay."""
    width = 1 << max(6, (x.shape[1] - 1).bit_length())
    signs = np.random.default_rng(SEED).choice((-1.0, 1.0), (TURNS, width))
    padded = np.zeros((width, len(x)))
    padded[: x.shape[1]] = x.T
    return rotate(padded, signs).T / width ** (TURNS / 2)


def packed(bits: np.ndarray) -> np.ndarray:
    """Rows of booleans as rows of 64-bit numbers."""
    return np.ascontiguousarray(np.packbits(bits, axis=-1, bitorder="little")).view("<u8")


def encode(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each row's code, and what turns a code's inner product with a query into an estimate and into its standard error."""
    length = np.linalg.norm(x, axis=1)
    turned = rotated(x / length[:, None])
    agreement = np.abs(turned).sum(1) / np.sqrt(turned.shape[1])  # of a vector with its code
    error = np.sqrt(np.maximum(1 - agreement**2, 0) / max(turned.shape[1] - 1, 1))
    return packed(turned > 0), length / agreement, length / agreement * error


class Estimator:
    """Inner products of queries with codes, from the queries' components in a few bits."""

    def __init__(self, queries: np.ndarray):
        turned = rotated(queries)
        self.width, self.length = turned.shape[1], np.linalg.norm(queries, axis=1)
        self.low = turned.min(1)
        self.step = np.maximum(turned.max(1) - self.low, np.finfo(float).tiny) / (2**QUERY_BITS - 1)
        levels = np.rint((turned - self.low[:, None]) / self.step[:, None]).astype(np.uint8)
        self.planes = [packed(levels >> b & 1 == 1) for b in range(QUERY_BITS)]
        self.total = levels.sum(1, dtype=np.int64)

    def products(self, codes: np.ndarray) -> np.ndarray:
        """Of every query with every code, as a unit vector of plus and minus ones."""
        ones = np.bitwise_count(codes).sum(1, dtype=np.int64)
        shared = np.zeros((len(self.low), len(codes)), np.int32)
        for b, plane in enumerate(self.planes):
            for word in range(codes.shape[1]):
                shared += np.bitwise_count(plane[:, word, None] & codes[None, :, word]).astype(np.int32) << b
        return (self.low[:, None] * (2 * ones - self.width) + self.step[:, None] * (2 * shared - self.total[:, None])) / np.sqrt(self.width)


def best_of(query: np.ndarray, ids: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Positions of each query's k highest scores, ties to smaller ids, query by query."""
    order = np.lexsort((ids, -score, query))
    query = query[order]
    first = np.searchsorted(query, query)
    return order[np.arange(len(order)) - first < k]


def search(ids: np.ndarray, x: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, code: tuple, k: int) -> tuple[np.ndarray, ...]:
    """(query, id, score) of each query's k best among the rows of x, but for its own id."""
    codes, scale, error = code
    estimator = Estimator(queries)
    query, found, score = np.zeros(0, int), np.zeros(0, ids.dtype), np.zeros(0)
    least = np.full(len(queries), -np.inf)  # what a query's k-th best find has
    for at in range(0, len(x), STEP):
        here = slice(at, at + STEP)
        highest = estimator.products(codes[here]) * scale[here] + ERRORS * estimator.length[:, None] * error[here]
        q, v = np.nonzero((highest >= least[:, None]) & (query_ids[:, None] != ids[here]))
        exact = np.concatenate([np.zeros(0), *[(queries[q[i: i + PAIRS]] * x[at + v[i: i + PAIRS]]).sum(1) for i in range(0, len(q), PAIRS)]])
        good = exact >= least[q]
        query, found, score = np.concatenate((query, q[good])), np.concatenate((found, ids[at + v[good]])), np.concatenate((score, exact[good]))
        best = best_of(query, found, score, k)
        query, found, score = query[best], found[best], score[best]
        full = np.flatnonzero(np.bincount(query, minlength=len(queries)) == k)
        least[full] = score[np.searchsorted(query, full, "right") - 1]
    return query_ids[query], found, score


def build_index(vectors: DataFrame) -> DataFrame:
    """(vec_id, vector, code, scale, error) for all vectors that can be compared, one for each vec_id."""
    sound = (F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0))
    rows = vectors.filter(sound & F.col("vec_id").isNotNull()).groupBy("vec_id").agg(F.min("embedding").alias("vector"))

    @F.pandas_udf("code binary, scale double, error double")
    def codes(column: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame({"code": [b""] * len(column), "scale": 0.0, "error": 0.0})
        lengths = column.map(len).to_numpy()
        for n in np.unique(lengths):
            at = np.flatnonzero(lengths == n)
            code, scale, error = encode(np.stack(column.to_numpy()[at]).astype(float))
            out.loc[at, "code"] = pd.Series([c.tobytes() for c in code], index=at, dtype=object)
            out.loc[at, "scale"], out.loc[at, "error"] = scale, error
        return out

    return rows.withColumn("c", codes("vector")).select("vec_id", "vector", "c.*")


def nearest(index: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): the k rows of an index with the largest inner product with each query, nearest first.

    queries has vec_id and vector, like the index; a query is not its own
    neighbour. Ties go to the smaller vec_id, and vectors of different lengths
    don't compare. Fewer rows than k give all of them, and none give no rows.
    """
    rounds, blocks = (max(1, -(-rows.count() // size)) for rows, size in ((queries, QUERIES), (index, VECTORS)))
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    size = F.size("vector").alias("size")
    asked = queries.select("vec_id", "vector", size, dealt(rounds).alias("round"), every(blocks).alias("block"))
    held = index.select("vec_id", "vector", "code", "scale", "error", size, dealt(blocks).alias("block"), every(rounds).alias("round"))

    def compare(vectors: pa.Table, asking: pa.Table) -> pa.Table:
        matrix = lambda t: np.stack(t.column("vector").to_pandas().to_numpy()).astype(float)
        found = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        if len(vectors) and len(asking):
            codes = np.frombuffer(b"".join(vectors.column("code").to_pylist()), "<u8").reshape(len(vectors), -1)
            code = codes, vectors.column("scale").to_numpy(), vectors.column("error").to_numpy()
            found = search(vectors.column("vec_id").to_numpy(), matrix(vectors), asking.column("vec_id").to_numpy(), matrix(asking), code, k)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), found)))

    cell = ["size", "round", "block"]
    found = held.groupBy(*cell).cogroup(asked.groupBy(*cell)).applyInArrow(compare, FOUND)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search_all(vectors: DataFrame, asked: Column, k: int = 20) -> DataFrame:
    """nearest for the rows of vectors (vec_id, embedding) where `asked` holds, among all of them.

    Rows without a vec_id, and vectors that are null, empty or zero or hold a
    null or non-finite component, take no part. Of rows that share a vec_id the
    one with the least vector counts.
    """
    index = Workspace(vectors.sparkSession, label="neighbours").write_parquet(build_index(vectors), "index")
    return nearest(index, index.filter(asked).select(F.col("vec_id"), F.col("vector")), k)


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return search_all(read(spark, tables, "embeddings"), F.col("vec_id") % 20 == 0)
