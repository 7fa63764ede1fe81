"""Toxicity scores from two Kneser-Ney language models.

Two models spell words letter by letter, one learned from toxic documents and one
from ordinary ones. What a class rarely holds falls back to counts that both
share, so word forms that were never seen still score by their parts. A
passage's evidence is the difference of the two log-likelihoods per word, and a
document is as toxic as its most toxic passage. A logistic curve, fitted on
documents that the counts leave out, turns that into a probability. No letter
sequence is too rare to count. Workers hold the counts while they are few enough;
beyond that, counts and the evidence of every word stay in Spark tables, with the same results.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from math import log

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardflow._shipping import ship_by_value
from cardflow.llm.columns import read, row_key
from cardflow.workspace import Workspace

ship_by_value(__name__)

TERM = r"[\p{L}\p{M}]+"
ORDER, START, END = 5, "^", "$"
#: Workers hold the evidence of so many of the most frequent words; that of others is joined to the documents. Results are the same.
COMMON_WORDS = 50_000
#: Letter sequences that a worker can hold, at about 200 bytes each.
HELD_GRAMS = 1_000_000
#: Labels that every worker can hold, at about 50 bytes each.
HELD_LABELS = 1_000_000
#: Words, and letter sequences, whose evidence a worker remembers.
HELD_WORDS = 300_000


@dataclass(frozen=True)
class ToxicityPolicy:
    """weight: how many letters the counts that both classes share stand for, so what one text happens to hold tells little."""

    discount: float = 0.75
    weight: float = 2.0
    passage: int = 2
    threshold: float = 0.3


def terms(text: Column) -> Column:
    """The words of a text in lower case; none for null."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(TERM), F.lit(0))


def _smoothed(n: str, backed: Column, before: Column, discount: float, weight: float = 0.0) -> Column:
    """P(last letter | before) from the counts n and, with the discounts' share and `weight` more counts, from `backed`."""
    among = Window.partitionBy(before)
    held, kinds = F.sum(n).over(among), F.count_if(F.col(n) > 0).over(among)
    return F.when(held > 0, (F.greatest(F.col(n) - discount, F.lit(0.0)) + (weight + discount * kinds) * backed) / (held + weight)).otherwise(backed)


def gram_evidence(grams: DataFrame, policy: ToxicityPolicy) -> DataFrame:
    """(gram, evidence): log P(last letter | before, toxic) - log P(.., ordinary) for grams (gram, n_0, n_1).

    n_0 and n_1 count a gram in ordinary and toxic texts. Grams that a class
    does not hold get what their shorter endings give in both.
    """
    ending, before = (lambda size: F.substring("gram", 2, size - 1)), (lambda size: F.substring("gram", 1, size - 1))
    # Shorter grams count the different letters before them.
    levels = [grams.withColumn("n", F.col("n_0") + F.col("n_1"))]
    for size in range(ORDER, 1, -1):
        levels.append(levels[-1].groupBy(ending(size).alias("gram")).agg(F.count_if(F.col("n") > 0).alias("n")).checkpoint())
    backed = levels.pop()
    backed = backed.withColumn("backed", F.lit(1 / max(backed.filter("n > 0").count(), 1)))
    for size in range(1, ORDER):
        shared = backed.select(F.col("gram").alias("ending"), _smoothed("n", F.col("backed"), before(size), policy.discount).alias("backed"))
        backed = levels.pop().withColumn("ending", ending(size + 1)).join(shared, "ending")
    toxic, ordinary = (_smoothed(n, F.col("backed"), before(ORDER), policy.discount, policy.weight) for n in ("n_1", "n_0"))
    return backed.select("gram", (F.log(toxic) - F.log(ordinary)).alias("evidence"))


def spelled(word: Column) -> Column:
    """The letter sequences of a word, from its first letter to its end."""
    marked = F.concat(F.lit(START * (ORDER - 1)), word, F.lit(END))
    return F.transform(F.sequence(F.lit(1), F.length(word) + 1), lambda i: F.substring(marked, i, F.lit(ORDER)))


def count_grams(labelled: DataFrame) -> DataFrame:
    """(gram, n_0, n_1) over all words of labelled (text, toxic)."""
    words = (labelled.select(F.col("toxic").cast("int").alias("toxic"), F.explode(terms(F.col("text"))).alias("word")).groupBy("word")
             .agg(*[F.count_if(F.col("toxic") == c).alias(f"n_{c}") for c in (0, 1)]))
    return words.select("n_0", "n_1", F.explode(spelled(F.col("word"))).alias("gram")).groupBy("gram").agg(F.sum("n_0").alias("n_0"), F.sum("n_1").alias("n_1"))


class Remembered(dict):
    """The results of a function, each worked out when first asked for; all are forgotten when there are too many."""

    def __init__(self, work: Callable[[str], float], most: int):
        super().__init__()
        self.work, self.most = work, most

    def __missing__(self, key: str) -> float:
        if len(self) >= self.most:
            self.clear()
        value = self[key] = self.work(key)
        return value


class LetterModels:
    """The evidence of words, from the counts of letter sequences {gram: (n_0, n_1)}."""

    def __init__(self, grams: dict[str, tuple[int, int]], policy: ToxicityPolicy):
        self.grams, self.policy = grams, policy
        self.after = [self.contexts({g: n[c] for g, n in grams.items()}) for c in (0, 1)]
        self.levels = []  # of shorter sequences, the shortest first: how many different letters stand before each, and its contexts
        longer = [g for g, n in grams.items() if sum(n)]
        while longer and len(longer[0]) > 1:
            counts = Counter(g[1:] for g in longer)
            self.levels.insert(0, (counts, self.contexts(counts)))
            longer = list(counts)
        self.each = 1 / max(len(longer), 1)
        self.shared = Remembered(self.shared_chance, HELD_WORDS)
        self.steps = Remembered(self.step, HELD_WORDS)
        self.words = Remembered(self.word, HELD_WORDS)

    @staticmethod
    def contexts(counts: dict[str, int]) -> dict[str, tuple[int, int]]:
        """What follows each beginning: how often, and how many kinds."""
        held, kinds = defaultdict(int), defaultdict(int)
        for gram, n in counts.items():
            if n:
                held[gram[:-1]] += n
                kinds[gram[:-1]] += 1
        return {h: (n, kinds[h]) for h, n in held.items()}

    def chance(self, n: int, context: tuple[int, int] | None, lower: float, weight: float = 0.0) -> float:
        if context is None:
            return lower
        return (max(n - self.policy.discount, 0.0) + (weight + self.policy.discount * context[1]) * lower) / (context[0] + weight)

    def shared_chance(self, gram: str) -> float:
        """P(last letter | before) from what both classes share."""
        if not gram:
            return self.each
        counts, contexts = self.levels[len(gram) - 1]
        return self.chance(counts.get(gram, 0), contexts.get(gram[:-1]), self.shared[gram[1:]])

    def step(self, gram: str) -> float:
        """log P(last letter | before, toxic) - log P(.., ordinary)."""
        lower, n = self.shared[gram[1:]], self.grams.get(gram, (0, 0))
        ordinary, toxic = (self.chance(n[c], self.after[c].get(gram[:-1]), lower, self.policy.weight) for c in (0, 1))
        return log(toxic / ordinary)

    def word(self, word: str) -> float:
        marked, steps = START * (ORDER - 1) + word + END, self.steps
        return sum([steps[marked[i: i + ORDER]] for i in range(len(word) + 1)])


def learn(docs: DataFrame, labelled: DataFrame, policy: ToxicityPolicy = ToxicityPolicy()) -> DataFrame:
    """(word, n, evidence) for every word of docs (text) with its frequency, from counts over all rows of labelled (text, toxic)."""
    said = lambda rows, toxic: rows.select(toxic.cast("int").alias("toxic"), F.explode(terms(F.col("text"))).alias("word"))
    words = (said(docs, F.lit(None)).union(said(labelled, F.col("toxic"))).groupBy("word")
             .agg(F.count_if(F.col("toxic").isNull()).alias("n"), *[F.count_if(F.col("toxic") == c).alias(f"n_{c}") for c in (0, 1)]).checkpoint())
    pieces = words.select("word", "n", "n_0", "n_1", F.explode(spelled(F.col("word"))).alias("gram"))
    grams = pieces.groupBy("gram").agg(F.sum("n_0").alias("n_0"), F.sum("n_1").alias("n_1")).checkpoint()
    return (pieces.select("word", "n", "gram").join(gram_evidence(grams, policy), "gram")
            .groupBy("word", "n").agg(F.sum("evidence").alias("evidence")).checkpoint())


def text_evidence(words: list[float], passage: int) -> tuple[float, float]:
    """The evidence per word of the most toxic passage and of the whole text, from that of its words; zeros without words."""
    if not words:
        return 0.0, 0.0
    steps = np.concatenate(([0.0], np.cumsum(words)))
    n = min(passage, len(words))
    return float((steps[n:] - steps[:-n]).max() / passage), float(steps[-1] / len(words))


def evidence_of(words: DataFrame, passage: int) -> Callable[..., DataFrame]:
    """A function that gives rows (doc_id, text) their passage_evidence and text_evidence, from words (word, n, evidence)."""
    top = words.orderBy(F.desc("n"), "word").limit(COMMON_WORDS).select("word", "evidence").toPandas()
    common = words.sparkSession.sparkContext.broadcast(dict(zip(top["word"], top["evidence"].tolist())))

    @F.pandas_udf("array<string>")
    def uncommon(said: pd.Series) -> pd.Series:
        return said.map(lambda x: list(set(x.split()) - common.value.keys()))

    @F.pandas_udf("passage_evidence double, text_evidence double")
    def measured(said: pd.Series, others: pd.Series) -> pd.DataFrame:
        known = common.value
        found = [text_evidence([known[w] if w in known else more[w] for w in x.split()], passage) for x, more in zip(said, others)]
        return pd.DataFrame(found, columns=["passage_evidence", "text_evidence"], dtype=float)

    def evidence(rows: DataFrame, *more: str) -> DataFrame:
        said = rows.select("doc_id", *more, F.array_join(terms(F.col("text")), " ").alias("said"))
        if len(top) < COMMON_WORDS:
            said = said.withColumn("others", F.lit(None).cast("map<string,double>"))
        else:
            said = said.withColumn("doc", row_key(F.col("doc_id"), F.col("said")))
            others = (said.select("doc", F.explode(uncommon("said")).alias("word")).join(words.select("word", "evidence"), "word")
                      .groupBy("doc").agg(F.map_from_entries(F.collect_set(F.struct("word", "evidence"))).alias("others")))
            said = said.join(others, "doc", "left")
        return said.select("doc_id", *more, measured("said", "others").alias("e")).select("doc_id", *more, "e.*")

    return evidence


def evidence_from(grams: DataFrame, policy: ToxicityPolicy) -> Callable[..., DataFrame]:
    """evidence_of for grams (gram, n_0, n_1) that workers hold themselves."""
    held = grams.toPandas()
    shared = grams.sparkSession.sparkContext.broadcast({"grams": dict(zip(held["gram"], zip(held["n_0"].tolist(), held["n_1"].tolist())))})

    @F.pandas_udf("passage_evidence double, text_evidence double")
    def measured(said: pd.Series) -> pd.DataFrame:
        state = shared.value  # one dictionary for each worker process
        if "models" not in state:
            state["models"] = LetterModels(state["grams"], policy)
        known = state["models"].words.__getitem__
        return pd.DataFrame([text_evidence(list(map(known, x.split())), policy.passage) for x in said], columns=["passage_evidence", "text_evidence"], dtype=float)

    return lambda rows, *more: rows.select("doc_id", *more, measured(F.array_join(terms(F.col("text")), " ")).alias("e")).select("doc_id", *more, "e.*")


def score(docs: DataFrame, labels: DataFrame, learnable: Column, policy: ToxicityPolicy = ToxicityPolicy()) -> DataFrame:
    """(doc_id, score, predicted, passage_evidence, text_evidence) for every row of docs (doc_id, text).

    Labels (doc_id, toxic) are used where `learnable` holds, a quarter of them
    for the curve and the others for the counts; where a class is missing from
    either share, all serve both. Null and empty texts have no evidence. Without
    labels of both kinds every score is 0. Repeated rows each get a row; no rows give no rows.
    """
    # Once written, the labels can be counted, and while they are few no text moves to meet them.
    told = Workspace(docs.sparkSession, label="toxicity").write_parquet(labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).filter("toxic in (0, 1)"), "labels")
    told = F.broadcast(told) if told.count() <= HELD_LABELS else told
    known = (docs.select("doc_id", "text").join(told, "doc_id").filter(learnable)
             .withColumn("curve", F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0))
    kinds = {tuple(r) for r in known.groupBy("curve", "toxic").count().select("curve", "toxic").collect()}
    if len({toxic for _, toxic in kinds}) < 2:
        nothing = F.lit(0.0)
        return docs.select("doc_id", nothing.alias("score"), F.lit(0).alias("predicted"), nothing.alias("passage_evidence"), nothing.alias("text_evidence"))
    counted, fitted = (known.filter("not curve"), known.filter("curve")) if len(kinds) == 4 else (known, known)
    grams = count_grams(counted).checkpoint()
    evidence = evidence_from(grams, policy) if grams.count() <= HELD_GRAMS else evidence_of(learn(docs, counted, policy), policy.passage)
    features = VectorAssembler(inputCols=["passage_evidence", "text_evidence"], outputCol="features")
    curve = LogisticRegression(labelCol="toxic", regParam=1e-4).fit(features.transform(evidence(fitted, "toxic")).checkpoint())
    scored = curve.transform(features.transform(evidence(docs))).withColumn("score", vector_to_array("probability")[1])
    return scored.select("doc_id", "score", (F.col("score") >= policy.threshold).cast("int").alias("predicted"), "passage_evidence", "text_evidence")


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of all documents, whose labels only serve to judge the scores."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's toxicity score, learned without the labels of a held-out quarter."""
    scored = score(read(spark, tables), read(spark, tables, "labels"), ~held_out(F.col("doc_id")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted", "passage_evidence", "text_evidence")
