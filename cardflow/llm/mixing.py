"""Mixing a corpus to target weights over a tree of domains, languages and sources.

Budgets run down the tree. Among siblings, a node that holds too little text
takes all it can give, and the rest is shared again by weight; only what a
whole family cannot give goes to its parent's siblings. A leaf's budget is
met by whole epochs over its documents and a prefix of one more, each epoch in
a seeded order of its own.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardflow.llm.columns import WORD, read, row_key

#: The running sum over a leaf goes through so many slices of its seeded order, so that no task orders a whole leaf.
SLICE_BITS = 12


@dataclass(frozen=True)
class Mixture:
    """weights: by level and value, `other` for values not named there. budget: tokens to draw, as a share of the corpus."""

    levels: tuple[str, ...] = ("domain", "lang", "source")
    weights: Mapping[str, Mapping[str, float]] = field(default_factory=lambda: {
        "domain": {"short_form": 0.6, "long_form": 0.4}, "lang": {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}})
    other: float = 0.05
    budget: float = 1.0
    max_epochs: int = 4
    seed: int = 42


def text_domain(n_tokens: Column, long_form: int = 1000) -> Column:
    """Texts of long_form tokens or more teach long contexts and form a domain of their own."""
    return F.when(n_tokens >= long_form, "long_form").otherwise("short_form")


def _weight(level: str, mixture: Mixture) -> Column:
    named = mixture.weights.get(level, {})
    out = F.lit(mixture.other)
    for value, weight in named.items():
        out = F.when(F.col(level) == value, float(weight)).otherwise(out)
    return out


def leaf_budgets(leaves: DataFrame, mixture: Mixture = Mixture()) -> DataFrame:
    """leaves (levels, tokens), one row each, with `budget`: the tokens to draw from each.

    Nodes of weight zero get nothing. Null is a value like others.
    """
    levels, capacity = mixture.levels, F.col("tokens").cast("double") * mixture.max_epochs
    budgets = leaves.agg((F.coalesce(F.sum("tokens"), F.lit(0)) * mixture.budget).alias("budget"), F.lit(0).alias("node"))
    for depth in range(1, len(levels) + 1):
        path, parent = levels[:depth], levels[: depth - 1]
        above = F.struct(*parent) if parent else F.lit(0)
        nodes = (leaves.groupBy(*path).agg(F.sum(capacity).alias("capacity")).withColumn("weight", _weight(path[-1], mixture))
                 .filter("weight > 0").withColumn("node", above).join(budgets, "node"))
        family = Window.partitionBy("node")
        by_need = family.orderBy(F.col("capacity") / F.col("weight"), path[-1])
        given = F.coalesce(F.sum("capacity").over(by_need.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        sharing = F.sum("weight").over(by_need.rowsBetween(0, Window.unboundedFollowing))
        # Of the rates that are left after the k neediest siblings took their all, the highest is the one that spends the budget.
        nodes = nodes.withColumn("rate", (F.col("budget") - given) / sharing).withColumn("rate", F.max("rate").over(family))
        budgets = nodes.select(F.struct(*path).alias("node"), F.least("capacity", F.col("weight") * F.col("rate")).alias("budget"))
    return leaves.withColumn("node", F.struct(*levels)).join(budgets, "node", "left").select(
        "node", "tokens", F.coalesce("budget", F.lit(0.0)).alias("budget"))


def draw(docs: DataFrame, mixture: Mixture = Mixture()) -> DataFrame:
    """(doc, node, tokens, copies) for each document of docs (doc_id, text, the levels, n_tokens): how often to take it.

    Documents without tokens are taken zero times. Rows that repeat id and
    text are one document. No rows give no rows.
    """
    corpus = (docs.select(row_key(F.col("doc_id"), F.col("text")).alias("doc"),
                          F.struct(F.struct(*mixture.levels).alias("node"), F.col("n_tokens").alias("tokens")).alias("of"))
              .groupBy("doc").agg(F.min("of").alias("of")).select("doc", "of.*").checkpoint())
    leaves = corpus.groupBy("node").agg(F.sum("tokens").alias("tokens")).select("node.*", "tokens")
    plan = leaf_budgets(leaves, mixture).filter("tokens > 0").select(
        "node", F.floor(F.col("budget") / F.col("tokens")).alias("epochs"), "budget", F.col("tokens").alias("leaf_tokens"))
    plan = (plan.select("node", "epochs", (F.col("budget") - F.col("epochs") * F.col("leaf_tokens")).alias("rest"))
            .checkpoint())  # apart from the join, so that Spark can split a large source
    seeded = (corpus.join(plan, "node").withColumn("turn", F.xxhash64(F.lit(mixture.seed), "epochs", "doc"))
              .withColumn("slice", F.shiftrightunsigned("turn", 64 - SLICE_BITS)))
    earlier = Window.partitionBy("node").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (seeded.groupBy("node", "slice").agg(F.sum("tokens").alias("t"))
              .select("node", "slice", F.coalesce(F.sum("t").over(earlier), F.lit(0)).alias("before")))
    within = Window.partitionBy("node", "slice").orderBy("turn", "doc").rowsBetween(Window.unboundedPreceding, -1)
    placed = (seeded.withColumn("within", F.coalesce(F.sum("tokens").over(within), F.lit(0))).join(slices, ["node", "slice"]))
    extra = (F.col("before") + F.col("within") < F.col("rest")).cast("long")
    copies = F.when(F.col("tokens") > 0, F.col("epochs") + extra).otherwise(0)
    drawn = placed.select("doc", "node", "tokens", copies.cast("long").alias("copies"))
    return drawn.union(corpus.join(plan, "node", "left_anti").select("doc", "node", "tokens", F.lit(0).cast("long")))


def with_tree(docs: DataFrame) -> DataFrame:
    """docs (doc_id, text, lang, source) with n_tokens, counted as words, and their domain."""
    counted = docs.select("doc_id", "text", "lang", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("n_tokens"))
    return counted.withColumn("domain", text_domain(F.col("n_tokens")))


def mix(docs: DataFrame, mixture: Mixture = Mixture()) -> DataFrame:
    """The rows of docs (doc_id, text, lang, source), each as often as the mixture takes it, with all columns."""
    taken = draw(with_tree(docs), mixture).filter("copies > 0").select("doc", "copies")
    keyed = docs.select(F.struct("*").alias("row"), row_key(F.col("doc_id"), F.col("text")).alias("doc"))
    repeated = keyed.join(taken, "doc").select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))))
    return repeated.select("row.*")


def source_mixture(spark: SparkSession, tables: str) -> DataFrame:
    """How many copies of every document the training mixture takes."""
    drawn = draw(with_tree(read(spark, tables)))
    return drawn.select("doc.id", "node.*", "tokens", "copies").withColumnRenamed("id", "doc_id")
