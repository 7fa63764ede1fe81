"""Quality rules whose cutoffs follow each language and source.

Fixed cutoffs suit one kind of text. Here every source of every language gets
its own: a mergeable quantile sketch summarises each measure, and a document
is rejected when a measure lies far beyond its group's usual spread. Documents
that fail the fixed rules don't shape it, and a source that is as usual for its
language in the middle gets no wider spread than the language. Groups
with few documents take the sketches of their language, merged from its
sources, and small languages those of the whole corpus. Only DataFrame
functions run, and only sketches, one row per group, are shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.llm.columns import let, read, row_key, words

GRAM = 5
NOT_SYMBOLS = r"[^#*$%&|<>]+"
MEASURES = ("symbol_share", "repeat_share", "dup_line_share", "word_length")


@dataclass(frozen=True)
class QualityPolicy:
    """min_words and max_repeat_percent hold everywhere; the rest shapes the adaptive fences.

    A fence lies `spread` times the distance between the median and the 90th
    percentile above the median, and at least `slack` of the measure above it. That of repeated words is below
    max_repeat_percent, so sources with little repetition get a stricter cutoff.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    min_group: int = 200
    spread: float = 6.0
    slack: tuple[float, ...] = (0.02, 0.1, 0.4, 6.0)
    sketch_k: int = 200


def _repeat_words(tokens: Column) -> Column:
    """Words inside 5-word windows that occur twice or more in the text."""

    def covered(grams: Column) -> Column:
        ordered = F.sort_array(F.transform(grams, lambda g, i: F.struct(g.alias("g"), i.alias("i"))))

        def repeated(s: Column) -> Column:
            kept = F.filter(s, lambda x, j: (F.get(s, j - 1)["g"] == x["g"]) | (F.get(s, j + 1)["g"] == x["g"]))
            return F.sort_array(F.transform(kept, lambda x: x["i"]))

        def width(starts: Column) -> Column:
            steps = F.transform(starts, lambda p, k: F.least(F.lit(GRAM), F.coalesce(F.get(starts, k + 1) - p, F.lit(GRAM))))
            return F.aggregate(steps, F.lit(0), lambda a, x: a + x)

        return F.when(F.size(F.array_distinct(grams)) == F.size(grams), 0).otherwise(let(let(ordered, repeated), width))

    def grams(w: Column) -> Column:
        windows = F.slice(w, 1, F.greatest(F.size(w) - (GRAM - 1), F.lit(0)))
        return F.transform(windows, lambda x, i: F.xxhash64(x, *[F.get(w, i + k) for k in range(1, GRAM)]))

    return let(let(tokens, grams), covered)


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """docs with n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words (long); a null text has no words."""
    body = F.coalesce(F.col(text), F.lit(""))
    found = let(words(F.col(text)), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        _repeat_words(w).cast("long").alias("n_repeat_words")))
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    symbols = F.length(F.regexp_replace(body, NOT_SYMBOLS, ""))
    return (docs.withColumns({"_found": found, "n_symbols": symbols.cast("long"),
                              "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
                              "n_lines": F.size(lines).cast("long")})
            .withColumns({c: F.col(f"_found.{c}") for c in ("n_words", "word_chars", "n_repeat_words")}).drop("_found"))


def _measures() -> dict[str, Column]:
    share = lambda a, b: F.col(a) / F.greatest(F.col(b), F.lit(1))
    return {"symbol_share": share("n_symbols", "word_chars"), "repeat_share": share("n_repeat_words", "n_words"),
            "dup_line_share": share("n_dup_lines", "n_lines"), "word_length": share("word_chars", "n_words")}


def _usual(sketched: DataFrame, policy: QualityPolicy) -> Column:
    """Every measure's median and how far above it a document may lie."""
    q = lambda m, r: F.kll_sketch_get_quantile_double(F.col(m), F.lit(r))
    return F.struct(*[F.struct(q(m, 0.5).alias("median"), F.greatest(F.lit(policy.spread) * (q(m, 0.9) - q(m, 0.5)), F.lit(s)).alias("reach")).alias(m)
                      for m, s in zip(MEASURES, policy.slack)])


def _fences(own: str, policy: QualityPolicy, wider: str | None = None) -> Column:
    """The upper fence of every measure; junk widens a source's spread, so only one whose median is high goes beyond its language's."""

    def fence(m: str, slack: float) -> Column:
        median, reach = F.col(f"{own}.{m}.median"), F.col(f"{own}.{m}.reach")
        if wider:
            high = median > F.col(f"{wider}.{m}.median") + slack
            reach = F.when(high, reach).otherwise(F.least(reach, F.col(f"{wider}.{m}.reach")))
        return (median + reach).alias(m)

    return F.struct(*map(fence, MEASURES, policy.slack))


def thresholds(measured: DataFrame, policy: QualityPolicy = QualityPolicy()) -> DataFrame:
    """One row per (lang, source): the upper fence of every measure, from quantile sketches."""
    by_source = measured.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(F.col(m), F.lit(policy.sketch_k)).alias(m) for m in MEASURES])
    merged = [F.sum("n").alias("n"), *[F.kll_merge_agg_double(F.col(m)).alias(m) for m in MEASURES]]
    usual = lambda df, name, *keys: df.select(*keys, F.col("n").alias(f"n_{name}"), _usual(df, policy).alias(name))
    sources = usual(by_source, "own", "lang", "source")
    langs = usual(by_source.groupBy("lang").agg(*merged), "wider", F.col("lang").alias("lang_of"))
    corpus = usual(by_source.groupBy().agg(*merged).filter("n > 0"), "widest")
    enough = lambda name: F.col(f"n_{name}") >= policy.min_group
    return (sources.join(langs, F.col("lang").eqNullSafe(F.col("lang_of"))).join(F.broadcast(corpus))
            .select("lang", "source", F.when(enough("own"), _fences("own", policy, "wider")).when(enough("wider"), _fences("wider", policy))
                    .otherwise(_fences("widest", policy)).alias("fence")))


def judge(docs: DataFrame, policy: QualityPolicy = QualityPolicy()) -> DataFrame:
    """One row per row of docs (doc_id, text, lang, source): its measures, base_failed and kept.

    A null or empty text has no words and fails. Null languages and sources are
    groups of their own. Repeated rows each get a row; no rows give no rows.
    The measures are checkpointed, so texts are read once.
    """
    measured = (measure(docs.select("doc_id", "text", "lang", "source"))
                .withColumn("text_key", row_key(F.col("doc_id"), F.col("text"))).drop("text")
                .withColumns(_measures()).checkpoint())
    failed = ((F.col("n_words") < policy.min_words)
              | (100 * F.col("n_repeat_words") > policy.max_repeat_percent * F.col("n_words")))
    fences = thresholds(measured.filter(~failed), policy).select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), "fence")
    within = F.lit(True)
    for m in MEASURES:
        within = within & (F.col(m) <= F.col(f"fence.{m}"))
    return (measured.join(fences, F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source")), "left")
            .withColumn("base_failed", failed).withColumn("kept", ~failed & within)
            .drop("of_lang", "of_source", "fence"))


def keep_good(docs: DataFrame, policy: QualityPolicy = QualityPolicy()) -> DataFrame:
    """The rows of docs that pass the quality rules, with all their columns."""
    good = judge(docs, policy).filter("kept").select("text_key").distinct()
    keyed = docs.select(F.struct("*").alias("row"), row_key(F.col("doc_id"), F.col("text")).alias("text_key"))
    return keyed.join(good, "text_key", "left_semi").select("row.*")


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's quality measures, and whether the rules keep it."""
    return judge(read(spark, tables)).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                             "base_failed", "kept", *MEASURES)
