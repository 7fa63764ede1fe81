"""Finding and redacting personal data with strict formats and boosted trees.

Strict formats find e-mail addresses, IP addresses, card and phone numbers;
their spans always stand. Loose generators propose more, also overlapping,
spans. Boosted trees judge those by their format and the words before them.
They learn from strict spans rewritten as people also write them, such as a
phone number without its plus sign or `name (at) host`, against broken spans and
proposals that cannot be right, such as card numbers with a wrong check digit.
Each kind's threshold is calibrated on such examples that the trees have not
seen, and then selects among all other proposals. Only DataFrame and Spark ML
functions run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardflow.llm.columns import let, read, row_key

KINDS = ("email", "ip", "card", "phone")
#: A run starts where the last match ended or where no character of its class stands before, so long runs are tried once.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = {
    "email": r"(?<![\p{L}0-9._%+-])[\p{L}0-9._%+-]{1,64}+\x20?(?:@|\(at\)|\[at\])\x20?[\p{L}0-9-]{1,63}+(?:\x20?(?:\.|\(dot\)|\[dot\])\x20?[\p{L}0-9-]{1,63}+){1,8}+",
    "ip": r"(?<![0-9a-fA-F:.])[0-9a-fA-F]{1,4}+(?:[:.][0-9a-fA-F]{1,4}+){3,7}+",
    "card": r"(?<![0-9])[0-9]{4}+(?:[\x20./-]?+[0-9]{1,6}+){2,5}+",
    "phone": r"(?<![0-9])[+(]{0,2}+[0-9]{1,4}+(?:[\x20().\/-]{0,2}+[0-9]{2,5}+){2,5}+",
}
#: Words that stand before personal data, in the languages of the corpus.
CUES = r"(?i)(?:mail|phone|tel|call|fax|mobil|card|visa|karte|carte|tarjeta|server|host|addr)[^\n]{0,20}$"


@dataclass(frozen=True)
class RedactionPolicy:
    """fit_rows bounds the proposals that the trees are fitted on; precision sets each kind's threshold on the rest."""

    fit_rows: int = 20_000
    precision: float = 0.99
    least: float = 0.9
    trees: int = 8
    depth: int = 3


def spans(text: Column, pattern: str) -> Column:
    """Leftmost matches as an array of (start, end, value); code points, end exclusive."""

    def place(found: Column) -> Column:
        gaps = F.arrays_zip(F.split(text, pattern).alias("gap"), found.alias("value"))
        begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,value:string>>").alias("out"))

        def step(a: Column, x: Column) -> Column:
            start = a["at"] + F.length(x["gap"])
            end = start + F.length(x["value"])
            return F.struct(end.alias("at"), F.concat(a["out"], F.array(F.struct(start.alias("start"), end.alias("end"), x["value"].alias("value")))).alias("out"))

        return F.aggregate(F.filter(gaps, lambda x: x["value"].isNotNull()), begin, step, lambda a: a["out"])

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), place)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def luhn(value: Column) -> Column:
    """Whether the digits of value pass the Luhn check."""

    def total(d: Column) -> Column:
        at = lambda i: F.substring(d, F.length(d) - i, F.lit(1)).cast("int")
        twice = lambda i: F.when(i % 2 == 1, 2 * at(i) - F.when(at(i) > 4, 9).otherwise(0)).otherwise(at(i))
        return F.aggregate(F.sequence(F.lit(0), F.length(d) - 1), F.lit(0), lambda a, i: a + twice(i))

    return let(_digits(value), total) % 10 == 0


def strict_spans(text: Column) -> dict[str, Column]:
    """Per kind, the spans of the strict formats that also pass the kind's check."""
    count = lambda x: F.length(_digits(x["value"]))
    passes = {
        "email": lambda x: F.lit(True),
        "ip": lambda x: F.forall(F.split(x["value"], r"\."), lambda p: F.length(F.ltrim(p, F.lit("0"))).between(0, 3) & (F.coalesce(F.substring(F.ltrim(p, F.lit("0")), 1, 3).try_cast("int"), F.lit(0)) <= 255)),
        "card": lambda x: F.when(count(x).between(13, 19), luhn(x["value"])).otherwise(False),
        "phone": lambda x: count(x).between(9, 15),
    }
    hint = {"email": text.contains("@"), "ip": text.rlike(r"[0-9]\.[0-9]"), "card": text.rlike(r"[0-9]"), "phone": text.contains("+")}
    return {k: F.when(hint[k], F.filter(spans(text, STRICT[k]), passes[k])).otherwise(F.array()) for k in KINDS}


def _proposals(text: Column) -> Column:
    """All loose spans of a text with their kind and the text before them."""
    hint = {"email": text.contains("@") | text.contains("(at)") | text.contains("[at]"), "ip": text.rlike(r"[0-9a-fA-F][:.][0-9a-fA-F]")}
    digits = text.rlike(r"[0-9]{2}")

    def of(kind: str) -> Column:
        return F.transform(F.when(hint.get(kind, digits), spans(text, LOOSE[kind])).otherwise(F.array()), lambda x: F.struct(
            F.lit(kind).alias("kind"), x["start"].alias("start"), x["end"].alias("end"), x["value"].alias("value"),
            F.substring(text, F.greatest(x["start"] - 29, F.lit(1)), F.least(x["start"], F.lit(30))).alias("before"),
            F.substring(text, x["end"] + 1, F.lit(1)).alias("after")))

    return F.concat(*map(of, KINDS))


def _features() -> dict[str, Column]:
    value, count = F.col("value"), lambda p: F.regexp_count("value", F.lit(p)).cast("double")
    flag = lambda c: F.coalesce(c, F.lit(False)).cast("double")
    return {"is_email": flag(F.col("kind") == "email"), "is_ip": flag(F.col("kind") == "ip"), "is_card": flag(F.col("kind") == "card"),
            "length": F.length(value).cast("double"), "digits": count("[0-9]"), "letters": count(r"\p{L}"), "groups": count("[0-9]+"),
            "dots": count(r"\."), "luhn": flag(F.when(F.length(_digits(value)) > 0, luhn(value))),
            "cue": flag(F.col("before").rlike(CUES)), "glued": flag(F.col("before").rlike(r"[\p{L}0-9_=\"]$") | F.col("after").rlike(r"[\p{L}0-9_]"))}


def _plausible() -> Column:
    """Whether a proposal could be personal data of its kind at all."""
    value, digits = F.col("value"), F.length(_digits(F.col("value")))
    date = value.rlike(r"(?:19|20)[0-9]{2}[-./\x20](?:0?[1-9]|1[0-2])[-./\x20][0-3]?[0-9](?![0-9])|(?<![0-9])[0-3]?[0-9][-./][0-3]?[0-9][-./](?:19|20)[0-9]{2}(?![0-9])")
    return (F.when(F.col("kind") == "email", value.rlike(r"[.)\]]\x20?[A-Za-z]{2,}$") & ~value.rlike(r"\.\x20"))
            .when(F.col("kind") == "ip", value.rlike(r"^(?:(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})(?:\.(?!$)|$)){4}$|^[0-9a-fA-F]{1,4}(?::[0-9a-fA-F]{1,4}){7}$"))
            .when(F.col("kind") == "card", F.when(digits.between(13, 19), luhn(value)).otherwise(False) & ~date)
            .otherwise(digits.between(9, 15) & ~date))


def _rewritten() -> Column:
    """A strict span's value in one of the other forms in which people write its kind."""
    value, one_of = F.col("value"), lambda *forms: F.element_at(F.array(*forms), (F.pmod(F.xxhash64("doc", "start"), F.lit(len(forms))) + 1).cast("int"))
    bare = F.regexp_replace(value, r"^\+", "")
    local = F.regexp_replace(value, r"^\+[0-9]{1,3}\x20", "")
    return (F.when(F.col("kind") == "email", one_of(*[F.replace(value, F.lit("@"), F.lit(at)) for at in ("(at)", " (at) ", "[at]")]))
            .when(F.col("kind") == "phone", one_of(bare, local, F.regexp_replace(F.regexp_replace(local, r"^\(", ""), r"[\x20().-]+", "-")))
            .when(F.col("kind") == "card", one_of(value, F.regexp_replace(_digits(value), r"([0-9]{4})(?=[0-9])", "$1.")))
            .otherwise(value))


def _judged(proposals: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Those of the open proposals that the trees select, with their score.

    proposals tell whether they are `strict` spans, or else whether they are
    `taken`, as they overlap one. The label is 1 or 0 for examples, null for open ones.
    """
    example = lambda value, label: F.struct(value.alias("value"), label.cast("int").alias("label"))
    broken = F.substring(F.col("value"), F.lit(1), F.ceil(F.length("value") / 2).cast("int"))
    forms = (F.when(F.col("strict"), F.array(example(_rewritten(), F.lit(1)), example(broken, F.lit(0))))
             .when(~F.col("taken"), F.array(example(F.col("value"), F.when(~_plausible(), 0)))))
    judged = proposals.withColumn("form", F.explode(forms)).select("doc", "kind", "start", "end", "before", "after", "form.*")
    inputs = _features()
    rows = VectorAssembler(inputCols=list(inputs), outputCol="features").transform(judged.withColumns(inputs))
    fold = F.pmod(F.xxhash64("doc"), F.lit(2))
    fitting = (rows.filter((fold == 0) & F.col("label").isNotNull()).orderBy(F.xxhash64("doc", "start", "kind"), "label").limit(policy.fit_rows)
               .select("features", "label").checkpoint())
    if fitting.select("label").distinct().count() < 2:
        return judged.filter(F.lit(False)).withColumn("score", F.lit(0.0))
    model = GBTClassifier(maxIter=policy.trees, maxDepth=policy.depth, seed=42).fit(fitting)
    scored = model.transform(rows).withColumn("score", F.round(vector_to_array("probability")[1], 3)).select("doc", "kind", "start", "end", "label", "score", fold.alias("fold")).checkpoint()
    # The lowest score from which on a kind's unseen examples are personal data often enough; scores are few after rounding.
    above = Window.partitionBy("kind").orderBy(F.desc("score"))
    steps = (scored.filter("fold = 1 and label is not null").groupBy("kind", "score").agg(F.count("*").alias("n"), F.sum("label").alias("right"))
             .withColumn("precise", F.sum("right").over(above) / F.sum("n").over(above)))
    cuts = steps.filter(F.col("precise") >= policy.precision).groupBy("kind").agg(F.greatest(F.min("score"), F.lit(policy.least)).alias("cut"))
    return scored.filter("label is null").join(cuts, "kind").filter(F.col("score") >= F.col("cut")).drop("cut", "fold", "label")


def find_spans(docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()) -> DataFrame:
    """(doc_id, doc, base, added) for every row of docs (doc_id, text): arrays of (kind, start, end), in text order by kind.

    base has the strict spans. added has those that the trees select and that
    overlap no strict one; of overlapping ones the highest score stays. A kind of
    which the corpus has no strict spans to learn from gets none. Null and empty
    texts have none. Repeated rows each get a row; no rows give no rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    kind = lambda k: F.transform(F.col(k), lambda x: F.struct(F.lit(k).alias("kind"), x["start"].alias("start"), x["end"].alias("end")))
    found = (docs.select("doc_id", row_key(F.col("doc_id"), F.col("text")).alias("doc"), text.alias("text"))
             .withColumns(strict_spans(F.col("text")))
             .select("doc_id", "doc", F.concat(*[kind(k) for k in KINDS]).alias("base"), _proposals(F.col("text")).alias("proposed")).checkpoint())
    meets = lambda x, y: (x["start"] < y["end"]) & (y["start"] < x["end"])
    taken = lambda p: F.exists("base", lambda b: meets(b, p))
    strict = lambda p: F.exists("base", lambda b: (b["kind"] == p["kind"]) & (b["start"] == p["start"]) & (b["end"] == p["end"]))
    proposals = (found.filter(F.size("proposed") > 0).dropDuplicates(["doc"])
                 .select("doc", F.explode(F.transform("proposed", lambda p: F.struct(p.alias("p"), strict(p).alias("strict"), taken(p).alias("taken")))).alias("x")).select("doc", "x.p.*", "x.strict", "x.taken"))
    chosen = _judged(proposals, policy)
    best = F.struct("score", (-F.col("start")).alias("early"), "kind", "start", "end")
    per_doc = chosen.groupBy("doc").agg(F.sort_array(F.collect_list(best), asc=False).alias("ranked"))
    # Ranked from the best, a span stays if it overlaps none that stays before it.
    free = F.aggregate("ranked", F.array().cast("array<struct<kind:string,start:int,end:int>>"), lambda a, x: F.when(
        F.exists(a, lambda y: meets(x, y)), a).otherwise(F.concat(a, F.array(F.struct(x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end"))))))
    return (found.drop("proposed").join(per_doc.select("doc", free.alias("added")), "doc", "left")
            .select("doc_id", "doc", "base", F.coalesce("added", F.array()).alias("added")))


def redact(text: Column, found: Column) -> Column:
    """text with every span of found (kind, start, end) replaced by its kind in brackets; overlapping spans are joined."""
    ordered = F.sort_array(F.transform(found, lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), x["kind"].alias("kind"))))
    piece = lambda a, x: F.substring(text, a["at"] + 1, F.greatest(x["start"] - a["at"], F.lit(0)))
    step = lambda a, x: F.struct(F.greatest(a["at"], x["end"]).alias("at"), F.concat(a["out"], F.when(x["start"] < a["at"], "").otherwise(
        F.concat(piece(a, x), F.lit("["), x["kind"], F.lit("]")))).alias("out"))
    return F.aggregate(ordered, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
                       lambda a: F.concat(a["out"], F.substring(text, a["at"] + 1, F.length(text))))


def listed(found: Column) -> Column:
    """kind:start:end of all spans, comma-joined, by kind as in KINDS and then by start."""
    order = lambda x: F.array_position(F.array(*map(F.lit, KINDS)), x["kind"])
    ranked = F.sort_array(F.transform(found, lambda x: F.struct(order(x).alias("k"), x["start"].alias("start"), x["end"].alias("end"), x["kind"].alias("kind"))))
    return F.array_join(F.transform(ranked, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def personal_data_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's personal data: counts by kind, a digest of the strict spans, and all spans."""
    both = F.concat("base", "added")
    of = lambda found, kind: F.size(F.filter(found, lambda x: x["kind"] == kind)).cast("long")
    counts = [of(both, k).alias(f"n_{k}") for k in KINDS]
    base = [of("base", k).alias(f"n_base_{k}") for k in KINDS]
    return find_spans(read(spark, tables)).select("doc_id", *counts, F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(both).alias("spans"), *base)
