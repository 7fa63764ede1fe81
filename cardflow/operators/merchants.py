"""Merchant names that look like typos of a far more common one."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow._shipping import ship_by_value

ship_by_value(__name__)


def plain_form(name: str | None) -> str:
    """A name without accents, capitals and needless blanks."""
    letters = "".join(c for c in unicodedata.normalize("NFD", name or "") if not unicodedata.category(c).startswith("M"))
    return " ".join(letters.lower().split())


def merchant_spellings(txns: DataFrame, times: int = 10) -> DataFrame:
    """Per name that is one edit away from another with at least so many times its transactions: the most common such name.

    Names within one edit are equal once a character is left out of one or both,
    so they meet by hashes of all such forms instead of each with each. Each
    name has one row a form, whatever number of transactions it has.
    """

    @F.pandas_udf("string")
    def plain(names: pd.Series) -> pd.Series:
        return names.map(plain_form)

    once = txns.select("transaction_id", "merchant_name").where("merchant_name is not null").dropDuplicates(["transaction_id"])
    spelled = once.groupBy("merchant_name").agg(F.count(F.lit(1)).alias("n"))
    names = (spelled.groupBy(plain("merchant_name").alias("name")).agg(F.sum("n").alias("n")).where("name != ''")).checkpoint()
    without = F.transform(F.sequence(F.lit(1), F.length("name")), lambda i: F.xxhash64(
        F.concat(F.substring("name", 1, i - 1), F.substring(F.col("name"), i + 1, F.length("name")))))
    forms = names.select("name", "n", F.explode(F.array_distinct(F.concat(F.array(F.xxhash64("name")), without))).alias("form"))
    likely = forms.select("form", F.col("name").alias("likely_name"), F.col("n").alias("likely_n"))
    near = (forms.join(likely, "form").where((F.col("likely_n") >= times * F.col("n")) & (F.levenshtein("name", "likely_name") == 1)))
    best = F.min(F.struct((-F.col("likely_n")).alias("fewest"), "likely_name")).alias("best")
    return near.groupBy("name", "n").agg(best).select("name", F.col("n").alias("n_transactions"), F.col("best.likely_name").alias("likely_name"), (-F.col("best.fewest")).alias("likely_n"))
