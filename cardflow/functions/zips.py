"""ZIP extraction and the location screen.

A ZIP is the last run of non-white-space characters of an address or a
merchant location. White space is Unicode white space plus the ASCII
information separators U+001C..U+001F, the set that splits words in
Python's str.split().
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardflow.policy import DEFAULT_POLICY, Policy

SPACE_CLASS = r"\s\x{1C}-\x{1F}"
LAST_TOKEN = rf"(?U)([^{SPACE_CLASS}]+)[{SPACE_CLASS}]*$"


def zip_of(text: Column) -> Column:
    """Last white-space-separated token of text; null when there is none."""
    return F.nullif(F.regexp_extract(text, LAST_TOKEN, 1), F.lit(""))


def location_ok(home_zip: Column, merchant_zip: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """True when both ZIPs are long enough and share their leading characters.

    Never null: a missing ZIP fails the test. Length and prefix count code
    points, and the comparison is case-sensitive.
    """
    n = policy.zip_min_length
    p = policy.zip_prefix
    ok = ((F.length(home_zip) >= n) & (F.length(merchant_zip) >= n)
          & (F.substring(home_zip, 1, p) == F.substring(merchant_zip, 1, p)))
    return F.coalesce(ok, F.lit(False))
