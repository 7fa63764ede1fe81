"""Business rules of authorization and settlement, in one frozen object.

The defaults are the rules the pipeline runs with; a caller may pass a
different Policy to any operator that takes one.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Policy:
    # The tests that a transaction has to pass.
    rules: frozenset = frozenset({"amount", "location", "limit"})
    # A transaction declines when abs(amount) * amount_limit_divisor >= credit_limit,
    # i.e. when it is at least half of the limit.
    amount_limit_divisor: int = 2
    # Both ZIPs need at least this many characters, and their first
    # zip_prefix characters must be equal, for the location test to pass.
    zip_min_length: int = 5
    zip_prefix: int = 1
    # Score change by utilization percent: (inclusive upper bound, change),
    # tested in order; above the last bound the change is top_change.
    score_bands: tuple = ((10, 15), (20, 10), (30, 5), (50, -5), (70, -15))
    top_change: int = -25
    # Limit factor by score change: change <= bound gives factor, tested in
    # order; a change in (last bound, 0) gives mild_factor; change >= 0 keeps the limit.
    limit_cuts: tuple = ((-20, "0.85"), (-10, "0.90"))
    mild_factor: str = "0.95"
    # A cut limit is rounded to a multiple of 10 ** -limit_round_scale (half to even).
    limit_round_scale: int = -2


DEFAULT_POLICY = Policy()
