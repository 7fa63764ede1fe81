"""What-if runs: the whole history decided and settled again under other rules."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.operators import settlement
from cardflow.operators.authorize import AUTHORIZE_BATCH_SQL, order_history
from cardflow.policy import DEFAULT_POLICY, Policy
from cardflow.workspace import Workspace


def outcome(scenario: str, decisions: DataFrame, settled: settlement.Settlement) -> DataFrame:
    """One row: what a run decided, and what its settlement did to scores and limits."""
    money = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("decimal(22,2)")
    pending = F.col("status") == "pending"
    decided = decisions.agg(F.count_if(pending).alias("n_pending"), F.count_if(~pending).alias("n_declined"), money(F.when(pending, F.col("amount"))).alias("pending_total"))
    scores = settled.rescored.agg(F.count_if(F.col("change") < 0).alias("n_scores_down"))
    limits = settled.limits.agg(money(F.col("old_limit") - F.col("new_limit")).alias("limit_cut_total"))
    return decided.crossJoin(scores).crossJoin(limits).select(F.lit(scenario).alias("scenario"), "*")  # one row each


def rule_impact(txns: DataFrame, cards: DataFrame, customers: DataFrame, ws: Workspace, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Outcomes of the history under all rules, and without each of them in turn, always from the given cards and customers.

    The history is screened and ordered once; every scenario folds it anew.
    """
    scenarios = {"all_rules": policy} | {f"no_{rule}_rule": replace(policy, rules=policy.rules - {rule}) for rule in ("amount", "location", "limit")}
    history, rows = order_history(txns, cards, customers, policy), []
    for name, rules in scenarios.items():
        decisions = ws.write_parquet(history.decide(rules.rules, ["card_id", "amount"]).select("card_id", "amount", "status"), f"{name}/decisions")
        settled = settlement.settle(settlement.pending_decision_amounts(decisions), cards, customers, rules)
        rows.append(ws.write_parquet(outcome(name, decisions, settled), f"{name}/outcome"))
    return reduce(DataFrame.union, rows)


#: The text of each test in the reference SQL of authorization, and what stands there without it.
_TESTS_SQL = {
    "all_rules": ("", ""),
    "no_amount_rule": ("abs(t.amount) * 2 >= p.credit_limit", "false"),
    "no_location_rule": ("NOT coalesce(", "false AND NOT coalesce("),
    "no_limit_rule": ("f.bal + e.amount > e.credit_limit", "false"),
}


def _outcome_sql(scenario: str, test: str, instead: str) -> str:
    decided = AUTHORIZE_BATCH_SQL.replace(test, instead) if test else AUTHORIZE_BATCH_SQL
    amounts = f"SELECT card_id, amount FROM ({decided}) WHERE status = 'pending'"
    scores = settlement.settlement_sql(amounts, "SELECT change FROM rescored")
    limits = settlement.settlement_sql(amounts, "SELECT old_limit, new_limit FROM limits")
    return f"""
SELECT '{scenario}' AS scenario, count(*) FILTER (WHERE status = 'pending') AS n_pending, count(*) FILTER (WHERE status = 'declined') AS n_declined,
       CAST(coalesce(sum(amount) FILTER (WHERE status = 'pending'), 0) AS DECIMAL(22,2)) AS pending_total,
       (SELECT count(*) FROM ({scores}) WHERE change < 0) AS n_scores_down,
       (SELECT CAST(coalesce(sum(old_limit - new_limit), 0) AS DECIMAL(22,2)) FROM ({limits})) AS limit_cut_total
FROM ({decided})"""


# DuckDB reference SQL over the tables card_transactions, cards and customers.
RULE_IMPACT_SQL = " UNION ALL ".join(_outcome_sql(name, *test) for name, test in _TESTS_SQL.items())
