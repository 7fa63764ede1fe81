"""Each job against its DuckDB reference query over the same tables (sf0.01)."""

from __future__ import annotations

import collections
import datetime
import decimal
import os

import duckdb
import pytest

from cardflow import jobs
from cardflow.operators import authorize, patterns, quality, reports, screening, settlement
from cardflow.plans import pipeline, scenarios

CASES = {
    "extract_zip": (jobs.extract_zip, screening.EXTRACT_ZIP_SQL),
    "card_profile": (jobs.card_profile, screening.CARD_PROFILE_SQL),
    "enrich_transactions": (jobs.enrich_transactions, screening.ENRICH_TRANSACTIONS_SQL),
    "amount_screen": (jobs.amount_screen, screening.AMOUNT_SCREEN_SQL),
    "location_screen": (jobs.location_screen, screening.LOCATION_SCREEN_SQL),
    "decision_rejects": (jobs.decision_rejects, screening.DECISION_REJECTS_SQL),
    "authorize_batch": (jobs.authorize_batch, authorize.AUTHORIZE_BATCH_SQL),
    "event_time_order": (jobs.event_time_order, reports.EVENT_TIME_ORDER_SQL),
    "monthly_card_statements": (jobs.monthly_card_statements, reports.MONTHLY_STATEMENTS_SQL),
    "refund_reconciliation": (jobs.refund_reconciliation, reports.REFUND_RECONCILIATION_SQL),
    "numeric_id_order": (jobs.numeric_id_order, reports.NUMERIC_ID_ORDER_SQL),
    "cardless_customers": (jobs.cardless_customers, reports.CARDLESS_CUSTOMERS_SQL),
    "same_card_time_ties": (jobs.same_card_time_ties, reports.SAME_CARD_TIME_TIES_SQL),
    "primary_key_check": (jobs.primary_key_check, quality.PRIMARY_KEY_CHECK_SQL),
    "foreign_key_check": (jobs.foreign_key_check, quality.FOREIGN_KEY_CHECK_SQL),
    "parse_event_time": (jobs.parse_event_time, quality.PARSE_EVENT_TIME_SQL),
    "approve_pending": (jobs.approve_pending, settlement.APPROVE_PENDING_SQL),
    "approved_transactions": (jobs.approved_transactions, settlement.APPROVED_TRANSACTIONS_SQL),
    "card_totals": (jobs.card_totals, settlement.CARD_TOTALS_SQL),
    "post_balances": (jobs.post_balances, settlement.POST_BALANCES_SQL),
    "customer_utilization": (jobs.customer_utilization, settlement.CUSTOMER_UTILIZATION_SQL),
    "score_adjustment": (jobs.score_adjustment, settlement.SCORE_ADJUSTMENT_SQL),
    "rescore_customers": (jobs.rescore_customers, settlement.RESCORE_CUSTOMERS_SQL),
    "card_score_change": (jobs.card_score_change, settlement.CARD_SCORE_CHANGE_SQL),
    "limit_adjustment": (jobs.limit_adjustment, settlement.LIMIT_ADJUSTMENT_SQL),
    "cards_updated": (jobs.cards_updated, settlement.CARDS_UPDATED_SQL),
    "customers_updated": (jobs.customers_updated, settlement.CUSTOMERS_UPDATED_SQL),
    "settle_files": (jobs.settle_files, settlement.CARDS_UPDATED_SQL),
    "result_preview": (jobs.result_preview, settlement.RESULT_PREVIEW_SQL),
    "idle_cards": (jobs.idle_cards, settlement.IDLE_CARDS_SQL),
    "limit_cuts": (jobs.limit_cuts, settlement.LIMIT_CUTS_SQL),
    "score_tier_counts": (jobs.score_tier_counts, settlement.SCORE_TIER_COUNTS_SQL),
    "settlement_summary": (jobs.settlement_summary, settlement.SETTLEMENT_SUMMARY_SQL),
    "credit_score_after_transactions": (jobs.credit_score_after_transactions,
                                        pipeline.CREDIT_SCORE_AFTER_TRANSACTIONS_SQL),
    "rule_impact": (jobs.rule_impact, scenarios.RULE_IMPACT_SQL),
    "balance_at_times": (jobs.balance_at_times, patterns.BALANCE_AT_TIMES_SQL),
    "retry_after_decline": (jobs.retry_after_decline, patterns.RETRY_AFTER_DECLINE_SQL),
    "region_hops": (jobs.region_hops, patterns.REGION_HOPS_SQL),
    "full_cycle": (jobs.full_cycle, pipeline.FULL_CYCLE_SQL),
}

TABLES = ["customers", "credit_card_types", "cards", "card_transactions", "transaction_messages",
          "stream_transactions"]


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v.to_integral() else v
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def _bag(rows):
    return collections.Counter(tuple(_norm(v) for v in r) for r in rows)


# sf0.01, and the small copy with nulls, repeated rows and repeated keys.
FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module")
def ducks():
    cons = {}
    for name in FOLDERS:
        folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
        if not os.path.isdir(folder):
            continue
        con = duckdb.connect()
        con.execute("SET TimeZone = 'UTC'")
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
        cons[name] = (folder, con)
    return cons


@pytest.mark.parametrize("folder_name", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, ducks, folder_name, name):
    if folder_name not in ducks:
        pytest.skip(f"no {folder_name} tables")
    folder, duck = ducks[folder_name]
    job, sql = CASES[name]
    got = job(spark, folder).collect()
    want = duck.execute(sql).fetchall()
    assert len(got) == len(want)
    g, w = _bag(got), _bag(want)
    assert g == w, (list((g - w).items())[:3], list((w - g).items())[:3])
