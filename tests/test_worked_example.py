"""Test every audit and report against a small dataset with hand-calculated expected results.

Memo 1 (10 February) credits 60 and 40 for return 1 (20 January), with an adjustment of -10.
Memo 2 (5 March) credits 50 for return 2 (1 March) and 30 for the undated return 3.
Memo 3 (6 March) credits 20 for return 2, and was never posted to the ledger.
Return 4 (1 June) has an open credit of 7, and return 5 (no header row) has an open credit of 3.
"""

from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from lotledger import audits, jobs, reports
from lotledger.sources import schemas as tables
from lotledger.sources.extract import Extract
from tests.extracts import RECEIVABLES, REVENUE, ExtractBuilder, utc
from tests.support import bag

JANUARY, FEBRUARY, MARCH, APRIL, MAY, JUNE = (
    date(2016, month, 1) for month in range(1, 7)
)


def add_returns_and_memos(builder):
    builder.product(2)
    builder.add(tables.SITES, en_site_key=1, site_role="BILL", en_cust_key=7)
    builder.add(tables.SITES, en_site_key=1, site_role="SHIP", en_cust_key=9)
    builder.add(tables.ORDER_HEADERS, so_hdr_key=1, en_cust_key=8)
    for line_key in range(1, 5):
        builder.add(
            tables.ORDER_LINES,
            so_hdr_key=1,
            so_dtl_key=line_key,
            so_dtl_shpws=31,
            ar_ship_key=1,
            in_prod_uom="EA",
        )

    for return_key, return_date in enumerate(
        [utc(2016, 1, 20), utc(2016, 3, 1), None, utc(2016, 6, 1)], 1
    ):
        customer_fields = {
            "en_cust_key": 7,
            "ar_bill_key": 1,
            "gl_crncy_key": "USD" if return_key == 2 else "EUR",
        }
        builder.add(
            tables.RETURN_HEADERS,
            so_rthdr_key=return_key,
            so_rthdr_rtdt=return_date,
            **customer_fields,
        )
    for memo, memo_date, amount in [
        (1, utc(2016, 2, 10), 95),
        (2, utc(2016, 3, 5), 80),
        (3, utc(2016, 3, 6), 20),
    ]:
        builder.add(
            tables.MEMO_HEADERS,
            ar_dbcrm_key=memo,
            tran_date_key=memo_date,
            ar_dbcrm_amt=amount,
        )
        detail_fields = {
            "ar_dbcrdtl_key": 1,
            "so_prod_key": 2 if memo == 3 else 1,
            "ar_dbcrm_skuqty": 4,
        }
        builder.add(tables.MEMO_DETAILS, ar_dbcrm_key=memo, **detail_fields)
    for adjustment_amount, adjustment_type in [(-10, 1), (-10, 1), (5, 2)]:
        builder.adjust(1, adjustment_amount, kind=adjustment_type)

    line_fields = {
        "so_hdr_key": 1,
        "so_dtl_key": 1,
        "so_rtdtl_skuqty": 2,
        "so_rtdtl_skuuom": "",
        "so_rtdtl_whstoretu": 32,
    }
    builder.line(
        1,
        1,
        60,
        **line_fields,
        in_lot_key="A",
        so_resn_code="DAMG",
        so_rtdtl_rtfllqty=2,
    )
    builder.line(1, 2, 40, **line_fields, in_lot_key="B", so_rtdtl_rtfllqty=2)
    builder.line(2, 1, 50, **line_fields, in_lot_key="A", so_resn_code="DAMG")
    builder.line(2, 1, 30, so_rthdr_key=3)
    builder.line(3, 2, 20, so_rthdr_key=2, so_prod_key=2)
    builder.line(None, 1, 7, so_rthdr_key=4)
    builder.line(None, 1, 3, so_rthdr_key=5)

    rates = [
        (utc(2016, 1, 15), "0.9"),
        (utc(2016, 2, 10), "0.7"),
        (utc(2016, 2, 10), "0.8"),
        (utc(2016, 3, 1), 0),
    ]
    for key, (rate_date, rate) in enumerate(rates):
        builder.add(
            tables.EXCHANGE_RATES,
            gl_exrate_key=key,
            gl_crncy_key="eur",
            gl_exrate_date=rate_date,
            gl_exrate_rate=rate,
        )


def add_ledger_entries(builder):
    """Add journals 1 (memo 1 plus tax of 5), 2 (memo 2, late and overstated by 2) and 3 (partial reversal of journal 2)."""

    def make_journal(journal_key, posting_date, created_at=None):
        return {
            "gl_tran_key": journal_key,
            "gl_interface_date": posting_date,
            "gl_interface_crtdt": created_at or posting_date,
        }

    first_journal = make_journal(1, utc(2016, 2, 10), created_at=utc(2016, 3, 2))
    builder.post(1, 90, **first_journal)
    builder.post(1, 5, "2200-00", 2, **first_journal)
    receivable = builder.post(
        1, 0, RECEIVABLES, 3, gl_interface_cramt=95, **first_journal
    )
    builder.post(2, 82, **make_journal(2, utc(2016, 4, 1)))
    reversed_receivable = builder.post(
        2, 0, RECEIVABLES, 2, gl_interface_cramt=80, **make_journal(2, utc(2016, 4, 1))
    )
    builder.post(2, 80, RECEIVABLES, 3, **make_journal(3, utc(2016, 4, 2)))
    builder.restock(1, 1, 25, place=6)
    builder.tables[tables.LEDGER_SUPPLEMENT] += [
        receivable | {"gl_tran_key": 8},
        receivable | {"gl_subpost_key": 90, "gl_tran_key": 9},
        reversed_receivable | {"gl_subpost_key": 91, "gl_tran_key": 10},
    ]


# Maps each query to (filter predicate, columns to compare, expected rows).
EXPECTED_RESULTS = {
    audits.adjustment_conservation: (
        "ar_dbcrm_key = 1",
        "recorded_adjustment tied_allocated difference",
        [(-10, -10, 0)],
    ),
    audits.collapsed_adjustments: (
        "true",
        "ar_dbcrm_key copies ignored_adjustment",
        [(1, 2, -10)],
    ),
    audits.credits_missing_from_ledger: (
        "true",
        "ar_dbcrm_key expected_amount memo_posted",
        [(3, 20, False)],
    ),
    audits.duplicate_memo_postings: (
        "true",
        "ar_dbcrm_key gl_tran_key amount original_tran_key",
        [(1, 9, 95, 1)],
    ),
    audits.ledger_audit_sample: (
        "true",
        "absolute_amount cumulative_amount hits",
        [(82, 272, 1), (80, 432, 1)],
    ),
    audits.ledger_line_disposition: (
        "true",
        "disposition output_rows",
        [
            ("passed", 0),
            ("variance", 1),
            ("inventory", 1),
            *[("unmatched", 1), ("unmatched", 2)] * 2,
        ],
    ),
    audits.ledger_reversal_pairs: (
        "true",
        "debit_subpost_key debit_seqno credit_seqno amount",
        [(2, 3, 2, 80)],
    ),
    audits.ledger_sequence_gaps: (
        "true",
        "gl_subpost_key first_missing last_missing missing_lines",
        [(1, 4, 5, 2)],
    ),
    audits.ledger_validation: (
        "true",
        "gl_interface_seqno rule",
        [(6, "no_date"), (6, "unknown_source"), (6, "unknown_document_type")],
    ),
    audits.memo_ledger_reconciliation: (
        "true",
        "ar_dbcrm_key status",
        [(1, "equal"), (2, "differs"), (3, "not_posted")],
    ),
    audits.memo_quantity_mismatches: (
        "true",
        "ar_dbcrm_key line_count excess_quantity",
        [(2, 2, 2)],
    ),
    audits.multi_return_memos: (
        "true",
        "ar_dbcrm_key return_count ledger_lines",
        [(2, 2, 3)],
    ),
    audits.repeated_lot_credits: (
        "true",
        "in_lot_key total_credit first_return later_credit",
        [("A", 110, 1, 50)],
    ),
    audits.return_line_fallout: (
        "true",
        "so_rthdr_key reason",
        [(4, "open"), (5, "open")],
    ),
    audits.returns_without_stock_posting: (
        "true",
        "so_rthdr_key so_rtdtl_key",
        [(1, 2)],
    ),
    audits.source_key_audit: (
        "repeated_keys > 0",
        "source_table distinct_keys max_rows_per_key",
        [("ar_dcmadj_tbl", 1, 3)],
    ),
    audits.source_reference_audit: (
        "orphan_rows > 0",
        "link child_rows orphan_rows",
        [
            ("line_return", 7, 1),
            ("ledger_source", 7, 1),
            ("ledger_document_type", 7, 1),
        ],
    ),
    audits.unbalanced_journals: ("true", "gl_tran_key imbalance", [(2, 2), (3, 80)]),
    audits.variance_failure_causes: (
        "true",
        "difference single_difference cause",
        [(-78, 2, "unexplained")],
    ),
    reports.account_period_balances: (
        f"gl_acct_key = '{REVENUE}'",
        "month opening_balance memo_net closing_balance",
        [(FEBRUARY, 0, 90, 90), (APRIL, 90, 82, 172)],
    ),
    reports.account_running_balance: (
        f"gl_acct_key = '{RECEIVABLES}'",
        "net_amount running_balance",
        [(-95, -95), (-80, -175), (80, -95)],
    ),
    reports.adjustment_kinds_by_lot: (
        "true",
        "so_rtdtl_key ar_dcmadj_keytyp allocated_adjustment",
        [(1, 1, -6), (2, 1, -4), (1, 2, 3), (2, 2, 2)],
    ),
    reports.allocate_memo_charges: (
        "true",
        "ar_dbcrm_key so_rtdtl_key allocated_charge",
        [(1, 1, 3), (1, 2, 2)],
    ),
    reports.approx_account_documents: (
        "period = 'all'",
        "gl_acct_key document_count",
        [(REVENUE, 2), (RECEIVABLES, 2), ("2200-00", 1)],
    ),
    reports.approx_variance_quantiles: (
        "true",
        "line_count p50 p99",
        [(2, 0, 78 / 82)],
    ),
    reports.credit_account_rollup: (
        "true",
        "line_count memo_count net_credit",
        [(5, 3, 190)] * 4,
    ),
    reports.credits_by_reason_month: (
        "true",
        "month reason net_credit",
        [
            (FEBRUARY, "DAMG", 54),
            (FEBRUARY, "Unspecific", 36),
            (MARCH, "DAMG", 50),
            (MARCH, "Unspecific", 50),
        ],
    ),
    reports.credits_in_customer_currency: (
        "true",
        "net_credit customer_credit credit_at_return exchange_difference",
        [(90, 72, 81, -9), (50, 50, 50, 0), (30, 24, None, None), (20, 20, 20, 0)],
    ),
    reports.customer_return_rate: (
        "true",
        "customer_key order_lines return_rate credit_amount",
        [(8, 4, 0.25, 150)],
    ),
    reports.customer_role_credits: (
        "customer_key > 0",
        "role customer_key return_count net_credit",
        [("billing", 7, 3, 190), ("ordering", 8, 2, 140), ("receiving", 9, 2, 140)],
    ),
    reports.customer_trading_groups: (
        "true",
        "group_key group_customers group_lines",
        [(7, 3, 6)] * 3,
    ),
    reports.frequent_returned_lots: ("true", "in_lot_key estimated_lines", [("A", 2)]),
    reports.late_postings: (
        "true",
        "month late_lines late_amount max_lag_days",
        [(FEBRUARY, 3, 190, 21), (APRIL, 0, 0, 0)],
    ),
    reports.lot_return_trace: (
        "true",
        "in_lot_key return_count customer_count net_credit",
        [("A", 2, 1, 104), ("B", 1, 1, 36)],
    ),
    reports.open_return_aging: (
        "true",
        "age_bucket open_credit",
        [("0-30", 7), ("unknown", 3)],
    ),
    reports.product_return_margin: (
        "true",
        "product_key stock_value lost_margin",
        [(1, 25, 145), (2, 0, 20)],
    ),
    # The final closing balance equals the open credits in the aging report (7 + 3).
    reports.return_accrual_rollforward: (
        "true",
        "month opening_owed accrued released closing_owed",
        [
            (None, 0, 33, 0, 33),
            (JANUARY, 33, 100, 0, 133),
            (FEBRUARY, 133, 0, 100, 33),
            (MARCH, 33, 70, 100, 3),
            (JUNE, 3, 7, 0, 10),
        ],
    ),
    reports.return_cycle_times: (
        "true",
        "month claims mean_days_to_memo max_days_to_ledger",
        [(JANUARY, 1, 21, 42), (MARCH, 2, 4.5, 31), (JUNE, 1, None, None)],
    ),
    reports.settlement_groups: (
        "true",
        "so_rthdr_key group_return group_memos group_credit",
        [(1, 1, 1, 100), (2, 2, 2, 100), (3, 2, 2, 100)],
    ),
    reports.top_returned_products: (
        "true",
        "place product_key branch_share",
        [(1, 1, 170 / 190), (2, 2, 20 / 190)],
    ),
    reports.variance_threshold_sweep: (
        "true",
        "tested_lines failing_amount absolute_difference",
        [(2, 82, 78)] * 6,
    ),
    reports.warehouse_return_flows: (
        "true",
        "so_dtl_shpws so_rtdtl_whstoretu stock_unit stock_quantity credit_amount",
        [(31, 32, "EA", 6, 150), (0, 0, "0", 0, 60)],
    ),
    jobs.month_end_credit_bridge: (
        "true",
        "month memo_credit not_booked large_gaps moved_out moved_in ledger_net",
        [
            (FEBRUARY, 90, 0, 0, 0, 0, 90),
            (MARCH, 100, -20, 2, 82, 0, 0),
            (APRIL, 0, 0, 0, 0, 82, 82),
        ],
    ),
}

PARAMETERS = {
    audits.ledger_audit_sample: {"interval": Decimal(200)},
    reports.frequent_returned_lots: {"one_in": 2},
}


@pytest.fixture(scope="module")
def erp(spark, tmp_path_factory):
    builder = ExtractBuilder()
    add_returns_and_memos(builder)
    add_ledger_entries(builder)
    return Extract.from_folder(spark, builder.write(tmp_path_factory.mktemp("example")))


@pytest.mark.parametrize("query", EXPECTED_RESULTS)
def test_query_matches_hand_calculated_results(spark, erp, query):
    predicate, columns, expected = EXPECTED_RESULTS[query]
    assert bag(
        query(spark, erp, **PARAMETERS.get(query, {})).filter(predicate),
        *columns.split(),
    ) == Counter(expected)


def test_every_audit_and_report_has_expected_results():
    assert {*audits.__all__, *reports.__all__} <= {
        query.__name__ for query in EXPECTED_RESULTS
    }
