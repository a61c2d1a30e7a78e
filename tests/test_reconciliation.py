"""Tests for the reconciliation business rules, using handwritten memos and manually calculated results.

Each case has a unique memo number, which is also the posting batch number of its ledger lines.
"""

from collections import defaultdict
from decimal import Decimal

import pytest

from lotledger import jobs, plans
from lotledger.plans.matching import Rules
from lotledger.sources import schemas as erp
from tests.extracts import RECEIVABLES, ExtractBuilder

(
    AT_TOLERANCE,
    UNDER_TOLERANCE,
    NEGATIVE,
    THIRDS,
    EQUAL_ADJUSTMENTS,
    SUB_CENT,
    UNTIED,
    PARTLY_TIED,
    TWO_RETURNS,
    RESENT,
    SIDES,
    ACCOUNTS,
    STOCK,
    DEBIT_LINE,
    NO_RETURN,
) = range(1, 16)


def variance_cases(builder):
    for memo, credit, posted_amount in [
        (AT_TOLERANCE, "99.50", 100),
        (UNDER_TOLERANCE, "99.51", 100),
        (NEGATIVE, -50, -100),
    ]:
        builder.memo(memo)
        builder.line(memo, 1, credit, so_resn_code="DAMG", so_rtdtl_rmaqty=3)
        builder.post(memo, posted_amount)

    builder.memo(TWO_RETURNS, [30])
    builder.add(erp.RETURN_HEADERS, so_rthdr_key=900)
    builder.line(TWO_RETURNS, 1, 70, so_rthdr_key=900)
    builder.post(TWO_RETURNS, 100)
    builder.post(TWO_RETURNS, 100, RECEIVABLES, place=2)

    builder.memo(RESENT, [100])
    builder.post(RESENT, 100)
    builder.post(RESENT, 100, gl_interface_srce="ar ")


def allocation_cases(builder):
    builder.memo(THIRDS, [100, 100, 100], spread=10)
    builder.post(THIRDS, "310.05")

    builder.memo(EQUAL_ADJUSTMENTS, [100], spread=2)
    builder.adjust(EQUAL_ADJUSTMENTS, 2)
    builder.adjust(EQUAL_ADJUSTMENTS, 3)
    builder.adjust(EQUAL_ADJUSTMENTS, 50, kind=0)

    builder.memo(SUB_CENT, ["1.0140", "1.0050", "1.0100"], spread="0.10")

    builder.product(2)
    builder.memo(UNTIED, spread=4)
    builder.detail(UNTIED, 2, product=2, spread=9)
    builder.line(UNTIED, 1, 20, ar_dbcrdtl_key=None)
    builder.post(UNTIED, 77, "4000-00")

    builder.memo(PARTLY_TIED, [10], spread=1)
    builder.detail(PARTLY_TIED, 2, spread=2)
    builder.line(PARTLY_TIED, 2, 10, ar_dbcrdtl_key=None)

    builder.memo(DEBIT_LINE)
    builder.line(DEBIT_LINE, 1, 10, ar_dbcrm_type="D")


def posting_cases(builder):
    builder.memo(SIDES, [1])
    for sequence, (debit, credit) in enumerate(
        [(5, 0), (0, 7), (None, 8), (9, 4), (0, 0), (0, None)], 1
    ):
        builder.post(
            SIDES,
            debit,
            RECEIVABLES,
            sequence,
            gl_interface_cramt=credit,
            gl_interface_postf=sequence,
        )

    builder.memo(ACCOUNTS)
    cases = [
        (1, "4000-@@", "std "),
        (0, "4000-@@", "STD"),
        (None, "", "OLD"),
        (1, None, "STD"),
        (1, "x@@@@@", None),
    ]
    for key, (flag, mask, sales_type) in enumerate(cases, 10):
        builder.product(key, flag, goods=mask)
        builder.detail(ACCOUNTS, key, product=key)
        builder.line(ACCOUNTS, key, 1, ar_dbcrdtl_key=key, so_dtl_sltyp=sales_type)
    builder.post(ACCOUNTS, 1, account=None)

    builder.memo(NO_RETURN)
    builder.post(NO_RETURN, 10)


def stock_cases(builder):
    builder.add(erp.RETURN_HEADERS, so_rthdr_key=STOCK, ar_bill_key=5)
    builder.add(erp.ORDER_HEADERS, so_hdr_key=70, en_cust_key=2)
    builder.add(
        erp.ORDER_LINES, so_hdr_key=70, so_dtl_key=1, in_prod_uom="ea", ar_ship_key=5
    )
    builder.add(erp.SITES, en_site_key=5, site_role="BILL", en_cust_key=1)
    builder.add(erp.SITES, en_site_key=5, site_role="SHIP", en_cust_key=3)
    for line_number, unit in enumerate(["", "  ", None, "cs"], 1):
        builder.line(
            None,
            line_number,
            "1.2345",
            so_rthdr_key=STOCK,
            so_rtdtl_skuuom=unit,
            so_hdr_key=70,
            so_dtl_key=1,
        )
        builder.restock(STOCK, line_number, 6, place=line_number)
    builder.restock(STOCK, 99, 6, place=5)
    builder.restock(STOCK, 1, 6, place=6, gl_interface_docty="X")


@pytest.fixture(scope="module")
def extract(tmp_path_factory):
    builder = ExtractBuilder()
    for add_cases in (variance_cases, allocation_cases, posting_cases, stock_cases):
        add_cases(builder)
    return builder.write(tmp_path_factory.mktemp("cases"))


def make_case_lookup(df, case_column, *order_by):
    """Return a function that looks up a test case's rows and returns the requested columns as tuples."""
    rows_by_case = defaultdict(list)
    for row in df.orderBy(*order_by).collect():
        rows_by_case[row[case_column]].append(row)
    return lambda case_id, *columns: [
        tuple(row[column] for column in columns) for row in rows_by_case[case_id]
    ]


def make_transaction_lookup(spark, extract, rules):
    transactions_df = jobs.return_accounting_transactions(spark, extract, rules=rules)
    return make_case_lookup(
        transactions_df,
        "subpost_number",
        "accounting_transaction_sequence",
        "gl_row_count",
    )


@pytest.fixture(scope="module")
def reported(spark, extract):
    return make_transaction_lookup(spark, extract, Rules())


@pytest.fixture(scope="module")
def with_passing(spark, extract):
    return make_transaction_lookup(spark, extract, Rules(include_passing=True))


@pytest.fixture(scope="module")
def allocated(spark, extract):
    return make_case_lookup(
        plans.round_allocation(spark, extract), "ar_dbcrm_key", "so_rtdtl_key"
    )


def test_variance_at_tolerance_fails_and_omits_credit_and_reason(reported):
    columns = (
        "system_of_record_natural_id",
        "type",
        "rounded_gl_amount",
        "return_order_quantity",
    )
    assert reported(AT_TOLERANCE, *columns) == [("1-1_1", 5, 100, 3)]
    assert reported(AT_TOLERANCE, "so_rtdtl_crmoamt", "so_resn_code") == [
        (None, "Unspecific")
    ]


def test_passing_lines_are_reported_only_with_include_passing(reported, with_passing):
    assert reported(UNDER_TOLERANCE, "type") == []
    assert with_passing(
        UNDER_TOLERANCE, "type", "rounded_gl_amount", "so_resn_code"
    ) == [(2, 100, "DAMG")]


def test_negative_posting_passes_variance_check(reported, with_passing):
    assert reported(NEGATIVE, "type") == []
    assert with_passing(NEGATIVE, "so_rtdtl_crmoamt", "rounded_gl_amount") == [
        (-50, -100)
    ]


def test_largest_line_absorbs_rounding_remainder_and_posting_variance(with_passing):
    expected = [("3.33", "103.33"), ("3.33", "103.33"), ("3.34", "103.39")]
    actual = with_passing(THIRDS, "rounded_allocated_adjustment", "rounded_gl_amount")
    assert actual == [tuple(map(Decimal, pair)) for pair in expected]


def test_allocation_deduplicates_adjustments_and_ignores_other_types(allocated):
    assert allocated(EQUAL_ADJUSTMENTS, "rounded_allocated_adjustment") == [(5,)]


def test_lines_are_weighted_by_rounded_credit_and_ranked_by_unrounded_credit(allocated):
    assert allocated(SUB_CENT, "so_rtdtl_crmoamt") == [(Decimal("1.01"),)] * 3
    allocations = allocated(SUB_CENT, "row_count", "rounded_allocated_adjustment")
    assert allocations == [
        (3, Decimal("0.04")),
        (1, Decimal("0.03")),
        (2, Decimal("0.03")),
    ]


def test_posting_for_unreturned_product_on_unlinked_memo_is_excluded_by_default(
    allocated, reported, with_passing
):
    columns = (
        "type",
        "product_key",
        "so_rtdtl_key",
        "gl_acct_key",
        "rounded_allocated_adjustment",
    )
    assert allocated(UNTIED, *columns) == [
        (1, 2, None, "4000-00", None),
        (1, 1, 1, "4000-01", 4),
    ]
    assert reported(UNTIED, "type") == []
    assert with_passing(
        UNTIED, "type", "so_rtdtl_key", "product_key", "rounded_gl_amount"
    ) == [(1, 0, 2, 77)]


def test_partially_linked_memo_allocates_adjustment_twice(allocated):
    assert allocated(PARTLY_TIED, "type", "rounded_allocated_adjustment") == [
        (2, 1),
        (1, 3),
    ]


def test_allocation_ignores_memo_type_on_return_line(allocated):
    assert allocated(DEBIT_LINE, "type") == [(2,)]


def test_memo_with_two_returns_duplicates_postings(reported):
    assert reported(TWO_RETURNS, "type", "gl_row_count", "so_rthdr_key") == [
        (5, 4, 900),
        (4, 1, 0),
        (4, 2, 0),
    ]


def test_duplicate_posting_is_counted_twice(reported):
    assert reported(RESENT, "type", "gl_row_count") == [(5, 2)]


def test_custom_rules_deduplicate_lines_and_override_tolerance(spark, extract):
    rules = Rules(
        tolerance=Decimal("0.004"), count_repeats=False, copy_per_return=False
    )
    lookup = make_transaction_lookup(spark, extract, rules)
    assert [
        lookup(case_id, "type") for case_id in (TWO_RETURNS, RESENT, UNDER_TOLERANCE)
    ] == [[(4,)], [], [(5,)]]


def test_debit_takes_precedence_and_lines_without_amount_are_excluded(reported):
    columns = (
        "accounting_transaction_amount_type_name",
        "accounting_transaction_dollar_amount",
        "posted_flag",
    )
    assert reported(SIDES, *columns) == [
        ("debit", 5, "Y"),
        ("credit", 7, "N"),
        ("credit", 8, "N"),
        ("debit", 9, "N"),
    ]


def test_unmatched_posting_has_default_values_and_code_descriptions(reported):
    columns = (
        "system_of_record_natural_id",
        "sales_type_code",
        "order_uom_code",
        "memo_fill_quantity",
    )
    assert reported(SIDES, *columns)[0] == (f"{SIDES}-1_0", "Unspecific", "0", 0)
    columns = ("source_name", "document_type_name", "ordering_customer_id")
    assert reported(SIDES, *columns)[0] == ("Receivables", "Credit memo", None)


def test_account_is_derived_from_flag_mask_and_sales_type_and_null_never_matches(
    allocated, reported
):
    assert allocated(ACCOUNTS, "gl_acct_key") == [
        ("4000-01",),
        ("4500-01",),
        ("4500-00",),
        (None,),
        ("X0000@",),
    ]
    assert reported(ACCOUNTS, "type") == [(4,)]


def test_restock_requires_no_memo_and_blank_uom_falls_back_to_order_uom(reported):
    assert reported(STOCK, "type", "order_stock_uom_code") == [
        (3, "EA"),
        (3, "EA"),
        (3, "0"),
        (3, "CS"),
    ]
    columns = (
        "so_rtdtl_crmoamt",
        "billing_customer_code",
        "ordering_customer_id",
        "receiving_customer_id",
    )
    assert set(reported(STOCK, *columns, "rounded_gl_amount")) == {
        (Decimal("1.2345"), 1, 2, 3, None)
    }


def test_memo_without_return_is_not_reported(with_passing):
    assert with_passing(NO_RETURN, "type") == []


def test_version_compare_identifies_ledger_line_affected_by_tolerance_change(
    spark, extract
):
    diff_df = jobs.transactions_version_compare(
        spark, extract, Rules(), Rules(tolerance=Decimal("0.004"))
    )
    assert [tuple(row) for row in diff_df.collect()] == [
        (UNDER_TOLERANCE, 1, None, 5, 0, 1, 0, 1)
    ]
