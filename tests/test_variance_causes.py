"""Tests for variance failure causes, using memos where a cause does or does not explain the full variance."""

import pytest

from lotledger import audits
from lotledger.sources import schemas as erp
from tests.extracts import ExtractBuilder


def resent(builder, memo, booked):
    builder.post(memo, booked)


def lost_line(builder, memo, booked):
    builder.line(memo, 2, 30, ar_dbcrdtl_key=9)


def lost_line_of_another_account(builder, memo, booked):
    builder.line(memo, 2, 30, ar_dbcrdtl_key=9, so_dtl_sltyp="OLD")


def lost_line_of_an_unlisted_product(builder, memo, booked):
    builder.line(memo, 2, 30, ar_dbcrdtl_key=9, so_prod_key=404)


def mixed_ties(builder, memo, booked):
    builder.adjust(memo, 10)
    builder.line(memo, 3, 50, ar_dbcrdtl_key=None)


def equal_adjustments(builder, memo, booked):
    for _ in range(3):
        builder.adjust(memo, 4)


def lost_line_and_equal_adjustments(builder, memo, booked):
    lost_line(builder, memo, booked)
    equal_adjustments(builder, memo, booked)


def unpriced_line(builder, memo, booked):
    builder.line(memo, 2, None)


def negative_credit(builder, memo, booked):
    builder.line(memo, 2, -140)


def second_return(builder, memo, booked):
    builder.add(erp.RETURN_HEADERS, so_rthdr_key=1000 + memo)
    builder.line(memo, 1, 0, so_rthdr_key=1000 + memo)


# Each memo starts with one line of 100. Each case is (defect setup, posted amount, expected cause, explained amount).
CASES = [
    (resent, 100, "multiplied", 0),
    (resent, 120, "unexplained", None),
    (second_return, 100, "multiplied", 0),
    (negative_credit, 40, "opposite_sign", 80),
    (negative_credit, 45, "unexplained", None),
    (lost_line, 130, "lost_lines", 30),
    (lost_line, 190, "unexplained", None),
    (lost_line_of_another_account, 130, "unexplained", None),
    (lost_line_of_an_unlisted_product, 130, "lost_lines", 30),
    (mixed_ties, 160, "mixed_ties", -10),
    (mixed_ties, 120, "unexplained", None),
    (equal_adjustments, 112, "equal_adjustments", 8),
    (equal_adjustments, 900, "unexplained", None),
    (lost_line_and_equal_adjustments, 142, "several_flaws", 38),
    (lost_line_and_equal_adjustments, 150, "unexplained", None),
    (unpriced_line, 170, "unpriced_lines", None),
]


@pytest.fixture(scope="module")
def causes(spark, tmp_path_factory):
    builder = ExtractBuilder()
    for memo, (inject_defect, booked, _, _) in enumerate(CASES):
        builder.memo(memo, [100])
        builder.post(memo, booked)
        inject_defect(builder, memo, booked)
    causes_df = audits.variance_failure_causes(
        spark, builder.write(tmp_path_factory.mktemp("causes"))
    )
    return (
        causes_df.orderBy("ar_dbcrm_key")
        .select("cause", "explained_amount", "confirmed")
        .collect()
    )


@pytest.mark.parametrize(
    "memo", range(len(CASES)), ids=[f"{case[0].__name__} {case[1]}" for case in CASES]
)
def test_cause_is_confirmed_only_if_it_explains_variance(causes, memo):
    _, _, cause, amount = CASES[memo]
    assert len(causes) == len(CASES) and causes[memo] == (
        cause,
        amount,
        amount is not None,
    )
