"""Match credit memo postings to allocated return lines and run the variance test.

A posting matches the credit lines with the same memo and account. Each match counts once per
occurrence of the posting and once per return that references the memo. The test needs only totals, so
it runs on one row per ledger line with that multiplicity in ``copies``; line-level matches are
generated only for the outputs that list them.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.functions.money import CENTS_TYPE, exceeds_tolerance, round_to_cents
from lotledger.operators.groups import with_row_number
from lotledger.operators.joins import lookup_join, union_by_name
from lotledger.operators.repeat import repeat_rows
from lotledger.operators.sieve import candidates
from lotledger.plans.allocation import (
    net_credit,
    summarise_allocated_memos,
    with_allocated_adjustments,
)
from lotledger.plans.credit_lines import MEMO_QUANTITIES, build_credit_lines
from lotledger.plans.ledger import (
    ENTRY_AMOUNT,
    amount_fields,
    entry_id,
    select_memo_postings,
)
from lotledger.sources.extract import Extract, Source, open_extract
from lotledger.sources.ranges import near_keys, materialize_by_key
from lotledger.sources.schemas import (
    LEDGER,
    MEMO_KEY,
    MEMO_ACCOUNT_KEY,
    reorder_key_for_sort,
)
from lotledger.sources.scratch import materialize

# Credit line columns reported on a posting, and the sort order of a posting's lines (largest last).
LINE_FIELDS = ("so_rthdr_key", "so_rtdtl_key", "product_key", *MEMO_QUANTITIES.values())
LINE_ORDER = ("net_credit", "type", "so_rthdr_key", "so_rtdtl_key", "product_key")

VARIANCE_COLUMNS = (
    "ledger_amount",
    "calculated_amount",
    "difference",
    "max_gl_row_count",
)


@dataclass(frozen=True)
class Rules:
    """Options that control what the reconciliation reports.

    tolerance: the relative difference at or above which a matched ledger line fails the variance test.
    include_passing: also report the lines that pass, broken out by return line.
    count_repeats: count duplicate ledger rows instead of deduplicating them.
    copy_per_return: count a memo's postings once for each return that references the memo.
    """

    tolerance: Decimal = Decimal("0.005")
    include_passing: bool = False
    count_repeats: bool = True
    copy_per_return: bool = True


DEFAULT_RULES = Rules()


@dataclass(frozen=True)
class MemoCredits:
    """The expected ledger amounts for each credit memo, calculated from its returns.

    lines: the allocated credit lines, with their ``net_credit``.
    summaries: one row per memo, with its ``return_count`` and per-account totals in ``accounts``.
    """

    lines: DataFrame
    summaries: DataFrame

    @classmethod
    def of(cls, erp: Extract, itemized: bool = False) -> MemoCredits:
        """Build, allocate and summarise the credit lines of an extract."""
        return cls.allocate(build_credit_lines(erp), itemized)

    @classmethod
    def allocate(cls, lines: DataFrame, itemized: bool = False) -> MemoCredits:
        """Allocate and summarise materialized credit lines."""
        credits = cls.from_lines(with_allocated_adjustments(lines), itemized)
        return (
            credits
            if itemized
            else cls(
                credits.lines, summarise_allocated_memos(lines, _summarise_by_memo)
            )
        )

    @classmethod
    def from_lines(cls, lines: DataFrame, itemized: bool = False) -> MemoCredits:
        """Summarise allocated lines. ``itemized`` materializes them first, as `get_matched_rows` requires."""
        lines = materialize(lines, "allocation") if itemized else lines
        return cls(
            lines.withColumn("net_credit", net_credit()), _summarise_by_memo(lines)
        )

    def stored(self, itemized: bool, by_key: bool = True) -> MemoCredits:
        """Materialize the credits for reuse across ledger loads. ``by_key`` clusters them by memo number."""
        if not by_key:
            return MemoCredits(self.lines, materialize(self.summaries, "memo-accounts"))
        lines = (
            materialize_by_key(self.lines, "ar_dbcrm_key", "allocation")
            if itemized
            else self.lines
        )
        return MemoCredits(
            lines, materialize_by_key(self.summaries, "ar_dbcrm_key", "memo-accounts")
        )

    def near(self, postings: DataFrame) -> MemoCredits:
        """Prune credits that were `stored` by key to the key ranges covering the postings' memos."""
        in_key_range = near_keys(postings, "ar_dbcrm_key")
        return MemoCredits(
            self.lines.filter(in_key_range), self.summaries.filter(in_key_range)
        )

    def sifted(self, postings: DataFrame) -> MemoCredits:
        """Pre-filter the credits to the postings' memos with a Bloom filter; false positives may remain."""
        return MemoCredits(
            candidates(self.lines, postings, MEMO_KEY),
            candidates(self.summaries, postings, MEMO_KEY),
        )


def match_gl_to_returns(spark: SparkSession, source: Source) -> DataFrame:
    """Return every posting of a return's credit memo, once per matching credit line or once if unmatched."""
    erp = open_extract(spark, source)
    return build_match_results(erp[LEDGER], MemoCredits.of(erp, itemized=True))


def variance_failures(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the matched ledger lines that differ from their calculated credit by the tolerance or more."""
    return select_variance_failures(
        assessed_lines(open_extract(spark, source), rules), entry_id()
    )


def assessed_lines(erp: Extract, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Run `assess_postings` on a full extract, selecting only the key, account and amount of each ledger line."""
    return assess_postings(
        select_memo_postings(erp[LEDGER], *amount_fields()), MemoCredits.of(erp), rules
    )


def assess_postings(
    postings: DataFrame, credits: MemoCredits, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Run the variance test on each distinct `select_memo_postings` row whose memo has credit lines.

    Adds ``copies``, ``matched``, the ``largest`` credit line, ``fails`` and the `VARIANCE_COLUMNS`.
    """
    lines = postings.groupBy(*postings.columns).agg(F.count("*").alias("repeats"))
    matching_account = F.get(
        F.filter(
            "accounts",
            lambda account: account["gl_acct_key"].eqNullSafe(F.col("gl_acct_key")),
        ),
        0,
    )
    lines = lookup_join(lines, credits.summaries, MEMO_KEY, "inner").withColumn(
        "account", matching_account
    )
    lines = lines.select(
        *postings.columns, "repeats", "return_count", "account.totals.*"
    )

    repeat_count = F.col("repeats") if rules.count_repeats else F.lit(1)
    return_count = F.col("return_count") if rules.copy_per_return else F.lit(1)
    copy_count = (repeat_count * return_count).cast("long")
    is_matched = F.col("line_count").isNotNull() & F.col("gl_acct_key").isNotNull()
    match_columns = {
        "copies": copy_count,
        "matched": is_matched,
        "calculated_amount": F.when(
            is_matched, F.col("account_credit") * copy_count
        ).cast(CENTS_TYPE),
        "max_gl_row_count": F.when(is_matched, F.col("line_count") * copy_count),
    }
    lines = lines.withColumns(match_columns).drop(
        "repeats", "return_count", "line_count", "account_credit"
    )
    return with_variance(lines, rules.tolerance)


def select_variance_failures(assessed: DataFrame, line_id: Column) -> DataFrame:
    """Filter assessed ledger lines to failures and select the `variance_failures` columns."""
    failures = assessed.filter("fails").select(line_id, *VARIANCE_COLUMNS)
    return failures.withColumn(
        "max_gl_row_count", F.col("max_gl_row_count").cast("int")
    )


def with_variance(lines: DataFrame, tolerance: Decimal) -> DataFrame:
    """Compare ledger lines to their ``calculated_amount``, adding ``ledger_amount``, ``difference`` and ``fails``."""
    ledger_amount = round_to_cents(ENTRY_AMOUNT)
    difference = (ledger_amount - F.col("calculated_amount")).cast(CENTS_TYPE)
    return lines.withColumns(
        {
            "ledger_amount": ledger_amount,
            "difference": difference,
            "fails": exceeds_tolerance(ledger_amount, difference, tolerance),
        }
    )


def get_unmatched_rows(assessed: DataFrame) -> DataFrame:
    """Explode unmatched lines to one row per copy, numbered by ``gl_row_count``. ``assessed`` should be materialized."""
    exploded = repeat_rows(assessed.filter("NOT matched"), "copies", "copy")
    return exploded.withColumn("gl_row_count", F.col("copy"))


def get_matched_rows(assessed: DataFrame, credits: MemoCredits) -> DataFrame:
    """Join each copy of the materialized assessed lines to its matching credit lines and add ``gl_row_count``.

    Credit lines are ranked once per memo and account. Copies of a line are numbered consecutively, so
    each match's row number can be calculated without sorting the join output.
    """
    ranked = with_row_number(
        credits.lines, reorder_key_for_sort(MEMO_ACCOUNT_KEY), LINE_ORDER, "place"
    )
    matches = lookup_join(
        repeat_rows(assessed.filter("matched"), "copies", "copy"),
        ranked,
        MEMO_ACCOUNT_KEY,
        "inner",
    )
    return matches.withColumn(
        "gl_row_count", (F.col("place") - 1) * F.col("copies") + F.col("copy")
    )


def build_match_results(
    ledger: DataFrame, credits: MemoCredits, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute `match_gl_to_returns` from a ledger and itemized credits."""
    assessed = materialize(
        assess_postings(
            select_memo_postings(ledger, *amount_fields()), credits, rules
        ).drop("largest"),
        "postings",
    )
    return union_by_name(
        [get_matched_rows(assessed, credits), get_unmatched_rows(assessed)]
    ).select(
        entry_id(),
        F.col("gl_row_count").cast("int"),
        *MEMO_ACCOUNT_KEY,
        ENTRY_AMOUNT,
        "type",
        "ar_dbcrdtl_key",
        "product_key",
        "so_rthdr_key",
        "so_rtdtl_key",
        "so_rtdtl_crmoamt",
        "rounded_allocated_adjustment",
        *MEMO_QUANTITIES.values(),
    )


def _summarise_by_memo(lines: DataFrame) -> DataFrame:
    """Aggregate allocated lines to one row per memo, with one array element per account regardless of line count."""
    totals = F.struct(
        F.count("*").alias("line_count"),
        F.sum("net_credit").cast(CENTS_TYPE).alias("account_credit"),
        F.max(F.struct(*LINE_ORDER, *MEMO_QUANTITIES.values())).alias("largest"),
    )
    return_count = F.max("return_count").alias("return_count")
    by_account = lines.withColumn("net_credit", net_credit()).groupBy(
        *reorder_key_for_sort(MEMO_KEY), "gl_acct_key"
    )
    memos = by_account.agg(return_count, totals.alias("totals")).groupBy(
        *reorder_key_for_sort(MEMO_KEY)
    )
    memos = memos.agg(
        return_count,
        F.collect_list(F.struct("gl_acct_key", "totals")).alias("accounts"),
    )
    return memos.withColumn("accounts", F.sort_array("accounts")).filter(
        "return_count IS NOT NULL"
    )
