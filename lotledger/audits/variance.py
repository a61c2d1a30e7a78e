"""Root cause analysis of variance test failures, confirming each cause by the amount it explains."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotledger.audits.adjustments import collapsed_adjustments
from lotledger.functions.money import (
    CENTS_TYPE,
    exceeds_tolerance,
    zero_if_null,
    prorate,
    round_to_cents,
    total,
)
from lotledger.operators.joins import (
    lookup_join,
    lookup_join_null_safe,
    union_by_name,
    anti_join,
)
from lotledger.plans.adjustments import is_credit
from lotledger.plans.credit_lines import CREDIT_GROUP_KEY
from lotledger.plans.ledger import amount_fields, entry_id, select_memo_postings
from lotledger.plans.matching import DEFAULT_RULES, MemoCredits, Rules, assess_postings
from lotledger.plans.products import get_product_account_masks, with_account
from lotledger.plans.return_lines import filter_settled_lines
from lotledger.sources.extract import Extract, Source, open_extract
from lotledger.sources.schemas import (
    BRANCH_PRODUCT_KEY,
    LEDGER,
    MEMO_KEY,
    MEMO_ACCOUNT_KEY,
    MEMO_DETAIL_KEY,
    MEMO_DETAILS,
    MEMO_PRODUCT_KEY,
    RETURN_LINE_KEY,
    RETURN_LINES,
)
from lotledger.sources.scratch import materialize

# Causes with a quantifiable effect on an account's calculated credit, in evaluation order.
VARIANCE_CAUSES = ("lost_lines", "mixed_ties", "equal_adjustments")


def variance_failure_causes(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each ledger line that fails the variance test, with the first cause that explains the variance.

    ``single_difference`` is the variance with the line counted once. A cause is ``confirmed`` if the line
    would pass with the cause's ``explained_amount`` added to its calculated credit:

    - multiplied: zero; the line fails only because of fan-out from duplicate rows or multiple returns.
    - opposite_sign: the credit was posted with the opposite sign.
    - lost_lines: the credit of the memo's return lines that were excluded from allocation and
      belong to this account or an unknown one.
    - mixed_ties: the account's share of the adjustments that were allocated twice.
    - equal_adjustments: the account's share of the adjustments that were dropped as duplicates.
    - several_flaws: the previous three combined.

    Other failures need review: 'unpriced_lines' if the account has a line with a null credit, else 'unexplained'.
    """
    erp = open_extract(spark, source)
    credits = MemoCredits.of(erp, itemized=True)
    failures = assess_postings(
        select_memo_postings(erp[LEDGER], *amount_fields()), credits, rules
    ).filter("fails")
    unallocated_credits = materialize(
        _sum_unallocated_credits(erp, credits.lines), "lost-credits"
    )
    unknown_account_credits = unallocated_credits.filter("gl_acct_key IS NULL").select(
        *MEMO_KEY, F.col("lost_lines").alias("unplaced")
    )
    failures = lookup_join(
        lookup_join(failures, unallocated_credits, MEMO_ACCOUNT_KEY),
        unknown_account_credits,
        MEMO_KEY,
    )
    failures = failures.withColumn(
        "lost_lines", zero_if_null("lost_lines") + zero_if_null("unplaced")
    )
    failures = lookup_join(
        failures,
        _compute_adjustment_corrections(spark, erp, credits.lines),
        MEMO_ACCOUNT_KEY,
    )

    ledger_amount = F.col("ledger_amount")
    calculated_amount = (F.col("calculated_amount") / F.col("copies")).cast(CENTS_TYPE)
    corrections = {
        "multiplied": F.lit(0),
        "opposite_sign": -2 * calculated_amount,
        **{cause: F.col(cause) for cause in VARIANCE_CAUSES},
        "several_flaws": sum(map(F.col, VARIANCE_CAUSES)),
    }

    def confirm_cause(cause: str, correction: Column) -> Column:
        within_tolerance = ~exceeds_tolerance(
            ledger_amount,
            ledger_amount - calculated_amount - correction,
            rules.tolerance,
        )
        return F.when(
            within_tolerance,
            F.struct(
                F.lit(cause).alias("cause"), correction.cast(CENTS_TYPE).alias("amount")
            ),
        )

    fallback_cause = F.when(F.col("has_unpriced_lines"), "unpriced_lines").otherwise(
        "unexplained"
    )
    return failures.withColumn(
        "proven", F.coalesce(*map(confirm_cause, corrections, corrections.values()))
    ).select(
        entry_id(),
        *MEMO_ACCOUNT_KEY,
        ledger_amount,
        "difference",
        (ledger_amount - calculated_amount).cast(CENTS_TYPE).alias("single_difference"),
        F.coalesce("proven.cause", fallback_cause).alias("cause"),
        F.col("proven").isNotNull().alias("confirmed"),
        F.col("proven.amount").alias("explained_amount"),
    )


def _sum_unallocated_credits(erp: Extract, credit_lines: DataFrame) -> DataFrame:
    """Sum the credit of unallocated return lines by memo and account. The account is null if unknown."""
    allocated = credit_lines.withColumnRenamed("in_brnch_key", "so_brnch_key")
    unallocated = anti_join(
        erp[RETURN_LINES].filter("ar_dbcrm_key IS NOT NULL"), allocated, RETURN_LINE_KEY
    )
    lines_with_account = filter_settled_lines(
        with_account(
            erp,
            lookup_join(
                unallocated, get_product_account_masks(erp), BRANCH_PRODUCT_KEY
            ),
        )
    )
    return lines_with_account.groupBy(*MEMO_ACCOUNT_KEY).agg(
        total(round_to_cents("so_rtdtl_crmoamt"), CENTS_TYPE).alias("lost_lines")
    )


def _compute_adjustment_corrections(
    spark: SparkSession, erp: Extract, credit_lines: DataFrame
) -> DataFrame:
    """Compute the correction for each adjustment-related cause, and ``has_unpriced_lines``, by memo and account."""
    account_totals = credit_lines.groupBy(
        *CREDIT_GROUP_KEY, "adjustment", "gl_acct_key"
    ).agg(
        F.sum("so_rtdtl_crmoamt").alias("credit"),
        F.count("so_rtdtl_crmoamt").alias("priced"),
        F.count("so_rtdtl_key").alias("returned"),
    )
    account_totals = materialize(account_totals, "account-parts")

    # A null detail key represents the product's untied lines, which share the adjustments of all its details.
    tied_groups = (
        account_totals.filter("ar_dbcrdtl_key IS NOT NULL AND priced > 0")
        .select(*CREDIT_GROUP_KEY, "adjustment")
        .distinct()
    )
    double_counted = tied_groups.select(
        *MEMO_PRODUCT_KEY, (-F.col("adjustment")).alias("mixed_ties")
    )
    duplicates = collapsed_adjustments(spark, erp).withColumnRenamed(
        "so_brnch_key", "in_brnch_key"
    )
    ignored = lookup_join(
        duplicates, erp[MEMO_DETAILS].filter(is_credit()), MEMO_DETAIL_KEY, "inner"
    )
    ignored = ignored.select(
        *MEMO_DETAIL_KEY, "so_prod_key", "ignored_adjustment"
    ).toDF(*CREDIT_GROUP_KEY, "equal_adjustments")
    causes = ("mixed_ties", "equal_adjustments")
    grouped_corrections = union_by_name(
        [double_counted, ignored, ignored.drop("ar_dbcrdtl_key")]
    ).groupBy(*CREDIT_GROUP_KEY)
    account_totals = lookup_join_null_safe(
        account_totals,
        grouped_corrections.agg(*(total(cause).alias(cause) for cause in causes)),
        CREDIT_GROUP_KEY,
    )

    # Each group has one row per account. Prorate by credit, or by priced line count if the credits net to zero.
    group_credit, priced_count = (
        F.sum(name).over(Window.partitionBy(*CREDIT_GROUP_KEY))
        for name in ("credit", "priced")
    )
    weight = F.when(group_credit != 0, F.col("credit")).otherwise(F.col("priced"))
    account_totals = account_totals.withColumns(
        {
            "weight": weight,
            "base": F.when(group_credit != 0, group_credit).when(
                priced_count > 0, priced_count
            ),
        }
    )
    return account_totals.groupBy(*MEMO_ACCOUNT_KEY).agg(
        *(
            total(
                prorate(F.col(cause), F.col("weight"), F.col("base")), CENTS_TYPE
            ).alias(cause)
            for cause in causes
        ),
        F.max(F.col("returned") > F.col("priced")).alias("has_unpriced_lines"),
    )
