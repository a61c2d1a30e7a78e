"""Validate ledger lines before matching and quarantine the invalid ones."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.functions.codes import is_non_empty
from lotledger.plans.ledger import POSTED_MEMO_KEY, SOURCE_CODE_LIST
from lotledger.session import run_concurrently
from lotledger.sources.extract import Source, open_extract
from lotledger.sources.schemas import LEDGER, LEDGER_LINE_KEY
from lotledger.sources.target import Target

CLEAN_TABLE = "clean_ledger"
QUARANTINE_TABLE = "quarantined_ledger"

# Maximum length that downstream systems accept for each of the two parts of a natural ID.
ID_PART_LENGTH = 10


def ledger_validation(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write deduplicated ledger lines to the clean or quarantine table, and return one row per rule violation."""
    erp = open_extract(spark, source)
    target_tables = Target(spark, target)
    validated = with_rule_violations(erp[LEDGER], erp.codes)
    is_clean = F.size("broken_rules") == 0
    _, quarantined = run_concurrently(
        spark,
        [
            partial(
                target_tables.write,
                CLEAN_TABLE,
                validated.filter(is_clean).drop("broken_rules").distinct(),
            ),
            partial(
                target_tables.write,
                QUARANTINE_TABLE,
                validated.filter(~is_clean).distinct(),
            ),
        ],
    )
    return quarantined.select(*LEDGER_LINE_KEY, F.explode("broken_rules").alias("rule"))


def with_rule_violations(ledger: DataFrame, codes: DataFrame) -> DataFrame:
    """Add a ``broken_rules`` column listing the validation rules that each ledger row violates."""
    document_type_key = ["gl_interface_srce", "gl_interface_docty"]
    source_codes = codes.filter(F.col("code_list") == SOURCE_CODE_LIST).select(
        "code_key", F.lit(True)
    )
    document_types = codes.select("code_list", "code_key", F.lit(True))
    joined = ledger.join(
        source_codes.toDF("gl_interface_srce", "source_listed"),
        "gl_interface_srce",
        "left",
    )
    joined = joined.join(
        document_types.toDF(*document_type_key, "document_listed"),
        document_type_key,
        "left",
    )
    violations = (
        F.when(is_violated, F.array(F.lit(rule))).otherwise(F.array())
        for rule, is_violated in _violation_conditions().items()
    )
    return joined.select(*ledger.columns, F.concat(*violations).alias("broken_rules"))


def _violation_conditions() -> dict[str, Column]:
    """Map each rule name to the condition under which a row violates it."""
    debit = F.col("gl_interface_dbamt")
    credit = F.col("gl_interface_cramt")
    id_length = F.greatest(
        *(F.length(F.col(key).cast("string")) for key in LEDGER_LINE_KEY)
    )
    return {
        "no_account": ~is_non_empty("gl_acct_key"),
        "no_date": F.col("gl_interface_date").isNull(),
        "no_amount": debit.isNull() & credit.isNull(),
        "both_sides": (debit != 0) & (credit != 0),
        "no_document": F.expr(
            " OR ".join(f"{name} IS NULL" for name in POSTED_MEMO_KEY)
        ),
        "unknown_source": F.col("source_listed").isNull(),
        "unknown_document_type": F.col("document_listed").isNull(),
        "long_id": id_length > ID_PART_LENGTH,
    }
