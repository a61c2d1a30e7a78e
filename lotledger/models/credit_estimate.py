"""Estimate return line credits from the unit credit of similar historical lines."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.functions.money import AMOUNT_TYPE
from lotledger.models.training import TRAINING_END, is_before_cutoff
from lotledger.operators.joins import lookup_join
from lotledger.plans.return_lines import with_return_header
from lotledger.sources.extract import Source, open_extract
from lotledger.sources.schemas import RETURN_LINE_KEY, RETURN_LINES
from lotledger.sources.scratch import materialize

# Grouping keys that define similar lines, from most to least specific.
SIMILARITY_KEYS = {
    "same_goods": ("so_prod_key", "so_rtdtl_rmauom"),
    "same_product": ("so_prod_key",),
    "same_unit": ("so_rtdtl_rmauom",),
}

# The approximate median has a relative rank error of at most 1 / MEDIAN_ACCURACY.
MEDIAN_ACCURACY = 1_000


def credit_estimate_model(
    spark: SparkSession, source: Source, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Estimate the credit for each return line with a positive quantity.

    Uses the median unit credit of the most similar training lines, which is robust to data entry
    errors. Lines with no similar training lines fall back to the global median.
    """
    erp = open_extract(spark, source)
    known_credit = F.when(
        F.col("so_rtdtl_crmoamt") > 0, F.col("so_rtdtl_crmoamt")
    ).cast(AMOUNT_TYPE)
    lines = with_return_header(
        erp, erp[RETURN_LINES].filter("so_rtdtl_rmaqty > 0"), "so_rthdr_rtdt"
    ).select(
        *RETURN_LINE_KEY,
        "so_prod_key",
        "so_rtdtl_rmauom",
        F.col("so_rtdtl_rmaqty").cast("double").alias("quantity"),
        known_credit.alias("known_credit"),
        (
            known_credit.isNotNull() & is_before_cutoff("so_rthdr_rtdt", training_end)
        ).alias("is_training"),
    )
    lines = materialize(lines, "lines")

    training_lines = lines.filter("is_training")
    median_unit_credit = F.percentile_approx(
        F.col("known_credit") / F.col("quantity"), 0.5, MEDIAN_ACCURACY
    )
    for name, keys in SIMILARITY_KEYS.items():
        lines = lookup_join(
            lines,
            training_lines.groupBy(*keys).agg(median_unit_credit.alias(name)),
            keys,
        )
    estimate = F.col("quantity") * F.coalesce(
        *SIMILARITY_KEYS, training_lines.agg(median_unit_credit).scalar()
    )
    return lines.select(
        *RETURN_LINE_KEY,
        "known_credit",
        "is_training",
        estimate.alias("estimated_credit"),
    )
