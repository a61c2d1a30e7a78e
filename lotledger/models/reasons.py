"""Predict return reasons with a naive Bayes classifier.

The features are IDs whose cardinality grows with the business, so the model is one sparse table per
feature, trained with aggregations and applied with joins. It supports any number of reasons.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lotledger.models.training import TRAINING_END, is_before_cutoff
from lotledger.operators.joins import lookup_join
from lotledger.plans.return_lines import with_return_header
from lotledger.sources.extract import Source, open_extract
from lotledger.sources.schemas import RETURN_LINE_KEY, RETURN_LINES
from lotledger.sources.scratch import materialize

FEATURE_COLUMNS = ("so_rtdtl_whstoretu", "so_prod_key", "en_cust_key", "in_lot_key")

# Smoothing pseudo-count added to each feature value, distributed over the reasons by their priors.
SMOOTHING_LINES = 20


def return_reason_model(
    spark: SparkSession, source: Source, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Predict the most likely reason for each return line, training on labelled lines before ``training_end``."""
    erp = open_extract(spark, source)
    known_reason = F.nullif("so_resn_code", F.lit(""))
    is_training = known_reason.isNotNull() & is_before_cutoff(
        "so_rthdr_rtdt", training_end
    )
    lines = with_return_header(erp, erp[RETURN_LINES], "so_rthdr_rtdt", "en_cust_key")
    lines = lines.select(
        *RETURN_LINE_KEY,
        *FEATURE_COLUMNS,
        known_reason.alias("known_reason"),
        is_training.alias("is_training"),
    )
    lines = materialize(lines, "lines")

    training_lines = lines.filter("is_training")
    priors = training_lines.groupBy("known_reason").agg(
        (F.count("*") / max(training_lines.count(), 1)).alias("share")
    )
    priors = materialize(priors, "reason-shares")
    majority_class = priors.orderBy(F.desc("share"), "known_reason").first()
    predicted_reason = F.lit(None).cast("string")
    confidence = F.lit(None).cast("double")
    if majority_class is not None:
        lines = _with_lifts(lines, priors, majority_class)
        best = F.array_max(
            F.expr(
                "transform(lifts, lift -> (lift.key.share * lift.value AS odds, lift.key AS key))"
            )
        )
        # The priors sum to 1, and a reason never seen with the line's feature values keeps its prior as its odds.
        total_odds = F.aggregate(
            "lifts",
            F.lit(1.0),
            lambda acc, lift: acc + lift.key.share * (lift.value - 1),
        )
        predicted_reason = best["key"]["known_reason"]
        confidence = F.least(best["odds"] / total_odds, F.lit(1.0))
    return lines.select(
        *RETURN_LINE_KEY,
        "known_reason",
        "is_training",
        predicted_reason.alias("predicted_reason"),
        confidence.alias("confidence"),
    )


def _with_lifts(lines: DataFrame, priors: DataFrame, majority_class: Row) -> DataFrame:
    """Add ``lifts``: for each (prior, reason) key, the factor by which the line's features scale the prior.

    Only includes reasons seen with one of the line's feature values, plus the majority class, which
    outranks every omitted reason.
    """
    reason_key = F.struct("share", "known_reason")
    lift_entry = F.struct(
        reason_key, 1 + F.col("count") / (SMOOTHING_LINES * F.col("share"))
    )
    majority_key = F.struct(
        *(F.lit(majority_class[name]).alias(name) for name in ("share", "known_reason"))
    )
    training_lines = lines.filter("is_training")
    default_lifts = F.create_map(majority_key, F.lit(1.0))
    lifts = default_lifts
    for feature in FEATURE_COLUMNS:
        counts = lookup_join(
            training_lines.groupBy(feature, "known_reason").count(),
            priors,
            ["known_reason"],
        )
        lift_table = counts.groupBy(feature).agg(
            F.map_from_entries(F.sort_array(F.collect_list(lift_entry))).alias(
                f"{feature}_lifts"
            )
        )
        lines = lookup_join(lines, lift_table, [feature])
        feature_lifts = F.coalesce(f"{feature}_lifts", default_lifts)
        lifts = F.map_zip_with(
            lifts,
            feature_lifts,
            lambda _, acc, factor: F.coalesce(acc * factor, acc, factor),
        )
    return lines.withColumn("lifts", F.map_entries(lifts))
