"""Rank credit memo postings by anomaly score for audit review.

Uses a histogram-based outlier score (Goldstein and Dengel, 2012). Each feature of a posting is scored
by how rare its value is relative to the most frequent value in its peer group. Each doubling of
rarity adds one point, so scores can be interpreted without a model.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.functions.dates import utc_day, utc_hour
from lotledger.functions.postings import booked_amount, is_credit_memo, net_amount
from lotledger.operators.groups import with_row_number
from lotledger.operators.joins import join_null_safe
from lotledger.sources.extract import Source, open_extract
from lotledger.sources.schemas import LEDGER, LEDGER_LINE_KEY
from lotledger.sources.scratch import materialize

# Feature name -> (peer group keys, column to score).
ANOMALY_FEATURES = {
    "amount": (("gl_cmp_key", "account_class"), "amount_band"),
    "account": (("gl_cmp_key", "gl_interface_entid", "account_class"), "gl_acct_key"),
    "account_class": (("gl_cmp_key",), "account_class"),
    "user": (("gl_cmp_key", "gl_interface_entid"), "sa_user_key"),
    "delay": (("gl_cmp_key",), "delay_band"),
    "entry_time": (("gl_cmp_key", "has_entry_time"), "shift"),
}

_OUTPUT_COLUMNS = (
    *LEDGER_LINE_KEY,
    "gl_cmp_key",
    "gl_interface_entid",
    "gl_interface_docno",
    "gl_acct_key",
    "sa_user_key",
    "gl_interface_date",
    "gl_interface_crtdt",
)


def unusual_credit_postings(spark: SparkSession, source: Source) -> DataFrame:
    """Return each credit memo ledger line with its per-feature scores, total score and rank within its company.

    Rank 1 is the most anomalous posting, and ``main_aspect`` names a posting's highest-scoring feature.
    """
    postings = materialize(
        _bucketize_features(
            open_extract(spark, source)[LEDGER].filter(is_credit_memo())
        ),
        "postings",
    )
    scored_df = postings
    for feature, (peer_keys, feature_col) in ANOMALY_FEATURES.items():
        scored_df = join_null_safe(
            scored_df,
            _compute_rarity_scores(
                postings, peer_keys, feature_col, f"{feature}_score"
            ),
            [*peer_keys, feature_col],
            "inner",
        )

    scores = {feature: F.col(f"{feature}_score") for feature in ANOMALY_FEATURES}
    score_structs = (
        F.struct(score.alias("score"), F.lit(feature).alias("name"))
        for feature, score in scores.items()
    )
    scored_df = scored_df.select(
        *_OUTPUT_COLUMNS,
        "amount",
        *scores.values(),
        F.round(sum(scores.values()), 3).alias("score"),
        F.greatest(*score_structs)["name"].alias("main_aspect"),
    )
    with_sort_key = materialize(scored_df, "scores").withColumn(
        "usualness", -F.col("score")
    )
    return with_row_number(
        with_sort_key, ["gl_cmp_key"], ["usualness", *LEDGER_LINE_KEY], "review_rank"
    ).drop("usualness")


def _bucketize_features(ledger: DataFrame) -> DataFrame:
    entry_date = utc_day("gl_interface_crtdt")
    is_weekend = F.weekday(entry_date) >= 5
    return ledger.select(
        *_OUTPUT_COLUMNS,
        booked_amount().alias("amount"),
        F.substring("gl_acct_key", 1, 1).alias("account_class"),
        _signed_log_bucket(net_amount()).alias("amount_band"),
        _signed_log_bucket(F.datediff(entry_date, utc_day("gl_interface_date"))).alias(
            "delay_band"
        ),
        (
            F.floor(utc_hour("gl_interface_crtdt") / 6) + 4 * is_weekend.cast("int")
        ).alias("shift"),
        # A missing entry time is already scored as a null delay, so avoid counting it twice.
        entry_date.isNotNull().alias("has_entry_time"),
    ).distinct()


def _signed_log_bucket(value: Column) -> Column:
    """Bucket a value on a signed log2 scale, with a separate bucket for 0."""
    return (F.signum(value) * F.ceil(F.log2(F.abs(value) + 1))).cast("int")


def _compute_rarity_scores(
    postings: DataFrame, peer_keys: tuple[str, ...], feature_col: str, output_col: str
) -> DataFrame:
    """Score each value within its peer group as log2(count of the most frequent value / count of this value)."""
    counts = postings.groupBy(*peer_keys, feature_col).count()
    max_counts = counts.groupBy(*peer_keys).agg(F.max("count").alias("commonest"))
    rarity = F.round(F.log2(F.col("commonest") / F.col("count")), 3)
    return join_null_safe(counts, max_counts, peer_keys, "inner").select(
        *peer_keys, feature_col, rarity.alias(output_col)
    )
