"""Predict the risk that a credit memo will fail the variance test, before it is booked."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.functions.money import total
from lotledger.models.training import TRAINING_END, is_before_cutoff
from lotledger.operators.joins import flag_match
from lotledger.plans.credit_lines import UNTIED, select_credit_headers
from lotledger.plans.ledger import amount_fields, select_memo_postings
from lotledger.plans.matching import MemoCredits, assess_postings
from lotledger.sources.extract import Extract, Source, open_extract
from lotledger.sources.schemas import LEDGER, MEMO_KEY
from lotledger.sources.scratch import materialize

# Feature hashing keeps the model size fixed as the number of branches grows.
NUM_HASHED_FEATURES = 4_096


def variance_risk_model(
    spark: SparkSession, source: Source, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Predict each allocated memo's failure probability using logistic regression on historical memos.

    The ledger only provides the labels; the features come from the memo's returns and branch.
    """
    memos = materialize(
        _build_memo_features(open_extract(spark, source), training_end), "memos"
    )
    failed_count, training_count = (
        memos.filter("is_training").agg(F.count_if("failed"), F.count("*")).first()
    )
    if 0 < failed_count < training_count:
        memos = _with_probability(memos)
        risk = vector_to_array(F.col("probability"))[1]
    else:
        # Training requires both classes, so fall back to the smoothed failure rate for every memo.
        risk = F.lit((failed_count + 1) / (training_count + 2))
    return memos.select(*MEMO_KEY, "failed", "is_training", risk.alias("risk"))


def _line_feature_aggregates() -> dict[str, Column]:
    """Return aggregate expressions over a memo's credit lines that measure its booking complexity."""
    credit = F.col("so_rtdtl_crmoamt")
    return {
        "lines": F.log1p(F.count("*")),
        "accounts": F.log1p(
            F.count_distinct(F.when(credit.isNotNull(), F.col("gl_acct_key")))
        ),
        "value": F.log1p(F.abs(total("net_credit"))),
        "has_untied_lines": F.min("type") == UNTIED,
        "has_mixed_ties": F.min("type") != F.max("type"),
        "has_adjustment": F.count_if(F.col("adjustment") != 0) > 0,
        "has_unreturned_product": F.count_if(F.col("so_rtdtl_key").isNull()) > 0,
        "has_unpriced_line": F.count("so_rtdtl_key") > F.count(credit),
        "has_zero_credit": F.count_if(credit == 0) > 0,
        "has_negative_credit": F.count_if(credit < 0) > 0,
    }


def _build_memo_features(erp: Extract, training_end: datetime) -> DataFrame:
    credits = MemoCredits.of(erp, itemized=True)
    memos = (
        credits.lines.groupBy(*MEMO_KEY, "return_count")
        .agg(
            *(
                feature.cast("double").alias(name)
                for name, feature in _line_feature_aggregates().items()
            )
        )
        .join(select_credit_headers(erp, "tran_date_key"), list(MEMO_KEY))
    )
    failures = assess_postings(
        select_memo_postings(erp[LEDGER], *amount_fields()), credits
    ).filter("fails")
    return flag_match(
        memos, failures.select(*MEMO_KEY).distinct(), MEMO_KEY, "failed"
    ).withColumns(
        {
            "is_training": is_before_cutoff("tran_date_key", training_end),
            "has_several_returns": (F.col("return_count") > 1).cast("double"),
            "branch": F.format_string("%d/%d", "gl_cmp_key", "in_brnch_key"),
        }
    )


def _with_probability(memos: DataFrame) -> DataFrame:
    feature_cols = [*_line_feature_aggregates(), "has_several_returns", "branch"]
    hasher = FeatureHasher(
        numFeatures=NUM_HASHED_FEATURES, inputCols=feature_cols, outputCol="features"
    )
    examples = hasher.transform(memos).withColumn(
        "label", F.col("failed").cast("double")
    )
    model = LogisticRegression(regParam=0.01, maxIter=30, tol=1e-4).fit(
        examples.filter("is_training")
    )
    return model.transform(examples)
