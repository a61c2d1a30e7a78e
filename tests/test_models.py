"""Tests that evaluate models on holdout data and compare approximate aggregates with exact results."""

import math

import pytest
from pyspark.sql import functions as F

from lotledger import models, reports
from lotledger.definitions import sql_definition
from lotledger.sources import schemas as erp
from lotledger.sources.extract import Extract
from tests.extracts import ExtractBuilder, utc
from tests.support import bag, run_sql


def run_sql_definition(name, extract_path):
    return run_sql(sql_definition(name), extract_path).to_pandas()


def to_pandas(df):
    return df.toArrow().to_pandas()


def overwrite_holdout_labels(spark, extract_path, predictions_df, column, value):
    """Return the extract with `column` set to `value` on labeled return lines outside the training set."""
    extract = Extract.from_folder(spark, extract_path)
    lines_df = extract[erp.RETURN_LINES].join(
        predictions_df.where("NOT is_training"), list(erp.RETURN_LINE_KEY), "left"
    )
    label = F.col(
        next(name for name in predictions_df.columns if name.startswith("known_"))
    )
    relabeled_df = lines_df.withColumn(
        column, F.when(label.isNotNull(), value).otherwise(F.col(column))
    )
    return extract.replacing(
        {erp.RETURN_LINES: relabeled_df.select(*erp.RETURN_LINES.columns)}
    )


def test_reason_model_beats_majority_class_baseline(spark, medium_extract):
    predictions = to_pandas(models.return_reason_model(spark, medium_extract))
    holdout = predictions[~predictions.is_training & predictions.known_reason.notna()]
    majority_class = predictions[predictions.is_training].known_reason.mode()[0]
    accuracy = (holdout.predicted_reason == holdout.known_reason).mean()
    assert len(holdout) >= 1_000
    assert accuracy >= (holdout.known_reason == majority_class).mean() + 0.25
    assert holdout.confidence.mean() == pytest.approx(accuracy, abs=0.1)


def test_credit_model_has_low_median_relative_error(spark, medium_extract):
    predictions = to_pandas(models.credit_estimate_model(spark, medium_extract))
    holdout = predictions[~predictions.is_training & predictions.known_credit.notna()]
    assert len(holdout) >= 1_000
    assert (
        holdout.estimated_credit / holdout.known_credit.astype(float) - 1
    ).abs().median() <= 0.1


@pytest.mark.parametrize(
    ("model", "column", "value", "answer"),
    [
        (models.return_reason_model, "so_resn_code", "LATE", "confidence"),
        (models.credit_estimate_model, "so_rtdtl_crmoamt", 777, "estimated_credit"),
    ],
)
def test_edge_case_predictions_are_valid_without_label_leakage(
    spark, hostile_extract, model, column, value, answer
):
    predictions_df = model(spark, hostile_extract)
    assert all(
        math.isfinite(prediction) and prediction >= 0
        for (prediction,) in bag(predictions_df, answer)
    )
    assert max(bag(predictions_df, *erp.RETURN_LINE_KEY).values()) == 1
    relabeled_df = model(
        spark,
        overwrite_holdout_labels(spark, hostile_extract, predictions_df, column, value),
    )
    assert bag(relabeled_df) != bag(predictions_df)
    assert bag(relabeled_df, *erp.RETURN_LINE_KEY, answer) == bag(
        predictions_df, *erp.RETURN_LINE_KEY, answer
    )


def test_empty_training_set_yields_null_predictions_and_default_risk(spark, tmp_path):
    builder = ExtractBuilder()
    builder.memo(1)
    builder.line(1, 1, 10, so_resn_code="DAMG", so_rtdtl_rmaqty=1)
    source = builder.write(tmp_path)
    assert bag(
        models.return_reason_model(spark, source), "predicted_reason", "confidence"
    ) == {(None, None): 1}
    assert bag(models.credit_estimate_model(spark, source), "estimated_credit") == {
        (None,): 1
    }
    assert bag(
        models.variance_risk_model(spark, source), "failed", "is_training", "risk"
    ) == {(False, False, 0.5): 1}


def test_variance_risk_model_meets_minimum_auc(spark, medium_extract):
    memos = to_pandas(models.variance_risk_model(spark, medium_extract))
    holdout = memos[~memos.is_training]
    num_failed = holdout.failed.sum()
    num_passed = (~holdout.failed).sum()
    u_statistic = (
        holdout.risk.rank()[holdout.failed].sum() - num_failed * (num_failed + 1) / 2
    )
    assert u_statistic / (num_failed * num_passed) >= 0.7


def test_every_allocated_memo_has_correct_label_and_valid_risk_score(
    spark, hostile_extract
):
    memos = to_pandas(models.variance_risk_model(spark, hostile_extract)).set_index(
        list(erp.MEMO_KEY)
    )
    allocations, failures = (
        run_sql_definition(name, hostile_extract)
        for name in ("round_allocation", "variance_failure_causes")
    )
    assert sorted(memos.index) == sorted(
        set(allocations.set_index(list(erp.MEMO_KEY)).index)
    )
    assert set(memos[memos.failed].index) == set(
        failures.set_index(list(erp.MEMO_KEY)).index
    )
    assert memos.risk.between(0, 1).all()


def test_segments_explain_variance_in_return_reason_profiles(spark, medium_extract):
    lines = run_sql_definition("dated_lines", medium_extract).query(
        "so_resn_code != ''"
    )
    counts = lines.groupby(["en_cust_key", "so_resn_code"]).size().unstack(fill_value=0)
    profiles = counts.div(counts.sum(axis=1), axis=0)
    customers = (
        to_pandas(models.customer_return_segments(spark, medium_extract))
        .set_index("customer_key")
        .sort_index()
    )
    assert customers.line_count.to_dict() == counts.sum(axis=1).to_dict()
    assert set(customers.segment) <= set(range(6))
    assert (
        profiles.assign(segment=customers.segment)
        .groupby(list(profiles))
        .segment.nunique()
        .max()
        == 1
    )
    residuals = profiles - profiles.groupby(customers.segment).transform("mean")
    assert (residuals**2).to_numpy().sum() <= 0.6 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


def test_segmentation_and_classification_handle_rare_reasons_at_high_cardinality(
    spark, tmp_path
):
    builder = ExtractBuilder()
    common = [(0, f"R{index % 146}") for index in range(146 * 12)]
    rare = [(customer, f"RARE{customer % 4}") for customer in range(1, 41)]
    for index, (customer, reason) in enumerate(common + rare):
        builder.add(
            erp.RETURN_HEADERS,
            so_rthdr_key=index,
            en_cust_key=customer,
            so_rthdr_rtdt=utc(2015, 1, 1),
        )
        builder.line(
            index, 1, 1, so_resn_code=reason, in_lot_key=reason, so_prod_key=customer
        )
    source = builder.write(tmp_path)

    segments = bag(
        models.customer_return_segments(spark, source).where("customer_key > 0"),
        "customer_key",
        "segment",
    )
    profile_segments = {(customer % 4, segment) for customer, segment in segments}
    assert (
        len(profile_segments) == len({segment for _, segment in profile_segments}) == 4
    )
    predictions = bag(
        models.return_reason_model(spark, source), "known_reason", "predicted_reason"
    )
    assert len(predictions) == 150 and all(
        label == prediction for label, prediction in predictions
    )


def test_segmentation_handles_single_customer(spark, tmp_path):
    builder = ExtractBuilder()
    builder.add(erp.RETURN_HEADERS, so_rthdr_key=1, en_cust_key=8)
    builder.line(1, 1, 10, so_resn_code="DAMG")
    assert bag(models.customer_return_segments(spark, builder.write(tmp_path))) == {
        (8, 1, 0): 1
    }


def test_injected_anomalies_rank_first_with_correct_main_aspect(spark, tmp_path):
    baseline = {
        "sa_user_key": "clerk",
        "gl_interface_date": utc(2016, 3, 1),
        "gl_interface_crtdt": utc(2016, 3, 1, 10),
    }
    anomalies = {
        "amount": {"debit": 90_000},
        "account": {"account": "4999-01"},
        "account_class": {"account": "9000-01"},
        "user": {"sa_user_key": None},
        "delay": {"gl_interface_date": utc(2015, 1, 1)},
        "entry_time": {"gl_interface_crtdt": utc(2016, 3, 1, 3)},
    }
    builder = ExtractBuilder()
    for memo, overrides in enumerate([*anomalies.values(), *[{}] * 60]):
        for _ in range(2):
            builder.post(memo, **{"debit": 100} | baseline | overrides)
    ranked = (
        models.unusual_credit_postings(spark, builder.write(tmp_path))
        .orderBy("review_rank")
        .collect()
    )
    assert [row.review_rank for row in ranked] == list(range(1, 67))
    assert {row.gl_interface_docno: row.main_aspect for row in ranked[:6]} == dict(
        enumerate(anomalies)
    )
    assert {row.score for row in ranked[6:]} == {0}


@pytest.mark.parametrize("extract", ["medium_extract", "hostile_extract"])
def test_approx_document_counts_are_within_tolerance(spark, request, extract):
    extract_path = request.getfixturevalue(extract)
    document_key = [
        "gl_cmp_key",
        "gl_interface_entid",
        "gl_interface_srce",
        "gl_interface_docty",
        "gl_interface_docno",
    ]
    ledger = run_sql_definition("ledger_rows", extract_path).dropna(
        subset=["gl_acct_key", "gl_interface_date", *document_key]
    )
    ledger = ledger.assign(
        period=[[str(year), "all"] for year in ledger.gl_interface_date.dt.year]
    ).explode("period")
    exact_counts = (
        ledger.drop_duplicates(["gl_acct_key", "period", *document_key])
        .groupby(["gl_acct_key", "period"])
        .size()
    )
    estimates = to_pandas(
        reports.approx_account_documents(spark, extract_path)
    ).set_index(["gl_acct_key", "period"])
    assert estimates.document_count.to_dict() == pytest.approx(
        exact_counts.to_dict(), rel=0.03
    )


def test_approx_variance_quantiles_are_within_rank_error_bound(spark, medium_extract):
    lines = run_sql_definition("assessed_lines", medium_extract).astype(
        {"ledger_amount": float, "difference": float}
    )
    lines = lines[(lines.ledger_amount > 0) & lines.difference.notna()]
    ratios_by_branch = (lines.difference.abs() / lines.ledger_amount).groupby(
        [lines.gl_cmp_key, lines.in_brnch_key]
    )
    result = reports.approx_variance_quantiles(spark, medium_extract).collect()
    assert len(result) == ratios_by_branch.ngroups
    for company, branch, count, *estimates in result:
        ratios = sorted(ratios_by_branch.get_group((company, branch)))
        assert count == len(ratios)
        for quantile, estimate in zip((0.5, 0.9, 0.95, 0.99), estimates, strict=True):
            candidates = [
                ratio
                for rank, ratio in enumerate(ratios, 1)
                if abs(rank - quantile * count) <= 0.005 * count + 1
            ]
            assert pytest.approx(estimate, rel=1e-9) in candidates
