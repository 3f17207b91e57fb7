"""Tests for the ML models: holdout accuracy, temporal leakage and insufficient data."""

from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from loanloom.models import anomalies, imputation, queries, risk, segments
from loanloom.operators.snapshots import batch_dates
from loanloom.sources.tables import read_records
from tests.comparison import fetch
from tests.rows import APR, FEB, JAN, MAR, create_df, record, records, to_sorted_tuples


def area_under_curve(scores_pdf):
    positive_ranks = scores_pdf["score"].rank()[scores_pdf["outcome"]]
    num_positive = len(positive_ranks)
    num_negative = len(scores_pdf) - len(positive_ranks)
    return (positive_ranks.sum() - num_positive * (num_positive + 1) / 2) / (
        num_positive * num_negative
    )


@pytest.mark.parametrize(
    ("query", "exposed", "event", "least_area"),
    [
        (queries.closure_propensity, "true", "loan_state = 'closed'", 0.75),
        (
            queries.arrears_risk,
            "BALANCE_DUE <= 0",
            "loan_state = 'live' AND BALANCE_DUE > 0",
            0.65,
        ),
    ],
)
def test_risk_scores_predict_future_outcomes(
    spark, large_dir, query, exposed, event, least_area
):
    scores_pdf = query(spark, large_dir).toArrow().to_pandas()
    outcomes = fetch(
        large_dir,
        "snapshots_with_next",
        f"""SELECT ACCOUNT_NUMBER,
                   EXISTS (FROM result WHERE ACCOUNT_NUMBER = s.ACCOUNT_NUMBER
                                         AND batch_no > s.batch_no AND {event})
            FROM result s
            WHERE loan_state = 'live' AND {exposed}
              AND batch_no = (SELECT max(batch_no) - 3 FROM result)""",
    )
    assert sorted(zip(scores_pdf["ACCOUNT_NUMBER"], scores_pdf["outcome"])) == sorted(
        outcomes
    )
    assert scores_pdf["score"].between(0, 1).all()
    assert area_under_curve(scores_pdf) >= least_area
    assert scores_pdf["score"].mean() == pytest.approx(
        scores_pdf["outcome"].mean(), rel=0.25
    )


def test_future_records_do_not_leak_into_scores(spark, small_dir, tmp_path):
    history_df = read_records(spark, small_dir)
    status = F.col("SOURCE_ACCOUNT_STATUS_CODE")
    is_after_cutoff = F.col("INFORMATION_DATE") > batch_dates(history_df)[-4]
    altered_status = F.when(is_after_cutoff, "99").otherwise(status)
    altered_history_df = history_df.withColumn(
        "SOURCE_ACCOUNT_STATUS_CODE", altered_status
    )
    baseline_scores, altered_scores = (
        dict(
            to_sorted_tuples(
                risk.back_test(df, risk.CLOSURE, str(path)), "ACCOUNT_NUMBER", "score"
            )
        )
        for df, path in (
            (history_df, tmp_path / "a"),
            (altered_history_df, tmp_path / "b"),
        )
    )
    assert baseline_scores and altered_scores == pytest.approx(
        baseline_scores, abs=1e-9
    )


@pytest.mark.parametrize(
    ("batches", "scored"), [([JAN, FEB, MAR], 0), ([JAN, FEB, MAR, APR], 1)]
)
def test_short_history_returns_no_rows_or_neutral_score(
    spark, tmp_path, batches, scored
):
    history_df = records(spark, *(record("1", batch) for batch in batches))
    result_df = risk.back_test(history_df, risk.ARREARS, str(tmp_path / "model"))
    assert (
        to_sorted_tuples(result_df, "outcome", "score")
        == [(False, pytest.approx(0.5))] * scored
    )


def test_segments_have_low_variance_and_cover_current_customers(spark, medium_dir):
    result = to_sorted_tuples(queries.customer_segments(spark, medium_dir))
    current_customers = fetch(
        medium_dir,
        "customer_exposure",
        """SELECT CIF_CUSTOMER_KEY, loans, balance_total, due_total FROM result
           WHERE INFORMATION_DATE = (SELECT max(INFORMATION_DATE) FROM result)""",
    )
    assert [row[:4] for row in result] == sorted(current_customers)
    features = np.log1p(
        np.maximum(np.array([row[1:4] for row in result], dtype=float), 0)
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = np.array([row[4] for row in result])
    assert set(labels) == set(range(5))
    inertia = sum(
        features[labels == n].var(axis=0).sum() * (labels == n).sum() for n in range(5)
    )
    assert inertia <= 0.3 * np.square(features).sum()


def test_saved_model_reproduces_fitted_segments_with_few_points(spark, tmp_path):
    schema = "name string, loans int, balance_total int, due_total int"
    customers_df = create_df(
        spark, schema, [("a", 1, -5, 0), ("b", 1, 0, 0), ("c", 9, 900, 0)]
    )
    model_path = str(tmp_path / "model")
    fitted = dict(
        to_sorted_tuples(
            segments.segment_customers(customers_df, model_path), "name", "segment"
        )
    )
    assert fitted["a"] == fitted["b"] != fitted["c"]
    predictions_df = segments.assign_segments(
        PipelineModel.load(model_path), customers_df
    )
    assert dict(to_sorted_tuples(predictions_df, "name", "segment")) == fitted


def test_type_imputation_beats_majority_class_baseline_on_holdout(spark, medium_dir):
    rows = queries.type_code_imputation(spark, medium_dir).collect()
    expected = fetch(
        medium_dir,
        "snapshots_with_next",
        """SELECT ACCOUNT_NUMBER,
                  if(SOURCE_ACCOUNT_TYPE_CODE IS NULL, 'missing',
                     if(batch_no = 1, 'train', 'test')),
                  SOURCE_ACCOUNT_TYPE_CODE
           FROM result WHERE loan_state = 'live'
           QUALIFY batch_no = min(batch_no) OVER (PARTITION BY ACCOUNT_NUMBER)""",
    )
    assert sorted(row[:3] for row in rows) == sorted(expected)
    assert {row.suggested_type for row in rows} <= {
        r.known_type for r in rows if r.role == "train"
    }
    test_rows = [row for row in rows if row.role == "test"]
    correct_count = sum(row.suggested_type == row.known_type for row in test_rows)
    majority_class_count = max(Counter(row.known_type for row in test_rows).values())
    assert correct_count - majority_class_count >= 0.3 * len(test_rows)


@pytest.mark.parametrize(("first_type", "suggested"), [(None, None), (5, "5")])
def test_holdout_types_do_not_leak_into_suggestions(spark, first_type, suggested):
    loans_df = records(
        spark, record("1", JAN, actpd121=first_type), record("2", FEB, actpd121=6)
    )
    assert (
        to_sorted_tuples(imputation.impute_account_types(loans_df), "suggested_type")
        == [(suggested,)] * 2
    )


def test_injected_anomalies_rank_first_with_expected_reason(spark):
    inliers = [
        record(str(n), efdcd121=datetime(2023, 3, 1) + timedelta(days=n))
        for n in range(100)
    ]
    outliers = {
        "balance": record("a", capod121=Decimal("9999999999999.99")),
        "interest": record("b", intod121=Decimal(20)),
        "site": record("c", siald121=None),
    }
    ranked_df = anomalies.rank_anomalies(
        records(spark, *inliers, inliers[0], *outliers.values())
    )
    rows = to_sorted_tuples(ranked_df, "place", "score", "record_id", "main_reason")
    assert [row[0] for row in rows] == list(range(1, 104))
    assert {row[2:] for row in rows[:3]} == {
        (r["record_id"], reason) for reason, r in outliers.items()
    }
    assert rows[2][1] > 2 * rows[3][1]


def test_single_distinct_point_yields_one_segment(spark, tmp_path):
    schema = "name string, loans int, balance_total int, due_total int"
    customers_df = create_df(spark, schema, [("a", 1, 5, 0), ("b", 1, 5, -1)])
    segmented_df = segments.segment_customers(customers_df, str(tmp_path / "model"))
    assert to_sorted_tuples(segmented_df, "segment") == [(0,), (0,)]


def test_all_segments_are_used_when_customers_form_two_dense_clusters(spark, tmp_path):
    schema = "name string, loans int, balance_total int, due_total int"
    rows = [(str(n), 1 + n % 2, 10 ** (9 - 3 * (n % 2)) + n, 0) for n in range(120)]
    segmented_df = segments.segment_customers(
        create_df(spark, schema, rows), str(tmp_path / "model")
    )
    assert {segment for (segment,) in to_sorted_tuples(segmented_df, "segment")} == set(
        range(5)
    )
