"""Report queries on small tables with hand-calculated expected results."""

import math
from datetime import date, datetime

import pytest
from pytest import approx

from claimlens.jobs.audit import audit_serving
from claimlens.plans.catalogue import all_queries
from claimlens.schema import PREDICTION
from tests.builders import (
    application,
    make_log_entry,
    make_precision_metric,
    outcome,
    make_policy,
    make_production_model_tables,
    version,
    write_tables,
)
from tests.by_hand import sigmoid, values


@pytest.fixture
def query(spark, tmp_path):
    return lambda name, **tables: all_queries()[name](
        spark, write_tables(tmp_path, **tables)
    )


def scores(*pairs, **common_fields):
    return [
        {"policy_id": "P", "claim_status": y, "score": score, **common_fields}
        for y, score in pairs
    ]


def run_scores(*pairs):
    return scores(*pairs, model_run_id="run", split_name="test")


def test_dashboard_panels_aggregate_drift_log(query):
    entries = [
        (1, 0.1, 1, 0.25),
        (1, 0.3, 2, 0.5),
        (2, math.nan, 1, None),
        (3, 0.4, 5, None),
    ]
    metric_cols = ("prediction_drift", "num_drifted_columns", "share_missing_values")
    log = [
        {"metric_ts": datetime(2025, 7, day), **dict(zip(metric_cols, row))}
        for day, *row in entries
    ]
    drift_df = query("panel_prediction_drift", drift_log=log)
    assert values(drift_df, "day(metric_ts)", drift_df.columns[1]) == [
        (1, 0.2),
        (2, None),
        (3, 0.4),
    ]
    histogram_df = query("panel_drifted_columns")
    missing_share_df = query("panel_missing_share")
    assert values(histogram_df, "drifted_columns", "n_timestamps") == [(1, 2), (5, 1)]
    assert values(missing_share_df, "day(metric_ts)", "share_missing_values") == [
        (1, 0.75)
    ]


def test_score_equal_to_threshold_is_predicted_negative(query):
    pairs = [(1, 0.9), (0, 0.6), (1, 0.5), (0, 0.1)]
    result_df = query("threshold_confusion", run_scores=run_scores(*pairs))
    metric_cols = (
        "true_positives",
        "false_positives",
        "false_negatives",
        "true_negatives",
        "accuracy",
    )
    assert values(
        result_df.filter("cut_pct IN (45, 50, 90)"), "cut_pct", *metric_cols
    ) == [
        (45, 2, 1, 0, 1, 0.75),
        (50, 1, 1, 1, 1, 0.5),
        (90, 0, 0, 2, 2, 0.5),
    ]


def test_tied_scores_share_a_decile(query):
    pairs = [(1, 0.8), (0, 0.8), (1, 0.4), (0, 0.1), (0, 0.1)]
    result_df = query("risk_decile_lift", run_scores=run_scores(*pairs))
    assert values(result_df, "decile", "n_rows", "lift", "captured_share") == [
        (1, 2, 1.25, 0.5),
        (5, 1, 2.5, 1.0),
        (7, 2, 0.0, 1.0),
    ]


def test_candidate_with_missing_fold_is_not_selected(query):
    correct_pairs = [(1, 0.9), (0, 0.1)]
    inverted_pairs = [(1, 0.1), (0, 0.9)]
    rows = [
        row
        for candidate, folds in enumerate(
            [
                [correct_pairs] * 4,
                [inverted_pairs] * 5,
                [correct_pairs] + [inverted_pairs] * 4,
            ]
        )
        for fold, pairs in enumerate(folds)
        for row in scores(*pairs, search_run_id="s", candidate=candidate, fold=fold)
    ]
    result_df = query("cv_best_candidate", cv_scores=rows)
    assert values(result_df, "candidate", "n_folds", "mean_ap", "is_best") == [
        (0, 4, 1.0, False),
        (1, 5, 0.5, False),
        (2, 5, 0.6, True),
    ]


def test_live_accuracy_uses_latest_outcome_and_deduplicates_predictions(query):
    positive = {PREDICTION: 1}
    log = [
        make_log_entry(1, **positive),
        make_log_entry(1, **positive),
        make_log_entry(2),
        make_log_entry(3),
        make_log_entry(4),
    ]
    july = datetime(2025, 7, 20)
    august = datetime(2025, 8, 1)
    outcomes = [outcome(1, "P1", july), outcome(2, "P2", july), outcome(3, "P3", july)]
    outcomes.append(outcome(4, "P3", august, claim_status=0))
    result_df = query("live_accuracy_by_day", scoring_log=log, claim_outcomes=outcomes)
    count_cols = (
        "n_predictions",
        "n_labelled",
        "true_positives",
        "false_negatives",
        "true_negatives",
    )
    assert values(result_df, *count_cols, "accuracy") == [(4, 3, 1, 1, 1, 2 / 3)]


def test_training_set_includes_only_data_available_at_month_end(query):
    before_cutoff = datetime(2025, 7, 31, 23)
    after_cutoff = datetime(2025, 8, 1)
    result_df = query(
        "training_set_as_of",
        policy_book=[
            make_policy("P1"),
            make_policy("P2"),
            make_policy("new", policy_date=date(2025, 8, 1)),
        ],
        applications=[application(1), application(2), application(3), application(4)],
        claim_outcomes=[
            outcome(n, f"P{n}", after_cutoff if n == 2 else before_cutoff)
            for n in (1, 2, 3)
        ],
    )
    assert values(result_df, "policy_id", "origin", "claim_status") == [
        ("P1", "application", 1),
        ("P2", "book", 0),
        ("P3", "application", 1),
    ]


def test_trailing_week_drift_uses_seven_day_lookback(query):
    rows = [
        application(1, 1),
        application(2, 8, segment="b"),
        application(3, 9, segment="b"),
    ]
    result_df = query("trailing_week_drift", applications=rows).filter(
        "feature = 'segment'"
    )
    assert values(result_df, "day(batch_day)", "n_reference", "distance") == [
        (1, 0, None),
        (8, 1, approx(math.sqrt(math.log(2)))),
        (9, 1, 0.0),
    ]


def test_completeness_check_distinguishes_four_day_statuses(query):
    rows = [application(1), application(2, 2), application(3, 2), application(4, 4)]
    log = [
        make_log_entry(1),
        make_log_entry(9, application_id=1),
        make_log_entry(2, **{PREDICTION: None}),
    ]
    result_df = query("scoring_completeness_check", applications=rows, scoring_log=log)
    assert values(
        result_df, "day(score_date)", "day_status", "n_logged_again", "n_null_only"
    ) == [
        (1, "complete", 1, 0),
        (2, "incomplete", 0, 1),
        (3, "no_input", 0, 0),
        (4, "missing", 0, 0),
    ]


def test_expected_claims_sum_latest_probability_per_policy(query):
    amended_row = application(3, 2, policy_id="P1", vehicle_age=15.0)
    rows = [application(1), application(2), amended_row, application(4, is_esc=None)]
    (row,) = query(
        "expected_claims_reserve", applications=rows, **make_production_model_tables()
    ).collect()
    low_probability = sigmoid(-2.0)
    assert (row.n_policies, row.n_accepted) == (2, 1)
    expected = (
        1.0,
        math.sqrt(2 * low_probability * (1 - low_probability)),
        low_probability,
    )
    assert (row.expected_claims, row.claims_std, row.accepted_claims) == approx(
        expected
    )


def test_unreported_claims_reserve_applies_chain_ladder_factors(query):
    received_dates = {
        1: (7, 28),
        2: (7, 28),
        3: (8, 3),
        4: (8, 4),
        5: (8, 4),
        6: (8, 17),
        7: (8, 18),
    }
    rows = [
        application(n, received_at=datetime(2025, *day))
        for n, day in received_dates.items()
    ]
    reported_dates = {
        1: (7, 1),
        2: (8, 4),
        3: (8, 17),
        4: (8, 10),
        5: (8, 18),
        6: (8, 17),
        8: (8, 1),
    }
    outcomes = [
        outcome(n, f"P{n}", datetime(2025, *day)) for n, day in reported_dates.items()
    ]
    outcomes += [outcome(20 + n, "P5", datetime(2025, 8, 5), 1 - n) for n in range(2)]
    result_df = query(
        "unreported_claims_reserve", applications=rows * 2, claim_outcomes=outcomes * 2
    )
    # Cumulative claims by lag are 1, 2, 3 and 1, 1, so the development factors are (2 + 1) / (1 + 1) and 3 / 2.
    assert values(result_df, *result_df.columns) == [
        (date(2025, 7, 28), 2, 3, 3, 1.0, 0.0),
        (date(2025, 8, 4), 1, 2, 1, 1.5, 0.5),
        (date(2025, 8, 11), 0, 1, 1, 2.25, 1.25),
    ]


def test_audit_replays_promotions_and_stores_predictions_from_unexpected_models(
    make_workspace,
):
    day_by_version = {1: 2, 2: 3, 3: 4}
    creation_times = {
        number: datetime(2025, 7, day, 23) for number, day in day_by_version.items()
    }
    versions = [
        version(number, "None") | {"created_at": created_at}
        for number, created_at in creation_times.items()
    ]
    metrics = [
        make_precision_metric(f"run{n}", value)
        for n, value in zip(day_by_version, (0.3, 0.3, 0.4))
    ]
    entries = [(1, "run1"), (2, "run1"), (3, "run2"), (4, "run1"), (5, "other")]
    log = [make_log_entry(day, day, model_run_id=run_id) for day, run_id in entries]
    tables = {
        "model_versions": versions,
        "run_metrics": metrics,
        "scoring_log": log * 2,
    }
    workspace = make_workspace(tables)
    result_df = audit_serving(workspace)
    assert values(
        result_df, "day(score_date)", "due_version", "n_predictions", "verdict"
    ) == [
        (1, None, 1, "not_promoted"),
        (2, 1, 1, "due"),
        (3, 1, 1, "not_promoted"),
        (4, 3, 1, "superseded"),
        (5, 3, 1, "unregistered"),
    ]
    serving_periods_df = workspace.registry.tables.terms.read()
    assert values(serving_periods_df, "day(served_from)", "day(served_until)") == [
        (2, 4),
        (4, None),
    ]
    assert values(workspace.scoring.undue.read(), "log_id") == [1, 3, 4, 5]
