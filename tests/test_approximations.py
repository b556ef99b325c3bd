"""Check that each approximation is within its stated error bound of the brute-force result."""

import bisect

import numpy as np
import pytest
from pytest import approx

from claimlens.operators.sketches import summarize_reference
from claimlens.plans import approximations
from claimlens.plans.evaluation import bootstrap_promotion_interval
from claimlens.schema import CATEGORICALS, NUMERICS
from tests import by_hand
from tests.builders import (
    read_rows,
    make_reference_row,
    make_stump,
    version,
    write_tables,
)
from tests.by_hand import group_rows, extract_labels_and_scores, present, values


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def group_applications_by_day(data_dir):
    return group_rows(
        read_rows(data_dir, "applications"), lambda row: row["received_at"].date()
    )


def assert_ranking_estimates_within_bounds(spark, data_dir):
    scores = by_hand.filter_rankable_rows(read_rows(data_dir, "run_scores"))
    groups = group_rows(scores, lambda row: (row["model_run_id"], row["split_name"]))
    estimates = approximations.approx_ranking_metrics(spark, data_dir).collect()
    assert len(estimates) == len(groups)
    for row in estimates:
        labels, scores = extract_labels_and_scores(
            groups[row.model_run_id, row.split_name]
        )
        assert (row.n_rows, row.n_claims) == (len(labels), labels.sum())
        assert row.roc_auc == approx(by_hand.roc_auc(labels, scores), abs=0.005)
        assert row.average_precision == approx(
            by_hand.average_precision(labels, scores), abs=0.01
        )


def test_approx_quantiles_within_rank_error(spark, data_dir):
    rows_by_region = group_rows(
        read_rows(data_dir, "applications"), lambda row: row["region_code"]
    )
    exact = {
        (region, name): sorted(present(rows, name))
        for region, rows in rows_by_region.items()
        for name in NUMERICS
    }
    estimates = approximations.approx_feature_quantiles(spark, data_dir).collect()
    assert len(estimates) == 7 * sum(map(bool, exact.values()))
    for row in estimates:
        sorted_values = exact[row.region_code, row.feature]
        min_rank = bisect.bisect_left(sorted_values, row.quantile_value) + 1
        max_rank = bisect.bisect_right(sorted_values, row.quantile_value)
        tolerance = 0.005 * len(sorted_values) + 1
        assert row.n_values == len(sorted_values) and min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= row.pct / 100 * len(sorted_values)
            <= max_rank + tolerance
        )


def test_approx_distinct_counts_within_tolerance(spark, data_dir):
    exact = {}
    daily_batches = sorted(group_applications_by_day(data_dir).items())
    for name in ("policy_id", *NUMERICS, *CATEGORICALS):
        seen_values = set()
        for day, rows in daily_batches:
            daily_values = present(rows, name)
            seen_values.update(daily_values)
            exact[day, name] = (
                len(daily_values),
                len(set(daily_values)),
                len(seen_values),
            )
    estimates = approximations.approx_distinct_values(spark, data_dir).collect()
    assert len(estimates) == len(exact)
    for day, name, n_values, *estimated_counts in estimates:
        assert n_values == exact[day, name][0]
        for estimate, count in zip(estimated_counts, exact[day, name][1:]):
            assert estimate == (approx(count, rel=0.05, abs=2) if count else 0)


def test_approx_numeric_drift_within_tolerance(spark, data_dir):
    rows_by_day = group_applications_by_day(data_dir)
    reference = read_rows(data_dir, "reference_rows")
    reference_values = {name: present(reference, name) for name in NUMERICS}
    estimates = approximations.approx_numeric_drift(spark, data_dir).collect()
    assert len(estimates) == len(rows_by_day) * len(NUMERICS)
    for row in estimates:
        baseline = reference_values[row.feature]
        current = present(rows_by_day[row.batch_day], row.feature)
        exact = (
            by_hand.wasserstein(baseline, current) / max(np.std(baseline), 0.001)
            if baseline and current
            else None
        )
        assert (row.n_reference, row.n_current) == (len(baseline), len(current))
        assert row.distance == (
            None if exact is None else approx(exact, rel=0.01, abs=0.01)
        )
        assert row.drifted == ((row.distance or 0) >= 0.1)


def test_reference_summary_size_is_bounded_for_high_cardinality(spark):
    reference_df = spark.range(100_000).selectExpr(
        *(f"sqrt(id) AS {name}" for name in NUMERICS)
    )
    assert (
        max(
            values(
                summarize_reference(reference_df).groupBy("feature").count(), "count"
            )
        )
        < 1_000
    )


def test_approx_ranking_metrics_within_tolerance(spark, data_dir):
    assert_ranking_estimates_within_bounds(spark, data_dir)


def test_approx_ranking_metrics_with_scores_too_close_to_bin(spark, tmp_path):
    scores = [
        {
            "model_run_id": run_id,
            "split_name": "test",
            "claim_status": n // 40,
            "score": 0.5 + n * gap,
        }
        for run_id, gap in (("crowded", 1e-12), ("spread", 0.009))
        for n in range(50)
    ]
    assert_ranking_estimates_within_bounds(
        spark, write_tables(tmp_path, run_scores=scores)
    )


def test_bootstrap_interval_matches_naive_resampling(
    spark, large_scale_spark, awkward_dir
):
    rows = by_hand.filter_labelled_rows(read_rows(awkward_dir, "reference_rows"))
    trees = group_rows(
        read_rows(awkward_dir, "model_trees"), lambda tree: tree["model_id"]
    )
    labels = np.array([row["claim_status"] for row in rows])
    models = trees["m-run3"], trees["m-run5"]
    margins = np.array(
        [[by_hand.margin(row, model) for row in rows] for model in models]
    )

    def compute_ap_gain(indices):
        champion_ap, challenger_ap = (
            by_hand.average_precision(labels[indices], m[indices]) for m in margins
        )
        return challenger_ap - champion_ap

    n_rows = len(rows)
    resamples = np.random.default_rng(0).integers(n_rows, size=(2_000, n_rows))
    gains = np.array([compute_ap_gain(indices) for indices in resamples])
    low, high = np.percentile(gains, [2.5, 97.5])

    actual = bootstrap_promotion_interval(spark, awkward_dir).first()
    assert (actual.n_rows, actual.ap_gain) == (
        n_rows,
        approx(compute_ap_gain(np.arange(n_rows))),
    )
    assert (actual.gain_low, actual.gain_high) == approx(
        (low, high), abs=(high - low) / 4
    )
    assert actual.win_share == approx((gains > 0).mean(), abs=0.15)
    assert (
        bootstrap_promotion_interval(large_scale_spark, awkward_dir).first() == actual
    )


def test_bootstrap_interval_is_null_without_claims(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        reference_rows=[make_reference_row(row_index) for row_index in range(3)],
        model_versions=[version(1, "Production"), version(2, "None")],
        model_trees=make_stump(1) + make_stump(2),
    )
    assert bootstrap_promotion_interval(spark, data_dir).first() == (
        3,
        None,
        None,
        None,
        None,
    )
