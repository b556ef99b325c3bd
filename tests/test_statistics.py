"""Ranking metrics, distances and p-values on cases with known answers."""

import math
import random
from datetime import date

import pytest
from pytest import approx

from claimlens.functions import statistics
from claimlens.operators import comparison, drift
from claimlens.operators.comparison import compare_distributions, compare_days
from claimlens.operators.ranking import ranking_metrics
from claimlens.operators.value_counts import value_counts
from claimlens.schema import TYPED_FEATURES
from claimlens.sources.inputs import records_to_dataframe
from tests.by_hand import values, wasserstein
from tests.sql_support import assert_same_table


def evaluate_expression(spark, expression, inputs):
    df = spark.createDataFrame(list(enumerate(inputs)), "at int, x double")
    return [result for _, result in values(df, "at", expression)]


def compute_feature_drift(spark, feature, reference, current):
    schema = {feature: TYPED_FEATURES[feature]}
    count_dfs = (
        value_counts(
            records_to_dataframe(spark, ({feature: v} for v in sample), schema),
            [],
            [feature],
        )
        for sample in (reference, current)
    )
    return drift.with_distance_or_test(
        compare_distributions(*count_dfs, []), threshold=0.1
    ).first()


def test_ranking_metrics_on_worked_examples(spark):
    rows = [
        *(
            ("steps", label, score)
            for label, score in zip((1, 0, 1, 0), (0.9, 0.8, 0.7, 0.6))
        ),
        *(("tied", label, 0.5) for label in (1, 0, 0, 0)),
        ("without claims", 0, 0.1),
    ]
    scored_df = spark.createDataFrame(
        rows, "run string, claim_status int, score double"
    )
    metrics_df = ranking_metrics(scored_df, ["run"])
    assert values(metrics_df, "run", "roc_auc", "average_precision", "accuracy") == [
        ("steps", 0.75, approx(5 / 6), 0.5),
        ("tied", 0.5, 0.25, 0.75),
        ("without claims", None, None, 1.0),
    ]


def test_normal_p_value_matches_erfc(spark):
    z_scores = [0.0, 0.3, -1.0, 1.959964, 2.82, 2.83, -4.5, 6.0]
    expected = [math.erfc(abs(z) / math.sqrt(2)) for z in z_scores]
    *actual, null_result = evaluate_expression(
        spark, statistics.normal_p_value("x"), [*z_scores, 40.0, None]
    )
    assert actual == approx([*expected, 1e-9], rel=1e-10, abs=0) and null_result is None


@pytest.mark.parametrize(
    ("degrees", "at_5_per_cent", "at_1_per_cent"),
    [
        (1, 3.8415, 6.6349),
        (2, 5.9915, 9.2103),
        (5, 11.0705, 15.0863),
        (100, 124.3421, 135.8067),
    ],
)
def test_chi_square_p_value_matches_published_values(
    spark, degrees, at_5_per_cent, at_1_per_cent
):
    p_value_expr = statistics.chi_square_p_value("x", f"{degrees}L")
    actual = evaluate_expression(
        spark, p_value_expr, [0.0, at_5_per_cent, at_1_per_cent, 1e6]
    )
    assert actual == approx([1.0, 0.05, 0.01, 1e-9], rel=1e-4)


def test_kolmogorov_p_value_matches_published_values(spark):
    actual = evaluate_expression(
        spark, statistics.kolmogorov_p_value("x"), [0.0, 1.22385, 1.3581, 1.62762]
    )
    assert actual == approx([1.0, 0.1, 0.05, 0.01], rel=1e-4)


def test_wasserstein_distance_equals_constant_shift(spark):
    ages = [float(age) for age in range(8)]
    result = compute_feature_drift(
        spark, "vehicle_age", ages, [None, *(age + 2.5 for age in ages)]
    )
    assert (result.raw_wasserstein, result.wasserstein) == approx(
        (2.5, 2.5 / math.sqrt(5.25))
    )
    assert (result.method, result.ks, result.current_missing) == ("ks", 3 / 8, 1)


def test_wasserstein_distance_preserves_precision_with_large_offset(spark):
    reference, current = (
        [1e12 + math.sin(n) for n in range(size)] for size in (97, 13)
    )
    actual = compute_feature_drift(spark, "length", reference, current).raw_wasserstein
    assert actual == approx(wasserstein(reference, current), rel=1e-12)


def test_jensen_shannon_distance_for_identical_and_disjoint_distributions(spark):
    assert (
        compute_feature_drift(
            spark, "segment", ["a", ""], ["a", "a", "", ""]
        ).jensen_shannon
        == 0
    )
    disjoint = compute_feature_drift(spark, "segment", ["a", "b"], ["A", " b"])
    assert disjoint.jensen_shannon == approx(math.sqrt(math.log(2)))
    assert (disjoint.method, disjoint.score, disjoint.drifted) == (
        "chi_square",
        1e-9,
        True,
    )


@pytest.mark.parametrize(("size", "method"), [(1_000, "z"), (1_001, "jensen_shannon")])
def test_uses_hypothesis_test_only_for_small_reference(spark, size, method):
    result = compute_feature_drift(
        spark, "is_esc", [n % 2 for n in range(size)], [0, 1]
    )
    assert (result.method, result.drifted) == (method, False)


def make_lengths_df(spark, lengths_by_day):
    rows = (
        {"batch_day": day, "length": value}
        for day, lengths in lengths_by_day.items()
        for value in lengths
    )
    return records_to_dataframe(spark, rows, {"batch_day": "date", "length": "double"})


@pytest.mark.parametrize("offset", [0.0, 1e9])
def test_reference_lookup_matches_reference_replication(spark, monkeypatch, offset):
    rng = random.Random(1)
    reference = [offset + rng.gauss(0, 1) for _ in range(300)] + [offset] * 150
    lengths_by_day = {
        date(2025, 7, 1): [offset + rng.gauss(0.1, 2) for _ in range(70)]
        + reference[:9]
        + [None],
        date(2025, 7, 2): reference,
        date(2025, 7, 3): rng.sample(reference, 40),
        date(2025, 7, 4): [offset + 50],
        date(2025, 7, 5): [None],
    }
    dfs = make_lengths_df(spark, {None: [*reference, None]}).drop(
        "batch_day"
    ), make_lengths_df(spark, lengths_by_day)
    replicated_df = compare_days(*dfs, ["length"]).drop(
        "z", "top_category", "top_shift"
    )
    monkeypatch.setattr(comparison, "MOST_CELLS_REPEATED", 0)
    lookup_result = (
        compare_days(*dfs, ["length"]).select(*replicated_df.columns).toArrow()
    )
    assert_same_table(lookup_result, replicated_df.toArrow())
    third_row = lookup_result.sort_by("batch_day").to_pylist()[2]
    assert third_row["raw_wasserstein"] == approx(
        wasserstein(reference, lengths_by_day[third_row["batch_day"]])
    )
