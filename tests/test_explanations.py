"""Test feature contributions and permutation importance against reference implementations."""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pytest import approx

from claimlens.jobs.missing_values import measure_missing_value_effect
from claimlens.models import importance
from claimlens.models.contributions import Explainer
from claimlens.models.trees import Split, TreeModel
from claimlens.operators import ranking
from claimlens.operators.running import running_totals
from claimlens.operators.sampling import with_draw_no
from claimlens.plans.evaluation import permutation_importance
from claimlens.plans.scoring import prediction_reasons_job
from claimlens.schema import FEATURES
from claimlens.settings import TreeSettings
from tests import by_hand
from tests.builders import (
    make_policy,
    read_rows,
    write_tables,
)


@pytest.fixture(scope="module")
def trees(awkward_dir):
    return [
        tree
        for tree in read_rows(awkward_dir, "model_trees")
        if tree["model_id"] == "m-run3"
    ]


def select_child_node(row, node):
    value = row[node["feature"]]
    if value is None:
        return node["missing_node"]
    is_yes = (
        value in node["categories"]
        if isinstance(value, str)
        else value < node["threshold"]
    )
    return node["yes_node" if is_yes else "no_node"]


class TreeGame:
    def __init__(self, tree, reference_rows):
        self.nodes = {node["node"]: node for node in tree["nodes"]}
        self.players = {node["feature"] for node in tree["nodes"]} - {None}
        self.reached = Counter()
        for row in reference_rows:
            node_id = 0
            while self.nodes[node_id]["leaf"] is None:
                node_id = select_child_node(row, self.nodes[node_id])
                self.reached[node_id] += 1

    def worth(self, row, coalition, node_id=0):
        node = self.nodes[node_id]
        if node["leaf"] is not None:
            return node["leaf"]
        if node["feature"] in coalition:
            return self.worth(row, coalition, select_child_node(row, node))
        children = list({node["yes_node"], node["no_node"], node["missing_node"]})
        weights = [self.reached[child] for child in children]
        child_values = [self.worth(row, coalition, child) for child in children]
        return np.average(child_values, weights=weights if any(weights) else None)

    def shapley(self, row, feature):
        n = len(self.players)
        other_features = self.players - {feature}
        return sum(
            (self.worth(row, {feature, *coalition}) - self.worth(row, coalition))
            / (n * math.comb(n - 1, size))
            for size in range(n)
            for coalition in combinations(other_features, size)
        )


def test_prediction_reasons_are_top_shapley_values(spark, awkward_dir, trees):
    reference_rows = by_hand.clean_rows(read_rows(awkward_dir, "reference_rows"))
    games = [TreeGame(tree, reference_rows) for tree in trees]
    rows = {
        r["application_id"]: r
        for r in by_hand.clean_rows(read_rows(awkward_dir, "applications"))
    }
    expected = {}
    for application_id, row in rows.items():
        contributions = Counter()
        for game in games:
            contributions.update(
                {feature: game.shapley(row, feature) for feature in game.players}
            )
        margins = by_hand.margin(row, trees), sum(game.worth(row, ()) for game in games)
        positive_features = [
            name for name in sorted(contributions) if contributions[name] > 1e-6
        ]
        positive_features.sort(key=lambda name: -round(contributions[name], 9))
        for rank, name in enumerate(positive_features[:3], 1):
            expected[application_id, rank, name] = approx(
                (contributions[name], *margins), abs=1e-12
            )
    actual = prediction_reasons_job(spark, awkward_dir).collect()
    assert (
        len(actual) == len(expected)
        and {row[:3]: row[3:] for row in actual} == expected
    )


@pytest.mark.parametrize("n_features", [8, 9])
def test_symmetric_features_in_deep_tree_contribute_equally(spark, n_features):
    names = [f"x{n}" for n in range(n_features)]
    root = 1.0
    for name in names:
        root = Split(name, 0.5, False, root, 0.0)
    bit_exprs = (f"double(getbit(id, {n})) AS {name}" for n, name in enumerate(names))
    df = spark.range(2**n_features, numPartitions=1).selectExpr("id", *bit_exprs)
    explained_df = Explainer(TreeModel({1: root}), df).with_contributions(df, names)
    expected = (1 - 0.5**n_features) / n_features
    assert explained_df.filter("id = 0").first().contributions == approx(
        dict.fromkeys(names, expected)
    )


def test_permutation_importance_matches_reference_implementation(
    spark, awkward_dir, trees, tmp_path
):
    tables = {
        name: read_rows(awkward_dir, name) for name in ("model_versions", "model_trees")
    }
    reference_rows = read_rows(awkward_dir, "reference_rows")[:120]
    rows = {
        row["row_index"]: row for row in by_hand.filter_labelled_rows(reference_rows)
    }

    def compute_permuted_ap(feature, seed):
        ordered = [rows[index] for index in by_hand.shuffle_by_hash(rows, seed)]
        permuted = (
            a | {feature: b[feature]}
            for a, b in zip(ordered, ordered[1:] + ordered[:1])
        )
        margins = np.array([by_hand.margin(row, trees) for row in permuted])
        return by_hand.average_precision(
            np.array([row["claim_status"] for row in ordered]), margins
        )

    data_dir = write_tables(tmp_path, reference_rows=reference_rows, **tables)
    actual = {
        row.feature: row[1:]
        for row in permutation_importance(spark, data_dir).collect()
    }
    baseline = compute_permuted_ap("row_index", 0)
    assert sorted(actual) == sorted(FEATURES)
    for feature, metrics in actual.items():
        ap_scores = [compute_permuted_ap(feature, seed) for seed in range(5)]
        mean = np.mean(ap_scores)
        assert metrics == approx(
            (len(rows), baseline, mean, min(ap_scores), max(ap_scores), mean / baseline)
        )


def make_step_function_model(n_steps):
    """Build a model whose margin is the integer ``x`` capped at ``n_steps``, or 0 if missing."""
    return TreeModel({n: Split("x", n + 0.5, True, 0.0, 1.0) for n in range(n_steps)})


def assert_permutation_importance_matches(spark, rows, n_permutations):
    """Compare against permuting ``(index, label, x)`` rows in Python; null indexes sort first."""

    def compute_ap(label_rows, feature_rows):
        margins = np.array([x or 0.0 for _, _, x in feature_rows])
        return by_hand.average_precision(
            np.array([label for _, label, _ in label_rows]), margins
        )

    rows_by_index = by_hand.group_rows(rows, lambda row: row[0])
    ap_scores = []
    for seed in range(n_permutations):
        indexes = [None, *by_hand.shuffle_by_hash(rows_by_index.keys() - {None}, seed)]
        ordered = [row for index in indexes for row in rows_by_index.get(index, ())]
        ap_scores.append(compute_ap(ordered, ordered[1:] + ordered[:1]))
    df = spark.createDataFrame(rows, "row_index long, claim_status int, x double")
    (actual,) = importance.permutation_scores(
        df, make_step_function_model(60), ["x"], n_permutations
    ).collect()
    summary = [
        None if None in ap_scores else agg_fn(ap_scores)
        for agg_fn in (np.mean, min, max)
    ]
    assert actual[1:6] == approx(
        (len(rows), compute_ap(rows, rows), *summary), abs=1e-12
    )


def test_permuted_curve_has_about_one_point_per_claim(spark, monkeypatch):
    point_counts = []

    def running_totals_spy(points_df, *args):
        point_counts.append(points_df.count())
        return running_totals(points_df, *args)

    monkeypatch.setattr(ranking, "running_totals", running_totals_spy)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)
    assert_permutation_importance_matches(
        spark, [(n, int(n % 20 == 9), float(n)) for n in range(60)], 2
    )
    # Each seed yields three claim points and one for its lowest margin; each task can add one more.
    assert point_counts[0] == 60 and point_counts[1] <= 2 * (3 + 1) + 4


def test_large_table_is_permuted_one_seed_at_a_time(large_scale_spark, monkeypatch):
    sorted_row_counts = []

    def with_draw_no_spy(seeded_df, *args):
        sorted_row_counts.append(seeded_df.count())
        return with_draw_no(seeded_df, *args)

    monkeypatch.setattr(importance, "with_draw_no", with_draw_no_spy)
    rows = [(n, int(n % 4 == 0), float(n)) for n in range(30)]
    assert_permutation_importance_matches(large_scale_spark, rows, 2)
    assert sorted_row_counts == [30, 30]


@pytest.mark.parametrize(
    "rows",
    [
        [(n, int(n % 7 == 0), 30.0 if n % 5 else float(n % 60)) for n in range(200)],
        [
            (None, 1, 7.0),
            (1, 0, None),
            (2, 1, 9.0),
            (2, 1, 9.0),
            (3, 0, 8.0),
            (3, 0, 8.0),
        ],
        [(1, 0, 1.0), (2, 0, 2.0)],
        [(1, 1, 1.0)],
        [],
    ],
    ids=[
        "ties across tasks",
        "null and repeated indexes",
        "no claim",
        "one row",
        "no row",
    ],
)
def test_permutation_importance_edge_cases(spark, rows):
    assert_permutation_importance_matches(spark, rows, 2)


def test_missing_numeric_value_can_increase_predicted_risk(make_workspace):
    ages = [None, math.nan, math.inf, 30.0, 40.0, 50.0] * 20
    policy_rows = [
        make_policy(str(n), customer_age=a, claim_status=int(n % 6 < 3))
        for n, a in enumerate(ages)
    ]
    workspace = make_workspace(
        {"policy_book": policy_rows}, trees=TreeSettings(2, feature_share=1.0)
    )
    policies_df = workspace.policy_book()
    result_df = measure_missing_value_effect(
        workspace, policies_df, policies_df, "customer_age"
    )
    predicates = (
        "customer_age IS NULL",
        "probability > 0.5",
        "filled_probability > 0.5",
    )
    assert set(by_hand.values(result_df, *predicates)) == {
        (True, True, False),
        (False, False, False),
    }
