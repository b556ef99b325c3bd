"""Brute-force Python reference implementations of the library's Spark computations."""

import hashlib
import math
from collections import defaultdict
from collections.abc import Callable, Iterable

import numpy as np
from pyspark.sql import DataFrame

from claimlens.schema import FLAGS


def values(df: DataFrame, *columns: str) -> list:
    """Collect one column as sorted values, or several as sorted tuples."""
    rows = [tuple(row) for row in df.selectExpr(*columns).collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return rows if len(columns) > 1 else [value for (value,) in rows]


def group_rows(rows: Iterable, key: Callable) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


def is_present(value: object) -> bool:
    return math.isfinite(value) if isinstance(value, float) else value is not None


def present(rows: Iterable[dict], column: str) -> list:
    return [row[column] for row in rows if is_present(row[column])]


def clean_rows(rows: Iterable[dict]) -> list[dict]:
    """Drop rows with invalid flags, encode flags as 1 or 0 and set missing values to None."""
    flag_encoding = {"Yes": 1, "No": 0, 1: 1, 0: 0}
    return [
        {name: value if is_present(value) else None for name, value in row.items()}
        | {name: flag_encoding[row[name]] for name in FLAGS}
        for row in rows
        if all(row[name] in flag_encoding for name in FLAGS)
    ]


def filter_labelled_rows(rows: Iterable[dict]) -> list[dict]:
    return [row for row in clean_rows(rows) if row["claim_status"] in (0, 1)]


def filter_rankable_rows(rows: Iterable[dict]) -> list[dict]:
    scored_rows = (
        row
        for row in rows
        if row["claim_status"] in (0, 1) and row["score"] is not None
    )
    return [row for row in scored_rows if 0 <= row["score"] <= 1]


def shuffle_by_hash(ids: Iterable, seed: int = 42) -> list:
    return sorted(
        ids, key=lambda row_id: hashlib.md5(f"{seed}|{row_id}".encode()).hexdigest()
    )


def split(policies: Iterable[dict]) -> tuple[list[dict], list[dict]]:
    """Split the labelled policies into ``(test, train)`` sets, ordered by hashed policy ID."""
    policies_by_id = {row["policy_id"]: row for row in filter_labelled_rows(policies)}
    rows = [policies_by_id[policy_id] for policy_id in shuffle_by_hash(policies_by_id)]
    n_test = -(-len(rows) // 5)
    return rows[:n_test], rows[n_test:]


def margin(row: dict, trees: Iterable[dict]) -> float:
    """Compute a typed row's raw margin by summing its leaf values across ``trees``."""
    total = 0.0
    for tree in trees:
        nodes = {node["node"]: node for node in tree["nodes"]}
        node = nodes[0]
        while node.get("leaf") is None:
            value = row[node["feature"]]
            if value is None:
                branch = "missing_node"
            elif isinstance(value, str):
                branch = "yes_node" if value in node["categories"] else "no_node"
            else:
                branch = "yes_node" if value < node["threshold"] else "no_node"
            node = nodes[node[branch]]
        total += node["leaf"]
    return total


def extract_labels_and_scores(
    rows: list, score_col: str = "score"
) -> tuple[np.ndarray, np.ndarray]:
    return np.array([row["claim_status"] for row in rows]), np.array(
        [row[score_col] for row in rows]
    )


def roc_auc(labels: np.ndarray, scores: np.ndarray) -> float | None:
    pair_signs = np.sign(scores[labels == 1][:, None] - scores[labels == 0])
    return (pair_signs.mean() + 1) / 2 if pair_signs.size else None


def average_precision(labels: np.ndarray, scores: np.ndarray) -> float | None:
    predictions = scores >= scores[labels == 1][:, None]
    return (
        (predictions @ labels / predictions.sum(axis=1)).mean()
        if labels.any()
        else None
    )


def wasserstein(a: list[float], b: list[float]) -> float:
    points = np.sort([*a, *b])
    cdf_a, cdf_b = (
        np.searchsorted(np.sort(x), points[:-1], "right") / len(x) for x in (a, b)
    )
    return np.abs(cdf_a - cdf_b) @ np.diff(points)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-margins))


def fit_ridge_logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Fit ridge logistic regression by gradient descent; the step size guarantees convergence."""
    weights = np.zeros(x.shape[1])
    step_size = 1 / (np.linalg.norm(x, 2) ** 2 / 4 + 1)
    while np.abs(gradient := (sigmoid(x @ weights) - y) @ x + weights).max() > 1e-10:
        weights -= step_size * gradient
    return weights


def binary_jensen_shannon_distance(p: float, q: float) -> float:
    def entropy(probability: float) -> float:
        return -sum(x * math.log(x) for x in (probability, 1 - probability) if x)

    return math.sqrt(abs(entropy((p + q) / 2) - (entropy(p) + entropy(q)) / 2))
