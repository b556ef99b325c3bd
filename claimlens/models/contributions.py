"""Per-feature contributions to a tree model's margin, computed as exact Shapley (SHAP) values.

The value of a feature coalition is the expected margin when splits on its features route a row as
usual and all other splits weight their branches by the fraction of reference rows. Each leaf adds
a product to that value, with one factor per feature on its path. A feature's Shapley value for
such a product is the integral of a polynomial, which Gauss-Legendre quadrature evaluates exactly
with a few points.
"""

from collections.abc import Iterator, Mapping
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.polynomial.legendre import leggauss
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, explode, lit, map_from_arrays

from claimlens.models.scoring import BatchLayout, FeatureArrays, aggregate_leaf_values
from claimlens.models.trees import Node, Split, TreeModel
from claimlens.sources.shipping import ship_library

# Maximum number of features on a path for which a row's match bitmask fits in one byte.
_SMALL_FEATURE_COUNT = 8


class _PathStep(NamedTuple):
    """A branch on a root-to-leaf path and the fraction of the split's reference rows taking it."""

    split: Split
    is_yes: bool
    share: float


class Explainer:
    """SHAP explainer that weights leaf paths by the valid, typed rows of ``reference_df``."""

    def __init__(self, model: TreeModel, reference_df: DataFrame):
        self._layout = BatchLayout([model])
        leaf_counts = iter(_count_rows_per_leaf(model, reference_df))
        self._trees = [
            _collect_leaf_paths(root, leaf_counts)[1] for root in model.trees.values()
        ]
        max_depth = max(len(path) for tree in self._trees for _, path in tree)
        points, weights = leggauss(max_depth // 2 + 1)
        self._points = (points + 1) / 2
        self._weights = weights / 2

    @property
    def base_margin(self) -> float:
        """The expected margin for the empty coalition (the SHAP base value)."""
        leaves = (leaf for tree in self._trees for leaf in tree)
        return float(
            sum(
                value * np.prod([step.share for step in path]) for value, path in leaves
            )
        )

    def with_contributions(self, df: DataFrame, features: list[str]) -> DataFrame:
        """Add ``base_margin`` and a ``contributions`` map keyed by ``features`` to typed rows."""
        ship_library(df.sparkSession)
        read_batch = self._layout.reader()

        def explain(*columns: pa.Array) -> pa.Array:
            n_rows = len(columns[0])
            totals = np.zeros((len(features), n_rows))
            for feature, contribution in self._parts(read_batch(*columns)):
                totals[features.index(feature)] += contribution
            offsets = np.arange(n_rows + 1, dtype=np.int32) * len(features)
            return pa.ListArray.from_arrays(offsets, totals.T.ravel())

        shap_values = arrow_udf(explain, "array<double>")(*self._layout.columns())
        shap_map = map_from_arrays(lit(features), shap_values)
        return df.withColumns(
            {"base_margin": lit(self.base_margin), "contributions": shap_map}
        )

    def _parts(self, batch: FeatureArrays) -> Iterator[tuple[str, np.ndarray]]:
        """Yield ``(feature, per-row contributions)`` for each feature on each leaf's path."""
        for tree in self._trees:
            splits = {id(step.split): step.split for _, path in tree for step in path}
            yes_masks = {
                key: self._layout.test(split)(batch) for key, split in splits.items()
            }
            for leaf_value, path in tree:
                masks, fractions = {}, {}
                for split, is_yes, fraction in path:
                    branch_mask = yes_masks[id(split)] == is_yes
                    masks[split.feature] = branch_mask & masks.get(split.feature, True)
                    fractions[split.feature] = fraction * fractions.get(
                        split.feature, 1.0
                    )
                yield from zip(
                    masks, self._shapley(leaf_value, masks, fractions) if path else ()
                )

    def _shapley(
        self,
        leaf_value: float,
        masks: Mapping[str, np.ndarray],
        fractions: Mapping[str, float],
    ) -> np.ndarray:
        """Return a leaf's Shapley values by feature and row, computed once per distinct bitmask."""
        bitmasks, inverse = _patterns(list(masks.values()))
        zero_fractions = np.array(list(fractions.values()))[:, None]
        deltas = (bitmasks >> np.arange(len(masks))[:, None] & 1) - zero_fractions
        factors = zero_fractions[..., None] + deltas[..., None] * self._points
        cofactors = np.divide(
            factors.prod(axis=0), factors, np.zeros_like(factors), where=factors > 0
        )
        return (leaf_value * (deltas * (cofactors @ self._weights))).take(
            inverse, axis=1
        )


def _patterns(masks: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pack ``masks`` into per-row bitmasks; return a bitmask dictionary and each row's index."""
    if len(masks) <= _SMALL_FEATURE_COUNT:
        bitmasks = sum(
            mask.view(np.uint8) * np.uint8(2**bit) for bit, mask in enumerate(masks)
        )
        return np.arange(2 ** len(masks)), bitmasks
    bitmasks = sum(mask.astype(np.int64) << bit for bit, mask in enumerate(masks))
    encoded = pa.array(bitmasks).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def _count_rows_per_leaf(model: TreeModel, reference_df: DataFrame) -> list[int]:
    """Count the rows in each leaf, ordered by tree and then depth-first, ``yes`` before ``no``."""
    leaf_ids = count()

    def index_leaves(node: Node) -> Node:
        if not isinstance(node, Split):
            return float(next(leaf_ids))
        return node._replace(yes=index_leaves(node.yes), no=index_leaves(node.no))

    id_model = TreeModel(
        {tree_no: index_leaves(root) for tree_no, root in model.trees.items()}
    )
    leaf_df = reference_df.select(
        explode(aggregate_leaf_values(id_model, np.asarray)).alias("leaf")
    )
    leaf_counts = dict(leaf_df.groupBy("leaf").count().collect())
    return [leaf_counts.get(leaf_id, 0) for leaf_id in range(next(leaf_ids))]


def _collect_leaf_paths(
    node: Node, counts: Iterator[int]
) -> tuple[int, list[tuple[float, list[_PathStep]]]]:
    """Return the row count at ``node`` and a ``(value, path)`` pair for each leaf under it."""
    if not isinstance(node, Split):
        return next(counts), [(node, [])]
    (n_yes, yes), (n_no, no) = _collect_leaf_paths(
        node.yes, counts
    ), _collect_leaf_paths(node.no, counts)
    uniform_fraction = 1 / 3 if node.sets_missing_apart else 1 / 2
    fraction = n_yes / (n_yes + n_no) if n_yes + n_no else uniform_fraction
    branches = (
        (_PathStep(node, True, fraction), yes),
        (_PathStep(node, False, 1 - fraction), no),
    )
    return n_yes + n_no, [
        (value, [step, *path]) for step, leaves in branches for value, path in leaves
    ]
