"""Scoring typed rows with a tree model, without a shuffle.

Trees are evaluated with NumPy on Arrow batches of the features they use. As a SQL expression, a
model with a few hundred splits runs no faster and takes seconds to plan and compile.

The UDF closures capture only plain data, so Python workers can run them without having this
package installed.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, lit, when

from claimlens.functions.values import sigmoid
from claimlens.models.trees import Node, Split, TreeModel
from claimlens.schema import FLAG, PREDICTION, get_features_by_role

# A worker-side batch: one array per feature, of numeric values (NaN if missing) or category codes.
FeatureArrays = Sequence[np.ndarray]


def with_predictions(df: DataFrame, model: TreeModel) -> DataFrame:
    """Add ``margin``, ``probability`` and the 0/1 prediction; all are null for invalid rows."""
    margin = col("margin")
    return df.withColumn("margin", predict_margin(df, model)).withColumns(
        {"probability": sigmoid(margin), PREDICTION: (margin > 0).cast("int")}
    )


def predict_margin(df: DataFrame, model: TreeModel) -> Column:
    """Return the model's margin for each typed row, or null if any flag feature is null."""
    not_null_checks = (f"{name} IS NOT NULL" for name in get_features_by_role(df, FLAG))
    return when(
        expr(" AND ".join(["true", *not_null_checks])),
        predict_margin_by_key(lit(0), [model]),
    )


def predict_margin_by_key(key: Column, models: Sequence[TreeModel]) -> Column:
    """Return each typed row's margin, using ``key`` as the index into ``models``."""
    layout = BatchLayout(models)
    read_batch = layout.reader()
    forests = [layout.forest(model) for model in models]

    def predict_batch(keys: pa.Array, *columns: pa.Array) -> pa.Array:
        batch = read_batch(*columns)
        model_indices = keys.to_numpy()
        margins = np.empty(len(model_indices))
        for index in np.unique(model_indices):
            row_indices = np.flatnonzero(model_indices == index)
            margins[row_indices] = sum(
                forests[index]([values[row_indices] for values in batch])
            )
        return pa.array(margins)

    return arrow_udf(predict_batch, "double")(key, *layout.columns())


def predict_staged_margins(model: TreeModel, n_last: int) -> Column:
    """Return an array of each typed row's margin after each of the last ``n_last`` trees."""
    return aggregate_leaf_values(
        model, lambda leaves: np.cumsum(leaves, axis=0)[-n_last:]
    )


def aggregate_leaf_values(
    model: TreeModel, agg_func: Callable[[np.ndarray], np.ndarray]
) -> Column:
    """Apply ``agg_func`` to the (tree, row) leaf value matrix; return one array per typed row."""
    layout = BatchLayout([model])
    read_batch = layout.reader()
    forest = layout.forest(model)

    def aggregate_batch(*columns: pa.Array) -> pa.Array:
        n_rows = len(columns[0])
        leaf_values = [
            np.broadcast_to(leaf, n_rows) for leaf in forest(read_batch(*columns))
        ]
        aggregated = agg_func(np.array(leaf_values))
        offsets = np.arange(n_rows + 1, dtype=np.int32) * len(aggregated)
        return pa.ListArray.from_arrays(offsets, aggregated.T.ravel())

    return arrow_udf(aggregate_batch, "array<double>")(*layout.columns())


class BatchLayout:
    """The feature order and category encoding for the splits in a set of models.

    Code 0 represents a missing value. Categories that appear in no split share the code after the
    last known category.
    """

    def __init__(self, models: Iterable[TreeModel]):
        numeric_features: set[str] = set()
        categories: dict[str, set[str]] = {}
        for split in (split for model in models for split in model.splits()):
            if isinstance(split.rule, tuple):
                categories.setdefault(split.feature, set()).update(split.rule)
            else:
                numeric_features.add(split.feature)
        self._numbers = sorted(numeric_features)
        self._categories = {
            name: sorted(categories[name]) for name in sorted(categories)
        }
        self.features = [*self._numbers, *self._categories]

    def columns(self, prefix: str = "") -> list[Column | str]:
        """Return the UDF input columns, packing numerics into one array for faster conversion."""
        numeric_sql = ", ".join(
            f"coalesce({prefix}{name}, double('nan'))" for name in self._numbers
        )
        categorical_cols = (prefix + name for name in self._categories)
        return [expr(f"CAST(array({numeric_sql}) AS array<double>)"), *categorical_cols]

    def test(self, split: Split) -> Callable[[FeatureArrays], np.ndarray]:
        """Return a function that computes the mask of batch rows taking the ``yes`` branch."""
        feature_index = self.features.index(split.feature)
        rule = split.rule
        if isinstance(rule, tuple):
            in_rule = map(set(rule).__contains__, self._categories[split.feature])
            is_yes_by_code = np.array([split.missing_is_yes, *in_rule, False])
            return lambda batch: is_yes_by_code.take(batch[feature_index])
        if split.missing_is_yes:
            return lambda batch: ~(batch[feature_index] >= rule)
        return lambda batch: batch[feature_index] < rule

    def reader(self) -> Callable[..., FeatureArrays]:
        """Return a function that converts an Arrow batch of ``columns`` to feature arrays."""
        n_numeric = len(self._numbers)
        vocabularies = list(self._categories.values())

        def encode(strings: pa.Array, vocabulary: list[str]) -> np.ndarray:
            codes = pc.index_in(strings, pa.array([None, *vocabulary], strings.type))
            return codes.fill_null(len(vocabulary) + 1).to_numpy().astype(np.intp)

        def read_batch(numeric: pa.Array, *categorical: pa.Array) -> FeatureArrays:
            matrix = numeric.flatten().to_numpy().reshape(len(numeric), n_numeric)
            return [
                *np.ascontiguousarray(matrix.T),
                *map(encode, categorical, vocabularies),
            ]

        return read_batch

    def recoded(self, feature: str, distinct_values: np.ndarray) -> np.ndarray:
        """Encode a feature's distinct categories; return numeric values unchanged."""
        if feature not in self._categories:
            return distinct_values
        codes = {
            category: code
            for code, category in enumerate([None, *self._categories[feature]])
        }
        return np.array(
            [codes.get(category, len(codes)) for category in distinct_values], np.intp
        )

    def forest(
        self, model: TreeModel
    ) -> Callable[[FeatureArrays], Iterator[np.ndarray]]:
        """Return a function that yields each tree's per-row leaf values for a batch.

        Every split is evaluated on the whole batch, and leaf indices are selected with branchless
        arithmetic. With one-byte indices this is faster than routing row subsets down the tree.
        """
        trees = [self._number_leaves(root) for root in model.trees.values()]

        def get_leaf_indices(
            node: tuple | np.integer, batch: FeatureArrays
        ) -> np.ndarray:
            if not isinstance(node, tuple):
                return node
            predicate, no, yes = node
            no_idx = get_leaf_indices(no, batch)
            return no_idx + predicate(batch).view(np.uint8) * (
                get_leaf_indices(yes, batch) - no_idx
            )

        return lambda batch: (
            leaves.take(get_leaf_indices(root, batch)) for root, leaves in trees
        )

    def _number_leaves(self, root: Node) -> tuple[tuple | np.integer, np.ndarray]:
        """Return a tree's structure and leaf values, indexing the ``no`` branches first."""
        leaf_values: list[float] = []

        def compile_node(node: Node) -> tuple | np.integer:
            if not isinstance(node, Split):
                leaf_values.append(node)
                return np.min_scalar_type(len(leaf_values)).type(len(leaf_values) - 1)
            return self.test(node), compile_node(node.no), compile_node(node.yes)

        return compile_node(root), np.array(leaf_values)
