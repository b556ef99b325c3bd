"""Data structures for a boosted-tree model and their serialization to and from table rows."""

import sys
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Row


class Split(NamedTuple):
    """An internal tree node. Leaves are represented as plain floats.

    A row takes the ``yes`` branch if its value is below ``rule`` (a threshold) or in ``rule``
    (categories), and ``no`` otherwise. ``missing_is_yes`` sets the direction for missing values.

    A stored node with a third branch for missing values is loaded as two splits, the first of
    which has ``sets_missing_apart=True``.
    """

    feature: str
    rule: float | tuple[str, ...]
    missing_is_yes: bool
    yes: "Split | float"
    no: "Split | float"
    sets_missing_apart: bool = False


Node = Split | float


@dataclass(frozen=True)
class ModelInput:
    """A training feature with its role and optional categories."""

    feature: str
    role: str
    categories: tuple[str, ...] | None = None


@dataclass(frozen=True)
class TreeModel:
    """A tree ensemble, ordered by ascending tree number.

    A row's margin (log-odds of a claim) is the sum of its leaf values. Trees reference features
    and categories by name, so scoring needs no other metadata. ``inputs`` records the training
    features.
    """

    trees: Mapping[int, Node]
    inputs: tuple[ModelInput, ...] = ()

    @classmethod
    def from_rows(
        cls, tree_rows: Iterable[Row], input_rows: Iterable[Row] = ()
    ) -> "TreeModel":
        """Build a model from its stored rows."""
        roots = {
            tree.tree_no: _build_tree({node.node: node for node in tree.nodes}, 0)
            for tree in sorted(tree_rows, key=lambda tree: tree.tree_no)
        }
        model_inputs = tuple(
            ModelInput(row.feature, row.role, _non_null_strings(row.categories))
            for row in sorted(input_rows, key=lambda row: row.position)
        )
        return cls(roots, model_inputs)

    def tree_records(self, model_id: str) -> list[dict]:
        """Return one record per tree for the trees table."""
        return [
            {"model_id": model_id, "tree_no": tree_no, "nodes": _flatten_tree(root)}
            for tree_no, root in self.trees.items()
        ]

    def input_records(self, model_id: str) -> list[dict]:
        """Return one record per feature for the inputs table."""
        return [
            {"model_id": model_id, "position": position, **vars(model_input)}
            for position, model_input in enumerate(self.inputs)
        ]

    def up_to(self, tree_no: int) -> "TreeModel":
        """Return the model truncated after boosting round ``tree_no``."""
        return replace(
            self, trees={i: root for i, root in self.trees.items() if i <= tree_no}
        )

    def splits(self) -> Iterator[Split]:
        """Yield every internal node."""
        stack = list(self.trees.values())
        while stack:
            node = stack.pop()
            if isinstance(node, Split):
                yield node
                stack += [node.yes, node.no]


def _non_null_strings(values: list[str | None] | None) -> tuple[str, ...] | None:
    return (
        None
        if values is None
        else tuple(value for value in values if value is not None)
    )


def _build_tree(nodes: Mapping[int, Row], node_id: int) -> Node:
    node = nodes[node_id]
    if node.leaf is not None:
        return node.leaf
    if node.threshold is None:
        rule = _non_null_strings(node.categories) or ()
        no_match_rule = ()
    else:
        rule = node.threshold
        no_match_rule = -sys.float_info.max
    yes = _build_tree(nodes, node.yes_node)
    no = _build_tree(nodes, node.no_node)
    split = Split(node.feature, rule, node.missing_node == node.yes_node, yes, no)
    if node.missing_node in (node.yes_node, node.no_node):
        return split
    # Missing values have their own branch, so add a split that no non-missing value matches.
    return Split(
        node.feature,
        no_match_rule,
        True,
        _build_tree(nodes, node.missing_node),
        split,
        True,
    )


def _flatten_tree(root: Node) -> list[dict]:
    queue, records = [root], []
    for node_id, node in enumerate(queue):
        if not isinstance(node, Split):
            records.append({"node": node_id, "leaf": node})
            continue
        yes_id, no_id = len(queue), len(queue) + 1
        queue += [node.yes, node.no]
        records.append(
            {
                "node": node_id,
                "feature": node.feature,
                (
                    "categories" if isinstance(node.rule, tuple) else "threshold"
                ): node.rule,
                "yes_node": yes_id,
                "no_node": no_id,
                "missing_node": yes_id if node.missing_is_yes else no_id,
            }
        )
    return records
