"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    min_by,
    when,
    xxhash64,
)

from claimlens.operators.joins import lookup_join, choose_join_strategy
from claimlens.sources.scratch import staged


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` in the edges ``(a, b)`` to ``label``, its component's representative node.

    Each iteration maps every node to its lowest-hash neighbour and contracts the edges onto those
    representatives. The graph shrinks by a constant factor on average, even for one long chain.
    Labels are then propagated from the last iteration to the first, so each node is joined once
    and large components cause no key skew. Each iteration is written to shared storage.
    """
    edges_df, mappings = staged(edges_df), []
    while not edges_df.isEmpty():
        mappings.append(
            staged(_select_min_hash_neighbours(edges_df, seed=len(mappings)))
        )
        edges_df = staged(_contract_edges(edges_df, mappings[-1]))
    labels_df = (
        mappings.pop() if mappings else edges_df.selectExpr("a AS node", "b AS label")
    )
    for mapping_df in reversed(mappings):
        joined_df = lookup_join(mapping_df, labels_df.toDF("label", "final"), "label")
        labels_df = joined_df.select("node", coalesce("final", "label").alias("label"))
    return staged(labels_df)


def _select_min_hash_neighbours(edges_df: DataFrame, seed: int) -> DataFrame:
    def hash_node(column_name: str) -> Column:
        return xxhash64(lit(seed), column_name)

    min_endpoint = when(hash_node("a") < hash_node("b"), col("a")).otherwise(col("b"))
    candidates_df = edges_df.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("label")
    )
    return candidates_df.groupBy("node").agg(
        min_by("label", hash_node("label")).alias("label")
    )


def _contract_edges(edges_df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    join = choose_join_strategy(mapping_df)
    endpoints_df = join(edges_df, mapping_df.toDF("a", "x"), "a", "inner")
    endpoints_df = join(endpoints_df, mapping_df.toDF("b", "y"), "b", "inner")
    return (
        endpoints_df.filter("x != y")
        .selectExpr("least(x, y) AS a", "greatest(x, y) AS b")
        .distinct()
    )
