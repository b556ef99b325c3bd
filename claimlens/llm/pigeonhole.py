"""All-pairs Hamming search over 64-bit fingerprints, using the general pigeonhole principle.

The bits are split into m partitions, each with a threshold of -1 or more, so that the thresholds
sum to distance - m + 1. Two fingerprints within the distance are then within the threshold in at
least one partition (Qin et al., "GPH: Similarity Search in Hamming Space", 2018). Thresholds are
allocated per fingerprint to minimize estimated cost. Any valid allocation finds every neighbour.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    col,
    explode,
    expr,
    lit,
    posexplode,
    xxhash64,
)

from claimlens.llm.columns import bit_masks
from claimlens.operators.joins import lookup_join
from claimlens.sources.scratch import staged
from claimlens.sources.shipping import ship_library

N_BITS = 64

# Shuffling a probe costs about as much as verifying this many candidates.
_PROBE_COST = 8
_HISTOGRAM_BITS = 11

Bits = Sequence[int]


def find_similar_pairs(
    fingerprints: DataFrame,
    max_distance: int,
    n_partitions: int | None = None,
    max_bucket_size: int | None = None,
) -> DataFrame:
    """Return the fingerprint pairs ``a < b`` within a Hamming distance of ``max_distance``.

    The input must be staged and have a distinct ``fingerprint`` column. Hot buckets, with more than
    ``max_bucket_size`` fingerprints, are excluded from the join. A fingerprint that probes one
    looks up each of its possible neighbours instead, which is also exact and by default cheaper.
    This keeps the work per fingerprint bounded under skew.
    """
    plan = plan_search(fingerprints, max_distance, n_partitions)
    index = _build_index(fingerprints, plan)
    probes = _build_probes(fingerprints, plan)
    max_bucket_size = max_bucket_size or 2 * _hamming_ball_size(N_BITS, max_distance)
    hot_buckets = staged(
        index.groupBy("bucket").count().filter(col("count") > max_bucket_size)
    )
    is_match = (col("a") < col("b")) & (bit_count(expr("a ^ b")) <= max_distance)
    if hot_buckets.isEmpty():
        return probes.join(index, "bucket").filter(is_match).select("a", "b").distinct()

    regular_probes = lookup_join(probes, hot_buckets, "bucket", "left_anti")
    candidates = regular_probes.join(
        lookup_join(index, hot_buckets, "bucket", "left_anti"), "bucket"
    )
    hot_probes = (
        lookup_join(probes, hot_buckets, "bucket", "left_semi").select("a").distinct()
    )
    flip_mask = explode(
        bit_masks(_build_flip_masks(range(N_BITS), max_distance))
    ).alias("flip")
    neighbours = (
        hot_probes.select("a", flip_mask)
        .selectExpr("a", "a ^ flip AS b")
        .filter("a < b")
    )
    hot_pairs = neighbours.join(
        fingerprints.selectExpr("fingerprint AS b"), "b", "left_semi"
    )
    return (
        candidates.filter(is_match).select("a", "b").unionByName(hot_pairs).distinct()
    )


@dataclass(frozen=True)
class SearchPlan:
    """Bit partitions and the statistics used to estimate the number of candidates per probe.

    ``shares[p][k][value, d]`` is the fraction of all fingerprints that differ from ``value`` in
    exactly d bits of the k-th block of partition p.
    """

    distance: int
    n_fingerprints: int
    partitions: list[Bits]
    shares: list[list[np.ndarray]]

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the lowest-cost thresholds for each fingerprint, one column per partition."""
        costs = [
            _estimate_probe_costs(len(bits), self.distance)
            + self._candidates(fingerprints, partition)
            for partition, bits in enumerate(self.partitions)
        ]
        return allocate_thresholds(np.stack(costs, axis=1))[0]

    def _candidates(self, fingerprints: np.ndarray, partition: int) -> np.ndarray:
        """Estimate the candidate count at each threshold, assuming the blocks are independent."""
        counts = np.zeros((len(fingerprints), self.distance + 1))
        counts[:, 0] = self.n_fingerprints
        for block, distribution in zip(
            _split_bit_blocks(self.partitions[partition]), self.shares[partition]
        ):
            probs = distribution[_extract_bits(fingerprints, block)]
            for distance in range(self.distance, -1, -1):
                counts[:, distance] = (
                    counts[:, : distance + 1] * probs[:, distance::-1]
                ).sum(1)
        return counts.cumsum(axis=1)


def plan_search(
    fingerprints: DataFrame, max_distance: int, n_partitions: int | None
) -> SearchPlan:
    """Build a search plan in two passes over the data: bit correlations, then block histograms."""

    def count_cooccurrences(values: np.ndarray) -> np.ndarray:
        bits = (values[:, None] >> np.arange(N_BITS) & 1).astype(float)
        return np.append(bits.T @ bits, len(values)).astype(np.int64)

    totals = _aggregate_counts(fingerprints, count_cooccurrences, N_BITS**2 + 1)
    n = max(int(totals[-1]), 1)
    n_partitions = n_partitions or choose_partition_count(n, max_distance)
    partitions = group_correlated_bits(
        totals[:-1].reshape(N_BITS, N_BITS) / n, n_partitions
    )
    blocks = [block for bits in partitions for block in _split_bit_blocks(bits)]
    n_bins = 1 << _HISTOGRAM_BITS

    def compute_histograms(values: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [np.bincount(_extract_bits(values, b), minlength=n_bins) for b in blocks]
        )

    histograms = iter(
        _aggregate_counts(
            fingerprints, compute_histograms, len(blocks) * n_bins
        ).reshape(-1, n_bins)
        / n
    )
    distributions = [
        [
            _compute_distance_distribution(next(histograms), len(block), max_distance)
            for block in _split_bit_blocks(bits)
        ]
        for bits in partitions
    ]
    return SearchPlan(max_distance, n, partitions, distributions)


def group_correlated_bits(cooccurrence: np.ndarray, n_partitions: int) -> list[Bits]:
    """Greedily group the most correlated unassigned bits into evenly sized partitions.

    This concentrates skew in a few partitions, which the affected fingerprints can skip.
    """
    means = np.diag(cooccurrence)
    stddevs = np.sqrt(np.maximum(means * (1 - means), 1e-12))
    correlation = np.abs(cooccurrence - np.outer(means, means)) / np.outer(
        stddevs, stddevs
    )
    np.fill_diagonal(correlation, 0)
    unassigned, partitions = list(range(N_BITS)), []
    for size in map(len, np.array_split(unassigned, n_partitions)):
        bits: list[int] = []
        for _ in range(size):
            bits.append(
                unassigned.pop(
                    correlation[np.ix_(unassigned, bits or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        partitions.append(bits)
    return partitions


def allocate_thresholds(costs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Solve each row's allocation by dynamic programming; return the thresholds and their cost.

    ``costs[row, partition, t]`` is the cost of threshold t, from 0 to the distance; -1 has no cost.
    Threshold t uses t + 1 units, and exactly distance + 1 units must be allocated.
    """
    n_rows, n_partitions, n_units = costs.shape
    cost_by_units = np.pad(costs, ((0, 0), (0, 0), (1, 0)))
    min_cost = np.full((n_rows, n_units + 1), np.inf)
    min_cost[:, 0] = 0
    allocations = np.zeros((n_partitions, n_rows, n_units + 1), np.int32)
    for partition in range(n_partitions):
        for units in range(n_units, -1, -1):
            options = min_cost[:, units::-1] + cost_by_units[:, partition, : units + 1]
            allocations[partition, :, units], min_cost[:, units] = options.argmin(
                axis=1
            ), options.min(axis=1)
    thresholds = np.empty((n_rows, n_partitions), np.int32)
    remaining = np.full(n_rows, n_units)
    for partition in reversed(range(n_partitions)):
        units = allocations[partition, np.arange(n_rows), remaining]
        thresholds[:, partition], remaining = units - 1, remaining - units
    return thresholds, min_cost[:, n_units]


def choose_partition_count(n_fingerprints: int, max_distance: int) -> int:
    """Return the lowest-cost number of bit partitions. Larger datasets need longer bucket keys."""

    def estimate_cost(n_partitions: int) -> float:
        width = N_BITS // n_partitions
        costs = _estimate_probe_costs(width, max_distance) * (
            1 + n_fingerprints / 2**width / _PROBE_COST
        )
        return allocate_thresholds(np.tile(costs, (1, n_partitions, 1)))[1][0]

    return min(range(1, max_distance + 2), key=estimate_cost)


def _build_index(fingerprints: DataFrame, plan: SearchPlan) -> DataFrame:
    partition = explode(lit(list(range(len(plan.partitions))))).alias("partition")
    entries = fingerprints.select(col("fingerprint").alias("b"), partition)
    return entries.select("b", _bucket_key(col("b"), plan))


def _build_probes(fingerprints: DataFrame, plan: SearchPlan) -> DataFrame:
    def choose_thresholds(values: pa.Array) -> pa.Array:
        offsets = np.arange(len(values) + 1, dtype=np.int32) * len(plan.partitions)
        return pa.ListArray.from_arrays(
            offsets, plan.thresholds(values.to_numpy()).ravel()
        )

    thresholds = arrow_udf(choose_thresholds, "array<int>")("fingerprint")
    allocations = fingerprints.select(
        col("fingerprint").alias("a"),
        posexplode(thresholds).alias("partition", "threshold"),
    )
    radii = range(plan.distance + 1)
    flip_masks = array(
        *(
            array(*(bit_masks(_build_flip_masks(p, r)) for r in radii))
            for p in plan.partitions
        )
    )
    flip_mask = explode(flip_masks[col("partition")][col("threshold")])
    probes = allocations.filter("threshold >= 0").withColumn("flip", flip_mask)
    return probes.select("a", _bucket_key(expr("a ^ flip"), plan))


def _bucket_key(value: Column, plan: SearchPlan) -> Column:
    mask = bit_masks(map(_build_mask, plan.partitions))[col("partition")]
    return xxhash64("partition", value.bitwiseAND(mask)).alias("bucket")


def _aggregate_counts(
    fingerprints: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray], size: int
) -> np.ndarray:
    """Sum the fixed-size count vectors from ``count_fn`` over all batches of fingerprints."""
    ship_library(fingerprints.sparkSession)

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = sum(
            (count_fn(batch[0].to_numpy()) for batch in batches), np.zeros(size, int)
        )
        yield pa.record_batch({"cell": np.flatnonzero(counts), "n": counts[counts > 0]})

    partial_counts = fingerprints.select("fingerprint").mapInArrow(
        sum_batches, "cell long, n long"
    )
    cells, sums = partial_counts.groupBy("cell").sum("n").toArrow().columns
    return np.bincount(cells.to_numpy(), sums.to_numpy(), size)


def _compute_distance_distribution(
    histogram: np.ndarray, width: int, max_distance: int
) -> np.ndarray:
    values = np.arange(1 << width)
    distribution = np.zeros((1 << width, max_distance + 1))
    for flip_mask in _build_flip_masks(range(width), max_distance):
        distribution[:, flip_mask.bit_count()] += histogram[values ^ flip_mask]
    return distribution


def _split_bit_blocks(bits: Bits) -> list[Bits]:
    return [
        bits[start : start + _HISTOGRAM_BITS]
        for start in range(0, len(bits), _HISTOGRAM_BITS)
    ]


def _extract_bits(values: np.ndarray, bits: Bits) -> np.ndarray:
    return sum((values >> bit & 1) << position for position, bit in enumerate(bits))


def _build_mask(bits: Bits) -> int:
    return sum(1 << bit for bit in bits)


def _build_flip_masks(bits: Bits, radius: int) -> list[int]:
    return [
        _build_mask(subset)
        for count in range(radius + 1)
        for subset in combinations(bits, count)
    ]


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(math.comb(width, count) for count in range(radius + 1))


def _estimate_probe_costs(width: int, max_distance: int) -> np.ndarray:
    return np.array(
        [_PROBE_COST * _hamming_ball_size(width, r) for r in range(max_distance + 1)],
        float,
    )
