"""Tests for SimHash fingerprints, Hamming search, connected components and deduplication."""

import random
from itertools import product

import numpy as np
import pytest

from claimlens.llm import pigeonhole
from claimlens.llm.components import connected_components
from claimlens.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    find_near_duplicate_groups,
)
from claimlens.sources.inputs import records_to_dataframe
from claimlens.sources.scratch import staged
from tests.by_hand import group_rows, values
from tests.llm import brute_force
from tests.llm.texts import EDGE_CASE_TEXTS, prose


def make_fingerprints_df(spark, fingerprints):
    df = records_to_dataframe(
        spark, ({"fingerprint": n} for n in fingerprints), {"fingerprint": "bigint"}
    )
    return staged(df.coalesce(2))


@pytest.mark.parametrize("number", range(len(EDGE_CASE_TEXTS)))
def test_fingerprint_matches_reference_simhash(number):
    text = EDGE_CASE_TEXTS[number]
    assert fingerprint((text or "").encode()) % 2**64 == brute_force.simhash(text)


def test_threshold_allocation_minimizes_cost():
    costs = np.random.default_rng(1).exponential(size=(50, 4, 4)).cumsum(axis=2)
    thresholds, totals = pigeonhole.allocate_thresholds(costs)
    valid_allocations = [
        choice for choice in product(range(-1, 4), repeat=4) if sum(choice) == 3 - 4 + 1
    ]
    for row, allocation, total in zip(costs, thresholds, totals):
        allocation_costs = {
            c: sum(row[part, t] for part, t in enumerate(c) if t >= 0)
            for c in valid_allocations
        }
        assert (
            total
            == pytest.approx(allocation_costs[tuple(allocation)])
            == pytest.approx(min(allocation_costs.values()))
        )


def test_groups_correlated_bits_into_one_skipped_partition(spark):
    rng = random.Random(1)
    correlated_mask = sum(1 << bit for bit in range(0, 63, 3))
    fingerprints = [
        rng.getrandbits(63) & ~correlated_mask | rng.choice((0, correlated_mask))
        for _ in range(3_000)
    ]
    plan = pigeonhole.plan_search(make_fingerprints_df(spark, fingerprints), 2, None)
    assert set(range(0, 63, 3)) <= set(plan.partitions[0])
    thresholds = plan.thresholds(np.array(fingerprints))
    assert (thresholds[:, 0] == -1).all() and (thresholds.sum(axis=1) == 0).all()


def test_bit_partition_count_decreases_with_more_fingerprints():
    assert [pigeonhole.choose_partition_count(n, 2) for n in (10**5, 10**10)] == [3, 2]


@pytest.mark.parametrize(
    ("distance", "n_partitions", "crowd_size"),
    [(2, None, None), (3, 2, None), (2, 5, 20), (0, None, None)],
)
def test_similar_pairs_match_brute_force_for_any_plan(
    spark, distance, n_partitions, crowd_size
):
    rng = random.Random(distance)
    centres = [0] * 6 + [2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(10))]
    flipped_bits = (rng.sample(range(64), rng.randint(0, 3)) for _ in range(400))
    flip_masks = (sum(1 << bit for bit in bits) for bits in flipped_bits)
    fingerprints = {(rng.choice(centres) ^ mask) - 2**63 for mask in flip_masks}
    df = make_fingerprints_df(spark, fingerprints)
    actual = values(
        pigeonhole.find_similar_pairs(df, distance, n_partitions, crowd_size), "a", "b"
    )
    assert actual == sorted(brute_force.find_hamming_pairs(fingerprints, distance))


def test_connected_components_of_chain_star_and_pair(either_spark):
    edges = [
        *((n, n + 1) for n in range(40)),
        *((100, n) for n in range(101, 200)),
        (-2, -1),
    ]
    edges_df = either_spark.createDataFrame(edges, "a long, b long").coalesce(2)
    components = group_rows(
        connected_components(edges_df).collect(), lambda row: row.label
    ).values()
    members = sorted(sorted(row.node for row in component) for component in components)
    assert members == [[-2, -1], list(range(41)), list(range(100, 200))]


def test_near_duplicate_groups_match_brute_force(documents):
    base_text = prose("base", 3_000)
    near_duplicates = (f"{base_text} {prose(n, 25)}" for n in range(9))
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        prose(1),
        base_text,
        base_text.upper(),
        *near_duplicates,
    ]
    fingerprints = dict(enumerate(map(brute_force.simhash, texts)))
    expected = brute_force.cluster_fingerprints(fingerprints)
    assert len(set(expected.values())) < len(set(fingerprints.values()))
    groups_df = find_near_duplicate_groups(
        documents(texts, extra=["key", "fingerprint"])
    )
    assert values(groups_df, "doc_id", "component_id") == sorted(expected.items())


def test_deduplication_keeps_exactly_one_row_per_group(documents, either_spark):
    pairs = zip([5, 3, 3, None, None, 7, 7, 8, 8], "aaaabcdee")
    rows = [
        {"doc_id": doc_id, "text": prose(seed), "source": seed}
        for doc_id, seed in pairs
    ]
    rows += [{"doc_id": 9}, {"doc_id": 10, "text": ""}]
    docs_df = documents(rows, either_spark, extra=["key", "busy_key_"])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [(None, "b"), (3, "a"), (7, "c"), (7, "d"), (8, "e"), (9, "web")]
    assert values(deduplicated_df, "doc_id", "source") == expected
