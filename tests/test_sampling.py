"""Test running totals, samples, splits and folds against sort-based reference implementations."""

from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id

from claimlens.errors import NotEnoughRowsError
from claimlens.operators import sampling
from claimlens.operators.running import running_totals
from claimlens.operators.sampling import TEST, VALIDATION, side
from claimlens.plans.ingestion import column_profile
from claimlens.plans.sampling import split_balance_check
from tests.builders import write_tables
from tests.by_hand import group_rows, shuffle_by_hash, values


def policies(spark, count):
    label_expr = "int(id % 10 = 0) AS claim_status"
    return spark.range(count).selectExpr("string(id) AS policy_id", label_expr)


def get_ids_in_sample_order(count, seed=42):
    return shuffle_by_hash(map(str, range(count)), seed)


@pytest.fixture(params=["good guess", "bad guess"])
def first_guess(request, monkeypatch):
    if request.param == "bad guess":
        monkeypatch.setattr(sampling, "_FIRST_LEEWAY", 0.02)
        monkeypatch.setattr(sampling, "_FIRST_SURPLUS", 0.5)


@pytest.mark.parametrize("session", ["spark", "large_scale_spark"])
def test_running_totals_match_reference_implementation(request, session):
    rows = [((None, "hot", "hot", f"g{n % 7}")[n % 4], n, n % 5) for n in range(400)]
    df = request.getfixturevalue(session).createDataFrame(
        rows, "g string, at int, n int"
    )
    totals_df = running_totals(df, ["g"], [desc("at")], ["n"])
    expected = []
    for group in group_rows(reversed(rows), lambda row: row[0]).values():
        cum_sums = list(accumulate(n for _, _, n in group))
        expected += [
            (sort_key, cum_sum, cum_sums[-1])
            for (_, sort_key, _), cum_sum in zip(group, cum_sums)
        ]
    assert values(totals_df, "at", "cum_n", "all_n") == sorted(expected)


def test_running_totals_distribute_large_group_across_partitions(large_scale_spark):
    totals_df = running_totals(large_scale_spark.range(4_000), [], ["id"], ["id"])
    partition_sizes_df = totals_df.groupBy(spark_partition_id()).agg(
        F.count("cum_id").alias("n")
    )
    assert max(values(partition_sizes_df, "n")) < 2_000


@pytest.mark.parametrize(
    ("count", "share", "n_test"), [(0, 0.2, 0), (1, 0.2, 1), (11, 0.2, 3)]
)
def test_holdout_size_rounds_up_for_small_inputs(spark, count, share, n_test):
    for split_fn in (sampling.with_split, sampling.with_numbered_split):
        assert side(split_fn(policies(spark, count), share, 42), TEST).count() == n_test


def test_empty_history_still_reports_every_column(spark, tmp_path):
    data_dir = write_tables(tmp_path, policy_book=[])
    assert (
        values(split_balance_check(spark, data_dir), "n_test", "distance")
        == [(0, None)] * 40
    )
    assert (
        values(column_profile(spark, data_dir), "n_missing", "mean_value")
        == [(0, None)] * 39
    )


def test_holdout_size_avoids_floating_point_error():
    assert 100 * 0.07 > 7
    assert sampling.held_out_count(100, 0.07) == 7


def test_split_assignment_follows_sample_order(spark, first_guess):
    split_df = sampling.with_split(
        policies(spark, 20_001).repartition(3), 0.3, 7, (TEST, VALIDATION)
    )
    ordered_ids = get_ids_in_sample_order(20_001, seed=7)
    assert values(side(split_df, TEST), "policy_id") == sorted(ordered_ids[:6_001])
    assert values(side(split_df, VALIDATION), "policy_id") == sorted(
        ordered_ids[6_001:12_002]
    )


def test_exact_sample_is_prefix_of_sample_order(spark, first_guess):
    sample_df = sampling.exact_sample(policies(spark, 5_000), 100, seed=3, strict=True)
    expected = list(enumerate(get_ids_in_sample_order(5_000, seed=3)[:100], start=1))
    assert values(sample_df, "draw_no", "policy_id") == expected


def test_samples_per_seed_and_counts_duplicates_once(spark, first_guess):
    ids_by_seed = {-1: range(3), 0: range(10, 3_000), 5: range(4_000, 4_500)}
    rows = [
        (seed, row_id) for seed, row_ids in ids_by_seed.items() for row_id in row_ids
    ]
    rows += [(0, shuffle_by_hash(ids_by_seed[0], 0)[0])] * 2_000
    df = spark.createDataFrame(rows, "day int, id bigint")
    assert values(
        sampling.take_seeded_sample(df, 20, col("day"), "id"), "day", "draw_no", "id"
    ) == [
        (seed, rank, row_id)
        for seed, row_ids in ids_by_seed.items()
        for rank, row_id in enumerate(shuffle_by_hash(row_ids, seed)[:20], start=1)
    ]


def test_undersized_sample_fails_only_in_strict_mode(spark):
    assert sampling.exact_sample(policies(spark, 9), 10, 42).count() == 9
    with pytest.raises(NotEnoughRowsError, match="10 policies from 9"):
        sampling.exact_sample(policies(spark, 9), 10, 42, strict=True)


def test_folds_are_stratified_by_claim_status(spark):
    grouped = sampling.with_folds(policies(spark, 1_013), 5, 42).groupBy(
        "claim_status", "fold"
    )
    assert values(grouped.count(), "count") == [
        20,
        20,
        20,
        21,
        21,
        182,
        182,
        182,
        182,
        183,
    ]
