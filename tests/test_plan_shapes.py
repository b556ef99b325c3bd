"""Tests for physical plan properties that keep jobs fast on large tables."""

import re
from datetime import date

import pytest

from claimlens import session
from claimlens.functions.days import DayRange
from claimlens.operators.cleaning import labelled_rows, normalize_features, valid_rows
from claimlens.operators.newest import deduplicate_by_id
from claimlens.operators.sampling import with_split
from claimlens.operators.value_counts import value_counts
from claimlens.plans.sampling import stratified_folds, train_test_split
from claimlens.schema import FEATURES
from claimlens.session import spread
from claimlens.workspace import Workspace


@pytest.fixture
def workspace(spark, small_dir):
    return Workspace.scratch(spark, small_dir)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_daily_scoring_uses_one_filtered_scan_without_shuffle(workspace, plan_of):
    day = date(2025, 7, 1)
    applications_df = valid_rows(workspace.applications(DayRange(day, day)))
    plan = plan_of(workspace.production_model().score(applications_df))
    assert "GreaterThanOrEqual(received_at,2025-07-01T00:00)" in plan
    assert "LessThan(received_at,2025-07-02T00:00)" in plan
    assert "Exchange" not in plan and plan.count("margins(") == 1


def test_split_assignment_does_not_shuffle(workspace, plan_of):
    assert "Exchange" not in plan_of(
        with_split(labelled_rows(workspace.policy_book()), 0.2, 42)
    )


@pytest.mark.parametrize("query", [train_test_split, stratified_folds])
def test_policy_row_numbering_is_partitioned_by_slice(spark, small_dir, plan_of, query):
    plan_nodes = plan_of(query(spark, small_dir)).split("\n\n")
    policy_shuffles = [
        node for node in plan_nodes if ") Exchange" in node and "policy_id" in node
    ]
    assert len(policy_shuffles) == 1 and re.search(
        "hashpartitioning.*_slice", policy_shuffles[0]
    )


def test_partial_deduplication_runs_before_shuffle(workspace, plan_of):
    plan = plan_of(deduplicate_by_id(workspace.applications(), "application_id"))
    assert "row_number(), 1, Partial" in plan


def test_value_counts_scans_each_feature_once(workspace, plan_of):
    plan = plan_of(
        value_counts(normalize_features(workspace.applications()), [], FEATURES)
    )
    scanned_columns = re.findall(
        r"(\w+):", ",".join(re.findall(r"ReadSchema: struct<(.*)>", plan))
    )
    assert sorted(scanned_columns) == sorted(FEATURES)


@pytest.mark.parametrize(("n_rows", "n_splits"), [(10_000, 1_000), (1_000_000, 2)])
def test_skips_repartition_for_large_or_highly_partitioned_input(
    spark, n_rows, n_splits
):
    df = spark.range(n_rows, numPartitions=n_splits)
    assert spread(df, "id") is df


def test_repartition_without_row_count_requires_few_small_files(
    spark, tmp_path, monkeypatch
):
    def is_repartitioned(df):
        return spread(df, "id", count_rows=False) is not df

    def make_parquet_df(n_files):
        path = str(tmp_path / f"{n_files} files, 100% + more")
        spark.range(100, numPartitions=n_files).write.parquet(path)
        return spark.read.parquet(path)

    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 8)
    single_file_df = make_parquet_df(1)
    assert is_repartitioned(single_file_df)
    assert not is_repartitioned(make_parquet_df(4)) and not is_repartitioned(
        spark.range(100, numPartitions=1)
    )
    monkeypatch.setattr(session, "_MOST_BYTES_TO_SPREAD", 10)
    assert not is_repartitioned(single_file_df)
