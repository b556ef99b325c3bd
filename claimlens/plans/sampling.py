"""Sampling, train/test split and cross-validation fold queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from claimlens.jobs.monitoring import daily_sample
from claimlens.operators import drift, sampling
from claimlens.operators.cleaning import labelled_rows
from claimlens.operators.comparison import compare_distributions
from claimlens.operators.sampling import TEST, TRAIN, side
from claimlens.operators.value_counts import value_counts, pad_with_zero_counts
from claimlens.schema import FEATURES, FLAGS, LABEL, QUICK_FEATURES
from claimlens.settings import DEFAULTS
from claimlens.sources.inputs import read_table
from claimlens.sources.scratch import checkpointed, staged
from claimlens.workspace import Workspace


def train_test_split(
    spark: SparkSession,
    data_dir: str,
    test_share: float = DEFAULTS.test_share,
    seed: int = DEFAULTS.seed,
) -> DataFrame:
    """Assign each valid labelled policy a seeded random rank and the corresponding split."""
    policies = _read_labelled_policies(spark, data_dir).select("policy_id", LABEL)
    return sampling.with_numbered_split(policies, test_share, seed)


def stratified_folds(
    spark: SparkSession, data_dir: str, n_folds: int = DEFAULTS.n_folds
) -> DataFrame:
    """Assign each training policy to a fold; within a class, fold sizes differ by at most one."""
    policies = _read_labelled_policies(spark, data_dir).select("policy_id", LABEL)
    train = side(
        sampling.with_split(staged(policies), DEFAULTS.test_share, DEFAULTS.seed), TRAIN
    )
    return sampling.with_folds(train, n_folds, DEFAULTS.seed)


def quick_sample(
    spark: SparkSession,
    data_dir: str,
    size: int = DEFAULTS.quick_sample_size,
    seed: int = DEFAULTS.seed,
    strict: bool = False,
) -> DataFrame:
    """Return the quick-mode training sample, numbered in sampling order, without flag columns."""
    policies = _read_labelled_policies(spark, data_dir).drop(*FLAGS)
    sample = sampling.exact_sample(policies, size, seed, strict)
    return sample.select("policy_id", "draw_no", *QUICK_FEATURES, LABEL)


def daily_monitoring_sample(
    spark: SparkSession, data_dir: str, size: int = DEFAULTS.sample_size
) -> DataFrame:
    """Sample applications for monitoring, independently for each day."""
    sample = daily_sample(Workspace.scratch(spark, data_dir).applications(), size)
    return sample.select(
        "application_id",
        "batch_day",
        "day_index",
        col("draw_no").cast("int"),
        "policy_id",
    )


def split_balance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance between train and test distributions for each feature and the label."""
    split = sampling.with_split(
        _read_labelled_policies(spark, data_dir), DEFAULTS.test_share, DEFAULTS.seed
    )
    columns = (*FEATURES, LABEL)
    counts = checkpointed(value_counts(split, ["split_name"], columns))
    comparison = compare_distributions(
        pad_with_zero_counts(side(counts, TRAIN), columns), side(counts, TEST), []
    )
    return drift.with_distance(comparison, DEFAULTS.drift_threshold).selectExpr(
        "feature AS column_name",
        "n_reference AS n_train",
        "n_current AS n_test",
        "method",
        "distance",
        "drifted",
    )


def _read_labelled_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled_rows(read_table(spark, data_dir, "policy_book"))
