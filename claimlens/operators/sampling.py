"""Deterministic, exact-size samples, splits and folds.

Rows are ordered by a sample key (see ``draw``): the MD5 of a seed and the row id. Unlike
``sample`` and ``randomSplit``, this gives exact sizes and selects the same rows regardless of
the cluster or input order.

Sample keys are uniformly distributed, so the n-th key can be estimated in advance and only rows
near the estimate need ranking. Each estimated range is verified and widened if it is too narrow.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    md5,
    substring,
    when,
)

from claimlens.errors import NotEnoughRowsError
from claimlens.operators.newest import deduplicate_by_id
from claimlens.operators.running import numbered, running_totals
from claimlens.schema import LABEL
from claimlens.session import shuffle_partitions

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"

# The n-th sample key deviates from its expected position by about sqrt(n) ranks. The initial
# search margin is this multiple of that deviation.
_FIRST_LEEWAY = 8
# Initial oversampling factor, needed because the distinct id count is approximate.
_FIRST_SURPLUS = 1.5
_SLICES_PER_PARTITION = 16
_AFTER_EVERY_DRAW = "g"


def draw(seed: Column | int, id_column: str = "policy_id") -> Column:
    """Build a row's sample key: the seeded hash, followed by the id as a tiebreaker."""
    row_id = col(id_column).cast("string")
    return concat(md5(concat(lit(seed).cast("string"), lit("|"), row_id)), row_id)


def held_out_count(n_rows: int, test_share: float) -> int:
    """Return ``test_share`` of ``n_rows``, rounded up, without floating-point error."""
    return math.ceil(n_rows * Fraction(str(test_share)))


def with_split(
    policies: DataFrame, test_share: float, seed: int, held_out: Sequence[str] = (TEST,)
) -> DataFrame:
    """Add ``split_name`` by comparing sample keys with cutoffs, which avoids shuffling the rows.

    In sample key order, each split in ``held_out`` gets ``test_share`` of the rows. The remaining
    rows form the training split.
    """
    n_rows = policies.count()
    size = held_out_count(n_rows, test_share)
    split_cases = (
        when(
            draw(seed)
            <= _find_nth_sample_key(
                policies, min(split_no * size, n_rows), n_rows, seed
            ),
            name,
        )
        for split_no, name in enumerate(held_out if n_rows else (), start=1)
    )
    return policies.withColumn("split_name", coalesce(*split_cases, lit(TRAIN)))


def side(split_df: DataFrame, name: str) -> DataFrame:
    """Return the rows of the named split, such as ``TRAIN`` or ``TEST``."""
    return split_df.filter(col("split_name") == name).drop("split_name")


def with_draw_no(
    df: DataFrame,
    seed: Column | int,
    within: Sequence[str] = (),
    id_column: str = "policy_id",
) -> DataFrame:
    """Add ``draw_no`` (the 1-based rank by sample key) and ``group_size`` within each group.

    Sample key prefixes give evenly sized range buckets without scanning the data.
    """
    n_buckets = _SLICES_PER_PARTITION * shuffle_partitions(df.sparkSession)
    bucket = substring("_draw", 1, math.ceil(math.log(n_buckets, 16)))
    keyed_df = df.withColumn("_draw", draw(seed, id_column))
    return numbered(keyed_df, "draw_no", within, ["_draw"], bucket).drop("_draw")


def with_numbered_split(policies: DataFrame, test_share: float, seed: int) -> DataFrame:
    """Add ``draw_no`` and use it to derive the same ``split_name`` as ``with_split``."""
    fraction = Fraction(str(test_share))
    is_held_out = f"(draw_no - 1) * {fraction.denominator}BD < group_size * {fraction.numerator}BD"
    split_name = when(expr(is_held_out), TEST).otherwise(TRAIN)
    return (
        with_draw_no(policies, seed)
        .withColumn("split_name", split_name)
        .drop("group_size")
    )


def with_folds(policies: DataFrame, n_folds: int, seed: int) -> DataFrame:
    """Add a stratified ``fold``, assigned round-robin within each class in sample key order."""
    ranked_df = with_draw_no(policies, seed, within=[LABEL])
    fold = ((col("draw_no") - 1) % n_folds).cast("int")
    return ranked_df.withColumn("fold", fold).drop("draw_no", "group_size")


def exact_sample(
    policies: DataFrame, size: int, seed: int, strict: bool = False
) -> DataFrame:
    """Sample ``size`` policies. If there are fewer, return them all, or raise if ``strict``."""
    sample = take_seeded_sample(policies, size, seed, "policy_id")
    if strict and (n_rows := sample.count()) < size:
        raise NotEnoughRowsError(f"cannot draw {size} policies from {n_rows}")
    return sample


def take_seeded_sample(
    df: DataFrame, size: int, seed: Column | int, id_column: str
) -> DataFrame:
    """Return the first ``size`` rows by sample key, deduplicated by id and ranked in ``draw_no``.

    ``seed`` may be a low-cardinality column, such as one seed per day. Each seed value is sampled
    separately.
    """
    keyed_df = df.withColumns({"_seed": lit(seed), "_draw": draw(seed, id_column)})
    id_counts = dict(
        keyed_df.groupBy("_seed").agg(approx_count_distinct(id_column)).collect()
    )
    n_candidates = _FIRST_SURPLUS * size + _FIRST_LEEWAY * math.sqrt(size)
    while True:
        fractions = {
            seed_value: n_candidates / n
            for seed_value, n in id_counts.items()
            if n > n_candidates
        }
        bounds = ", ".join(
            f"{seed_value}, '{_sample_key_at_quantile(fraction)}'"
            for seed_value, fraction in fractions.items()
        )
        is_candidate = (
            f"(_draw < CAST(map({bounds}) AS map<bigint, string>)[_seed]) IS NOT FALSE"
        )
        candidates_df = deduplicate_by_id(keyed_df.filter(is_candidate), id_column)
        ranked_df = numbered(candidates_df, "draw_no", ["_seed"], ["_draw"])
        cutoff_rows = ranked_df.filter(
            (col("draw_no") == size) & col("_seed").isin(*fractions)
        )
        if not fractions or cutoff_rows.count() == len(fractions):
            return ranked_df.filter(col("draw_no") <= size).drop(
                "_seed", "_draw", "group_size"
            )
        n_candidates *= 4


def _find_nth_sample_key(policies: DataFrame, rank: int, n_rows: int, seed: int) -> str:
    """Find the sample key at the 1-based ``rank``.

    Keys below the search range are grouped under an empty string and counted rather than sorted.
    """
    sample_keys = policies.select(draw(seed).alias("draw"))
    margin = _FIRST_LEEWAY * math.sqrt(rank)
    while True:
        low = _sample_key_at_quantile((rank - margin) / n_rows)
        high = _sample_key_at_quantile((rank + margin) / n_rows)
        group_key = when(col("draw") >= low, col("draw")).otherwise("").alias("draw")
        counts = (
            sample_keys.filter(col("draw") < high)
            .groupBy(group_key)
            .agg(count("*").alias("n"))
        )
        totals = running_totals(counts, [], ["draw"], ["n"])
        matches = totals.filter(
            f"draw != '' AND cum_n - n < {rank} AND {rank} <= cum_n"
        ).collect()
        if matches:
            return matches[0].draw
        margin *= 4


def _sample_key_at_quantile(quantile: float) -> str:
    """Return the approximate sample key boundary at ``quantile``."""
    return (
        f"{int(max(quantile, 0) * 16**16):016x}" if quantile < 1 else _AFTER_EVERY_DRAW
    )
