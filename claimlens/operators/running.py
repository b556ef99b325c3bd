"""Running totals and row numbers that avoid processing a large group in a single task.

A plain window sorts each group in a single task, so it is used only when every group is known
to be small. Otherwise the sort order is split into contiguous slices. A small table of per-slice
totals gives every slice one extra "carry" row holding the sum of all preceding slices; a window
per slice that starts with that row then produces exact totals.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, first, lit, spark_partition_id

from claimlens.session import shuffle_partitions
from claimlens.sources.scratch import checkpointed

Order = Sequence[Column | str]

# Maximum number of rows per group for a plain window.
WINDOW_ROWS_SETTING = "spark.claimlens.maxWindowRows"
_DEFAULT_WINDOW_ROWS = 100_000

# Slices are hash-partitioned across window tasks; several per task reduce skew from collisions.
_SLICES_PER_PARTITION = 4
_SLICE = "_slice"
_IS_CARRY = "_is_carry"


def running_totals(
    rows: DataFrame, groups: Sequence[str], order: Order, amounts: Sequence[str]
) -> DataFrame:
    """Add the inclusive running total ``cum_<amount>`` and the group total ``all_<amount>``.

    The input is checkpointed, and the size of its largest group determines the strategy.

    Args:
        rows: The input rows. ``order`` must be unique within each group.
        groups: Columns to partition by; null is treated as a regular value.
        order: The sort order within a group.
        amounts: Columns to sum.
    """
    rows = checkpointed(rows)
    add_totals = (
        window_totals
        if fits_window(rows, max_group_size(rows, groups))
        else sliced_totals
    )
    return add_totals(rows, groups, order, amounts)


def max_group_size(rows: DataFrame, groups: Sequence[str]) -> int:
    """Return the number of rows in the largest group."""
    return rows.groupBy(*groups).count().selectExpr("zeroifnull(max(count))").first()[0]


def fits_window(rows: DataFrame, group_size: int) -> bool:
    """Return whether ``group_size`` is within the session's row limit for a single-task window."""
    limit = rows.sparkSession.conf.get(WINDOW_ROWS_SETTING, str(_DEFAULT_WINDOW_ROWS))
    return group_size <= int(limit)


def window_totals(
    rows: DataFrame, groups: Sequence[str], order: Order, amounts: Sequence[str]
) -> DataFrame:
    """Compute ``running_totals`` for groups of bounded size, such as the bins of a histogram."""
    window = Window.partitionBy(*groups).orderBy(*order)
    running_frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = {f"cum_{name}": F.sum(name).over(running_frame) for name in amounts}
    return rows.withColumns(
        totals | {f"all_{name}": F.sum(name).over(full_frame) for name in amounts}
    )


def sliced_totals(
    rows: DataFrame,
    groups: Sequence[str],
    order: Order,
    amounts: Sequence[str],
    slices: Column | None = None,
) -> DataFrame:
    """Compute ``running_totals`` for groups of any size.

    ``slices`` must be evenly distributed and non-decreasing along ``order``. If omitted, slices are
    balanced by range partitioning, which requires an eager checkpoint: the sampled boundaries would
    differ if the partitioning were recomputed.
    """
    if slices is None:
        n_slices = _SLICES_PER_PARTITION * shuffle_partitions(rows.sparkSession)
        partitioned_df = rows.repartitionByRange(n_slices, *groups, *order)
        sliced_df = checkpointed(
            partitioned_df.withColumn(_SLICE, spark_partition_id())
        )
    else:
        sliced_df = rows.withColumn(_SLICE, slices)

    group_window = Window.partitionBy(*groups).orderBy(_SLICE)
    preceding_frame = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_frame = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    slice_totals = sliced_df.groupBy(*groups, _SLICE).agg(
        *(F.sum(name).alias(f"_sum_{name}") for name in amounts)
    )
    carry_rows = slice_totals.select(
        *groups,
        _SLICE,
        lit(True).alias(_IS_CARRY),
        *(F.sum(f"_sum_{name}").over(preceding_frame).alias(name) for name in amounts),
        *(
            F.sum(f"_sum_{name}").over(full_frame).alias(f"all_{name}")
            for name in amounts
        ),
    )

    slice_window = (
        Window.partitionBy(*groups, _SLICE)
        .orderBy(desc(_IS_CARRY), *order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = {f"cum_{name}": F.sum(name).over(slice_window) for name in amounts}
    totals |= {
        f"all_{name}": first(f"all_{name}").over(slice_window) for name in amounts
    }
    return (
        sliced_df.withColumn(_IS_CARRY, lit(False))
        .unionByName(carry_rows, allowMissingColumns=True)
        .withColumns(totals)
        .filter(~col(_IS_CARRY))
        .drop(_SLICE, _IS_CARRY)
    )


def numbered(
    rows: DataFrame,
    output_column: str,
    groups: Sequence[str],
    order: Order,
    slices: Column | None = None,
) -> DataFrame:
    """Add ``output_column``, a 1-based bigint row number within each group, and ``group_size``."""
    totals_args = (rows.withColumn("_one", lit(1)), groups, order, ["_one"])
    numbered_df = (
        running_totals(*totals_args)
        if slices is None
        else sliced_totals(*totals_args, slices)
    )
    return numbered_df.withColumnsRenamed(
        {"cum__one": output_column, "all__one": "group_size"}
    ).drop("_one")
