"""Two-sample statistics for many features and groups in one query plan.

All statistics are computed from count tables (see ``value_counts``), so the cost after the first
scan scales with the number of distinct values, not the number of rows.
"""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, explode, sequence

from claimlens.functions.statistics import (
    MIN_SPREAD,
    jensen_shannon_term,
    clip_at_zero,
    two_proportion_z,
)
from claimlens.operators.reference_lookup import compare_by_lookup
from claimlens.operators.running import (
    fits_window,
    max_group_size,
    sliced_totals,
    window_totals,
)
from claimlens.operators.value_counts import (
    VALUE_KEY_COLUMNS,
    IS_PRESENT,
    count_rows_per_day,
    value_counts,
)
from claimlens.sources.scratch import checkpointed

# Limit on a feature's distinct reference values times the number of days. Up to this limit,
# replicating the reference for each day takes one shuffle and is cheaper than a lookup.
MOST_CELLS_REPEATED = 500_000

_AMOUNTS = ("ref", "ref_missing", "cur", "cur_missing")

# Each value's proportion in both samples, and the gap between the CDFs just before and after it.
_CELL_SHARES = (
    "try_divide(ref, all_ref) AS p",
    "try_divide(cur, all_cur) AS q",
    "abs(try_divide(cum_ref - ref, all_ref) - try_divide(cum_cur - cur, all_cur)) AS gap_before",
    "abs(try_divide(cum_ref, all_ref) - try_divide(cum_cur, all_cur)) AS gap_after",
    "number - try_divide(all_mass, all_ref) AS deviation",
)
_COUNTS = {
    "n_reference": "sum(ref)",
    "n_current": "sum(cur)",
    "reference_missing": "sum(ref_missing)",
    "current_missing": "sum(cur_missing)",
    "current_sum": "zeroifnull(sum(cur * number))",
    "n_distinct": "count_if(ref + cur > 0)",
    "n_numbers": "count(number)",
    "n_unseen": "count_if(ref = 0 AND cur > 0)",
}
# The area between the CDFs is the sum of gap * (next value - value). Summation by parts removes the
# need for the next row's value; centring on the mean avoids precision loss from a large offset.
_AREA = clip_at_zero("sum(deviation * (gap_before - gap_after))")
# Rank shifts using integer arithmetic so that equal shifts tie exactly.
_SHIFT = "abs(CAST(cur AS decimal(18)) * all_ref - CAST(ref AS decimal(18)) * all_cur)"
_TOP_MOVER = (
    f"min(IF(ref + cur > 0, struct(-{_SHIFT} AS rank, category, q - p AS shift), NULL))"
)
_STATISTICS = {
    "raw_wasserstein": _AREA,
    "wasserstein": f"{_AREA} / greatest(sqrt(sum(p * deviation * deviation)), {MIN_SPREAD}D)",
    "jensen_shannon": "sqrt({})".format(
        clip_at_zero(f"sum({jensen_shannon_term('p', 'q')})")
    ),
    "ks": "max(gap_after)",
    "chi_square": f"""IF({_COUNTS["n_unseen"]} > 0, NULL,
        sum(try_divide(pow(cur - p * all_cur, 2), p * all_cur)))""",
    "z": f"max(abs({two_proportion_z('ref', 'all_ref', 'cur', 'all_cur')}))",
    "top_category": f"{_TOP_MOVER}.category",
    "top_shift": f"{_TOP_MOVER}.shift",
}


def compare_distributions(
    reference: DataFrame,
    current: DataFrame,
    keys: Sequence[str],
    max_group_rows: int | None = None,
) -> DataFrame:
    """Compare two count tables, returning one row of counts and statistics per key and feature.

    Missing values are only counted (``reference_missing``, ``current_missing``). A statistic is
    null if either sample is empty. Spark prunes the statistics that the caller does not select.

    ``max_group_rows`` is an upper bound on the rows per key and feature across both tables. If
    omitted, it is computed with an extra pass, so the tables should be persisted or checkpointed.
    """
    groups = [*keys, "feature"]
    combined_df = _align_count_columns(reference, keys, "ref").unionByName(
        _align_count_columns(current, keys, "cur")
    )
    if max_group_rows is None:
        max_group_rows = max_group_size(combined_df, groups)
    if fits_window(combined_df, max_group_rows):
        # The count merge, the window and the final aggregation all reuse this one shuffle.
        combined_df = combined_df.repartition(*groups)
        add_totals = window_totals
    else:
        add_totals = sliced_totals

    sums = (F.expr(f"sum({name}) AS {name}") for name in _AMOUNTS)
    counts = (
        combined_df.groupBy(*keys, *VALUE_KEY_COLUMNS)
        .agg(*sums)
        .selectExpr("*", "ref * number AS mass")
    )
    counts = add_totals(counts, groups, ["number", "category"], ["ref", "cur", "mass"])
    result_exprs = _COUNTS | {
        name: f"IF(sum(ref) > 0 AND sum(cur) > 0, {statistic}, NULL)"
        for name, statistic in _STATISTICS.items()
    }
    aggregates = (F.expr(f"{expr} AS {name}") for name, expr in result_exprs.items())
    return counts.selectExpr("*", *_CELL_SHARES).groupBy(*groups).agg(*aggregates)


def build_count_tables(
    reference: DataFrame, current: DataFrame, key: str, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the checkpointed count tables of two typed inputs; ``reference`` may lack ``key``."""
    reference_keys = [key] if key in reference.columns else []
    combined_df = reference.selectExpr(
        "true AS is_reference", *reference_keys, *columns
    ).unionByName(
        current.selectExpr("false AS is_reference", key, *columns),
        allowMissingColumns=True,
    )
    counts = checkpointed(value_counts(combined_df, ["is_reference", key], columns))
    return counts.filter("is_reference"), counts.filter("NOT is_reference")


def compare_days(
    reference: DataFrame, current: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compare each ``batch_day`` of the typed ``current`` rows with all ``reference`` rows."""
    return compare_daily_counts(
        *build_count_tables(reference, current, "batch_day", columns)
    )


def compare_daily_counts(reference: DataFrame, current: DataFrame) -> DataFrame:
    """Compute ``compare_days`` from two persisted or checkpointed count tables.

    High-cardinality numeric features use ``compare_by_lookup``; both code paths are exact.
    """
    all_values = current.select("batch_day", "feature", "number").union(
        reference.selectExpr("date(NULL)", "feature", "number")
    )
    grouped = all_values.groupBy("batch_day", "feature")
    group_sizes = grouped.agg(count("*"), count("number")).collect()
    days = {day for day, *_ in group_sizes} - {None}
    cardinalities = {name: n for day, name, _, n in group_sizes if day is None}
    lookup_features = [
        name for name, n in cardinalities.items() if n * len(days) > MOST_CELLS_REPEATED
    ]
    uses_lookup = col("feature").isin(lookup_features)

    exploded_days = F.expr(f"explode({_date_array_sql(days)})")
    replicated_df = reference.filter(~uses_lookup).withColumn(
        "batch_day", exploded_days
    )
    max_group_rows = 2 * max(
        (n for _, name, n, _ in group_sizes if name not in lookup_features), default=0
    )
    comparison = compare_distributions(
        replicated_df, current.filter(~uses_lookup), ["batch_day"], max_group_rows
    )
    if not lookup_features:
        return comparison
    lookup_comparison = compare_by_lookup(
        reference.filter(uses_lookup), current.filter(uses_lookup)
    )
    return comparison.unionByName(lookup_comparison, allowMissingColumns=True)


def compare_with_trailing_window(
    rows: DataFrame, columns: Sequence[str], n_days: int
) -> DataFrame:
    """Compare each ``batch_day`` of the typed ``rows`` with the preceding ``n_days`` days."""
    counts = checkpointed(value_counts(rows, ["batch_day"], columns))
    day_sizes = count_rows_per_day(counts)
    following_days = sequence(date_add("batch_day", 1), date_add("batch_day", n_days))
    reference = counts.withColumn("batch_day", explode(following_days))
    reference = reference.filter(
        f"array_contains({_date_array_sql(day_sizes)}, batch_day)"
    )
    return compare_distributions(
        reference,
        counts,
        ["batch_day"],
        (n_days + 1) * max(day_sizes.values(), default=0),
    )


def _date_array_sql(days: Iterable[date]) -> str:
    literals = (f"DATE '{day.isoformat()}'" for day in sorted(days))
    return f"CAST(array({', '.join(literals)}) AS array<date>)"


def _align_count_columns(
    counts: DataFrame, keys: Sequence[str], side: str
) -> DataFrame:
    exprs = {
        side: f"IF({IS_PRESENT}, n, 0)",
        f"{side}_missing": f"IF({IS_PRESENT}, 0, n)",
    }
    return counts.selectExpr(
        *keys,
        *VALUE_KEY_COLUMNS,
        *(f"{exprs.get(name, 0)} AS {name}" for name in _AMOUNTS),
    )
