"""Exact ranking metrics and reports derived from the same ranking curve.

Rows are first aggregated per distinct score, so ties share a curve point and a frequent score is
one row. Spark ML's ``areaUnderPR`` interpolates between points; average precision does not.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    try_divide,
    when,
)

from claimlens.functions.statistics import fixed_point_sum
from claimlens.operators.running import running_totals
from claimlens.schema import LABEL

# The proportion of claims among the rows at or above a curve point.
PRECISION = "try_divide(cum_claims, cum_claims + cum_others)"

# Tolerance for ties in mean average precision when selecting a search's best candidate.
_SAME_MEAN = 1e-9


def class_counts() -> list[Column]:
    """Return aggregates that count a group's positives (``claims``) and negatives (``others``)."""
    return [
        expr(f"count_if({LABEL} = 1) AS claims"),
        expr(f"count_if({LABEL} = 0) AS others"),
    ]


def build_ranking_curve(
    scored_df: DataFrame, groups: Sequence[str], score: str = "score"
) -> DataFrame:
    """Return class counts per group and distinct ``score``, accumulated by descending score."""
    counts = scored_df.groupBy(*groups, col(score).alias("score")).agg(*class_counts())
    return running_totals(counts, groups, [desc("score")], ["claims", "others"])


def average_precision() -> Column:
    """Aggregate a curve to the sum of recall increments times precision; null if it has no claims."""
    return expr(fixed_point_sum(f"try_divide(claims, all_claims) * {PRECISION}"))


def roc_auc() -> Column:
    """Aggregate a curve to the probability that a claim outranks a non-claim; ties count as half."""
    midpoint_tpr = "try_divide(cum_claims - claims / 2, all_claims)"
    return expr(fixed_point_sum(f"try_divide(others, all_others) * {midpoint_tpr}"))


def metric_columns() -> list[Column]:
    """Return curve aggregates: ``n_rows``, ``n_claims``, ``roc_auc`` and ``average_precision``."""
    return [
        expr("zeroifnull(sum(claims + others)) AS n_rows"),
        expr("zeroifnull(sum(claims)) AS n_claims"),
        roc_auc().alias("roc_auc"),
        average_precision().alias("average_precision"),
    ]


def ranking_metrics(
    scored_df: DataFrame,
    groups: Sequence[str],
    score: str = "score",
    claim_above: float = 0.5,
) -> DataFrame:
    """Return each group's ``metric_columns`` and its ``accuracy`` at threshold ``claim_above``."""
    n_correct = when(col("score") > claim_above, col("claims")).otherwise(col("others"))
    accuracy = F.sum(n_correct) / F.sum(col("claims") + col("others"))
    curve = build_ranking_curve(scored_df, groups, score)
    return curve.groupBy(*groups).agg(*metric_columns(), accuracy.alias("accuracy"))


def margin_metrics(scored_df: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compute ``ranking_metrics`` on the raw ``margin`` to avoid ties from sigmoid saturation."""
    return ranking_metrics(scored_df, groups, "margin", claim_above=0.0)


def confusion_by_threshold(
    scored_df: DataFrame, groups: Sequence[str], thresholds_pct: Sequence[int]
) -> DataFrame:
    """Return the confusion matrix at each percentage threshold, flagging scores above it."""
    threshold_exprs = ", ".join(
        f"IF(score > {pct} / 100, {pct}, -1)" for pct in thresholds_pct
    )
    highest_threshold = expr(f"greatest(-1, {threshold_exprs}) AS highest_cut")
    buckets = scored_df.groupBy(*groups, highest_threshold).agg(*class_counts())
    is_flagged = col("highest_cut") >= col("cut_pct")

    def sum_if(condition: Column, name: str) -> Column:
        return F.sum(when(condition, col(name)).otherwise(0))

    tp = sum_if(is_flagged, "claims")
    fp = sum_if(is_flagged, "others")
    fn = sum_if(~is_flagged, "claims")
    tn = sum_if(~is_flagged, "others")
    n_rows = tp + fp + fn + tn
    return (
        buckets.withColumn("cut_pct", explode(lit(list(thresholds_pct))))
        .groupBy(*groups, "cut_pct")
        .agg(
            tp.alias("true_positives"),
            fp.alias("false_positives"),
            fn.alias("false_negatives"),
            tn.alias("true_negatives"),
            ((tp + tn) / n_rows).alias("accuracy"),
            ((tp + fp) / n_rows).alias("flagged_share"),
        )
    )


def decile_lift(scored_df: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Return predicted and observed claim rates by risk decile; tied scores share a decile."""
    n_rows = col("claims") + col("others")
    decile = expr(
        "1 + 10 * (cum_claims + cum_others - claims - others) DIV (all_claims + all_others)"
    )
    deciles = (
        build_ranking_curve(scored_df, groups)
        .groupBy(
            *groups, decile.cast("int").alias("decile"), "all_claims", "all_others"
        )
        .agg(
            F.sum(n_rows).alias("n_rows"),
            F.sum("claims").alias("n_claims"),
            (F.sum(n_rows * col("score")) / F.sum(n_rows)).alias("mean_score"),
            (F.sum("claims") / F.sum(n_rows)).alias("claim_rate"),
            F.max("cum_claims").alias("cum_claims"),
        )
    )
    overall_rate = col("all_claims") / (col("all_claims") + col("all_others"))
    return deciles.withColumns(
        {
            "lift": try_divide("claim_rate", overall_rate),
            "captured_share": try_divide("cum_claims", "all_claims"),
        }
    ).drop("all_claims", "all_others", "cum_claims")


def summarize_candidates(
    scored_df: DataFrame, candidates: DataFrame, n_folds: int
) -> DataFrame:
    """Summarize out-of-fold scores per search and candidate, and flag each search's best candidate.

    Only candidates with an average precision in all ``n_folds`` folds are eligible.
    """
    join_keys = ["search_run_id", "candidate"]
    fold_metrics = ranking_metrics(scored_df, [*join_keys, "fold"])
    summary = (
        candidates.join(fold_metrics, join_keys, "left")
        .groupBy(*join_keys)
        .agg(
            count("average_precision").cast("int").alias("n_folds"),
            avg("average_precision").alias("mean_ap"),
            F.min("average_precision").alias("min_ap"),
            F.max("average_precision").alias("max_ap"),
        )
    )
    search_window = Window.partitionBy("search_run_id")
    eligible_mean = when(col("n_folds") == n_folds, col("mean_ap"))
    flagged_df = summary.withColumn(
        "_leads", F.max(eligible_mean).over(search_window) - eligible_mean <= _SAME_MEAN
    )
    best_candidate = F.min(when(col("_leads"), col("candidate"))).over(search_window)
    return flagged_df.withColumn(
        "is_best", col("candidate").eqNullSafe(best_candidate)
    ).drop("_leads")
