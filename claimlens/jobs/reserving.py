"""Estimate unreported claims with the chain-ladder method."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    datediff,
    explode,
    expr,
    floor,
    greatest,
    lit,
    sequence,
    to_date,
    try_divide,
    when,
)

from claimlens.functions.days import ONE_DAY, DayRange, start_of_week
from claimlens.jobs.training_data import newest_labels
from claimlens.schema import LABEL
from claimlens.sources.scratch import checkpointed
from claimlens.workspace import Workspace


def unreported_claims(workspace: Workspace, cutoff: date) -> DataFrame:
    """Return reported and estimated unreported claims per weekly policy cohort before ``cutoff``.

    Claims in recent cohorts are assumed to develop as older cohorts did at the same age.
    Policies are aggregated to counts by cohort week and reporting lag before the projection.
    """
    before_cutoff = DayRange(last=cutoff - ONE_DAY)
    applications = workspace.applications(before_cutoff).dropna(subset="policy_id")
    cohort_week = start_of_week(F.min("received_at")).alias("cohort_week")
    policies = applications.groupBy("policy_id").agg(cohort_week)
    outcomes = workspace.read("claim_outcomes").filter(
        before_cutoff.covers("reported_at")
    )
    claims = newest_labels(outcomes, "reported_at").filter(col(LABEL) == 1)
    lag = when(
        col(LABEL) == 1, greatest(_weeks_since_cohort(to_date("reported_at")), lit(0))
    )
    age = _weeks_since_cohort(lit(before_cutoff.last)).alias("age_weeks")
    triangle = checkpointed(
        policies.join(claims, "policy_id", "left")
        .groupBy("cohort_week", age, lag.alias("lag"))
        .count()
    )

    cohorts = triangle.groupBy("cohort_week", "age_weeks").agg(
        F.sum("count").alias("n_policies"),
        _count_claims(col("lag").isNotNull()).alias("n_reported"),
    )
    steps = explode(sequence(lit(0), col("age_weeks") - 1))
    grouped_by_step = (
        triangle.filter("age_weeks > 0").withColumn("step", steps).groupBy("step")
    )
    link_ratio = try_divide(
        _count_claims(expr("lag <= step + 1")), _count_claims(expr("lag <= step"))
    )
    link_ratios = [
        ratio or 1.0 for _, ratio in sorted(grouped_by_step.agg(link_ratio).collect())
    ]
    remaining_ratios = F.slice(
        lit([*link_ratios, 1.0]), col("age_weeks") + 1, len(link_ratios) + 1
    )
    factor = aggregate(remaining_ratios, lit(1.0), lambda acc, ratio: acc * ratio)
    return cohorts.withColumns(
        {
            "development_factor": factor,
            "unreported_claims": col("n_reported") * (factor - 1),
        }
    )


def _weeks_since_cohort(day: Column) -> Column:
    return floor(datediff(day, "cohort_week") / 7).cast("int")


def _count_claims(condition: Column) -> Column:
    return F.sum(when(condition, col("count")).otherwise(0))
