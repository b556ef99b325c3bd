"""Application scoring jobs, scoring log checks and business reports based on the scores."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    get,
    greatest,
    lit,
    map_entries,
    map_filter,
    map_values,
    posexplode,
    sequence,
    sort_array,
    sqrt,
    struct,
    to_date,
    transform,
    trunc,
    when,
)

from claimlens.functions.values import is_binary, sigmoid
from claimlens.jobs import scoring
from claimlens.jobs.reserving import unreported_claims
from claimlens.models.scoring import predict_margin
from claimlens.operators.cleaning import valid_rows
from claimlens.operators.newest import get_latest_per_key
from claimlens.operators.running import numbered
from claimlens.schema import PREDICTION
from claimlens.workspace import Workspace

# A feature's contribution to the margin must exceed this threshold to count as a reason.
# Contributions are compared to nine decimals, with ties broken by feature name.
_LEAST_REASON = 1e-6
_REASON_DECIMALS = 9


def nightly_scoring_job(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Score all valid applications and return the predictions from the dated CSV output."""
    return scoring.score_nights(
        Workspace.scratch(spark, data_dir, strict=strict)
    ).select(
        "application_id",
        "policy_id",
        "score_date",
        "output_name",
        "probability",
        PREDICTION,
        "model_run_id",
    )


def sampled_scoring_job(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Score a deterministic sample of policies and return the rows from today's CSV output."""
    return scoring.score_sample(
        Workspace.scratch(spark, data_dir, strict=strict), date.today()
    )


def scoring_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one prediction per application, backfilling those missing from the scoring log."""
    return scoring.catch_up(Workspace.scratch(spark, data_dir))


def rescore_after_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the logged predictions the production model would keep or flip, by date and run."""
    old = col("old_prediction")
    new = col(PREDICTION)
    return (
        scoring.rescore(Workspace.scratch(spark, data_dir))
        .groupBy("score_date", "old_run_id")
        .agg(
            count("*").alias("n_applications"),
            count_if(old == new).alias("n_same"),
            count_if((old == 0) & (new == 1)).alias("n_to_claim"),
            count_if((old == 1) & (new == 0)).alias("n_to_no_claim"),
            count_if(new.isNull() | ~is_binary("old_prediction")).alias(
                "n_incomparable"
            ),
        )
    )


def latest_prediction_per_policy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each policy's latest valid prediction and whether its prediction ever changed."""
    output_fields = ["application_id", "scored_at", "model_run_id", PREDICTION]
    log_entry = struct(
        "scored_at", "log_id", "application_id", "model_run_id", PREDICTION
    )
    return (
        Workspace.for_query(spark, data_dir, output_dir)
        .scoring_log()
        .filter(col("policy_id").isNotNull() & is_binary(PREDICTION))
        .drop("score_date")
        .distinct()
        .groupBy("policy_id")
        .agg(
            F.max(log_entry).alias("newest"),
            count("*").alias("n_predictions"),
            (F.min(PREDICTION) < F.max(PREDICTION)).alias("changed"),
        )
        .select(
            "policy_id",
            *(f"newest.{name}" for name in output_fields),
            "n_predictions",
            "changed",
        )
    )


def scoring_completeness_check(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report missing, incomplete and duplicate scoring of applications for each calendar day."""
    workspace = Workspace.for_query(spark, data_dir, output_dir)
    applications = workspace.applications(day_column="score_date")
    log_summary = (
        workspace.scoring_log()
        .groupBy("application_id")
        .agg(
            (F.min("log_id") < F.max("log_id")).alias("again"),
            (count(PREDICTION) == 0).alias("null_only"),
        )
    )
    daily_counts = (
        applications.groupBy("application_id")
        .agg(F.min("score_date").alias("score_date"))
        .join(log_summary, "application_id", "left")
        .groupBy("score_date")
        .agg(
            count("*").alias("n_applications"),
            count("again").alias("n_logged"),
            count_if("again").alias("n_logged_again"),
            count_if("null_only").alias("n_null_only"),
        )
    )
    date_range = applications.select(
        sequence(F.min("score_date"), F.max("score_date")).alias("days")
    )
    calendar = date_range.select(explode("days").alias("score_date"))
    status = (
        when(col("n_applications") == 0, "no_input")
        .when(col("n_logged") == 0, "missing")
        .when(col("n_logged") == col("n_applications"), "complete")
        .otherwise("incomplete")
    )
    return (
        calendar.join(daily_counts, "score_date", "left")
        .fillna(0)
        .withColumn("day_status", status)
    )


def shadow_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the challenger and production models' predictions and probabilities by day."""
    workspace = Workspace.scratch(spark, data_dir)
    applications = valid_rows(workspace.applications())
    challenger_model = workspace.registry.challenger(workspace.settings.model_name)
    margins = applications.select(
        "batch_day",
        predict_margin(applications, workspace.production_model().trees).alias(
            "champion"
        ),
        predict_margin(applications, challenger_model.trees).alias("challenger"),
    )
    champion_pred = col("champion") > 0
    challenger_pred = col("challenger") > 0
    probability_diff = F.abs(sigmoid(col("champion")) - sigmoid(col("challenger")))
    return margins.groupBy("batch_day").agg(
        count("*").alias("n_rows"),
        count_if(champion_pred & challenger_pred).alias("n_both"),
        count_if(champion_pred & ~challenger_pred).alias("n_champion_only"),
        count_if(~champion_pred & challenger_pred).alias("n_challenger_only"),
        (count_if(champion_pred == challenger_pred) / count("*")).alias("agreement"),
        avg(probability_diff).alias("mean_gap"),
        F.max(probability_diff).alias("max_gap"),
    )


def riskiest_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's applications with a predicted claim, ranked by risk for review."""
    workspace = Workspace.scratch(spark, data_dir)
    columns = ["application_id", "batch_day", "policy_id", "probability"]
    applications = valid_rows(workspace.applications())
    scored = workspace.production_model().score(applications).select(*columns, "margin")
    high_risk = scored.filter(col("margin") > 0).distinct()
    ranked = numbered(
        high_risk, "risk_rank", ["batch_day"], [desc("margin"), "application_id"]
    )
    n_scored = count_distinct("application_id").alias("n_scored")
    # One row per calendar day, so it is safe to broadcast.
    daily_counts = applications.groupBy("batch_day").agg(n_scored)
    return ranked.join(broadcast(daily_counts), "batch_day").select(
        *columns, "risk_rank", "n_scored"
    )


def expected_claims_reserve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate new-business claims by month and region, for all and for model-accepted policies."""
    workspace = Workspace.scratch(spark, data_dir)
    applications = workspace.read("applications").filter(col("policy_id").isNotNull())
    order_by = ["received_at", "application_id"]
    scored = workspace.production_model().score(valid_rows(applications))
    latest_scores = get_latest_per_key(
        scored.select("policy_id", *order_by, "region_code", "margin"),
        ["policy_id"],
        order_by,
    )
    probability = sigmoid(col("margin"))
    is_accepted = col("margin") <= 0
    month = trunc(to_date("received_at"), "month").alias("month_start")
    return latest_scores.groupBy(month, "region_code").agg(
        count("*").alias("n_policies"),
        F.sum(probability).alias("expected_claims"),
        sqrt(F.sum(probability * (1 - probability))).alias("claims_std"),
        count_if(is_accepted).alias("n_accepted"),
        F.sum(when(is_accepted, probability).otherwise(0.0)).alias("accepted_claims"),
    )


def unreported_claims_reserve(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 8, 18)
) -> DataFrame:
    """Estimate unreported claims for each week's new business, using data before ``cutoff``."""
    return unreported_claims(Workspace.scratch(spark, data_dir), cutoff)


def prediction_reasons_job(
    spark: SparkSession, data_dir: str, n_reasons: int = 3
) -> DataFrame:
    """Store all contributions and return each valid application's top risk-increasing features."""

    def to_sortable_struct(entry: Column) -> Column:
        sort_key = -F.round(entry["value"], _REASON_DECIMALS)
        return struct(
            sort_key,
            entry["key"].alias("feature"),
            entry["value"].alias("contribution"),
        )

    # Rounding is expensive, so filter first: a contribution two rounding units below the
    # nth largest cannot tie with it.
    nth_largest = get(sort_array(map_values("contributions"), asc=False), n_reasons - 1)
    threshold = greatest(nth_largest - 2 * 10.0**-_REASON_DECIMALS, lit(_LEAST_REASON))
    candidates = map_entries(
        map_filter("contributions", lambda _, value: value > col("bar"))
    )
    reasons = F.slice(
        sort_array(transform(candidates, to_sortable_struct)), 1, n_reasons
    )
    explanations = scoring.explain_predictions(Workspace.scratch(spark, data_dir))
    explanations = explanations.withColumn("bar", threshold)
    return explanations.select(
        "*", posexplode(reasons).alias("place", "reason")
    ).selectExpr(
        "application_id",
        "place + 1 AS reason_rank",
        "reason.feature",
        "reason.contribution",
        "margin",
        "base_margin",
    )
