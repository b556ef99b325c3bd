"""Evaluation metrics for models and logged predictions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, try_divide, when

from claimlens.functions.values import is_binary, is_rankable
from claimlens.jobs.evaluation import evaluate_runs
from claimlens.jobs.training_data import newest_labels
from claimlens.models.importance import permutation_scores
from claimlens.models.logistic import recalibrate
from claimlens.models.scoring import predict_margin
from claimlens.models.stopping import precision_on, watch
from claimlens.operators import ranking
from claimlens.operators.bootstrap import bootstrap_gain_interval
from claimlens.operators.cleaning import labelled_rows
from claimlens.operators.sampling import TEST, side
from claimlens.schema import LABEL, PREDICTION
from claimlens.session import map_in_parallel
from claimlens.settings import DEFAULTS
from claimlens.sources.inputs import read_table, records_to_dataframe
from claimlens.workspace import Workspace

# A boosting round must improve on the best score by more than this to become the new best.
_LEAST_GAIN = 1e-9
_MODELS_AT_ONCE = 8

_ROUND_SCORES = {
    "model_id": "string",
    "round_no": "bigint",
    "average_precision": "double",
    "is_best": "boolean",
}


def model_evaluation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC AUC, average precision and accuracy on each run's train and test splits."""
    workspace = Workspace.scratch(spark, data_dir)
    return evaluate_runs(workspace, workspace.read("run_scores"))


def ranking_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full ROC and precision-recall curves for each run and split."""
    group_cols = ["model_run_id", "split_name"]
    return ranking.build_ranking_curve(
        _read_valid_scores(spark, data_dir), group_cols
    ).select(
        *group_cols,
        col("score").alias("threshold"),
        col("cum_claims").alias("true_positives"),
        col("cum_others").alias("false_positives"),
        expr(ranking.PRECISION).alias("precision_value"),
        try_divide("cum_claims", "all_claims").alias("recall_value"),
        try_divide("cum_others", "all_others").alias("false_positive_rate"),
    )


def threshold_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion matrices on each run's test split for thresholds from 5% to 95%."""
    scores = side(_read_valid_scores(spark, data_dir), TEST)
    return ranking.confusion_by_threshold(scores, ["model_run_id"], range(5, 100, 5))


def risk_decile_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed claim rates by risk decile on each run's test split."""
    return ranking.decile_lift(
        side(_read_valid_scores(spark, data_dir), TEST), ["model_run_id"]
    )


def score_recalibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic recalibration on each run's test split and report its expected claims."""
    return recalibrate(side(_read_valid_scores(spark, data_dir), TEST))


def cv_best_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each candidate's average precision across folds and flag the best per search."""
    scores = read_table(spark, data_dir, "cv_scores")
    valid_scores = scores.filter(
        is_rankable() & col("fold").between(0, DEFAULTS.n_folds - 1)
    )
    candidates = scores.select("search_run_id", "candidate").distinct()
    return ranking.summarize_candidates(valid_scores, candidates, DEFAULTS.n_folds)


def metrics_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the production model's ranking metrics on the policy history by region."""
    workspace = Workspace.scratch(spark, data_dir)
    scored = workspace.production_model().score(labelled_rows(workspace.policy_book()))
    return ranking.margin_metrics(scored, ["region_code"])


def live_accuracy_by_day(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute daily accuracy and confusion counts per run from the outcomes reported so far."""
    group_cols = ["score_date", "model_run_id"]
    # Pre-aggregate by policy to limit join skew: even a hot key has only a few rows per day.
    predictions = (
        Workspace.for_query(spark, data_dir, output_dir)
        .scoring_log()
        .filter(is_binary(PREDICTION))
        .groupBy(*group_cols, "policy_id", PREDICTION)
        .agg(count_distinct("log_id").alias("n"))
    )
    labels = newest_labels(read_table(spark, data_dir, "claim_outcomes"))

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("n")).otherwise(0))

    def count_outcome(prediction: int, label: int) -> Column:
        return count_where((col(PREDICTION) == prediction) & (col(LABEL) == label))

    n_labelled = count_where(col(LABEL).isNotNull())
    return (
        predictions.join(labels, "policy_id", "left")
        .groupBy(*group_cols)
        .agg(
            F.sum("n").alias("n_predictions"),
            n_labelled.alias("n_labelled"),
            count_outcome(1, 1).alias("true_positives"),
            count_outcome(1, 0).alias("false_positives"),
            count_outcome(0, 1).alias("false_negatives"),
            count_outcome(0, 0).alias("true_negatives"),
            try_divide(count_outcome(1, 1) + count_outcome(0, 0), n_labelled).alias(
                "accuracy"
            ),
        )
    )


def best_boosting_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored model's average precision per boosting round until early stopping."""
    workspace = Workspace.scratch(spark, data_dir)
    registry = workspace.registry
    rows = labelled_rows(workspace.read("reference_rows"))

    def evaluate_rounds(model_id: str) -> list[dict]:
        trees = registry.load_model(model_id).trees.items()
        progress = watch(trees, precision_on(rows), DEFAULTS.patience, _LEAST_GAIN)
        return [
            dict(
                zip(
                    _ROUND_SCORES,
                    (model_id, round_no, score, round_no == progress.best_round),
                )
            )
            for round_no, score in progress.scores.items()
            if score is not None
        ]

    model_ids = [
        row.model_id for row in registry.trees().select("model_id").distinct().collect()
    ]
    results = map_in_parallel(spark, evaluate_rounds, model_ids, _MODELS_AT_ONCE)
    return records_to_dataframe(
        spark, (row for result in results for row in result), _ROUND_SCORES
    )


def bootstrap_promotion_interval(
    spark: SparkSession, data_dir: str, n_resamples: int = 200
) -> DataFrame:
    """Estimate the challenger's average precision gain with a bootstrap confidence interval."""
    workspace = Workspace.scratch(spark, data_dir)
    rows = labelled_rows(workspace.read("reference_rows"))
    champion = workspace.production_model()
    challenger = workspace.registry.challenger(DEFAULTS.model_name)
    scored = rows.select(
        "row_index",
        LABEL,
        predict_margin(rows, champion.trees).alias("champion"),
        predict_margin(rows, challenger.trees).alias("challenger"),
    )
    return bootstrap_gain_interval(scored, "row_index", n_resamples, DEFAULTS.seed)


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of average precision the production model retains per permuted feature."""
    workspace = Workspace.scratch(spark, data_dir)
    model = workspace.production_model()
    rows = labelled_rows(workspace.read("reference_rows"))
    return permutation_scores(rows, model.trees, list(model.features))


def _read_valid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_scores").filter(is_rankable())
