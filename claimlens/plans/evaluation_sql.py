"""DuckDB SQL equivalents of the ``evaluation`` queries."""

from claimlens.plans.common_sql import (
    LABELLED_REFERENCE,
    RANKABLE,
    SPLIT_POLICIES,
    ranking_curve_sql,
    metrics,
    scored,
    tree_traversal_ctes,
)

_SCORES = f"(SELECT * FROM run_scores WHERE {RANKABLE})"
_TEST_SCORES = f"(SELECT * FROM {_SCORES} WHERE split_name = 'test')"
_FOLD_SCORES = f"(SELECT * FROM cv_scores WHERE {RANKABLE} AND fold BETWEEN 0 AND 4)"

_METRICS_BY_RUN_AND_SPLIT = (
    f"SELECT * FROM {metrics(_SCORES, 'model_run_id, split_name')}"
)

MODEL_EVALUATION_JOB = f"""
    SELECT model_run_id, split_name || '_' || unnest(['roc', 'aucpr', 'accuracy']) AS metric_name,
        unnest([roc_auc, average_precision, accuracy]) AS metric_value,
        coalesce(n_rows, 0) AS n_rows
    FROM (SELECT DISTINCT model_run_id, unnest(['train', 'test']) AS split_name FROM run_scores)
    LEFT JOIN ({_METRICS_BY_RUN_AND_SPLIT}) USING (model_run_id, split_name)"""

RANKING_CURVES = f"""
    SELECT model_run_id, split_name, s AS threshold, tp AS true_positives, fp AS false_positives,
        tp / (tp + fp) AS precision_value, tp / all_pos AS recall_value,
        fp / all_neg AS false_positive_rate
    FROM {ranking_curve_sql(_SCORES, "model_run_id, split_name")}"""

THRESHOLD_CONFUSION = f"""
    SELECT model_run_id, cut_pct::INT AS cut_pct,
        count(*) FILTER (flagged AND claim_status = 1) AS true_positives,
        count(*) FILTER (flagged AND claim_status = 0) AS false_positives,
        count(*) FILTER (NOT flagged AND claim_status = 1) AS false_negatives,
        count(*) FILTER (NOT flagged AND claim_status = 0) AS true_negatives,
        avg((flagged::INT = claim_status)::INT) AS accuracy, avg(flagged::INT) AS flagged_share
    FROM (SELECT *, score > cut_pct::DOUBLE / 100 AS flagged
          FROM (SELECT *, unnest(range(5, 100, 5)) AS cut_pct FROM {_TEST_SCORES}))
    GROUP BY ALL"""

RISK_DECILE_LIFT = f"""
    SELECT model_run_id, decile, count(*) AS n_rows, sum(claim_status)::BIGINT AS n_claims,
        avg(score) AS mean_score, avg(claim_status) AS claim_rate,
        avg(claim_status) / (nullif(sum(sum(claim_status)) OVER run, 0) / sum(count(*)) OVER run)
            AS lift,
        sum(sum(claim_status)) OVER (run ORDER BY decile)
            / nullif(sum(sum(claim_status)) OVER run, 0) AS captured_share
    FROM (SELECT *, (1 + 10 * (rank() OVER (PARTITION BY model_run_id ORDER BY score DESC) - 1)
                  // count(*) OVER (PARTITION BY model_run_id))::INT AS decile
          FROM {_TEST_SCORES})
    GROUP BY model_run_id, decile WINDOW run AS (PARTITION BY model_run_id)"""

CV_BEST_CANDIDATE = f"""
    WITH summary AS (
        SELECT search_run_id, candidate, count(average_precision)::INT AS n_folds,
            avg(average_precision) AS mean_ap, min(average_precision) AS min_ap,
            max(average_precision) AS max_ap
        FROM (SELECT DISTINCT search_run_id, candidate FROM cv_scores)
        LEFT JOIN {metrics(_FOLD_SCORES, "search_run_id, candidate, fold")}
            USING (search_run_id, candidate)
        GROUP BY ALL),
    winners AS (
        SELECT search_run_id, min(candidate) AS winner
        FROM (SELECT * FROM summary WHERE n_folds = 5
              QUALIFY mean_ap >= max(mean_ap) OVER (PARTITION BY search_run_id) - 1e-9)
        GROUP BY ALL)
    SELECT summary.*, candidate IS NOT DISTINCT FROM winner AS is_best
    FROM summary LEFT JOIN winners USING (search_run_id)"""

METRICS_BY_REGION = (
    f"SELECT * FROM {metrics(scored(SPLIT_POLICIES), 'region_code', 'margin', 0)}"
)

LIVE_ACCURACY_BY_DAY = """
    SELECT score_date, model_run_id, count(*) AS n_predictions, count(claim_status) AS n_labelled,
        count(*) FILTER (predicted_claim_status = 1 AND claim_status = 1) AS true_positives,
        count(*) FILTER (predicted_claim_status = 1 AND claim_status = 0) AS false_positives,
        count(*) FILTER (predicted_claim_status = 0 AND claim_status = 1) AS false_negatives,
        count(*) FILTER (predicted_claim_status = 0 AND claim_status = 0) AS true_negatives,
        avg((predicted_claim_status = claim_status)::INT) AS accuracy
    FROM (SELECT DISTINCT * FROM scoring_log WHERE predicted_claim_status IN (0, 1))
    LEFT JOIN (SELECT * FROM claim_outcomes WHERE claim_status IN (0, 1)
               QUALIFY row_number() OVER (
                   PARTITION BY policy_id ORDER BY reported_at DESC, outcome_id DESC) = 1)
        USING (policy_id)
    GROUP BY ALL"""

BEST_BOOSTING_ROUND = f"""
    {tree_traversal_ctes(LABELLED_REFERENCE, "model_trees")},
    staged AS (
        SELECT model_id, tree_no, claim_status,
            sum(leaf) OVER (PARTITION BY rid, model_id ORDER BY tree_no) AS margin
        FROM leaves JOIN numbered USING (rid)),
    measured AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY model_id ORDER BY tree_no) AS place
        FROM {metrics("staged", "model_id, tree_no", "margin")} WHERE tree_no > 0 AND n_claims > 0),
    watched(model_id, place, best_place, best) AS (
        SELECT model_id, place, place, average_precision FROM measured WHERE place = 1
        UNION ALL
        SELECT m.model_id, m.place,
            CASE WHEN average_precision - best > 1e-9 THEN m.place ELSE best_place END,
            CASE WHEN average_precision - best > 1e-9 THEN average_precision ELSE best END
        FROM watched w JOIN measured m ON m.model_id = w.model_id AND m.place = w.place + 1
        WHERE w.place - best_place < 15)
    SELECT model_id, tree_no AS round_no, average_precision,
        place = max(best_place) OVER (PARTITION BY model_id) AS is_best
    FROM watched JOIN measured USING (model_id, place)"""
