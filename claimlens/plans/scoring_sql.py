"""DuckDB SQL equivalents of the ``scoring`` queries."""

from claimlens.plans.common_sql import APPLICATIONS, FEATURE_NAMES, POLICIES, scored

SCORED_DISTINCT_APPLICATIONS = scored(f"(SELECT DISTINCT * FROM {APPLICATIONS})")

_LATEST_PER_APPLICATION = """
    QUALIFY row_number() OVER (
        PARTITION BY application_id ORDER BY scored_at DESC, log_id DESC) = 1"""
_SAMPLE = f"""(
    SELECT * FROM {POLICIES} WHERE is_valid
    ORDER BY md5('42|' || policy_id), policy_id LIMIT 1000)"""

NIGHTLY_SCORING_JOB = f"""
    SELECT application_id, policy_id, batch_day AS score_date,
        'scored_dataset_' || strftime(batch_day, '%Y_%m_%d') AS output_name, probability,
        prediction AS predicted_claim_status, run_id AS model_run_id
    FROM {scored(APPLICATIONS)} WHERE is_valid"""

SAMPLED_SCORING_JOB = f"""
    SELECT policy_id, {FEATURE_NAMES}, prediction AS predicted_claim_status, run_id AS model_run_id
    FROM {scored(_SAMPLE)}"""

SCORING_CATCH_UP = f"""
    SELECT application_id, batch_day AS score_date,
        coalesce(predicted_claim_status, prediction) AS predicted_claim_status,
        coalesce(model_run_id, CASE WHEN is_valid THEN run_id END) AS model_run_id,
        CASE WHEN log_id IS NOT NULL THEN 'logged' WHEN is_valid THEN 'scored' ELSE 'rejected' END
            AS origin
    FROM {SCORED_DISTINCT_APPLICATIONS}
    LEFT JOIN (SELECT * FROM scoring_log WHERE predicted_claim_status IN (0, 1)
               {_LATEST_PER_APPLICATION}) USING (application_id)"""

RESCORE_AFTER_PROMOTION = f"""
    SELECT score_date, model_run_id AS old_run_id, count(*) AS n_applications,
        count(*) FILTER (predicted_claim_status = prediction) AS n_same,
        count(*) FILTER (predicted_claim_status = 0 AND prediction = 1) AS n_to_claim,
        count(*) FILTER (predicted_claim_status = 1 AND prediction = 0) AS n_to_no_claim,
        n_applications - n_same - n_to_claim - n_to_no_claim AS n_incomparable
    FROM {SCORED_DISTINCT_APPLICATIONS}
    JOIN (SELECT * FROM scoring_log {_LATEST_PER_APPLICATION}) USING (application_id)
    GROUP BY score_date, model_run_id"""

LATEST_PREDICTION_PER_POLICY = """
    SELECT policy_id, application_id, scored_at, model_run_id, predicted_claim_status,
        count(*) OVER policy AS n_predictions,
        count(DISTINCT predicted_claim_status) OVER policy = 2 AS changed
    FROM (SELECT DISTINCT * FROM scoring_log
          WHERE policy_id IS NOT NULL AND predicted_claim_status IN (0, 1))
    WINDOW policy AS (PARTITION BY policy_id)
    QUALIFY row_number() OVER (policy ORDER BY scored_at DESC, log_id DESC) = 1"""

SCORING_COMPLETENESS_CHECK = """
    SELECT score_date, count(application_id) AS n_applications, count(n_entries) AS n_logged,
        count(*) FILTER (n_entries > 1) AS n_logged_again,
        count(*) FILTER (n_real = 0) AS n_null_only,
        CASE WHEN n_applications = 0 THEN 'no_input' WHEN n_logged = 0 THEN 'missing'
             WHEN n_logged = n_applications THEN 'complete' ELSE 'incomplete' END AS day_status
    FROM (SELECT unnest(generate_series(min(received_at)::DATE, max(received_at)::DATE,
              INTERVAL 1 DAY))::DATE AS score_date FROM applications)
    LEFT JOIN (SELECT DISTINCT application_id, received_at::DATE AS score_date FROM applications)
        USING (score_date)
    LEFT JOIN (SELECT application_id, count(DISTINCT log_id) AS n_entries,
                   count(predicted_claim_status) AS n_real FROM scoring_log GROUP BY ALL)
        USING (application_id)
    GROUP BY score_date"""

_VALID_APPLICATIONS = f"(SELECT * FROM {APPLICATIONS} WHERE is_valid)"
_WITH_CHAMPION = f"""(
    SELECT * EXCLUDE (margin, probability, prediction, run_id),
        probability AS champion_probability, prediction AS champion FROM {scored(_VALID_APPLICATIONS)})"""
SHADOW_SCORING = f"""
    SELECT batch_day, count(*) AS n_rows, count(*) FILTER (champion + prediction = 2) AS n_both,
        count(*) FILTER (champion > prediction) AS n_champion_only,
        count(*) FILTER (champion < prediction) AS n_challenger_only,
        avg((champion = prediction)::INT) AS agreement,
        avg(abs(probability - champion_probability)) AS mean_gap,
        max(abs(probability - champion_probability)) AS max_gap
    FROM {scored(_WITH_CHAMPION, "None")} GROUP BY ALL"""

RISKIEST_APPLICATIONS = f"""
    SELECT application_id, batch_day, policy_id, probability,
        row_number() OVER (PARTITION BY batch_day ORDER BY margin DESC, application_id)
            AS risk_rank,
        count(*) OVER (PARTITION BY batch_day) AS n_scored
    FROM {SCORED_DISTINCT_APPLICATIONS} WHERE is_valid QUALIFY prediction = 1"""

EXPECTED_CLAIMS_RESERVE = f"""
    SELECT date_trunc('month', received_at)::DATE AS month_start, region_code,
        count(*) AS n_policies, sum(probability) AS expected_claims,
        sqrt(sum(probability * (1 - probability))) AS claims_std,
        count(*) FILTER (prediction = 0) AS n_accepted,
        sum(probability * (1 - prediction)) AS accepted_claims
    FROM (SELECT * FROM {scored(_VALID_APPLICATIONS)} WHERE policy_id IS NOT NULL
          QUALIFY row_number() OVER (
              PARTITION BY policy_id ORDER BY received_at DESC, application_id DESC) = 1)
    GROUP BY ALL"""
