"""DuckDB SQL equivalents of the ``registry`` queries."""

from claimlens.plans.common_sql import (
    LABELLED_REFERENCE,
    metrics,
    is_not_nan,
    scored,
    version,
)

MODEL_PROMOTION_JOB = f"""
    WITH versions AS (
        SELECT * FROM model_versions LEFT JOIN (
            SELECT model_run_id, true AS has_logged,
                CASE WHEN {is_not_nan("metric_value")} THEN metric_value END AS test_aucpr
            FROM run_metrics WHERE metric_name = 'test_aucpr'
            QUALIFY row_number() OVER (
                PARTITION BY model_run_id ORDER BY logged_at DESC, test_aucpr DESC NULLS LAST) = 1
        ) USING (model_run_id)),
    highest AS (
        SELECT * FROM versions QUALIFY row_number() OVER (
            PARTITION BY model_name, current_stage ORDER BY model_version DESC) = 1),
    contests AS (
        SELECT model_name, new.model_run_id AS candidate,
            old.model_run_id IS NULL OR coalesce(new.test_aucpr > old.test_aucpr, false) AS wins,
            new.has_logged AND old.has_logged AS comparable
        FROM (SELECT * FROM highest WHERE current_stage = 'None') new
        LEFT JOIN (SELECT * FROM highest WHERE current_stage = 'Production') old USING (model_name))
    SELECT model_name, model_version, model_run_id, test_aucpr, current_stage AS old_stage,
        CASE WHEN model_run_id = candidate AND wins THEN 'Production'
             WHEN model_run_id = candidate AND comparable THEN 'Archived'
             WHEN current_stage = 'Production' AND wins THEN 'Archived'
             ELSE current_stage END AS new_stage
    FROM versions LEFT JOIN contests USING (model_name)"""

_CHAMPION_CHALLENGER_METRICS = " UNION ALL ".join(
    f"""SELECT '{role}' AS model_role, model_version, model_run_id,
        coalesce(n_rows, 0) AS n_rows, average_precision
    FROM {version(stage)}
    LEFT JOIN {metrics(scored(LABELLED_REFERENCE, stage), "run_id", "margin")}
        ON run_id = model_run_id"""
    for role, stage in (("champion", "Production"), ("challenger", "None"))
)
CHAMPION_CHALLENGER = f"""
    WITH contestants AS MATERIALIZED ({_CHAMPION_CHALLENGER_METRICS})
    SELECT own.*, CASE
        WHEN rival.model_role IS NULL THEN 'Production'
        WHEN own.average_precision > rival.average_precision THEN 'Production'
        WHEN own.average_precision < rival.average_precision THEN 'Archived'
        WHEN own.model_role = 'champion' THEN 'Production' ELSE 'Archived' END AS new_stage
    FROM contestants own LEFT JOIN contestants rival ON own.model_role <> rival.model_role"""

_VERSIONS = (
    "(SELECT *, replace(source_uri, 'models:/', '') AS model_id FROM model_versions)"
)

LATEST_VERSION_PER_STAGE = f"""
    SELECT model_name, current_stage, model_version, model_run_id, model_id,
        count(*) OVER stage AS n_versions,
        (SELECT count(*) FROM model_trees t WHERE t.model_id = v.model_id) AS n_trees
    FROM {_VERSIONS} v WINDOW stage AS (PARTITION BY model_name, current_stage)
    QUALIFY row_number() OVER (stage ORDER BY model_version DESC) = 1"""

PREDICTION_LINEAGE = f"""
    SELECT score_date, model_run_id, count(DISTINCT log_id) AS n_predictions,
        count(DISTINCT policy_id) AS n_policies, model_name, model_version, current_stage, model_id,
        experiment_id || '/models/' || model_id || '/artifacts/' AS artifact_path
    FROM scoring_log LEFT JOIN {_VERSIONS} USING (model_run_id) GROUP BY ALL"""

SERVING_MODEL_AUDIT = f"""
    WITH versions AS (
        SELECT *, row_number() OVER (ORDER BY created_at, model_version, model_run_id) AS turn
        FROM model_versions LEFT JOIN (
            SELECT model_run_id, CASE WHEN {is_not_nan("metric_value")} THEN metric_value END AS ap
            FROM run_metrics WHERE metric_name = 'test_aucpr'
            QUALIFY row_number() OVER (
                PARTITION BY model_run_id ORDER BY logged_at DESC, ap DESC NULLS LAST) = 1
        ) USING (model_run_id) WHERE model_name = 'claims_status_classifier'),
    promoted AS (
        SELECT * FROM versions
        WINDOW earlier AS (ORDER BY turn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        QUALIFY turn = 1 OR (ap > max(ap) OVER earlier AND first(ap) OVER earlier IS NOT NULL)),
    entries AS (
        SELECT *, (SELECT max(turn) FROM promoted WHERE created_at <= scored_at) AS due_turn
        FROM (SELECT DISTINCT * FROM scoring_log))
    SELECT score_date, entries.model_run_id, due.model_run_id AS due_run_id,
        due.model_version AS due_version, count(*) AS n_predictions,
        max(CASE
            WHEN entries.model_run_id NOT IN (SELECT model_run_id FROM model_versions)
                THEN 'unregistered'
            WHEN own.turn = due.turn THEN 'due'
            WHEN own.turn < due.turn THEN 'superseded' ELSE 'not_promoted' END) AS verdict
    FROM entries LEFT JOIN promoted due ON due.turn = due_turn
    LEFT JOIN promoted own ON own.model_run_id = entries.model_run_id GROUP BY ALL"""
