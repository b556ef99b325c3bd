"""DuckDB SQL equivalents of the ``monitoring`` queries."""

from claimlens.plans.common_sql import (
    APPLICATIONS,
    REFERENCE,
    daily_comparison_sql,
    finite_or_null,
    scored,
)
from claimlens.plans.drift_sql import distance_or_test_sql
from claimlens.plans.sampling_sql import DAILY_MONITORING_SAMPLE
from claimlens.schema import FEATURES, PREDICTION

_RESCORED_REFERENCE = (
    f"(SELECT * REPLACE (prediction AS {PREDICTION}) FROM {scored(REFERENCE)})"
)
_SAMPLED = f"""(
    SELECT DISTINCT * FROM {APPLICATIONS}
    SEMI JOIN ({DAILY_MONITORING_SAMPLE}) USING (application_id))"""


def _drift_metrics_ctes(applications: str) -> str:
    report = daily_comparison_sql(
        (*FEATURES, PREDICTION), _RESCORED_REFERENCE, "(FROM predicted)"
    )
    return f"""
        WITH predicted AS MATERIALIZED (
            SELECT *, prediction AS {PREDICTION} FROM {scored(applications)}),
        report AS {report},
        days AS MATERIALIZED (
            SELECT k::TIMESTAMP AS metric_ts,
                max(distance) FILTER (feature = '{PREDICTION}') AS prediction_drift,
                (count(*) FILTER (drifted))::INT AS num_drifted_columns, share_missing_values
            FROM report
            JOIN (SELECT batch_day AS k, avg((prediction IS NULL)::INT) AS share_missing_values
                  FROM predicted GROUP BY ALL) USING (k)
            GROUP BY ALL)"""


_UNTIL_FIRST_RETRAIN = """
    SELECT *, coalesce(prediction_drift >= 0.5, false) AS retrain FROM days d
    WHERE NOT EXISTS (
        SELECT 1 FROM days e WHERE e.metric_ts < d.metric_ts AND e.prediction_drift >= 0.5)"""

DRIFT_REPORT_BY_COLUMN = f"""
    {_drift_metrics_ctes(APPLICATIONS)}
    SELECT k AS batch_day, feature AS column_name, n_distinct, method, distance, drifted
    FROM report"""

ADAPTIVE_DRIFT_REPORT = _drift_metrics_ctes(APPLICATIONS) + distance_or_test_sql(
    "k AS batch_day, feature AS column_name", "report"
)

MONITORING_BACKFILL_JOB = _drift_metrics_ctes(APPLICATIONS) + _UNTIL_FIRST_RETRAIN

SAMPLED_MONITORING_JOB = _drift_metrics_ctes(_SAMPLED) + _UNTIL_FIRST_RETRAIN

DRIFT_TABLE_UPSERT = f"""
    {_drift_metrics_ctes(APPLICATIONS)}
    SELECT *, 'computed' AS origin FROM days
    UNION ALL
    SELECT *, 'kept' FROM drift_log
    WHERE metric_ts::DATE NOT IN (SELECT metric_ts::DATE FROM days)"""

RETRAIN_GATE_DAYS = f"""
    SELECT *, NOT coalesce(bool_or(gated) OVER (
        ORDER BY batch_day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS kept
    FROM (SELECT *, coalesce(prediction_drift >= 0.5, false) AS gated
          FROM (SELECT metric_ts::DATE AS batch_day,
                    max({finite_or_null("prediction_drift")}) AS prediction_drift
                FROM drift_log GROUP BY ALL))"""

_PANEL = "FROM drift_log GROUP BY metric_ts ORDER BY metric_ts LIMIT 50"

PANEL_PREDICTION_DRIFT = f"""
    SELECT metric_ts, avg({finite_or_null("prediction_drift")}) AS avg_prediction_drift {_PANEL}"""

PANEL_DRIFTED_COLUMNS = f"""
    SELECT drifted_columns, count(*) AS n_timestamps
    FROM (SELECT floor(avg(num_drifted_columns))::INT AS drifted_columns {_PANEL})
    WHERE drifted_columns IS NOT NULL GROUP BY ALL"""

PANEL_MISSING_SHARE = f"""
    SELECT *
    FROM (SELECT metric_ts, sum({finite_or_null("share_missing_values")}) AS share_missing_values {_PANEL})
    WHERE share_missing_values IS NOT NULL ORDER BY metric_ts DESC LIMIT 1"""
