"""DuckDB SQL equivalents of the ``snapshots`` queries."""

from claimlens.plans.common_sql import FEATURE_NAMES, REFERENCE, SPLIT_POLICIES, scored

_HELD_OUT = f"(SELECT * FROM {SPLIT_POLICIES} WHERE split_name = 'test')"

REFERENCE_SNAPSHOT_JOB = f"""
    SELECT policy_id, {FEATURE_NAMES}, claim_status, prediction AS predicted_claim_status,
        run_id AS model_run_id
    FROM {scored(_HELD_OUT)}"""

REFERENCE_RESCORE = f"""
    SELECT row_index, r.predicted_claim_status AS stored_prediction, probability,
        prediction AS predicted_claim_status, run_id AS model_run_id,
        coalesce(prediction <> r.predicted_claim_status, false) AS changed
    FROM {scored(REFERENCE)} r"""
