"""DuckDB SQL equivalents of the ``sampling`` queries."""

from claimlens.plans.common_sql import (
    SPLIT_POLICIES,
    unpivot_sql,
    comparison_sql,
    names,
)
from claimlens.schema import FEATURES, LABEL, QUICK_FEATURES

TRAIN_TEST_SPLIT = (
    f"SELECT policy_id, claim_status, draw_no, split_name FROM {SPLIT_POLICIES}"
)

STRATIFIED_FOLDS = f"""
    SELECT policy_id, claim_status,
        ((row_number() OVER (PARTITION BY claim_status ORDER BY draw_no) - 1) % 5)::INT AS fold
    FROM {SPLIT_POLICIES} WHERE split_name = 'train'"""

QUICK_SAMPLE = f"""
    SELECT policy_id, draw_no, {names(QUICK_FEATURES)}, claim_status
    FROM {SPLIT_POLICIES} WHERE draw_no <= 10000"""

DAILY_MONITORING_SAMPLE = """
    SELECT application_id, batch_day, day_index,
        row_number() OVER (PARTITION BY batch_day
            ORDER BY md5(day_index || '|' || application_id), application_id)::INT AS draw_no,
        policy_id
    FROM (SELECT DISTINCT application_id, policy_id, received_at::DATE AS batch_day,
              (received_at::DATE - DATE '2025-07-01')::INT AS day_index FROM applications)
    QUALIFY draw_no <= 1000"""

_TRAIN_CELLS, _TEST_CELLS = (
    unpivot_sql(
        f"(SELECT * FROM {SPLIT_POLICIES} WHERE split_name = '{split_name}')",
        "1",
        (*FEATURES, LABEL),
    )
    for split_name in ("train", "test")
)
SPLIT_BALANCE_CHECK = f"""
    SELECT feature AS column_name, n_reference AS n_train, n_current AS n_test,
        method, distance, drifted
    FROM {comparison_sql(_TRAIN_CELLS, _TEST_CELLS)}"""
