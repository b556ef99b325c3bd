"""DuckDB SQL equivalents of the ``drift`` queries."""

from claimlens.plans.common_sql import (
    APPLICATIONS,
    REFERENCE,
    unpivot_sql,
    comparison_sql,
    daily_comparison_sql,
    gamma_tail,
    normal_tail,
)
from claimlens.schema import CATEGORICALS, FEATURES, FLAGS, NUMERICS

# The KS p-value uses the theta-function form of the Kolmogorov distribution.
_KS_SCALED_STATISTIC = (
    "(ks * sqrt(n_reference * n_current / (n_reference + n_current)))"
)
_KS_P_VALUE = f"""
    CASE WHEN ks = 0 THEN 1 WHEN {_KS_SCALED_STATISTIC} > 5 THEN 1e-9
         WHEN ks > 0 THEN greatest(1e-9, 1 - sqrt(2 * pi()) / {_KS_SCALED_STATISTIC}
             * list_sum([exp(-pow(i * pi() / {_KS_SCALED_STATISTIC}, 2) / 8) FOR i IN range(1, 200, 2)]))
    END"""
_CHI_SQUARE_P_VALUE = f"""
    CASE WHEN n_reference = 0 OR n_current = 0 THEN NULL WHEN n_unseen > 0 THEN 1e-9
         WHEN n_distinct = 1 THEN 1
         ELSE {gamma_tail("((n_distinct - 1) / 2)", "(chi_square / 2)")} END"""


def distance_or_test_sql(keys: str, drift_stats: str) -> str:
    """Build SQL for the drift method, score and flag, choosing the method by reference size."""
    return f"""
        SELECT {keys}, n_reference, n_distinct, chosen AS method, score,
            coalesce(IF(n_reference > 1000, score >= 0.1, score < 0.05), false) AS drifted
        FROM (SELECT *,
                  CASE WHEN n_reference > 1000 THEN method WHEN n_distinct <= 2 THEN 'z'
                       WHEN continuous THEN 'ks' ELSE 'chi_square' END AS chosen,
                  CASE chosen WHEN 'z' THEN {normal_tail("z")} WHEN 'ks' THEN {_KS_P_VALUE}
                       WHEN 'chi_square' THEN {_CHI_SQUARE_P_VALUE} ELSE distance END AS score
              FROM {drift_stats})"""


MISSING_VALUES_BY_DAY = f"""
    SELECT k AS batch_day, feature, count(*) AS n_rows,
        count(*) - count(num) - count(cat) AS n_missing, n_missing / n_rows AS missing_share,
        reference_share
    FROM {unpivot_sql(APPLICATIONS, "batch_day", FEATURES)}
    LEFT JOIN (SELECT feature, avg((num IS NULL AND cat IS NULL)::INT) AS reference_share
               FROM {unpivot_sql(REFERENCE, "1", FEATURES)} GROUP BY ALL) USING (feature)
    GROUP BY k, feature, reference_share"""

CATEGORICAL_DRIFT = f"""
    SELECT k AS batch_day, feature, distance, drifted,
        top.category AS top_category, top.shift AS top_shift
    FROM {daily_comparison_sql(CATEGORICALS)}"""

NUMERIC_DRIFT = f"""
    SELECT k AS batch_day, feature, n_reference, n_current, area AS raw_distance,
        area / spread AS distance, coalesce(area / spread >= 0.1, false) AS drifted
    FROM {daily_comparison_sql(NUMERICS)}"""

KS_DRIFT_TEST = f"""
    SELECT *, coalesce(p_value < 0.05, false) AS drifted
    FROM (SELECT k AS batch_day, feature, n_reference, n_current, ks AS statistic,
              {_KS_P_VALUE} AS p_value
          FROM {daily_comparison_sql(NUMERICS)})"""

CHI_SQUARE_DRIFT_TEST = f"""
    SELECT *, coalesce(p_value < 0.05, false) AS drifted
    FROM (SELECT k AS batch_day, feature, n_distinct, n_unseen, chi_square AS statistic,
              {_CHI_SQUARE_P_VALUE} AS p_value
          FROM {daily_comparison_sql(CATEGORICALS)})"""

FLAG_PROPORTION_TEST = f"""
    WITH shares AS (
        SELECT *, (reference_share * n + current_share * m) / (n + m) AS pooled
        FROM (SELECT k AS batch_day, feature, avg(num) AS current_share, count(num) AS m
              FROM {unpivot_sql(APPLICATIONS, "batch_day", FLAGS)} GROUP BY ALL)
        LEFT JOIN (SELECT feature, avg(num) AS reference_share, count(num) AS n
                   FROM {unpivot_sql(REFERENCE, "1", FLAGS)} GROUP BY ALL) USING (feature)),
    tested AS (
        SELECT batch_day, feature, reference_share, current_share,
            CASE WHEN pooled IN (0, 1) THEN 0 ELSE (reference_share - current_share)
                / sqrt(pooled * (1 - pooled) * (1 / n + 1 / m)) END AS statistic
        FROM shares)
    SELECT *, coalesce(p_value < 0.05, false) AS drifted
    FROM (SELECT *, {normal_tail("statistic")} AS p_value FROM tested)"""

_SHARED_REGIONS = """
    (SELECT region_code FROM applications INTERSECT SELECT region_code FROM reference_rows)"""
_REGIONAL_INPUTS = [
    unpivot_sql(
        f"(SELECT * FROM {relation} WHERE region_code IN {_SHARED_REGIONS})",
        "region_code",
        [name for name in FEATURES if name != "region_code"],
    )
    for relation in (REFERENCE, APPLICATIONS)
]
REGIONAL_DRIFT_REPORT = distance_or_test_sql(
    "k AS region_code, feature", comparison_sql(*_REGIONAL_INPUTS)
)

_TRAILING_WEEK = f"""(
    SELECT * FROM {APPLICATIONS}
    JOIN (SELECT DISTINCT received_at::DATE AS later_day FROM applications)
        ON later_day - batch_day BETWEEN 1 AND 7)"""
_TRAILING_WEEK_INPUTS = unpivot_sql(_TRAILING_WEEK, "later_day", FEATURES), unpivot_sql(
    APPLICATIONS, "batch_day", FEATURES
)
TRAILING_WEEK_DRIFT = f"""
    SELECT k AS batch_day, feature, n_reference, n_current, distance, drifted
    FROM {comparison_sql(*_TRAILING_WEEK_INPUTS)}"""
