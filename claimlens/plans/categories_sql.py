"""DuckDB SQL equivalents of the ``categories`` queries."""

from claimlens.plans.common_sql import APPLICATIONS, SPLIT_POLICIES, unpivot_sql
from claimlens.schema import CATEGORICALS, FLAGS

CATEGORY_CODES = f"""
    SELECT feature, cat AS category,
        (row_number() OVER (PARTITION BY feature ORDER BY cat) - 1)::INT AS code, count(*) AS n_rows
    FROM {unpivot_sql("policy_book", "1", CATEGORICALS)} WHERE cat IS NOT NULL GROUP BY feature, cat"""

_CODES_BY_NAME = ", ".join(
    f"max(code) FILTER (feature = '{name}') AS {name}" for name in CATEGORICALS
)
ENCODE_APPLICATIONS = f"""
    WITH codes AS ({CATEGORY_CODES})
    SELECT k AS application_id, {_CODES_BY_NAME}
    FROM (SELECT k, a.feature, CASE WHEN cat IS NOT NULL THEN coalesce(
                  code, (SELECT count(*) FROM codes c WHERE c.feature = a.feature))::INT END AS code
          FROM {unpivot_sql("applications", "application_id", CATEGORICALS)} a
          LEFT JOIN codes ON codes.feature = a.feature AND category = cat)
    GROUP BY k"""

UNSEEN_CATEGORIES = f"""
    SELECT feature, cat AS category, count(DISTINCT k.id) AS n_applications,
        min(k.day) AS first_day, max(k.day) AS last_day, count(DISTINCT k.day) AS n_days
    FROM {unpivot_sql(APPLICATIONS, "{'id': application_id, 'day': batch_day}", CATEGORICALS)}
    ANTI JOIN {unpivot_sql("policy_book", "1", CATEGORICALS)} USING (feature, cat)
    WHERE cat IS NOT NULL GROUP BY ALL"""

CLAIM_RATE_BY_CATEGORY = f"""
    SELECT feature, coalesce(cat, CASE num WHEN 1 THEN 'Yes' WHEN 0 THEN 'No' END) AS category,
        count(*) AS n_policies, sum(k)::BIGINT AS n_claims, avg(k) AS claim_rate,
        avg(k) / nullif((SELECT avg(claim_status) FROM {SPLIT_POLICIES}), 0) AS relative_risk
    FROM {unpivot_sql(SPLIT_POLICIES, "claim_status", CATEGORICALS + FLAGS)} GROUP BY feature, category"""
