"""DuckDB SQL fragments shared by several queries.

They deliberately use simple implementations (single windows, recursive tree traversal, textbook
formulas) so that they verify the Spark plans independently instead of duplicating their logic.
"""

from collections.abc import Sequence

from claimlens.schema import CATEGORICALS, FEATURES, FLAGS, NUMERICS


def names(columns: Sequence[str]) -> str:
    """Return a comma-separated list of quoted column names."""
    return ", ".join(f'"{name}"' for name in columns)


def string_literals(values: Sequence[str]) -> str:
    """Return a comma-separated list of SQL string literals."""
    return ", ".join(f"'{value}'" for value in values)


def is_not_nan(name: str) -> str:
    """Build a predicate that excludes NaN by casting the column to a string.

    DuckDB optimizes away numeric NaN checks when Parquet statistics omit NaN.
    """
    return f""""{name}"::VARCHAR NOT LIKE '%nan'"""


def finite_or_null(name: str) -> str:
    """Build an expression that replaces non-finite values with null."""
    return f'CASE WHEN isfinite("{name}") AND {is_not_nan(name)} THEN "{name}" END'


FINITE_NUMERICS = ", ".join(f'{finite_or_null(name)} AS "{name}"' for name in NUMERICS)
FEATURE_NAMES = names(FEATURES)
RANKABLE = f"claim_status IN (0, 1) AND score BETWEEN 0 AND 1 AND {is_not_nan('score')}"


def typed_table_sql(
    table: str, yes_literal: str = "'Yes'", no_literal: str = "'No'"
) -> str:
    """Build SQL that nulls non-finite numerics, encodes flags as 1 or 0 and adds ``is_valid``."""
    flag_exprs = ", ".join(
        f"(CASE {name} WHEN {yes_literal} THEN 1 WHEN {no_literal} THEN 0 END)::SMALLINT AS {name}"
        for name in FLAGS
    )
    is_valid = " AND ".join(f"{name} IS NOT NULL" for name in FLAGS)
    return f"""(
        SELECT *, {is_valid} AS is_valid
        FROM (SELECT * REPLACE ({FINITE_NUMERICS}, {flag_exprs}) FROM {table}))"""


POLICIES = typed_table_sql("policy_book")
APPLICATIONS = typed_table_sql(
    "(SELECT *, received_at::DATE AS batch_day FROM applications)"
)
REFERENCE = typed_table_sql("reference_rows", "1", "0")
LABELLED_REFERENCE = (
    f"(SELECT * FROM {REFERENCE} WHERE is_valid AND claim_status IN (0, 1))"
)
SPLIT_POLICIES = f"""(
    SELECT *, CASE WHEN 5 * (draw_no - 1) < count(*) OVER () THEN 'test' ELSE 'train' END
        AS split_name
    FROM (SELECT *, row_number() OVER (ORDER BY md5('42|' || policy_id), policy_id) AS draw_no
          FROM {POLICIES} WHERE is_valid AND claim_status IN (0, 1)))"""


def version(stage: str) -> str:
    """Build SQL that selects the classifier's latest version in ``stage``."""
    return f"""(
        SELECT *, replace(source_uri, 'models:/', '') AS model_id FROM model_versions
        WHERE model_name = 'claims_status_classifier' AND current_stage = '{stage}'
        ORDER BY model_version DESC LIMIT 1)"""


def unpivot_sql(relation: str, key: str, columns: Sequence[str]) -> str:
    """Build SQL that unpivots normalized rows into ``k`` (from ``key``), ``feature`` and value."""
    structs = ", ".join(
        (
            f"{{'feature': '{name}', 'num': NULL::DOUBLE, 'cat': \"{name}\"}}"
            if name in CATEGORICALS
            else f"{{'feature': '{name}', 'num': \"{name}\"::DOUBLE, 'cat': NULL::VARCHAR}}"
        )
        for name in columns
    )
    return (
        f"(SELECT {key} AS k, unnest([{structs}], recursive := true) FROM {relation})"
    )


def tree_traversal_ctes(relation: str, trees: str) -> str:
    """Build CTEs that give each row a ``rid`` (``numbered``) and find its tree ``leaves``."""
    return f"""
        WITH RECURSIVE
        numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS rid FROM {relation}),
        inputs AS MATERIALIZED {unpivot_sql("numbered", "rid", FEATURES)},
        nodes AS MATERIALIZED (
            SELECT model_id, tree_no, n.* FROM (SELECT *, unnest(nodes) AS n FROM {trees})),
        path(rid, model_id, tree_no, node) AS (
            SELECT rid, model_id, tree_no, 0 FROM numbered, {trees} WHERE is_valid
            UNION ALL
            SELECT rid, model_id, tree_no,
                CASE WHEN num IS NULL AND cat IS NULL THEN missing_node
                     WHEN num < threshold OR list_contains(categories, cat) THEN yes_node
                     ELSE no_node END
            FROM path JOIN nodes USING (model_id, tree_no, node)
            JOIN inputs ON inputs.k = rid AND inputs.feature = nodes.feature
            WHERE leaf IS NULL),
        leaves AS (
            SELECT rid, model_id, tree_no, leaf
            FROM path JOIN nodes USING (model_id, tree_no, node) WHERE leaf IS NOT NULL)"""


def scored(relation: str, stage: str = "Production") -> str:
    """Build SQL that scores normalized rows with the latest model in ``stage``.

    Adds ``margin``, ``probability``, ``prediction`` and ``run_id``.
    """
    trees = f"(SELECT * FROM model_trees SEMI JOIN {version(stage)} USING (model_id))"
    return f"""(
        {tree_traversal_ctes(relation, trees)}
        SELECT numbered.* EXCLUDE (rid), margin, 1 / (1 + exp(-margin)) AS probability,
            (margin > 0)::INT AS prediction, (SELECT model_run_id FROM {version(stage)}) AS run_id
        FROM numbered
        LEFT JOIN (SELECT rid, sum(leaf) AS margin FROM leaves GROUP BY rid) USING (rid))"""


def ranking_curve_sql(relation: str, group_keys: str, score: str = "score") -> str:
    """Build SQL for the class counts per distinct score ``s``, with running and group totals."""
    return f"""(
        SELECT *, sum(pos) OVER down::BIGINT AS tp, sum(neg) OVER down::BIGINT AS fp,
            nullif(sum(pos) OVER whole, 0)::BIGINT AS all_pos,
            nullif(sum(neg) OVER whole, 0)::BIGINT AS all_neg
        FROM (SELECT {group_keys}, {score} AS s, sum(claim_status) AS pos, sum(1 - claim_status) AS neg
              FROM {relation} GROUP BY ALL)
        WINDOW whole AS (PARTITION BY {group_keys}), down AS (PARTITION BY {group_keys} ORDER BY s DESC))"""


def metrics(
    relation: str, group_keys: str, score: str = "score", threshold: float = 0.5
) -> str:
    """Build SQL for each group's counts, ``roc_auc``, ``average_precision`` and ``accuracy``."""
    return f"""(
        SELECT {group_keys}, sum(pos + neg)::BIGINT AS n_rows, sum(pos)::BIGINT AS n_claims,
            sum(pos * (all_neg - fp + neg / 2) / all_pos / all_neg) AS roc_auc,
            sum(pos / all_pos * tp / (tp + fp)) AS average_precision,
            sum(CASE WHEN s > {threshold} THEN pos ELSE neg END) / sum(pos + neg) AS accuracy
        FROM {ranking_curve_sql(relation, group_keys, score)} GROUP BY ALL)"""


def comparison_sql(unpivoted_reference: str, unpivoted_current: str) -> str:
    """Build SQL for all drift statistics and the applicable distance per ``k`` and ``feature``."""
    return f"""(
        WITH counted AS (
            SELECT k, feature, num, cat,
                count(*) FILTER (is_ref AND coalesce(cat, num::VARCHAR) IS NOT NULL) AS a,
                count(*) FILTER (NOT is_ref AND coalesce(cat, num::VARCHAR) IS NOT NULL) AS b
            FROM (SELECT *, true AS is_ref FROM {unpivoted_reference}
                  UNION ALL SELECT *, false FROM {unpivoted_current})
            GROUP BY ALL),
        totalled AS (
            SELECT *, nullif(sum(a) OVER whole, 0) AS n, nullif(sum(b) OVER whole, 0) AS m,
                sum(a * num) OVER whole AS mass,
                sum(a) OVER up AS a_up, sum(b) OVER up AS b_up, lead(num) OVER up - num AS stride
            FROM counted
            WINDOW whole AS (PARTITION BY k, feature),
                up AS (PARTITION BY k, feature ORDER BY num)),
        shared AS (
            SELECT *, a / n AS p, b / m AS q, (a + b) / (n + m) AS pooled,
                abs(a_up / n - b_up / m) AS gap
            FROM totalled),
        measured AS (
            SELECT k, feature, sum(a)::BIGINT AS n_reference, sum(b)::BIGINT AS n_current,
                count(*) FILTER (a + b > 0) AS n_distinct,
                count(*) FILTER (a = 0 AND b > 0) AS n_unseen,
                sum(gap * coalesce(stride, 0)) AS area,
                greatest(sqrt(sum(p * pow(num - mass / n, 2))), 0.001) AS spread,
                sqrt(abs(sum(
                    CASE WHEN p = 0 THEN 0 * q ELSE p * ln(2 * p / (p + q)) END
                    + CASE WHEN q = 0 THEN 0 * p ELSE q * ln(2 * q / (p + q)) END)) / 2) AS js,
                max(gap) AS ks,
                sum(pow(b - p * m, 2) / nullif(p * m, 0)) AS chi_square_of_seen,
                max(CASE WHEN pooled IN (0, 1) THEN 0
                    ELSE abs(p - q) / sqrt(pooled * (1 - pooled) * (1 / n + 1 / m)) END) AS z,
                first({{'category': cat, 'shift': q - p}} ORDER BY abs(b * n - a * m) DESC, cat)
                    FILTER (p + q > 0) AS top
            FROM shared GROUP BY ALL)
        SELECT *, feature IN ({string_literals(NUMERICS)}) AND n_distinct > 5 AS continuous,
            CASE WHEN n_unseen = 0 THEN chi_square_of_seen END AS chi_square,
            CASE WHEN continuous THEN 'wasserstein' ELSE 'jensen_shannon' END AS method,
            CASE WHEN continuous THEN area / spread ELSE js END AS distance,
            coalesce(distance >= 0.1, false) AS drifted
        FROM measured)"""


def daily_comparison_sql(
    columns: Sequence[str], reference: str = REFERENCE, current: str = APPLICATIONS
) -> str:
    """Build ``comparison_sql`` for each ``batch_day`` (as ``k``) against the full reference."""
    reference_per_day = (
        "(SELECT * FROM ref_rows, (SELECT DISTINCT batch_day FROM day_rows))"
    )
    inputs = unpivot_sql(reference_per_day, "batch_day", columns), unpivot_sql(
        "day_rows", "batch_day", columns
    )
    return f"""(
        WITH ref_rows AS MATERIALIZED {reference}, day_rows AS MATERIALIZED {current}
        SELECT * FROM {comparison_sql(*inputs)})"""


def gamma_tail(shape: str, x: str) -> str:
    """Build SQL for the gamma upper-tail probability, clamped to a minimum of 1e-9.

    Computed as one minus the series expansion of the regularized lower incomplete gamma function.
    """
    term = f"exp(({shape} + i) * ln({x}) - {x} - lgamma({shape} + i + 1))"
    return f"""
        CASE WHEN {x} = 0 THEN 1 WHEN {x} > 3 * {shape} + 50 THEN 1e-9
             WHEN {x} > 0 THEN greatest(1 - list_sum([{term} FOR i IN range(1000)]), 1e-9) END"""


def normal_tail(z: str) -> str:
    """Build SQL for the two-sided normal p-value.

    This equals the chi-square upper tail of z squared with one degree of freedom.
    """
    return gamma_tail("0.5", f"({z} * {z} / 2)")


def binary_js_distance(p: str, q: str) -> str:
    """Build SQL for the Jensen-Shannon distance between Bernoulli distributions, using entropy."""

    def entropy(probability: str) -> str:
        formula = f"-({probability}) * ln({probability}) - (1 - ({probability})) * ln(1 - ({probability}))"
        return f"(CASE WHEN ({probability}) IN (0, 1) THEN 0 ELSE {formula} END)"

    return (
        f"sqrt(abs({entropy(f'({p} + {q}) / 2')} - ({entropy(p)} + {entropy(q)}) / 2))"
    )
