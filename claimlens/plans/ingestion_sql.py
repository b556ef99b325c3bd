"""DuckDB SQL equivalents of the ``ingestion`` queries."""

from claimlens.plans.common_sql import (
    APPLICATIONS,
    FEATURE_NAMES,
    FINITE_NUMERICS,
    POLICIES,
    unpivot_sql,
    names,
    string_literals,
    typed_table_sql,
)
from claimlens.schema import FEATURES, FLAGS, NUMERICS, POLICY_COLUMNS, RAW_FEATURES

_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'
_SPLIT_LINES = f"""
    WITH split AS MATERIALIZED (
        SELECT *, CASE WHEN regexp_full_match(line_text, '(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*') THEN [
                CASE WHEN f[1] = '"' THEN replace(f[2:-2], '""', '"') ELSE f END
                FOR f IN regexp_extract_all(line_text || ',', '({_FIELD_PATTERN}),', 1)] END AS fields
        FROM policy_csv_lines WHERE line_text <> ''),
    headers AS (SELECT file_name, fields AS header FROM split WHERE line_no = 1),
    records AS (SELECT * FROM split LEFT JOIN headers USING (file_name) WHERE line_no > 1),
    fields AS MATERIALIZED (
        SELECT *, field NOT IN ('', 'NA', 'N/A', 'NaN', 'null') AS has_value,
            regexp_full_match(field, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
                AND coalesce(isfinite(try_cast(field AS DOUBLE)), false) AS is_number
        FROM (SELECT file_name, line_no, unnest(header) AS column_name, unnest(fields) AS field,
                  generate_subscripts(fields, 1)::INT AS column_no
              FROM records WHERE len(fields) = len(header)))"""

_TYPES = {**dict.fromkeys(NUMERICS, "DOUBLE"), "claim_status": "INT"}
_PIVOTED = ", ".join(
    f"""try_cast(max(field) FILTER (column_name = '{name}' AND has_value)
        AS {_TYPES.get(name, "VARCHAR")}) AS "{name}" """ for name in POLICY_COLUMNS
)
VALIDATED_LINES = f"""
    {_SPLIT_LINES},
    faults AS (
        SELECT file_name, line_no, min({{'rank': rank, 'at': column_no, 'name': column_name}}) AS f
        FROM (SELECT *, CASE
                  WHEN column_name = 'policy_id' AND NOT has_value THEN 1
                  WHEN column_name IN ({string_literals(NUMERICS)}) AND has_value AND NOT is_number THEN 2
                  WHEN column_name IN ({string_literals(FLAGS)}) AND field NOT IN ('Yes', 'No') THEN 3
                  WHEN column_name = 'claim_status' AND has_value AND field NOT IN ('0', '1') THEN 4
                  END AS rank FROM fields)
        WHERE rank IS NOT NULL GROUP BY ALL),
    judged AS (
        SELECT file_name, line_no, line_text, delivered_at, CASE
                WHEN list_sort(header) IS DISTINCT FROM list_sort([{string_literals(POLICY_COLUMNS)}])
                    THEN 'bad_header'
                WHEN len(fields) IS DISTINCT FROM 41 THEN 'malformed'
                ELSE ['no_policy_id', 'bad_number', 'bad_flag', 'bad_label'][f.rank] END AS reason,
            CASE WHEN reason <> 'bad_header' THEN f.name END AS column_name
        FROM records LEFT JOIN faults USING (file_name, line_no)),
    accepted AS (
        SELECT file_name, line_no, delivered_at, {_PIVOTED}
        FROM fields JOIN (SELECT * EXCLUDE (column_name) FROM judged WHERE reason IS NULL)
            USING (file_name, line_no)
        GROUP BY ALL)"""

TYPED_POLICIES = f"SELECT {names(POLICY_COLUMNS)} FROM {POLICIES} WHERE is_valid"

_INVALID_VALUE_PREDICATES = {
    **dict.fromkeys(POLICY_COLUMNS, "{} = ''"),
    **dict.fromkeys(NUMERICS, "NOT isfinite({})"),
    **dict.fromkeys(FLAGS, "{} NOT IN ('Yes', 'No')"),
    "claim_status": "{} NOT IN (0, 1)",
}
POLICY_VALUE_CHECK = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS n_rows,
        count(*) - count("{name}") AS n_null,
        count(*) FILTER ({predicate.format(names([name]))}) AS n_bad FROM {table}"""
    for table in ("policy_book", "applications")
    for name, predicate in _INVALID_VALUE_PREDICATES.items()
    if (table, name) != ("applications", "claim_status")
)

COLUMN_PROFILE = f"""
    SELECT feature,
        CASE WHEN feature IN ({string_literals(NUMERICS)}) THEN 'numeric'
             WHEN feature IN ({string_literals(FLAGS)}) THEN 'flag' ELSE 'categorical' END AS column_role,
        count(num) + count(cat) AS n_present, count(k) - n_present AS n_missing,
        count(DISTINCT num) + count(DISTINCT cat) AS n_distinct, min(num) AS min_value,
        max(num) AS max_value, avg(num) AS mean_value, stddev_pop(num) AS std_value
    FROM (SELECT unnest([{string_literals(FEATURES)}]) AS feature)
    LEFT JOIN {unpivot_sql(POLICIES, "1", FEATURES)} USING (feature) GROUP BY feature"""

CSV_HEADER_CHECK = f"""
    {_SPLIT_LINES},
    files AS (
        SELECT file_name, n_lines, coalesce(header, []) AS found,
            [{string_literals(POLICY_COLUMNS)}] AS wanted
        FROM (SELECT file_name, count(*) FILTER (line_no > 1 AND line_text <> '') AS n_lines
              FROM policy_csv_lines GROUP BY ALL)
        LEFT JOIN headers USING (file_name))
    SELECT *, len(absent_columns) + len(extra_columns) + len(doubled_columns) = 0 AS header_ok
    FROM (
        SELECT file_name, n_lines,
            list_sort([c FOR c IN wanted IF NOT list_contains(found, c)]) AS absent_columns,
            list_sort([c FOR c IN list_distinct(found) IF NOT list_contains(wanted, c)])
                AS extra_columns,
            list_sort([c FOR c IN list_distinct(found) IF len([d FOR d IN found IF d = c]) > 1])
                AS doubled_columns
        FROM files)"""

CSV_COLUMN_ROLES = f"""
    {_SPLIT_LINES}
    SELECT file_name, column_no, column_name, count(*) FILTER (has_value) AS n_values,
        count(*) FILTER (is_number) AS n_numbers,
        CASE WHEN column_name = 'policy_id' THEN 'id' WHEN column_name = 'claim_status' THEN 'label'
             WHEN starts_with(column_name, 'is_') THEN 'flag'
             WHEN n_values = n_numbers THEN 'numeric' ELSE 'categorical' END AS column_role
    FROM (SELECT file_name, generate_subscripts(header, 1)::INT AS column_no,
              unnest(header) AS column_name FROM headers)
    LEFT JOIN fields USING (file_name, column_no, column_name)
    GROUP BY file_name, column_no, column_name"""

CSV_REJECTED_LINES = f"""
    {VALIDATED_LINES}
    SELECT file_name, line_no, reason, column_name, line_text
    FROM judged WHERE reason IS NOT NULL"""

POLICY_CSV_INGEST_JOB = f"""
    {VALIDATED_LINES} SELECT file_name, line_no, {names(POLICY_COLUMNS)} FROM {typed_table_sql("accepted")}"""

_RAW_POLICY = f"policy_id, {names(list(RAW_FEATURES))}, claim_status"
POLICY_UPSERT = f"""
    {VALIDATED_LINES}
    SELECT {_RAW_POLICY}, policy_date,
        CASE WHEN in_book THEN 'replaced' ELSE 'inserted' END AS change_kind
    FROM accepted
    LEFT JOIN (SELECT policy_id, policy_date, true AS in_book FROM policy_book) USING (policy_id)
    QUALIFY row_number() OVER (
        PARTITION BY policy_id ORDER BY delivered_at DESC, file_name DESC, line_no DESC) = 1
    UNION ALL
    SELECT {_RAW_POLICY}, policy_date, 'kept'
    FROM (SELECT * REPLACE ({FINITE_NUMERICS}) FROM policy_book)
    ANTI JOIN accepted USING (policy_id)"""

TRAINING_SET_AS_OF = f"""
    WITH applied AS (
        SELECT policy_id, 'application' AS origin, {FEATURE_NAMES}, claim_status
        FROM (SELECT * FROM {APPLICATIONS} WHERE received_at < '2025-08-01'
              QUALIFY row_number() OVER (
                  PARTITION BY policy_id ORDER BY received_at DESC, application_id DESC) = 1)
        JOIN (SELECT * FROM claim_outcomes
              WHERE reported_at < '2025-08-01' AND claim_status IN (0, 1)
              QUALIFY row_number() OVER (
                  PARTITION BY policy_id ORDER BY reported_at DESC, outcome_id DESC) = 1)
            USING (policy_id)
        WHERE is_valid)
    SELECT * FROM applied
    UNION ALL
    SELECT policy_id, 'book', {FEATURE_NAMES}, claim_status
    FROM {POLICIES} ANTI JOIN applied USING (policy_id)
    WHERE is_valid AND claim_status IN (0, 1) AND policy_date < '2025-08-01'"""
