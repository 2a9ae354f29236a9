"""Reference SQL for the intake parsing jobs over the landing table ``intake_lines``.

It states the parsing rules directly (earliest delivery per file, data lines only, quote-aware comma split,
trimmed fields, 15 fields with integer numbers) so tests can compare the Spark jobs with DuckDB.
"""

from __future__ import annotations

# Census fields of a landed line, in header order; the numeric ones must be integers within int range.
_FIELDS = (
    "age", "workclass", "fnlwgt", "education", "education_num", "marital_status", "occupation",
    "relationship", "race", "sex", "capital_gain", "capital_loss", "hours_per_week", "native_country", "label",
)
_NUMERIC = ("age", "fnlwgt", "education_num", "capital_gain", "capital_loss", "hours_per_week")
_INDEXED = ("workclass", "education", "marital_status", "occupation", "relationship", "race", "sex", "native_country")

_numbers_ok = " AND ".join(
    f"(coalesce(regexp_matches(f[{_FIELDS.index(c) + 1}], '^[+-]?[0-9]+$'), false)"
    f" AND TRY_CAST(f[{_FIELDS.index(c) + 1}] AS INTEGER) IS NOT NULL)"
    for c in _NUMERIC
)

PARSED_INTAKE_CTE = f"""
first_delivery AS (SELECT file_name, min(arrived_at) AS arrived_at FROM intake_lines GROUP BY file_name),
delivered AS (
  SELECT l.*, regexp_replace(l.line, '\\r$', '') AS text
  FROM intake_lines l JOIN first_delivery d ON l.file_name = d.file_name AND l.arrived_at = d.arrived_at
),
data_lines AS (SELECT * FROM delivered WHERE line_no <> 1 AND text <> '' AND NOT starts_with(text, '#')),
split AS (
  SELECT *, regexp_extract_all(',' || text, ',(\\s*"(?:[^"]|"")*"\\s*|[^,]*)', 1) AS raw FROM data_lines
),
cleaned AS (
  SELECT *, list_transform(raw, lambda x: nullif(trim(CASE
      WHEN starts_with(trim(x), '"') AND ends_with(trim(x), '"') AND length(trim(x)) >= 2
      THEN replace(substr(trim(x), 2, length(trim(x)) - 2), '""', '"')
      ELSE trim(x) END), '')) AS f
  FROM split
),
parsed AS (
  SELECT *, CASE WHEN len(raw) <> 15 THEN 'field_count'
                 WHEN NOT ({_numbers_ok}) THEN 'bad_number' END AS reason
  FROM cleaned
)"""

_typed = ",\n       ".join(
    f"CAST(f[{i + 1}] AS INTEGER) AS {c}" if c in _NUMERIC
    else f"nullif(regexp_replace(f[{i + 1}], '\\.$', ''), '') AS {c}" if c == "label"
    else f"f[{i + 1}] AS {c}"
    for i, c in enumerate(_FIELDS)
)

INTAKE_RECORDS_SQL = f"""
WITH {PARSED_INTAKE_CTE}
SELECT file_name, line_no, office_code, collected_on, CAST(arrived_at AS TIMESTAMP) AS arrived_at,
       {_typed}
FROM parsed WHERE reason IS NULL
"""

INTAKE_QUARANTINE_SQL = f"""
WITH {PARSED_INTAKE_CTE}
SELECT file_name, line_no, office_code, reason, line FROM parsed WHERE reason IS NOT NULL
"""

_stack_records = "\n  UNION ALL ".join(f"SELECT file_name, '{c}' AS column_name, {c} AS value FROM records" for c in _INDEXED)
_stack_train = "\n  UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS value FROM census_train" for c in _INDEXED)

INTAKE_UNSEEN_VALUES_SQL = f"""
WITH records AS ({INTAKE_RECORDS_SQL}),
record_values AS (
  {_stack_records}
),
train_values AS (
  {_stack_train}
)
SELECT column_name, value, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT file_name) AS BIGINT) AS n_files
FROM record_values r
WHERE value IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM train_values t WHERE t.column_name = r.column_name AND t.value = r.value)
GROUP BY column_name, value
"""
