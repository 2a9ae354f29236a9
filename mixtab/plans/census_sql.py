"""Reference SQL for the census vocabulary and encoding jobs, over tables registered under their names.

Each statement states what a job returns in plain SQL (count, rank, join to the vocabulary, offset by
block), independently of the Spark ML stages the jobs run; tests run them in DuckDB and compare.
"""

from __future__ import annotations

# Indexed categorical columns, in export order.
_INDEXED = ("workclass", "education", "marital_status", "occupation", "relationship", "race", "sex", "native_country")
# One-hot blocks of the parity layout, in assembly order (sex is indexed but not assembled).
_PARITY_BLOCKS = ("workclass", "education", "marital_status", "occupation", "relationship", "race", "native_country")
# Numeric slots of the parity layout, in assembly order.
_PARITY_NUMERIC = ("age", "fnlwgt", "education_num", "education_num", "capital_loss", "hours_per_week")


def _stack(table: str, columns, extra: str = "") -> str:
    return "\n  UNION ALL ".join(
        f"SELECT {extra}'{c}' AS column_name, {c} AS value FROM {table}" for c in columns
    )


_VOCAB_CTE = f"""
stacked AS (
  {_stack('census_train', _INDEXED)}
),
counts AS (
  SELECT column_name, value, count(*) AS n_rows FROM stacked WHERE value IS NOT NULL GROUP BY column_name, value
),
vocab AS (
  SELECT column_name, value, n_rows,
         CAST(row_number() OVER (PARTITION BY column_name ORDER BY n_rows DESC, value) - 1 AS INTEGER) AS idx,
         count(*) OVER (PARTITION BY column_name) AS k
  FROM counts
)"""

VOCABULARY_SQL = f"""
WITH {_VOCAB_CTE}
SELECT column_name, value, idx, CAST(n_rows AS BIGINT) AS n_rows FROM vocab
"""

LABEL_INDEX_SQL = """
WITH counts AS (SELECT label, count(*) AS n_rows FROM census_train GROUP BY label)
SELECT label, CAST(row_number() OVER (ORDER BY n_rows DESC, label) - 1 AS INTEGER) AS idx,
       CAST(n_rows AS BIGINT) AS n_rows
FROM counts
"""

UNSEEN_TEST_VALUES_SQL = f"""
WITH test_values AS (
  {_stack('census_test', _INDEXED)}
),
train_values AS (
  {_stack('census_train', _INDEXED)}
)
SELECT column_name, value, CAST(count(*) AS BIGINT) AS n_test_rows
FROM test_values t
WHERE value IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM train_values r WHERE r.column_name = t.column_name AND r.value = t.value)
GROUP BY column_name, value
"""


def _clean(c: str) -> str:
    trimmed = f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
    return f"CASE WHEN {trimmed} = '?' THEN NULL ELSE {trimmed} END AS {c}"


_TEXT = ("workclass", "education", "marital_status", "occupation", "relationship", "race", "sex", "native_country")
_ALL = ("row_id", "age", "workclass", "fnlwgt", "education", "education_num", "marital_status", "occupation",
        "relationship", "race", "sex", "capital_gain", "capital_loss", "hours_per_week", "native_country", "label")

CLEANED_CENSUS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{src}' AS source, " + ", ".join(_clean(c) if c in _TEXT else c for c in _ALL) + f" FROM census_{src}"
    for src in ("train", "test")
)

# Offsets of the parity one-hot blocks: numeric slots first, then K-1 slots per block in order.
_OFFSETS_CTE = """
blocks AS (
  SELECT column_name, k, position FROM (
    SELECT DISTINCT column_name, k FROM vocab
  ) JOIN (VALUES {values}) AS b(name, position) ON column_name = name
),
offsets AS (
  SELECT column_name, k, {n_numeric} + coalesce(sum(k - 1) OVER (ORDER BY position ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS offset_
  FROM blocks
)""".format(
    values=", ".join(f"('{c}', {i})" for i, c in enumerate(_PARITY_BLOCKS)), n_numeric=len(_PARITY_NUMERIC)
)

ONE_HOT_SLOTS_SQL = f"""
WITH {_VOCAB_CTE},
rows_ AS (
  {_stack('census_train', _INDEXED, extra='row_id, ')}
)
SELECT r.row_id, r.column_name, v.idx AS slot, CAST(1.0 AS DOUBLE) AS value
FROM rows_ r JOIN vocab v ON r.column_name = v.column_name AND r.value = v.value
WHERE v.idx < v.k - 1
"""


def _encoded_rows(table: str, source: str | None, skip_unseen: bool) -> str:
    src = f"'{source}' AS source, " if source else ""
    numeric = "\n  UNION ALL ".join(
        f"SELECT {src}row_id, {i} AS slot, CAST({c} AS DOUBLE) AS value FROM kept WHERE {c} <> 0"
        for i, c in enumerate(_PARITY_NUMERIC)
    )
    keep = (
        " AND ".join(
            f"EXISTS (SELECT 1 FROM vocab v WHERE v.column_name = '{c}' AND v.value = t.{c})" for c in _INDEXED
        )
        if skip_unseen
        else "TRUE"
    )
    return f"""
kept AS (SELECT * FROM {table} t WHERE {keep}),
kept_stacked AS (
  {_stack('kept', _PARITY_BLOCKS, extra='row_id, ')}
),
slots AS (
  {numeric}
  UNION ALL
  SELECT {src}s.row_id, CAST(o.offset_ + v.idx AS INTEGER) AS slot, CAST(1.0 AS DOUBLE) AS value
  FROM kept_stacked s JOIN vocab v ON s.column_name = v.column_name AND s.value = v.value
  JOIN offsets o ON o.column_name = s.column_name
  WHERE v.idx < v.k - 1
)"""


PARITY_TRAIN_SLOTS_SQL = f"""
WITH {_VOCAB_CTE}, {_OFFSETS_CTE}, {_encoded_rows('census_train', None, False)}
SELECT row_id, CAST(slot AS INTEGER) AS slot, value FROM slots
"""

PARITY_TEST_SLOTS_SQL = f"""
WITH {_VOCAB_CTE}, {_OFFSETS_CTE}, {_encoded_rows('census_test', None, True)}
SELECT row_id, CAST(slot AS INTEGER) AS slot, value FROM slots
"""

PARITY_SLOTS_BOTH_SQL = f"""
WITH {_VOCAB_CTE}, {_OFFSETS_CTE},
train_part AS (
  WITH {_encoded_rows('census_train', 'train', False).strip()}
  SELECT * FROM slots
),
test_part AS (
  WITH {_encoded_rows('census_test', 'test', True).strip()}
  SELECT * FROM slots
)
SELECT source, row_id, CAST(slot AS INTEGER) AS slot, value FROM train_part
UNION ALL
SELECT source, row_id, CAST(slot AS INTEGER) AS slot, value FROM test_part
"""

SAVED_VOCABULARY_SQL = f"""
WITH {_VOCAB_CTE},
labels AS (SELECT label, count(*) AS n_rows FROM census_train GROUP BY label)
SELECT column_name, value, idx FROM vocab
UNION ALL
SELECT 'label' AS column_name, label AS value,
       CAST(row_number() OVER (ORDER BY n_rows DESC, label) - 1 AS INTEGER) AS idx
FROM labels
"""
