"""Shared pieces of the SQL that states, table by table, what some jobs return.

The statements run on any engine with standard SQL over views named after the
input tables; the tests run them with DuckDB and compare with the jobs.
"""

from __future__ import annotations

from tablewright.spec import EMPLOYEE_SPEC as S

_MARKERS = ", ".join("'" + m.replace("'", "''") + "'" for m in S.markers)

FIELDS = ", ".join(S.columns)


def marked(column: str) -> str:
    """The field, or NULL when it is exactly one of the missing markers."""
    return f"CASE WHEN {column} IN ({_MARKERS}) THEN NULL ELSE {column} END"


# The raw feed with missing markers turned into NULL.
MARKED_FEED = (
    "SELECT load_id, source_file, "
    + ", ".join(f"{marked(c)} AS {c}" for c in S.columns)
    + " FROM hr_feed"
)

# A plain number: optional sign, digits with an optional point (or a point
# and digits), optional exponent, optional white space around it.
PLAIN_NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def number(column: str) -> str:
    return f"CASE WHEN regexp_matches({column}, '{PLAIN_NUMBER}') THEN TRY_CAST(trim({column}) AS DOUBLE) END"


# Leading or trailing Unicode white space, as the white-space property counts
# it: ASCII white space, next line, and the space, line and paragraph separators.
EDGE_SPACE = r"^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$"


def stripped(column: str) -> str:
    return f"regexp_replace({column}, '{EDGE_SPACE}', '', 'g')"


# The wide employee dataset over the published tables, without positions.
WIDE_ROWS = (
    "SELECT CAST(s.employee_id AS INTEGER) AS employee_id, s.name, s.age, d.department_name AS department, "
    "s.date_of_joining, s.years_of_experience, s.country, s.salary, s.performance_rating, "
    "f.total_sales, p.support_rating FROM staff s JOIN dept_dim d ON s.department_id = d.department_id "
    "LEFT JOIN sales_figures f ON f.employee_id = s.employee_id "
    "LEFT JOIN support_scores p ON p.employee_id = s.employee_id"
)


def money(number_sql: str) -> str:
    """Round to cents, half away from zero, on the number's shortest decimal
    text; NULL when the result needs more than ten integer digits."""
    return f"TRY_CAST(round(TRY_CAST(CAST({number_sql} AS VARCHAR) AS DECIMAL(38,10)), 2) AS DECIMAL(12,2))"


# Rows of the raw feed that survive dedup and validation, with their numbers
# repaired: the first row per raw key text, an allowed department, an id and
# a name present; ratings outside 1..5, ages <= 0 and negative salaries NULL.
SURVIVORS = (
    f"WITH m AS ({MARKED_FEED}), f AS (SELECT * FROM m QUALIFY row_number() OVER "
    "(PARTITION BY employee_id ORDER BY load_id) = 1), v AS (SELECT * FROM f WHERE department IN "
    "('Sales', 'Support', 'Marketing') AND employee_id IS NOT NULL AND name IS NOT NULL), n AS ("
    f"SELECT load_id, employee_id, department, {number('age')} AS age, "
    f"{number('years_of_experience')} AS years, {number('salary')} AS salary, "
    f"{number('performance_rating')} AS perf, {number('total_sales')} AS sales, "
    f"{number('support_rating')} AS support FROM v) "
    "SELECT load_id, employee_id AS raw_id, department, "
    "CASE WHEN age > 0 THEN age END AS age, years, CASE WHEN salary >= 0 THEN salary END AS salary, "
    "CASE WHEN perf BETWEEN 1 AND 5 THEN perf END AS perf, sales, "
    "CASE WHEN support BETWEEN 1 AND 5 THEN support END AS support FROM n"
)

# Survivors typed, with the flag of an empty violation list.
TYPED = (
    f"WITH s AS ({SURVIVORS}), t AS (SELECT load_id, raw_id, department, "
    f"TRY_CAST(trunc({number('raw_id')}) AS INTEGER) AS employee_id, age AS age_num, "
    "TRY_CAST(trunc(age) AS INTEGER) AS age, years AS years_num, TRY_CAST(trunc(years) AS INTEGER) AS years, "
    f"salary AS salary_num, {money('salary')} AS salary, sales AS sales_num, {money('sales')} AS sales, "
    "TRY_CAST(trunc(support) AS INTEGER) AS support FROM s) "
    "SELECT *, employee_id IS NOT NULL "
    "AND NOT (age_num IS NOT NULL AND (age IS NULL OR NOT (age > 0 AND age < 100))) "
    "AND NOT (years_num IS NOT NULL AND (years IS NULL OR years < 0)) "
    "AND NOT (salary_num IS NOT NULL AND salary IS NULL) "
    "AND NOT (department = 'Sales' AND sales_num IS NOT NULL AND (sales IS NULL OR sales < 0)) AS accepted FROM t"
)

# The first accepted row per typed key.
WINNERS = (
    f"SELECT * FROM ({TYPED}) WHERE accepted "
    "QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY load_id) = 1"
)
