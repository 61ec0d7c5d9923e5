"""DuckDB SQL for the results of :mod:`rollbook.plans.identity`."""

from rollbook.plans.stores_sql import OFFERS

# DuckDB lowercases each character independently, which differs from Unicode's rules for final sigma and dotted I.
EMAIL_VARIANT_GROUPS = """
SELECT *, min(id) OVER (PARTITION BY folded_email) AS keeper_id, count(*) OVER (PARTITION BY folded_email) AS group_size
FROM (SELECT id, email, lower(trim(email, ' ')) AS folded_email FROM stored_users)
QUALIFY group_size > 1"""

USER_VERSIONS = f"""
WITH {OFFERS},
entries AS (
    SELECT email, NULL AS ord, full_name, age FROM stored_users QUALIFY id = min(id) OVER (PARTITION BY email)
    UNION ALL
    SELECT email, ord, full_name, age FROM offers WHERE NOT rejected),
marked AS (
    SELECT *, full_name IS DISTINCT FROM lag(full_name) OVER line OR age IS DISTINCT FROM lag(age) OVER line AS opens
    FROM entries WINDOW line AS (PARTITION BY email ORDER BY ord NULLS FIRST)),
versions AS (
    SELECT email, version_no, full_name, age, min(ord) FILTER (opens) AS from_ord, count(ord) AS offers
    FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY email ORDER BY ord NULLS FIRST) AS version_no
          FROM marked)
    GROUP BY ALL)
SELECT email, version_no, full_name, age, from_ord,
       lead(from_ord) OVER (PARTITION BY email ORDER BY version_no) AS to_ord, versions.offers
FROM versions"""
