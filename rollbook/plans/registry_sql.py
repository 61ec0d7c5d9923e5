"""DuckDB SQL for the results of :mod:`rollbook.plans.registry`."""

from rollbook.plans.stores_sql import (
    LAST_USER_ID,
    LOAD_BY_BATCH,
    LOAD_BY_ROW,
    LOAD_TIME,
)

REGISTRY_LISTING = f"""
WITH {LOAD_BY_BATCH}
SELECT row_number() OVER (ORDER BY id) AS position, * FROM registry"""

RERUN_STAGES = f"""
WITH {LOAD_BY_BATCH},
figures AS (
    SELECT {LAST_USER_ID} AS start, (SELECT count(*) FROM drawn) AS draws, (SELECT count(*) FROM new_users) AS added,
           count(*) AS total, coalesce(max(id), 0) AS highest,
           1 - count(*) FILTER (email = 'newcomer@late.invalid') AS newcomers
    FROM registry)
SELECT 'first' AS stage, draws AS ids_drawn, added AS inserted, total AS total_users, highest AS highest_id,
       start + draws AS last_id_drawn
FROM figures
UNION ALL
SELECT 'rerun', draws, 0, total, highest, start + 2 * draws FROM figures
UNION ALL
SELECT 'newcomer', 1, newcomers, total + newcomers, if(newcomers = 1, start + 2 * draws + 1, highest),
       start + 2 * draws + 1
FROM figures"""

USERS_INSERTED_SKIPPING_INVALID = f"""
WITH {LOAD_BY_ROW}
SELECT id, full_name, email, age, {LOAD_TIME} AS created_at, ord FROM new_users"""

UPSERTED_REGISTRY = f"""
WITH {LOAD_BY_BATCH},
latest AS (SELECT * FROM drawn QUALIFY row_number() OVER (PARTITION BY email ORDER BY ord DESC) = 1)
SELECT r.id, coalesce(l.full_name, r.full_name) AS full_name, email, if(l.ord IS NULL, r.age, l.age) AS age,
       r.created_at,
       CASE WHEN email IN (SELECT email FROM new_users) THEN 'inserted'
            WHEN l.ord IS NOT NULL AND (l.full_name <> r.full_name OR l.age IS DISTINCT FROM r.age) THEN 'updated'
            ELSE 'unchanged' END AS action
FROM registry r LEFT JOIN latest l USING (email)"""

REGISTRY_WITH_ARRIVALS = f"""
WITH {LOAD_BY_BATCH}
SELECT email, id, full_name, age, NULL::BIGINT AS ord FROM stored_users
UNION ALL
SELECT email, id, full_name, age, ord FROM new_users"""

# Concurrent clients may commit in any order, so only the emails and their candidate offers are deterministic.
REGISTERED_EMAILS = f"WITH {LOAD_BY_BATCH} SELECT email FROM registry"

ADMITTED_OFFERS = (
    f"WITH {LOAD_BY_BATCH} SELECT full_name, email, age, created_at, ord FROM admitted"
)

SIGNUP_OUTCOMES = f"""
WITH user_offers AS (SELECT * FROM signup_offers), {LOAD_BY_BATCH}
SELECT ord, CASE WHEN offers.rejected THEN 'rejected' WHEN id IS NULL THEN 'skipped' ELSE 'inserted' END AS status,
       id, stored.full_name, stored.email, stored.age, stored.created_at, (SELECT count(*) FROM registry) AS total_users
FROM offers LEFT JOIN new_users AS stored USING (ord)"""
