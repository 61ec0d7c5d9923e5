"""DuckDB SQL for the standard loads: common table expressions shared by the other ``*_sql`` modules."""

CREATED_AT_TEXT = """(
    strftime(make_timestamp(epoch_us(created_at)), '%Y-%m-%d %H:%M:%S')
    || CASE WHEN epoch_us(created_at) % 1000000 = 0 THEN ''
            ELSE strftime(make_timestamp(epoch_us(created_at)), '.%f') END
    || '+00:00')"""

VISIT_LINE = f"'  #' || id || '  ' || message || '  (' || {CREATED_AT_TEXT} || ')'"

LOAD_TIME = "TIMESTAMPTZ '2025-04-01 00:00:00+00'"

LAST_USER_ID = "(SELECT coalesce(max(id), 0) FROM stored_users)"

INVALID_NAME_OR_EMAIL = """(
    full_name IS NULL OR email IS NULL
    OR regexp_matches(substr(full_name, 121), '[^ ]') OR regexp_matches(substr(email, 121), '[^ ]'))"""

RUNS = """
runs AS (
    SELECT *, row_number() OVER (ORDER BY ord) AS nth
    FROM (SELECT DISTINCT * FROM visit_runs WHERE host IS NOT NULL))"""

NEW_VISITS = f"""{RUNS},
new_visits AS (
    SELECT ord, nth + (SELECT coalesce(max(id), 0) FROM stored_visits) AS id,
           'Hello from container ' || host AS message, received_at AS created_at
    FROM runs)"""

OFFERS = f"""
offers AS (
    SELECT ord, batch_id, substr(full_name, 1, 120) AS full_name, substr(email, 1, 120) AS email,
           try_cast(age AS INTEGER) AS age, received_at, invalid,
           bool_or(invalid) OVER (PARTITION BY batch_id) AS rejected,
           min(received_at) OVER (PARTITION BY batch_id) AS created_at
    FROM (SELECT DISTINCT *,
                 {INVALID_NAME_OR_EMAIL} OR coalesce(age NOT BETWEEN -2147483648 AND 2147483647, false) AS invalid
          FROM user_offers))"""

_ID_ASSIGNMENT_CTES = f"""
drawn AS (
    SELECT *, {LAST_USER_ID} + row_number() OVER (ORDER BY ord) AS id,
           email IN (SELECT email FROM stored_users) AS stored,
           row_number() OVER (PARTITION BY email ORDER BY ord) = 1 AS is_first
    FROM admitted),
new_users AS (SELECT * FROM drawn WHERE is_first AND NOT stored),
registry AS (
    SELECT id, full_name, email, age, created_at FROM stored_users
    UNION ALL
    SELECT id, full_name, email, age, created_at FROM new_users)"""

LOAD_BY_BATCH = f"{OFFERS}, admitted AS (SELECT * FROM offers WHERE NOT rejected), {_ID_ASSIGNMENT_CTES}"

LOAD_BY_ROW = f"{OFFERS}, admitted AS (SELECT * FROM offers WHERE NOT invalid), {_ID_ASSIGNMENT_CTES}"
