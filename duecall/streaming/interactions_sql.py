"""DuckDB batch queries equivalent to the final outputs of the interaction streams."""

from duecall.plans.common_sql import (
    AS_OF,
    CALLS_CTE,
    DOCUMENT_KEY,
    IS_REACHED,
    campaign_list_ctes,
    extract_digits,
)

STREAM_INTERACTION_INGEST_SQL = f"""
SELECT DISTINCT document, result_id, event_ts, {DOCUMENT_KEY} AS document_key,
       CAST(event_ts AS DATE) AS event_date
FROM interactions WHERE event_ts IS NOT NULL
"""

STREAM_SUPPRESSION_LIST_SQL = f"""
SELECT {DOCUMENT_KEY} AS document_key, event_ts AS last_event_ts, result_id AS last_result_id,
       event_ts + INTERVAL 7 DAY AS suppressed_until, suppressed_until >= {AS_OF} AS is_suppressed
FROM interactions WHERE {IS_REACHED} AND event_ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY document_key ORDER BY event_ts DESC, result_id DESC) = 1
"""

STREAM_LIST_REMOVALS_SQL = f"""
WITH {campaign_list_ctes(seen=f"logged_ts <= {AS_OF}")},
triggers AS (
    SELECT {DOCUMENT_KEY} AS document_key, min(logged_ts) AS first_logged_ts FROM interactions
    WHERE {IS_REACHED} AND logged_ts > {AS_OF} AND event_ts >= {AS_OF} - INTERVAL 7 DAY GROUP BY ALL)
SELECT campanha, document, count(*) AS row_count, first_logged_ts
FROM list_rows JOIN triggers ON document_key IS NOT DISTINCT FROM {extract_digits("document")}
GROUP BY ALL
"""

STREAM_HOURLY_RESULTS_SQL = f"""
SELECT date_trunc('hour', event_ts) AS hour_start, result_id, {IS_REACHED} AS is_reached,
       count(*) FILTER (logged_ts <= event_ts + INTERVAL 24 HOUR) AS on_time_count,
       count(*) FILTER (logged_ts > event_ts + INTERVAL 24 HOUR) AS late_count
FROM interactions WHERE event_ts IS NOT NULL GROUP BY ALL
"""

STREAM_CALL_SESSIONS_SQL = f"""
WITH {CALLS_CTE},
marked AS (
    SELECT *, event_ts > lag(event_ts) OVER (PARTITION BY tax_id ORDER BY event_ts)
                         + INTERVAL 30 MINUTE AS opens
    FROM calls),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY tax_id ORDER BY event_ts) AS session_no
    FROM marked)
SELECT tax_id, min(event_ts) AS start_ts, max(event_ts) AS last_ts, count(*) AS call_count,
       count(*) FILTER (reached) AS reached_count
FROM numbered GROUP BY tax_id, session_no
"""
