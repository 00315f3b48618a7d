"""DuckDB SQL equivalents of the call and suppression reports."""

from duecall.plans.common_sql import (
    AS_OF,
    CALLS_CTE,
    COLLECTABLE_CTE,
    DOCUMENT_KEY,
    IS_REACHED,
    RECENT_CTE,
    aging_label,
    days_since,
    extract_tax_id,
)

_DEBTORS_CTE = f"""debtors AS (
    SELECT DISTINCT debtor_id, {extract_tax_id("document")} AS tax_id FROM collectable)"""

SUPPRESSION_LIST_SQL = f"""
WITH {RECENT_CTE}
SELECT document_key, max(event_ts) AS last_event_ts,
       max(event_ts) + INTERVAL 7 DAY AS suppressed_until
FROM recent GROUP BY document_key
"""

SUPPRESSION_MISSES_SQL = f"""
WITH {COLLECTABLE_CTE}, {RECENT_CTE}, {_DEBTORS_CTE}
SELECT debtor_id, tax_id, max(event_ts) AS last_event_ts,
       list_sort(list(DISTINCT document)) AS spellings
FROM debtors JOIN recent ON tax_id = {extract_tax_id("document")}
GROUP BY debtor_id, tax_id HAVING NOT bool_or(document_key = tax_id)
"""

SUPPRESSION_PERIODS_SQL = f"""
WITH events AS (
    SELECT DISTINCT {DOCUMENT_KEY} AS document_key, event_ts FROM interactions
    WHERE {IS_REACHED} AND event_ts IS NOT NULL),
marked AS (
    SELECT *, event_ts > lag(event_ts) OVER (PARTITION BY document_key ORDER BY event_ts)
                         + INTERVAL 7 DAY AS opens
    FROM events),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY document_key ORDER BY event_ts) AS period
    FROM marked)
SELECT document_key, min(event_ts) AS start_ts, max(event_ts) + INTERVAL 7 DAY AS end_ts,
       count(*) AS event_count
FROM numbered GROUP BY document_key, period
"""

CALLS_DURING_SUPPRESSION_SQL = f"""
WITH {CALLS_CTE}
SELECT c.tax_id, CAST(c.event_ts AS DATE) AS call_date, count(*) AS breach_count,
       max(r.event_ts) AS reached_ts
FROM calls c ASOF JOIN (FROM calls WHERE reached) r
  ON r.tax_id = c.tax_id AND date_trunc('day', c.event_ts) > r.event_ts
WHERE c.event_ts <= r.event_ts + INTERVAL 168 HOUR
GROUP BY ALL
"""

DEBTOR_CONTACT_HISTORY_SQL = f"""
WITH {COLLECTABLE_CTE}, {CALLS_CTE}, {_DEBTORS_CTE},
past AS (
    SELECT *, max(event_ts) FILTER (reached) OVER (PARTITION BY tax_id) AS reach_ts
    FROM calls WHERE event_ts < {AS_OF})
SELECT debtor_id, count(event_ts) AS call_count, max(event_ts) AS last_call_ts,
       first(result_id ORDER BY event_ts DESC, result_id DESC NULLS LAST) AS last_result_id,
       max(reach_ts) AS last_reached_ts,
       count(event_ts) FILTER (reach_ts IS NULL OR event_ts > reach_ts) AS calls_since
FROM debtors LEFT JOIN past USING (tax_id) GROUP BY debtor_id
"""

CAMPAIGN_REACH_BY_AGING_SQL = f"""
WITH {COLLECTABLE_CTE}, {CALLS_CTE},
aged AS (
    SELECT debtor_id, campaign_id, {extract_tax_id("document")} AS tax_id,
           CAST(left({aging_label(days_since("min(due_ts)"))}, 1) AS INTEGER) AS bucket_no
    FROM collectable GROUP BY debtor_id, campaign_id, document),
lately AS (FROM calls WHERE event_ts >= {AS_OF} - INTERVAL 30 DAY AND event_ts < {AS_OF})
SELECT campaign_id, bucket_no, count(DISTINCT debtor_id) AS case_count,
       count(DISTINCT debtor_id) FILTER (event_ts IS NOT NULL) AS called_count,
       count(DISTINCT debtor_id) FILTER (reached) AS reached_count, count(event_ts) AS call_count,
       reached_count / nullif(called_count, 0) AS reach_rate
FROM aged LEFT JOIN lately USING (tax_id) GROUP BY campaign_id, bucket_no
"""
