"""DuckDB SQL equivalents of the portfolio reports."""

from duecall.plans.common_sql import (
    AS_OF,
    COLLECTABLE_CTE,
    IS_DIALED_CAMPAIGN,
    NAMED_ENTRIES_CTE,
    IS_OPEN_INSTALMENT,
    RECENT_CTE,
    aging_label,
    days_since,
    is_suppressed,
)

COLLECTABLE_ENTRIES_SQL = f"""
WITH {COLLECTABLE_CTE}
SELECT entry_id, debtor_id, creditor_id, campaign_id, due_ts, {days_since("due_ts")} AS days_overdue
FROM collectable
"""

DEBTOR_AGING_SQL = f"""
WITH {COLLECTABLE_CTE}, {NAMED_ENTRIES_CTE}
SELECT campaign_name, creditor_name, debtor_id, document, debtor_name,
       min(due_ts) AS oldest_due_ts, {days_since("min(due_ts)")} AS days_overdue,
       {aging_label(days_since("min(due_ts)"))} AS aging_bucket
FROM named GROUP BY campaign_name, creditor_name, debtor_id, document, debtor_name
"""

_AGING_MEASURES = """count(*) AS position_count, count(DISTINCT debtor_id) AS debtor_count,
       avg(days_overdue) AS mean_days, max(days_overdue) AS max_days"""

AGING_REPORT_SQL = f"""
WITH aged AS ({DEBTOR_AGING_SQL})
SELECT 'detail' AS grain, campaign_name, creditor_name, aging_bucket, {_AGING_MEASURES}
FROM aged GROUP BY campaign_name, creditor_name, aging_bucket
UNION ALL SELECT 'campaign', campaign_name, NULL, aging_bucket, {_AGING_MEASURES}
FROM aged GROUP BY campaign_name, aging_bucket
UNION ALL SELECT 'creditor', NULL, creditor_name, aging_bucket, {_AGING_MEASURES}
FROM aged GROUP BY creditor_name, aging_bucket
UNION ALL SELECT 'bucket', NULL, NULL, aging_bucket, {_AGING_MEASURES}
FROM aged GROUP BY aging_bucket
UNION ALL SELECT 'total', NULL, NULL, NULL, {_AGING_MEASURES} FROM aged
"""

EXCLUSION_FUNNEL_SQL = f"""
WITH {RECENT_CTE},
judged AS (
    SELECT campaign_id, debtor_id, CASE
        WHEN (status = 0) IS NOT TRUE THEN 'not_open'
        WHEN (due_ts < {AS_OF}) IS NOT TRUE THEN 'not_due'
        WHEN (origin IN ('C', 'I')) IS NOT TRUE THEN 'other_origin'
        WHEN ({IS_DIALED_CAMPAIGN}) IS NOT TRUE THEN 'excluded_campaign'
        WHEN p.person_id IS NULL THEN 'unknown_debtor'
        WHEN debtor_id IN (SELECT debtor_id FROM ledger WHERE {IS_OPEN_INSTALMENT})
            THEN 'open_agreement'
        WHEN {is_suppressed("p.document")} THEN 'suppressed'
        WHEN c.name IS NULL THEN 'unnamed_campaign'
        ELSE 'listed' END AS reason
    FROM ledger LEFT JOIN persons p ON person_id = debtor_id
    LEFT JOIN campaigns c USING (campaign_id))
SELECT campaign_id, reason, count(*) AS entry_count, count(DISTINCT debtor_id) AS debtor_count
FROM judged GROUP BY ALL
"""

OVERDUE_AGREEMENTS_SQL = f"""
SELECT debtor_id, count(*) FILTER (origin = 'A') AS open_count,
       count(*) FILTER (origin = 'A' AND due_ts < {AS_OF}) AS overdue_count,
       {days_since("min(due_ts) FILTER (origin = 'A')")} AS days_overdue,
       count(*) FILTER (origin IN ('C', 'I') AND due_ts < {AS_OF} AND {IS_DIALED_CAMPAIGN})
           AS shielded_count
FROM ledger JOIN persons ON person_id = debtor_id
WHERE status = 0 GROUP BY debtor_id HAVING overdue_count > 0
"""
