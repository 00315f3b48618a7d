"""DuckDB SQL equivalents of the case and negotiator reports."""

from duecall.plans.common_sql import (
    CASES_CTE,
    COLLECTABLE_CTE,
    PERSON_PHONES_CTE,
    RANKED_PHONES_CTE,
    RECENT_CTE,
    days_since,
    is_suppressed,
)

CASE_OWNERS_SQL = f"""
WITH {COLLECTABLE_CTE}, {CASES_CTE}
SELECT debtor_id, campaign_id, owner_id, name AS negotiator_name, owner_count
FROM cases LEFT JOIN negotiators ON user_id = owner_id
"""

UNROUTED_CASES_SQL = f"""
WITH {COLLECTABLE_CTE}, {CASES_CTE}
SELECT debtor_id, campaign_id,
       CASE WHEN c.name IS NULL THEN 'unnamed_campaign' WHEN NOT assigned THEN 'no_assignment'
            WHEN owner_id IS NULL THEN 'no_owner' WHEN user_id IS NULL THEN 'unknown_owner'
            WHEN u.name IS NULL THEN 'unnamed_owner' END AS reason,
       owner_id, entry_count, oldest_due_ts
FROM cases LEFT JOIN campaigns c USING (campaign_id) LEFT JOIN negotiators u ON user_id = owner_id
WHERE reason IS NOT NULL
"""

NEGOTIATOR_WORKLOAD_SQL = f"""
WITH {COLLECTABLE_CTE}, {CASES_CTE}, {RECENT_CTE}, {RANKED_PHONES_CTE}, {PERSON_PHONES_CTE},
judged AS (
    SELECT *, {is_suppressed("c.document")} AS suppressed,
           debtor_id IN (SELECT person_id FROM held) AS dialable
    FROM cases c)
SELECT campaign_id, owner_id, count(*) AS case_count,
       count(*) FILTER (suppressed) AS suppressed_count,
       count(*) FILTER (dialable AND NOT suppressed) AS callable_count,
       count(*) / sum(count(*)) OVER (PARTITION BY campaign_id) AS campaign_share,
       median(CAST({days_since("oldest_due_ts")} AS DOUBLE)) AS median_days
FROM judged GROUP BY campaign_id, owner_id
"""

OLDEST_CASES_PER_NEGOTIATOR_SQL = f"""
WITH {COLLECTABLE_CTE}, {CASES_CTE}, {RECENT_CTE}
SELECT owner_id,
       CAST(row_number() OVER (PARTITION BY owner_id ORDER BY oldest_due_ts, debtor_id, campaign_id)
            AS INTEGER) AS queue_no,
       debtor_id, campaign_id, oldest_due_ts
FROM cases c WHERE owner_id IS NOT NULL AND NOT {is_suppressed("c.document")}
QUALIFY queue_no <= 50
"""
