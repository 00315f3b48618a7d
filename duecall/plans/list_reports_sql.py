"""DuckDB SQL equivalents of the campaign call list reports."""

from datetime import date, timedelta

from duecall.plans.common_sql import (
    CAMPAIGN_LIST_CTES,
    COLLECTABLE_CTE,
    RANKED_PHONES_CTE,
    RECENT_CTE,
    daily_run_subquery,
    extract_tax_id,
)

PHONE_COVERAGE_SQL = f"""
WITH {CAMPAIGN_LIST_CTES}
SELECT campanha, count(*) AS row_count,
       count(DISTINCT (document, debtor_name, phone_list)) AS distinct_rows,
       count(*) FILTER (len(phone_list) = 0) AS rows_without_phone,
       count(*) FILTER (len(phone_list) = 20) AS rows_full,
       count(*) FILTER (list_unique(phone_list) < len(phone_list)) AS rows_with_repeat,
       CAST(sum(len(phone_list)) AS BIGINT) AS phone_count,
       len(list_distinct(flatten(list(phone_list)))) AS distinct_phones
FROM list_rows GROUP BY campanha
"""

MAILING_DAY_DELTA_SQL = f"""
WITH counted AS (
    SELECT campanha, document, debtor_name,
           count(*) FILTER (run_date = DATE '2024-01-26') AS rows_before,
           count(*) FILTER (run_date = DATE '2024-01-28') AS rows_after
    FROM ({daily_run_subquery("2024-01-26")} UNION ALL {daily_run_subquery("2024-01-28")}) GROUP BY ALL)
SELECT campanha, document, debtor_name,
       CASE WHEN rows_before = 0 THEN 'added' WHEN rows_after = 0 THEN 'removed'
            ELSE 'resized' END AS change_kind,
       rows_before, rows_after
FROM counted WHERE rows_before <> rows_after
"""

_UPCOMING_DAYS = [date(2024, 1, 28) + timedelta(days=offset) for offset in range(8)]

UPCOMING_LIST_SIZES_SQL = f"""
SELECT run_date, campanha, count(*) AS row_count
FROM ({" UNION ALL ".join(daily_run_subquery(day.isoformat()) for day in _UPCOMING_DAYS)})
GROUP BY run_date, campanha
"""

CAMPAIGN_OVERLAP_SQL = f"""
WITH {CAMPAIGN_LIST_CTES},
people AS (
    SELECT *, count(*) OVER (PARTITION BY campanha) AS size
    FROM (SELECT DISTINCT campanha, {extract_tax_id("document")} AS tax_id FROM listed)
    WHERE tax_id IS NOT NULL)
SELECT a.campanha AS campanha_a, b.campanha AS campanha_b, count(*) AS shared_count,
       a.size AS count_a, b.size AS count_b, count(*) / (a.size + b.size - count(*)) AS jaccard
FROM people a JOIN people b ON a.tax_id = b.tax_id AND a.campanha < b.campanha
GROUP BY a.campanha, b.campanha, a.size, b.size
"""

SINGLE_CALL_LIST_SQL = f"""
WITH {COLLECTABLE_CTE}, {RECENT_CTE}, {RANKED_PHONES_CTE},
entries AS (
    FROM (SELECT *, {extract_tax_id("document")} AS tax_id FROM collectable)
    WHERE tax_id IS NOT NULL AND NOT EXISTS (FROM recent WHERE document_key = tax_id)),
numbers AS (
    SELECT tax_id, clean_phone, min(phone_class) AS best_class
    FROM entries JOIN ranked ON person_id = debtor_id WHERE clean_phone <> '' GROUP BY ALL),
lists AS (
    SELECT tax_id, list(clean_phone ORDER BY best_class, clean_phone)[1:20] AS phones
    FROM numbers GROUP BY tax_id)
SELECT tax_id, debtor_id, campaign_id, due_ts AS oldest_due_ts,
       count(DISTINCT campaign_id) OVER (PARTITION BY tax_id) AS campaign_count,
       coalesce(phones, []) AS phone_list
FROM entries LEFT JOIN lists USING (tax_id)
QUALIFY row_number() OVER (PARTITION BY tax_id ORDER BY due_ts, entry_id) = 1
"""
