"""DuckDB batch query equivalent to the final output of the agreement stream."""

from duecall.plans.common_sql import IS_OPEN_INSTALMENT
from duecall.plans.upkeep_sql import LEDGER_MERGE_SQL

STREAM_OPEN_AGREEMENTS_SQL = f"""
WITH instalments AS (
    SELECT debtor_id, false AS is_after FROM ledger WHERE {IS_OPEN_INSTALMENT}
    UNION ALL SELECT debtor_id, true FROM ({LEDGER_MERGE_SQL}) WHERE {IS_OPEN_INSTALMENT})
SELECT debtor_id, count(*) FILTER (NOT is_after) AS open_before,
       count(*) FILTER (is_after) AS open_after,
       CASE WHEN open_before = 0 THEN 'newly_blocked' WHEN open_after = 0 THEN 'released'
            ELSE 'still_blocked' END AS debtor_state
FROM instalments WHERE debtor_id IS NOT NULL GROUP BY debtor_id
"""
