"""DuckDB SQL equivalents of the incremental and backfill jobs, computed as full rebuilds."""

from duecall.plans.common_sql import campaign_list_ctes, daily_run_subquery

LEDGER_MERGE_SQL = """
SELECT *, CAST(NULL AS BIGINT) AS last_change_id
FROM ledger ANTI JOIN ledger_changes USING (entry_id)
UNION ALL
SELECT entry_id, debtor_id, creditor_id, campaign_id, status, origin, due_ts, change_id
FROM ledger_changes
QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY change_id DESC) = 1 AND op <> 'delete'
"""

INCREMENTAL_MAILING_REFRESH_SQL = f"""
WITH merged_ledger AS ({LEDGER_MERGE_SQL}), {campaign_list_ctes("merged_ledger")}
SELECT * FROM list_rows
"""

MAILING_BACKFILL_SQL = f"""
SELECT run_date, campanha, count(*) AS row_count, count(DISTINCT document) AS document_count,
       CAST(sum(len(phone_list)) AS BIGINT) AS phone_count
FROM ({" UNION ALL ".join(daily_run_subquery(f"2024-01-{day}") for day in range(22, 29))})
GROUP BY run_date, campanha
"""
