"""DuckDB SQL equivalent of the referential integrity checks on the source tables."""

_FOREIGN_KEYS = (
    ("ledger", "debtor_id", "persons", "person_id"),
    ("ledger", "creditor_id", "persons", "person_id"),
    ("ledger", "campaign_id", "campaigns", "campaign_id"),
    ("phones", "person_id", "persons", "person_id"),
    ("assignments", "person_id", "persons", "person_id"),
    ("assignments", "campaign_id", "campaigns", "campaign_id"),
    ("assignments", "owner_id", "negotiators", "user_id"),
)

ORPHAN_REFERENCES_SQL = "UNION ALL".join(f"""
SELECT '{table}.{column}' AS link, count(*) AS row_count,
       count(*) - count(s.{column}) AS null_count,
       count(s.{column}) FILTER (t.{parent_key} IS NULL) AS orphan_count,
       count(DISTINCT s.{column}) FILTER (t.{parent_key} IS NULL) AS orphan_ids
FROM {table} s LEFT JOIN {parent_table} t ON t.{parent_key} = s.{column}
""" for table, column, parent_table, parent_key in _FOREIGN_KEYS)
