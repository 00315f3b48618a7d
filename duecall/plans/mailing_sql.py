"""DuckDB SQL equivalents of the daily call list and file export plans."""

from duecall.plans.common_sql import (
    CAMPAIGN_LIST_CTES,
    CASES_CTE,
    COLLECTABLE_CTE,
    NAMED_ENTRIES_CTE,
    RANKED_PHONES_CTE,
    RECENT_CTE,
    aging_label,
    days_since,
    is_suppressed,
    list_rows_cte,
)

_PHONE_EXPRESSIONS = [f"coalesce(phone_list[{index}], '')" for index in range(1, 21)]

_DIALER_SELECT_LIST = (
    "document AS cod, document AS cpfcnpj_cliente, debtor_name AS nome_razao_social, campanha, "
    + ", ".join(
        f"{phone} AS telefone_{index}"
        for index, phone in enumerate(_PHONE_EXPRESSIONS, start=1)
    )
)

_NEGOTIATOR_LIST_CTES = f"""{COLLECTABLE_CTE}, {NAMED_ENTRIES_CTE}, {RECENT_CTE}, {RANKED_PHONES_CTE}, {CASES_CTE},
aged AS (
    SELECT campaign_name AS campanha, creditor_name, debtor_id, n.document, debtor_name,
           u.name AS negociador, {aging_label(days_since("min(due_ts)"))} AS bucket
    FROM named n JOIN cases USING (debtor_id, campaign_id) JOIN negotiators u ON user_id = owner_id
    WHERE campaign_name IS NOT NULL AND u.name IS NOT NULL AND NOT {is_suppressed("n.document")}
    GROUP BY campaign_name, creditor_name, debtor_id, n.document, debtor_name, u.name),
{list_rows_cte("aged", "campanha, creditor_name, document, debtor_name, bucket, negociador")}"""

CAMPAIGN_MAILING_SQL = (
    f"WITH {CAMPAIGN_LIST_CTES} SELECT {_DIALER_SELECT_LIST} FROM list_rows"
)

NEGOTIATOR_MAILING_SQL = f"WITH {_NEGOTIATOR_LIST_CTES} SELECT {_DIALER_SELECT_LIST}, negociador FROM list_rows"

_NUMBERED_FILE_NAME = (
    "replace(file_name[:-5], chr(0), '-') || ' (list ' || file_no || ').csv'"
)

_STORED_FILE_NAME = f"""
    CASE WHEN NOT clash AND strlen(file_name) <= 255 AND NOT contains(file_name, chr(0))
         THEN file_name
         WHEN strlen({_NUMBERED_FILE_NAME}) <= 255 THEN {_NUMBERED_FILE_NAME}
         ELSE left({_NUMBERED_FILE_NAME}, 48) || ' - 2024-01-28 (list ' || file_no || ').csv'
    END AS stored_name"""

CAMPAIGN_MAILING_FILES_SQL = rf"""
WITH {CAMPAIGN_LIST_CTES},
files AS (
    SELECT campanha, count(*) AS row_count,
           translate('Mailing ' || campanha || ' - 2024-01-28.csv', '/\:', '---') AS file_name
    FROM list_rows GROUP BY campanha)
SELECT campanha, CAST(row_number() OVER (ORDER BY campanha) AS INTEGER) AS file_no,
       file_name, row_count, count(*) OVER (PARTITION BY file_name) > 1 AS clash, {_STORED_FILE_NAME}
FROM files
"""

NEGOTIATOR_MAILING_FILES_SQL = rf"""
WITH {_NEGOTIATOR_LIST_CTES},
files AS (
    SELECT negociador, campanha, count(*) AS row_count,
           translate('Mailing ' || campanha || ' - ' || negociador || ' - 2024-01-28.csv',
                     '/\:', '---') AS file_name
    FROM list_rows GROUP BY negociador, campanha)
SELECT negociador, campanha,
       CAST(row_number() OVER (ORDER BY negociador, campanha) AS INTEGER) AS file_no,
       file_name, row_count, count(*) OVER (PARTITION BY file_name) > 1 AS clash, {_STORED_FILE_NAME}
FROM files
"""

CAMPAIGN_CSV_RECORDS_SQL = rf"""
WITH {CAMPAIGN_LIST_CTES}
SELECT DISTINCT campanha, true AS is_header,
       chr(65279) || 'COD;CPFCNPJ CLIENTE;NOME / RAZAO SOCIAL;CAMPANHA;'
       || array_to_string(['TELEFONE_' || n FOR n IN range(1, 21)], ';') AS record
FROM list_rows
UNION ALL
SELECT campanha, false, array_to_string(
    [CASE WHEN regexp_matches(cell, '[;"\r\n]') THEN '"' || replace(cell, '"', '""') || '"'
          ELSE coalesce(cell, '') END
     FOR cell IN [document, document, debtor_name, campanha, {", ".join(_PHONE_EXPRESSIONS)}]], ';')
FROM list_rows
"""
