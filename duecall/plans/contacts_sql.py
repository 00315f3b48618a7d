"""DuckDB SQL equivalents of the contact jobs, assuming JSON without duplicate keys."""

from duecall.plans.common_sql import IS_OPEN_INSTALMENT, RECENT_CTE, extract_tax_id

VALIDATED_CTE = """validated AS (
    SELECT *, TRY_CAST(coalesce(extra, '{}') AS JSON) AS fields,
           json_type(fields, '$.phones') AS override,
           CAST(CASE WHEN json_type(fields) IS DISTINCT FROM 'OBJECT' THEN NULL
                     WHEN override IS NULL THEN coalesce(len(phones), 0)
                     WHEN override IN ('NULL', 'ARRAY') THEN json_array_length(fields, '$.phones')
                END AS INTEGER) AS phone_count,
           CASE WHEN json_type(fields) IS DISTINCT FROM 'OBJECT' THEN 'bad_extra'
                WHEN override NOT IN ('NULL', 'ARRAY') THEN 'bad_phones'
                WHEN phone_count > 20 THEN 'too_many_phones'
                WHEN mailing_id IS NULL THEN 'no_list' END AS reason
    FROM contacts)"""

VALIDATE_CONTACTS_SQL = f"""
WITH {VALIDATED_CTE}
SELECT contact_id, reason IS NULL AS is_valid, reason, phone_count FROM validated
"""

SCRUB_QUEUED_CONTACTS_SQL = f"""
WITH {RECENT_CTE},
agreed AS (
    SELECT {extract_tax_id("document")} AS tax_id FROM persons JOIN ledger ON debtor_id = person_id
    WHERE {IS_OPEN_INSTALMENT}),
judged AS (
    SELECT *, EXISTS (FROM agreed a WHERE a.tax_id = c.tax_id) AS open_agreement,
           EXISTS (FROM recent WHERE document_key = c.tax_id) AS recently_reached
    FROM (SELECT contact_id, mailing_id, {extract_tax_id("document")} AS tax_id FROM contacts) c)
SELECT * FROM judged WHERE open_agreement OR recently_reached
"""
