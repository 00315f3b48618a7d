"""DuckDB SQL equivalents of the phone reports."""

from duecall.plans.common_sql import (
    COLLECTABLE_CTE,
    PERSON_PHONES_CTE,
    NAMED_ENTRIES_CTE,
    RANKED_PHONES_CTE,
    extract_digits,
    extract_tax_id,
)

RANKED_PHONES_SQL = f"WITH {RANKED_PHONES_CTE} SELECT * FROM ranked"

PERSON_PHONE_LISTS_SQL = f"""
WITH {RANKED_PHONES_CTE}
SELECT person_id,
       coalesce(list(clean_phone ORDER BY phone_class, slot) FILTER (clean_phone <> ''), [])[1:20]
           AS phone_list,
       count(*) FILTER (clean_phone <> '') AS dialable_count
FROM persons LEFT JOIN ranked USING (person_id) GROUP BY person_id
"""

MAX_PHONE_COUNTS_SQL = f"""
WITH {RANKED_PHONES_CTE}
SELECT phone_class, CAST(coalesce(max(slot), 0) AS BIGINT) AS max_phones
FROM (VALUES ('primary'), ('secondary')) classes(phone_class) LEFT JOIN ranked USING (phone_class)
GROUP BY phone_class
"""

PHONE_SLOTS_WIDE_SQL = f"""
WITH {COLLECTABLE_CTE}, {NAMED_ENTRIES_CTE}, {RANKED_PHONES_CTE},
merged AS (
    SELECT campaign_name, creditor_name, document, debtor_name,
           phone_class, slot, max(raw_phone) AS phone
    FROM named LEFT JOIN ranked ON person_id = debtor_id GROUP BY ALL)
SELECT campaign_name, creditor_name, document, debtor_name,
       list_resize(coalesce(list(phone ORDER BY slot) FILTER (phone_class = 'primary'), []),
           (SELECT coalesce(max(slot), 0) FROM ranked WHERE phone_class = 'primary'))
           AS primary_slots,
       list_resize(coalesce(list(phone ORDER BY slot) FILTER (phone_class = 'secondary'), []),
           (SELECT coalesce(max(slot), 0) FROM ranked WHERE phone_class = 'secondary'))
           AS secondary_slots
FROM merged GROUP BY campaign_name, creditor_name, document, debtor_name
"""

PHONE_QUALITY_REPORT_SQL = f"""
WITH judged AS (
    SELECT person_id, {extract_digits("concat(area_code, number)")} AS phone,
           ltrim({extract_digits("coalesce(area_code, '')")}, '0') AS area,
           CASE WHEN is_inactive = 1 THEN 'inactive'
                WHEN replace(coalesce(number, ''), ' ', '') = '' THEN 'blank'
                WHEN is_primary NOT IN (0, 1) THEN 'no_class'
                WHEN length(phone) < 10 THEN 'too_short' ELSE 'dialable' END AS verdict
    FROM phones)
SELECT area, verdict, count(*) AS row_count, count(DISTINCT person_id) AS person_count,
       count(DISTINCT nullif(phone, '')) AS number_count,
       count(*) / sum(count(*)) OVER (PARTITION BY area) AS area_share
FROM judged GROUP BY area, verdict
"""

SHARED_PHONES_SQL = f"""
WITH {COLLECTABLE_CTE}, {RANKED_PHONES_CTE}, {PERSON_PHONES_CTE}
SELECT phone, count(DISTINCT person_id) AS person_count, min(person_id) AS first_person_id,
       count(DISTINCT debtor_id) AS debtor_count, count(DISTINCT campaign_id) AS campaign_count
FROM held
LEFT JOIN (SELECT DISTINCT debtor_id, campaign_id FROM collectable) ON debtor_id = person_id
GROUP BY phone HAVING person_count > 1
"""

DEBTORS_WITHOUT_PHONE_SQL = f"""
WITH {COLLECTABLE_CTE}, {RANKED_PHONES_CTE}, {PERSON_PHONES_CTE},
debtors AS (
    SELECT DISTINCT debtor_id, {extract_tax_id("document")} AS tax_id FROM collectable
    WHERE debtor_id NOT IN (SELECT person_id FROM held)),
numbers AS (
    SELECT {extract_tax_id("document")} AS tax_id, phone FROM held JOIN persons USING (person_id)
    UNION SELECT {extract_tax_id("document")}, {extract_digits("unnest(phones)")} FROM contacts)
SELECT debtor_id, (SELECT count(*) FROM phones WHERE person_id = debtor_id) AS stored_rows,
       coalesce((SELECT list(phone ORDER BY phone) FROM numbers n
                 WHERE n.tax_id = d.tax_id AND length(phone) >= 10), []) AS candidates
FROM debtors d
"""
