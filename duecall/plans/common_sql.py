"""DuckDB expressions and common table expressions that the SQL restatements share.

The SQL states each result in the plainest way, for the default rules and without regard to
scale. It expects the source tables as views under their own names.
"""

AS_OF = "TIMESTAMP '2024-01-28 12:00:00'"
IS_REACHED = "coalesce(result_id IN (56, 57, 58, 59), false)"
IS_DIALED_CAMPAIGN = (
    "campaign_id NOT IN (12, 16, 20, 35, 38, 42, 44, 47, 48, 49, 64, 65)"
)
IS_OPEN_INSTALMENT = "status = 0 AND origin = 'A'"
DOCUMENT_KEY = "regexp_replace(document, '[./-]', '', 'g')"


def extract_digits(text: str) -> str:
    """SQL for the ASCII digits of ``text``."""
    return f"regexp_replace({text}, '[^0-9]', '', 'g')"


def extract_tax_id(document: str) -> str:
    """SQL for the tax id in ``document``, or null."""
    found = extract_digits(document)
    return (
        f"CASE WHEN length({found}) IN (11, 14) AND replace({found}, {found}[1], '') <> '' "
        f"THEN {found} END"
    )


def days_since(timestamp: str) -> str:
    """SQL for the calendar days from ``timestamp`` to the as-of date."""
    return f"CAST(date_diff('day', CAST({timestamp} AS DATE), CAST({AS_OF} AS DATE)) AS INTEGER)"


def aging_label(days: str) -> str:
    """SQL for the aging bucket of ``days``."""
    return f"""CASE WHEN {days} <= 90 THEN '1. Até 90 dias'
        WHEN {days} <= 180 THEN '2. 91 a 180 dias'
        WHEN {days} <= 360 THEN '3. 181 a 360 dias'
        WHEN {days} <= 720 THEN '4. 361 a 720 dias'
        ELSE '5. Acima de 720 dias' END"""


def extract_typed_json(value: str, path: str, *types: str) -> str:
    """SQL for the text at ``path`` in ``value`` if it has one of the JSON ``types``, else null."""
    listed = ", ".join(f"'{name}'" for name in types)
    return f"CASE WHEN json_type({value}, '{path}') IN ({listed}) THEN ({value} ->> '{path}') END"


def is_suppressed(document: str) -> str:
    """SQL for whether ``document`` is in the table made by :func:`recent_table`."""
    return f"EXISTS (FROM recent r WHERE r.document_key IS NOT DISTINCT FROM {extract_digits(document)})"


def collectable_cte(entries: str = "ledger", as_of: str = AS_OF) -> str:
    """``collectable``: the entries that may be collected, with their debtor's document and name."""
    return f"""collectable AS (
    SELECT e.*, p.document, p.name AS debtor_name
    FROM {entries} e JOIN persons p ON p.person_id = e.debtor_id
    WHERE status = 0 AND origin IN ('C', 'I') AND due_ts < {as_of} AND {IS_DIALED_CAMPAIGN}
      AND NOT EXISTS (FROM {entries} a WHERE a.debtor_id = e.debtor_id AND {IS_OPEN_INSTALMENT}))"""


def recent_cte(as_of: str = AS_OF, seen: str = "true") -> str:
    """``recent``: the reaches of the last seven days among the interactions that are ``seen``."""
    return f"""recent AS (
    SELECT *, {DOCUMENT_KEY} AS document_key FROM interactions
    WHERE {IS_REACHED} AND event_ts >= {as_of} - INTERVAL 7 DAY AND {seen})"""


def list_rows_cte(members: str, keys: str) -> str:
    """``list_rows``: ``members`` grouped by ``keys``, with their phones merged slot by slot."""
    return f"""merged AS (
    SELECT {keys}, phone_class, slot, {extract_digits("max(raw_phone)")} AS phone
    FROM {members} LEFT JOIN ranked ON person_id = debtor_id
    GROUP BY {keys}, phone_class, slot),
list_rows AS (
    SELECT {keys}, coalesce(
        list(phone ORDER BY phone_class, slot) FILTER (length(phone) >= 10), [])[1:20] AS phone_list
    FROM merged GROUP BY {keys})"""


def campaign_list_ctes(
    entries: str = "ledger", as_of: str = AS_OF, seen: str = "true"
) -> str:
    """Everything up to ``listed``, the entries on the campaign lists, and their ``list_rows``."""
    return f"""{collectable_cte(entries, as_of)}, {NAMED_ENTRIES_CTE}, {recent_cte(as_of, seen)}, {RANKED_PHONES_CTE},
listed AS (
    SELECT *, campaign_name AS campanha FROM named n
    WHERE campaign_name IS NOT NULL AND NOT {is_suppressed("n.document")}),
{list_rows_cte("listed", "campanha, creditor_name, document, debtor_name")}"""


def daily_run_subquery(day: str) -> str:
    """A subquery for the list rows of the run at noon on ``day``, with their ``run_date``."""
    noon = f"TIMESTAMP '{day} 12:00:00'"
    tables = campaign_list_ctes(as_of=noon, seen=f"logged_ts <= least({noon}, {AS_OF})")
    return f"(WITH {tables} SELECT DATE '{day}' AS run_date, * FROM list_rows)"


COLLECTABLE_CTE = collectable_cte()
RECENT_CTE = recent_cte()

NAMED_ENTRIES_CTE = """named AS (
    SELECT e.*, c.name AS campaign_name, p.name AS creditor_name
    FROM collectable e
    LEFT JOIN campaigns c ON c.campaign_id = e.campaign_id
    LEFT JOIN persons p ON p.person_id = e.creditor_id)"""

RANKED_PHONES_CTE = f"""ranked AS (
    SELECT person_id,
           CASE WHEN is_primary = 1 THEN 'primary' ELSE 'secondary' END AS phone_class,
           CAST(row_number() OVER (PARTITION BY person_id, coalesce(is_primary, 0)
                                   ORDER BY number, area_code NULLS FIRST) AS INTEGER) AS slot,
           concat(area_code, number) AS raw_phone,
           CASE WHEN length({extract_digits("raw_phone")}) >= 10 THEN {extract_digits("raw_phone")}
                ELSE '' END AS clean_phone
    FROM phones
    WHERE person_id IS NOT NULL AND coalesce(is_inactive, 0) <> 1
      AND coalesce(is_primary, 0) IN (0, 1) AND replace(number, ' ', '') <> '')"""

PERSON_PHONES_CTE = """held AS (
    SELECT DISTINCT person_id, clean_phone AS phone FROM ranked WHERE clean_phone <> '')"""

CASES_CTE = """cases AS (
    SELECT c.*, owner_id, coalesce(owner_count, 0) AS owner_count,
           o.person_id IS NOT NULL AS assigned
    FROM (SELECT debtor_id, campaign_id, document,
                 min(due_ts) AS oldest_due_ts, count(*) AS entry_count
          FROM collectable GROUP BY ALL) c
    LEFT JOIN (SELECT person_id, campaign_id,
                      min(owner_id) AS owner_id, count(DISTINCT owner_id) AS owner_count
               FROM assignments GROUP BY ALL) o
      ON o.person_id = c.debtor_id AND o.campaign_id = c.campaign_id)"""

CALLS_CTE = f"""calls AS (
    SELECT {extract_tax_id("document")} AS tax_id, result_id, event_ts, {IS_REACHED} AS reached
    FROM (SELECT DISTINCT document, result_id, event_ts FROM interactions)
    WHERE event_ts IS NOT NULL AND tax_id IS NOT NULL)"""

CAMPAIGN_LIST_CTES = campaign_list_ctes()

FALSY_JSON_VALUES = """('null', 'false', '0', '0.0', '-0.0', '""', '[]', '{}')"""
