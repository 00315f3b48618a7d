"""DuckDB SQL equivalents of the duplicate person, identity cluster and household plans."""

from duecall.plans.common_sql import (
    PERSON_PHONES_CTE,
    IS_OPEN_INSTALMENT,
    RANKED_PHONES_CTE,
    extract_tax_id,
)

_PEOPLE_CTE = f"""people AS (
    SELECT *, {extract_tax_id("document")} AS tax_id,
           trim(regexp_replace(upper(name), ' +', ' ', 'g'), ' ') AS folded
    FROM persons)"""

_COMPONENTS_CTES = """reachable AS (
    SELECT person_id, person_id AS other_id FROM persons
    UNION SELECT r.person_id, l.b FROM reachable r JOIN links l ON l.a = r.other_id),
components AS (
    SELECT person_id, min(other_id) AS component_id, count(*) AS size
    FROM reachable GROUP BY person_id)"""

DUPLICATE_PERSONS_SQL = f"""
WITH {_PEOPLE_CTE},
groups AS (
    SELECT tax_id, min(person_id) AS survivor_id, count(*) AS group_size
    FROM people GROUP BY tax_id HAVING group_size > 1)
SELECT p.person_id, p.tax_id, survivor_id, group_size,
       p.document = s.document AND p.name IS NOT DISTINCT FROM s.name AS same_spelling
FROM people p JOIN groups USING (tax_id) JOIN persons s ON s.person_id = survivor_id
"""

DEBTOR_IDENTITY_CLUSTERS_SQL = f"""
WITH RECURSIVE {_PEOPLE_CTE}, {RANKED_PHONES_CTE}, {PERSON_PHONES_CTE},
named_numbers AS (FROM people JOIN held USING (person_id) WHERE folded <> ''),
links AS (
    SELECT x.person_id AS a, y.person_id AS b FROM people x JOIN people y USING (tax_id)
    UNION SELECT x.person_id, y.person_id
    FROM named_numbers x JOIN named_numbers y USING (folded, phone)),
{_COMPONENTS_CTES}
SELECT person_id, component_id AS cluster_id, size AS cluster_size,
       component_id IN (SELECT component_id FROM components JOIN ledger ON debtor_id = person_id
                        WHERE {IS_OPEN_INSTALMENT}) AS has_open_agreement
FROM components
"""

PHONE_HOUSEHOLDS_SQL = f"""
WITH RECURSIVE {RANKED_PHONES_CTE}, {PERSON_PHONES_CTE},
private AS (
    SELECT person_id, phone FROM held JOIN persons USING (person_id)
    QUALIFY count(*) OVER (PARTITION BY phone) BETWEEN 2 AND 5),
links AS (SELECT x.person_id AS a, y.person_id AS b FROM private x JOIN private y USING (phone)),
{_COMPONENTS_CTES},
numbers AS (
    SELECT component_id, count(DISTINCT phone) AS link_count
    FROM components JOIN private USING (person_id) GROUP BY component_id)
SELECT person_id, component_id AS household_id, size AS household_size, link_count
FROM components JOIN numbers USING (component_id)
"""
