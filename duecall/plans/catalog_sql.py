"""DuckDB SQL equivalents of the catalog jobs, assuming JSON without duplicate keys."""

from duecall.plans.common_sql import FALSY_JSON_VALUES, extract_typed_json

_CATALOG_CTES = f"""lists AS (
    SELECT page_id, fetched_ts, TRY_CAST(body AS JSON) AS page,
           CASE WHEN json_array_length(page, '$.data') > 0 THEN json_extract(page, '$.data[*]')
                ELSE json_extract(page, '$.campaigns[*]') END AS items
    FROM campaign_pages),
catalog AS (
    SELECT page_id, CAST(item_no AS INTEGER) AS item_no, fetched_ts,
           TRY_CAST({extract_typed_json("item", "$.id", "BIGINT", "UBIGINT")} AS BIGINT)
               AS dialer_campaign_id,
           {extract_typed_json("item", "$.name", "VARCHAR")} AS name,
           coalesce(CAST(json_extract(item, '$.active') AS VARCHAR) NOT IN {FALSY_JSON_VALUES}, true) AS active
    FROM (SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS item_no FROM lists)
    WHERE json_type(item) = 'OBJECT')"""

SEARCH_CAMPAIGNS_SQL = f"""
WITH {_CATALOG_CTES}
SELECT page_id, count(*) AS match_count,
       coalesce(list(dialer_campaign_id ORDER BY item_no) FILTER (dialer_campaign_id IS NOT NULL),
                []) AS campaign_ids,
       arg_min(name, item_no) AS first_match
FROM catalog WHERE active AND contains(lower(name), 'cobrança') GROUP BY page_id
"""

CATALOG_HISTORY_SQL = f"""
WITH {_CATALOG_CTES},
sightings AS (
    FROM catalog WHERE dialer_campaign_id IS NOT NULL AND name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dialer_campaign_id, fetched_ts
                               ORDER BY page_id DESC, item_no DESC) = 1),
marked AS (
    SELECT *, (name, active) IS DISTINCT FROM lag((name, active))
              OVER (PARTITION BY dialer_campaign_id ORDER BY fetched_ts) AS opens
    FROM sightings),
numbered AS (
    SELECT *, count(*) FILTER (opens)
              OVER (PARTITION BY dialer_campaign_id ORDER BY fetched_ts) AS n
    FROM marked)
SELECT dialer_campaign_id, CAST(n AS INTEGER) AS version_no, name, active,
       min(fetched_ts) AS valid_from,
       lead(min(fetched_ts)) OVER (PARTITION BY dialer_campaign_id ORDER BY n) AS valid_to,
       count(*) AS sighting_count
FROM numbered GROUP BY dialer_campaign_id, n, name, active
"""

CATALOG_NAME_MATCH_SQL = f"""
WITH {_CATALOG_CTES},
states AS (
    FROM catalog WHERE dialer_campaign_id IS NOT NULL AND name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dialer_campaign_id
                               ORDER BY fetched_ts DESC, page_id DESC, item_no DESC) = 1)
SELECT campaign_id, c.name, min(dialer_campaign_id) FILTER (active) AS dialer_campaign_id,
       count(*) FILTER (active) AS active_matches, count(*) FILTER (NOT active) AS inactive_matches
FROM campaigns c
LEFT JOIN states s ON trim(lower(s.name), ' ') = nullif(trim(lower(c.name), ' '), '')
GROUP BY campaign_id, c.name
"""
