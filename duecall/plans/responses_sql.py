"""DuckDB SQL equivalents of the dialer response jobs. Assumes JSON with no duplicate keys."""

from duecall.plans.common_sql import FALSY_JSON_VALUES, extract_typed_json
from duecall.plans.contacts_sql import VALIDATED_CTE

_JSON_INTEGER_TYPES = ("BIGINT", "UBIGINT")

ATTEMPTS_CTE = f"""attempts AS (
    SELECT *, TRY_CAST(body AS JSON) AS answer, coalesce(status_code >= 500, true) AS failed,
           CASE WHEN failed THEN 'unavailable'
                WHEN status_code IN (400, 422) THEN 'invalid_input'
                WHEN status_code IN (401, 403) THEN 'unauthorized'
                WHEN status_code = 404 THEN 'not_found'
                WHEN status_code = 409 THEN 'duplicate'
                WHEN status_code = 429 THEN 'rate_limited'
                WHEN status_code NOT IN (200, 201) THEN 'unexpected'
                WHEN answer IS NULL THEN 'invalid_body'
                WHEN operation = 'set_weight'
                 AND CAST(json_extract(answer, '$.success') AS VARCHAR) IN {FALSY_JSON_VALUES} THEN 'rejected'
                ELSE 'ok' END AS outcome
    FROM (SELECT DISTINCT * FROM responses))"""

CONTACT_RESULTS_CTES = f"""{ATTEMPTS_CTE},
verdict_lists AS (
    SELECT response_id, mailing_id, sent_ts, unnest(['success', 'failed']) AS outcome,
           unnest([json_extract(answer, '$.success[*]'), json_extract(answer, '$.failed[*]')])
               AS items
    FROM attempts WHERE operation IN ('upload_json', 'upload_array') AND status_code IN (200, 201)),
answers AS (
    SELECT response_id, outcome, CAST(item_no AS INTEGER) AS item_no, mailing_id, sent_ts,
           {extract_typed_json("item", "$.external_id", "VARCHAR", *_JSON_INTEGER_TYPES)} AS external_id
    FROM (SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS item_no
          FROM verdict_lists))"""

_CREATED_ID_EXPRESSIONS = ", ".join(
    f"""TRY_CAST({extract_typed_json("answer", path, *_JSON_INTEGER_TYPES)} AS BIGINT),
        TRY_CAST(regexp_extract({extract_typed_json("answer", path, "VARCHAR")}, '^[0-9]+$') AS BIGINT)"""
    for path in ("$.data.mailing_id", "$.data.id", "$.mailing_id", "$.id")
)

CLASSIFY_RESPONSES_SQL = f"""
WITH {ATTEMPTS_CTE}
SELECT response_id, operation, outcome,
       CASE WHEN outcome <> 'ok' THEN coalesce(
           nullif({extract_typed_json("answer", "$.message", "VARCHAR")}, ''),
           nullif({extract_typed_json("answer", "$.error", "VARCHAR")}, ''), body) END AS message
FROM attempts
"""

CONTACT_OUTCOMES_SQL = f"WITH {CONTACT_RESULTS_CTES} SELECT * FROM answers"

REQUEST_OUTCOMES_SQL = f"""
WITH {ATTEMPTS_CTE}
SELECT request_id, operation, status_code, outcome, count(*) OVER request AS attempt_count,
       count(DISTINCT path_no) OVER request AS path_count,
       outcome = 'ok' AND attempt_count > 1 AS recovered,
       min(sent_ts) OVER request AS first_sent_ts, max(sent_ts) OVER request AS last_sent_ts
FROM attempts WINDOW request AS (PARTITION BY request_id)
QUALIFY row_number() OVER (request ORDER BY path_no DESC, attempt DESC, response_id DESC) = 1
"""

MAILING_REGISTRY_SQL = f"""
WITH {ATTEMPTS_CTE},
created AS (
    SELECT coalesce({_CREATED_ID_EXPRESSIONS}) AS mailing_id, dialer_campaign_id, sent_ts, response_id
    FROM attempts WHERE operation = 'create_list' AND status_code IN (200, 201))
SELECT mailing_id,
       last(dialer_campaign_id ORDER BY sent_ts, response_id) AS dialer_campaign_id,
       max(sent_ts) AS registered_ts, count(*) AS answer_count
FROM created WHERE mailing_id IS NOT NULL GROUP BY mailing_id
"""

MAILING_WEIGHTS_SQL = f"""
WITH {ATTEMPTS_CTE}
SELECT *, weight IS NOT DISTINCT FROM wanted_weight AS in_sync FROM (
    SELECT mailing_id, last(weight ORDER BY sent_ts, response_id) FILTER (outcome = 'ok') AS weight,
           max(sent_ts) FILTER (outcome = 'ok') AS set_ts,
           last(weight ORDER BY sent_ts, response_id) AS wanted_weight
    FROM attempts WHERE operation = 'set_weight' AND mailing_id IS NOT NULL AND weight IS NOT NULL
    GROUP BY mailing_id)
"""

DIALER_OUTAGES_SQL = f"""
WITH {ATTEMPTS_CTE},
slotted AS (SELECT *, time_bucket(INTERVAL 10 MINUTE, sent_ts) AS slot FROM attempts),
down AS (
    SELECT slot, slot - row_number() OVER (ORDER BY slot) * INTERVAL 10 MINUTE AS run
    FROM slotted GROUP BY slot HAVING 2 * count(*) FILTER (failed) > count(*))
SELECT min(slot) AS start_ts, max(slot) + INTERVAL 10 MINUTE AS end_ts, count(*) AS attempt_count,
       count(*) FILTER (failed) AS failed_count,
       count(DISTINCT request_id) FILTER (failed) AS request_count,
       count(DISTINCT mailing_id) FILTER (failed) AS list_count
FROM slotted JOIN down USING (slot) GROUP BY run
"""

UPLOAD_RECONCILIATION_SQL = f"""
WITH {CONTACT_RESULTS_CTES},
verdicts AS (
    SELECT mailing_id, external_id,
           first(outcome ORDER BY sent_ts DESC, response_id DESC, outcome) AS verdict
    FROM answers WHERE external_id IS NOT NULL GROUP BY ALL),
strays AS (FROM verdicts ANTI JOIN contacts USING (mailing_id, external_id))
SELECT c.mailing_id, count(*) AS contact_count,
       count(*) FILTER (verdict = 'success') AS accepted_count,
       count(*) FILTER (verdict = 'failed') AS failed_count,
       count(*) FILTER (c.external_id IS NULL) AS untraceable_count,
       count(c.external_id) FILTER (verdict IS NULL) AS unanswered_count,
       (SELECT count(*) FROM strays s WHERE s.mailing_id = c.mailing_id) AS stray_count
FROM contacts c LEFT JOIN verdicts USING (mailing_id, external_id)
WHERE c.mailing_id IS NOT NULL GROUP BY c.mailing_id
"""

RESEND_QUEUE_SQL = f"""
WITH {VALIDATED_CTE}, {CONTACT_RESULTS_CTES},
kept AS (
    SELECT contact_id, mailing_id, external_id FROM validated
    WHERE reason IS NULL AND external_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY mailing_id, external_id
                               ORDER BY queued_ts DESC, contact_id DESC) = 1)
SELECT contact_id, mailing_id, external_id,
       CASE WHEN count(outcome) > 0 THEN 'failed' ELSE 'unanswered' END AS reason,
       count(DISTINCT response_id) AS failure_count, max(sent_ts) AS last_failed_ts
FROM kept LEFT JOIN answers USING (mailing_id, external_id)
GROUP BY contact_id, mailing_id, external_id HAVING count(*) FILTER (outcome = 'success') = 0
"""
