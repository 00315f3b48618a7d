"""DuckDB batch queries equivalent to the final outputs of the dialer streams."""

from duecall.plans.common_sql import RECENT_CTE, extract_digits, is_suppressed
from duecall.plans.contacts_sql import VALIDATED_CTE
from duecall.plans.responses_sql import CONTACT_RESULTS_CTES, ATTEMPTS_CTE

STREAM_CONTACT_PUBLISH_SQL = f"""
WITH {VALIDATED_CTE}, {RECENT_CTE},
judged AS (
    SELECT mailing_id,
           CASE WHEN reason IS NOT NULL THEN 'rejected'
                WHEN {extract_digits("document")} <> '' AND {is_suppressed("v.document")} THEN 'suppressed'
                ELSE 'sent' END AS fate
    FROM validated v)
SELECT mailing_id, count(*) FILTER (fate = 'sent') AS sent_count,
       count(*) FILTER (fate = 'rejected') AS rejected_count,
       count(*) FILTER (fate = 'suppressed') AS suppressed_count
FROM judged GROUP BY mailing_id
"""

STREAM_DIALER_HEALTH_SQL = f"""
WITH {ATTEMPTS_CTE},
windowed AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, sent_ts) - to_minutes(unnest([0, 5, 10]))
              AS window_start
    FROM attempts)
SELECT window_start, operation, count(*) AS attempt_count, count(*) FILTER (failed) AS failed_count,
       count(*) FILTER (status_code = 429) AS throttled_count,
       attempt_count >= 5 AND 2 * (failed_count + throttled_count) > attempt_count AS alert
FROM windowed GROUP BY window_start, operation
"""

STREAM_UPLOAD_ACKNOWLEDGEMENTS_SQL = f"""
WITH {CONTACT_RESULTS_CTES}
SELECT contact_id, c.mailing_id, coalesce(a.outcome, 'timed_out') AS outcome, sent_ts AS answered_ts
FROM contacts c LEFT JOIN answers a
  ON a.mailing_id = c.mailing_id AND a.external_id = c.external_id
 AND sent_ts BETWEEN queued_ts AND queued_ts + INTERVAL 1 HOUR
WHERE c.mailing_id IS NOT NULL AND c.external_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY contact_id ORDER BY sent_ts, response_id, a.outcome) = 1
"""
