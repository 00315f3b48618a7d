"""DuckDB SQL equivalents of the dialer call log jobs."""

from duecall.plans import responses_sql
from duecall.plans.common_sql import AS_OF, RANKED_PHONES_CTE, extract_digits

RETIRE_DEAD_NUMBERS_SQL = f"""
WITH {RANKED_PHONES_CTE},
calls AS (
    SELECT DISTINCT call_id, dialed_ts, outcome, {extract_digits("phone")} AS number FROM dialer_calls),
dead AS (
    SELECT number, count(*) AS strike_count, max(dialed_ts) AS last_strike_ts
    FROM calls c
    WHERE length(number) >= 10 AND outcome = 'invalid_number' AND NOT EXISTS (
        FROM calls WHERE number = c.number AND outcome = 'answered' AND dialed_ts >= c.dialed_ts)
    GROUP BY number HAVING count(DISTINCT CAST(dialed_ts AS DATE)) >= 2)
SELECT person_id, clean_phone AS phone, count(*) AS row_count, strike_count, last_strike_ts,
       (SELECT count(DISTINCT clean_phone) FROM ranked
        WHERE person_id = r.person_id AND clean_phone <> ''
          AND clean_phone NOT IN (SELECT number FROM dead)) AS numbers_left
FROM ranked r JOIN dead ON number = clean_phone
GROUP BY person_id, clean_phone, strike_count, last_strike_ts
"""

WEIGHT_YIELD_SQL = f"""
WITH {responses_sql.ATTEMPTS_CTE},
settings AS (
    SELECT mailing_id, sent_ts, last(weight ORDER BY response_id) AS weight FROM attempts
    WHERE operation = 'set_weight' AND outcome = 'ok' AND sent_ts < {AS_OF}
      AND mailing_id IS NOT NULL AND weight IS NOT NULL
    GROUP BY mailing_id, sent_ts),
periods AS (
    SELECT mailing_id, sent_ts AS valid_from, weight FROM settings
    QUALIFY weight IS DISTINCT FROM lag(weight) OVER (PARTITION BY mailing_id ORDER BY sent_ts)),
calls AS (
    SELECT DISTINCT * FROM dialer_calls WHERE mailing_id IS NOT NULL AND dialed_ts < {AS_OF}),
placed AS (
    SELECT c.mailing_id, valid_from, weight, call_id, outcome
    FROM calls c ASOF LEFT JOIN periods p ON c.mailing_id = p.mailing_id AND dialed_ts >= valid_from
    UNION ALL SELECT *, NULL, NULL FROM periods)
SELECT mailing_id, valid_from,
       lead(valid_from, 1, {AS_OF}) OVER (
           PARTITION BY mailing_id ORDER BY valid_from NULLS FIRST) AS valid_to,
       weight, count(call_id) AS call_count,
       count(*) FILTER (outcome = 'answered') AS answered_count,
       call_count / (date_diff('microsecond', valid_from, valid_to) / 3.6e9) AS calls_per_hour
FROM placed GROUP BY mailing_id, valid_from, weight
"""

CAPACITY_USAGE_SQL = f"""
WITH booked AS (
    SELECT dialer_campaign_id, CAST(shift_ts AS DATE) AS day, sum(calls) AS booked_calls
    FROM dialer_capacity
    WHERE dialer_campaign_id IS NOT NULL AND shift_ts IS NOT NULL AND calls > 0 GROUP BY ALL),
dialed AS (
    SELECT dialer_campaign_id, CAST(dialed_ts AS DATE) AS day, count(*) AS dialed_calls,
           count(*) FILTER (outcome = 'answered') AS answered_calls
    FROM (SELECT DISTINCT * FROM dialer_calls)
    JOIN ({responses_sql.MAILING_REGISTRY_SQL}) USING (mailing_id)
    WHERE dialer_campaign_id IS NOT NULL GROUP BY ALL)
SELECT dialer_campaign_id, day, CAST(coalesce(b.booked_calls, 0) AS BIGINT) AS booked_calls,
       coalesce(d.dialed_calls, 0) AS dialed_calls, coalesce(d.answered_calls, 0) AS answered_calls,
       coalesce(d.dialed_calls, 0) / b.booked_calls AS usage
FROM booked b FULL JOIN dialed d USING (dialer_campaign_id, day)
"""
