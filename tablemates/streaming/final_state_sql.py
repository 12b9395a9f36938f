"""DuckDB reference queries for the streaming jobs' output tables after all input has been processed."""

from tablemates.plans.events_sql import RSVP_WITHOUT_SURVEY
from tablemates.plans.identity_sql import MATCHED_GUESTS
from tablemates.plans.members_sql import LATEST_UPDATES
from tablemates.plans.orders_sql import DISTINCT_ORDERS, ORDER_LINES
from tablemates.plans.responses_sql import CURRENT_RESPONSES, TIMED_RESPONSES

CURRENT_PROFILES = f"""
SELECT email_address, response_id, survey_timestamp, first_name, last_name, topics, n_responses
FROM ({CURRENT_RESPONSES})
"""

TOPIC_COUNTS = f"""
SELECT topic, count(*) AS n_people FROM (SELECT unnest(tokens) AS topic FROM ({CURRENT_RESPONSES})) GROUP BY topic
"""

APPLIED_UPDATES = f"""
SELECT member_id, merge_fields['TOPICSSURV'] AS old_flag, w.status AS survey_flag,
       update_id, requested_at, n_updates
FROM ({LATEST_UPDATES}) w JOIN list_members ON id = member_id
"""

HEAD_COUNTS = f"""
SELECT event_id, count(*) AS n_signins, count(DISTINCT member_id) AS n_members,
       count(*) FILTER (match_tier = 'ambiguous') AS n_ambiguous,
       count(*) FILTER (match_tier = 'none') AS n_unknown, max(signed_at) AS last_signed_at
FROM ({MATCHED_GUESTS}) WHERE list_kind = 'door'
GROUP BY event_id
"""

DAILY_TICKETS = f"""
SELECT processed_at::DATE AS order_day, date_label, event_name, count(DISTINCT order_id) AS n_orders,
       sum(coalesce(quantity, 1))::BIGINT AS n_tickets
FROM ({ORDER_LINES}) WHERE is_valid AND processed_at IS NOT NULL
GROUP BY ALL
"""

# The job reports the lowest order ID in the first batch that triggers the reminder; this query assumes a single batch.
REMINDER_OUTBOX = f"""
SELECT event_id, member_id, email_address, first_name, event_name, min(order_id) AS order_id
FROM ({RSVP_WITHOUT_SURVEY}) JOIN event_calendar USING (event_id)
GROUP BY ALL
"""

ORDER_FOLLOWUPS = f"""
SELECT order_id, lower(o.email_address) AS email_address, response_id,
       (epoch_us(survey_timestamp) - epoch_us(processed_at)) // 1000000 AS wait_seconds
FROM ({DISTINCT_ORDERS}) o LEFT JOIN ({TIMED_RESPONSES}) r
  ON r.email_address = lower(o.email_address)
 AND survey_timestamp BETWEEN processed_at AND processed_at + INTERVAL 7 DAYS
WHERE processed_at IS NOT NULL AND o.email_address != ''
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY survey_timestamp, response_id) = 1
"""
