"""DuckDB reference queries for the event jobs."""

from tablemates.plans.identity_sql import RESOLVE_BUYER_IDS
from tablemates.plans.members_sql import SUBSCRIBERS
from tablemates.plans.orders_sql import (
    CALENDAR_EVENT_ORDERS,
    LABELLED_EVENTS,
    ORDER_TITLES,
)
from tablemates.plans.responses_sql import CURRENT_RESPONSES

ORDERS_MEMBERS_JOIN = f"""
SELECT order_id, s.email_address, order_line_product_titles, member_id,
       first_name, last_name, company, title, survey_flag
FROM ({ORDER_TITLES}) o JOIN ({SUBSCRIBERS}) s ON s.email_address = nullif(lower(o.email_address), '')
"""

RSVP_WITHOUT_SURVEY = f"""
SELECT event_id, order_id, member_id, s.email_address, order_line_product_titles,
       first_name, last_name, company, title, survey_flag
FROM ({CALENDAR_EVENT_ORDERS}) o
JOIN ({SUBSCRIBERS}) s ON s.email_address = nullif(lower(o.email_address), '')
WHERE survey_flag IS DISTINCT FROM 'yes'
"""

SURVEY_REMINDER_LIST = f"""
SELECT email_address, min(member_id) AS member_id, first(first_name ORDER BY r.member_id) AS first_name,
       first(event_id ORDER BY event_day, event_id) AS next_event_id, min(event_day) AS next_event_day,
       first(event_name ORDER BY event_day, event_id) AS next_event_name, count(DISTINCT event_id) AS n_events
FROM ({RSVP_WITHOUT_SURVEY}) r JOIN ({LABELLED_EVENTS}) USING (event_id)
WHERE event_day >= DATE '2023-07-01'
GROUP BY email_address
"""

EVENT_ROSTER = f"""
WITH holders AS (
    SELECT event_id, member_id, count(*) AS n_orders
    FROM ({CALENDAR_EVENT_ORDERS}) JOIN ({RESOLVE_BUYER_IDS}) USING (order_id) GROUP BY ALL
),
answers AS (
    SELECT email_address, response_id, coalesce(array_to_string(interests, ', '), '') AS topics
    FROM ({CURRENT_RESPONSES})
)
SELECT event_id, member_id, n_orders, first_name, last_name, company,
       coalesce(a.response_id, b.response_id) AS response_id, coalesce(a.topics, b.topics) AS topics
FROM holders JOIN ({SUBSCRIBERS}) s USING (member_id)
LEFT JOIN answers a ON a.email_address = s.email_address
LEFT JOIN answers b ON b.email_address = lower(s.email_address_2)
"""

# Expected manifest for the preparation run, excluding ``n_groups``, which depends on the clustering.
PREPARATION_COUNTS = f"""
SELECT event_id, event_day IS NOT NULL AS date_ok,
       (SELECT count(*) FROM ({CALENDAR_EVENT_ORDERS}) WHERE event_id = e.event_id) AS n_orders,
       (SELECT count(DISTINCT member_id) FROM ({RSVP_WITHOUT_SURVEY}) WHERE event_id = e.event_id) AS n_reminders,
       count(member_id) AS n_roster, count(response_id) AS n_grouped
FROM ({LABELLED_EVENTS}) e LEFT JOIN ({EVENT_ROSTER}) USING (event_id)
GROUP BY e.event_id, event_day
"""
