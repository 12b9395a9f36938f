"""DuckDB reference queries for the audience jobs, including exact baselines for the approximate metrics."""

from tablemates.plans.identity_sql import (
    MATCHED_BUYERS,
    MATCHED_GUESTS,
    MATCHED_RESPONSES,
)
from tablemates.plans.members_sql import SUBSCRIBERS
from tablemates.plans.orders_sql import DATED_LINES, LABELLED_EVENTS
from tablemates.plans.responses_sql import RESPONSES

EVENT_TURNOUT = f"""
WITH booked AS (SELECT DISTINCT event_id, buyer AS person, 1 AS b FROM ({DATED_LINES}) WHERE buyer IS NOT NULL),
signed AS (
    SELECT DISTINCT event_id, lower(email_address) AS person, 1 AS s
    FROM guest_rows WHERE list_kind = 'door' AND email_address != ''
)
SELECT event_id, count(b) AS n_booked, count(s) AS n_signed_in, count(b + s) AS n_came,
       count(b) FILTER (s IS NULL) AS n_no_show, count(s) FILTER (b IS NULL) AS n_walk_in,
       n_came / nullif(n_booked, 0) AS show_rate
FROM event_calendar LEFT JOIN (FROM booked FULL JOIN signed USING (event_id, person)) USING (event_id)
GROUP BY event_id
"""

GUEST_PROSPECTS = f"""
SELECT lower(email_address) AS email_address, count(DISTINCT event_id) AS n_events,
       min(signed_at) AS first_seen, max(signed_at) AS last_seen,
       last(first_name ORDER BY guest_id) AS first_name, last(last_name ORDER BY guest_id) AS last_name,
       last(company ORDER BY guest_id) AS company
FROM ({MATCHED_GUESTS}) g
ANTI JOIN (SELECT lower(unnest([email_address, merge_fields['EMAIL2']])) AS listed FROM list_members)
  ON listed = lower(g.email_address)
WHERE match_tier = 'none' AND contains(email_address, '@')
GROUP BY 1 HAVING n_events >= 2
"""

MEMBER_ENGAGEMENT = f"""
WITH activity AS (
    SELECT member_id, order_id, processed_at AS active_at FROM ({MATCHED_BUYERS})
    UNION ALL BY NAME
    SELECT member_id, event_id, signed_at AS active_at FROM ({MATCHED_GUESTS}) WHERE list_kind = 'door'
    UNION ALL BY NAME
    SELECT member_id, response_id, survey_timestamp AS active_at
    FROM ({MATCHED_RESPONSES}) JOIN ({RESPONSES}) USING (response_id)
)
SELECT member_id, count(order_id) AS n_orders, count(DISTINCT event_id) AS n_events_attended,
       count(response_id) AS n_responses, max(active_at) AS last_active_at,
       coalesce(last_active_at < TIMESTAMP '2023-01-01', true) AS is_lapsed
FROM ({SUBSCRIBERS}) LEFT JOIN activity USING (member_id)
GROUP BY member_id
"""

EXACT_AUDIENCE_REACH = f"""
SELECT ['chapter_year', 'chapter', 'year', 'total'][grouping(chapter, event_year) + 1] AS level_name,
       chapter, event_year, count(*) AS n_rows, count(DISTINCT lower(email_address)) AS n_people
FROM guest_rows JOIN (SELECT *, year(event_day)::INT AS event_year FROM ({LABELLED_EVENTS})) USING (event_id)
WHERE email_address != '' AND event_year IS NOT NULL
GROUP BY CUBE (chapter, event_year) HAVING count(*) > 0
"""

EXACT_COMPANY_COUNTS = """
SELECT lower(company) AS company, count(*) AS n_rows FROM guest_rows WHERE company != '' GROUP BY 1
"""
