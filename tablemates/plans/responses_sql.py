"""DuckDB SQL equivalents of the interest survey jobs."""

from tablemates.plans.members_sql import SUBSCRIBERS
from tablemates.plans.orders_sql import LABELLED_EVENTS

RESPONSES = """
SELECT * REPLACE (lower(email_address) AS email_address),
       CASE WHEN regexp_full_match(submitted, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}:[0-9]{2}')
             AND submitted NOT LIKE '%/0000 %'
            THEN try_strptime(submitted, '%m/%d/%Y %H:%M:%S') END AS survey_timestamp,
       list_sort(list_distinct([t FOR t IN string_split(coalesce(topics, ''), ', ') IF t != ''])) AS tokens
FROM survey_responses
"""

TIMED_RESPONSES = f"SELECT * FROM ({RESPONSES}) WHERE email_address != '' AND survey_timestamp IS NOT NULL"

CURRENT_RESPONSES = f"""
SELECT *, count(*) OVER (PARTITION BY email_address) AS n_responses,
       [t FOR t IN tokens IF t != 'Online risk'] AS interests
FROM ({RESPONSES}) WHERE email_address != ''
QUALIFY 1 = row_number() OVER (
    PARTITION BY email_address ORDER BY survey_timestamp DESC NULLS LAST, response_id DESC)
"""

VOCABULARY = f"SELECT DISTINCT unnest(tokens) AS topic FROM ({RESPONSES})"

RESPONSE_INDICATORS = f"""
SELECT response_id, coalesce(string_agg(list_contains(tokens, topic)::INT, '' ORDER BY topic), '') AS indicators,
       len(tokens)::INT AS n_topics
FROM ({RESPONSES}) LEFT JOIN ({VOCABULARY}) ON true
GROUP BY response_id, tokens
"""

ALL_RESPONSES = f"""
SELECT response_id, submitted, email_address, first_name, last_name, topics, imported, indicators, n_topics
FROM ({RESPONSES}) JOIN ({RESPONSE_INDICATORS}) USING (response_id)
"""

LATEST_RESPONSES = f"""
SELECT email_address, first_name, last_name, survey_timestamp, response_id, indicators, n_topics
FROM ({CURRENT_RESPONSES}) JOIN ({RESPONSE_INDICATORS}) USING (response_id)
"""

NEWEST_RESPONSES = (
    f"SELECT * EXCLUDE (tokens, n_responses, interests) FROM ({CURRENT_RESPONSES})"
)

RESPONSE_LAYOUT = f"""
SELECT email_address AS "Email Address", first_name AS "First Name", last_name AS "Last Name",
       survey_timestamp AS "Survey Timestamp", response_id, remarks
FROM ({CURRENT_RESPONSES})
"""

TOPIC_VOCABULARY = f"""
SELECT topic, (row_number() OVER (ORDER BY topic))::INT AS column_no, 'Topic: ' || topic AS column_name,
       count(*) AS n_responses, count(kept.response_id) AS n_current,
       (count(*) OVER (PARTITION BY trim(lower(topic), ' ')))::INT AS n_spellings
FROM (SELECT response_id, unnest(tokens) AS topic FROM ({RESPONSES}))
LEFT JOIN ({CURRENT_RESPONSES}) kept USING (response_id)
GROUP BY topic
"""

INTERESTS_AS_OF_EVENT = f"""
SELECT attendee_id, event_id, response_id, survey_timestamp, topics,
       (event_day - survey_timestamp::DATE)::INT AS age_days
FROM attendees a LEFT JOIN ({LABELLED_EVENTS}) USING (event_id)
LEFT JOIN ({TIMED_RESPONSES}) r
  ON r.email_address = lower(a.email_address) AND survey_timestamp::DATE <= event_day
QUALIFY row_number() OVER (PARTITION BY attendee_id ORDER BY survey_timestamp DESC, response_id DESC) = 1
"""

TOPIC_CHANGES = f"""
WITH paired AS (
    SELECT *, lag(response_id) OVER history AS previous_response_id, lag(tokens) OVER history AS earlier
    FROM ({TIMED_RESPONSES})
    WINDOW history AS (PARTITION BY email_address ORDER BY survey_timestamp, response_id)
)
SELECT email_address, response_id, previous_response_id, survey_timestamp, topic,
       if(list_contains(tokens, topic), 'added', 'dropped') AS change_kind
FROM (SELECT *, unnest(list_distinct(tokens || earlier)) AS topic FROM paired)
WHERE list_contains(tokens, topic) != list_contains(earlier, topic)
"""

TOPIC_TREND_MONTHLY = f"""
WITH answers AS (SELECT *, date_trunc('month', survey_timestamp)::DATE AS sent_in FROM ({TIMED_RESPONSES})),
standing AS (
    SELECT month_start, tokens
    FROM (SELECT DISTINCT sent_in AS month_start FROM answers) JOIN answers ON sent_in <= month_start
    QUALIFY 1 = row_number() OVER (
        PARTITION BY month_start, email_address ORDER BY survey_timestamp DESC, response_id DESC)
)
SELECT month_start, topic, count(*) AS n_interested, n_people, 100 * n_interested / n_people AS pct
FROM (SELECT month_start, unnest(tokens) AS topic FROM standing)
JOIN (SELECT month_start, count(*) AS n_people FROM standing GROUP BY ALL) USING (month_start)
GROUP BY month_start, topic, n_people
"""

TOPIC_BUNDLES = f"""
WITH RECURSIVE people AS ({CURRENT_RESPONSES}),
ticks AS (
    SELECT email_address, topic, count(*) OVER (PARTITION BY topic) / (SELECT count(*) FROM people) AS chance
    FROM (SELECT email_address, unnest(interests) AS topic FROM people)
),
holders AS (
    SELECT email_address, [topic] AS items, chance FROM ticks
    UNION ALL
    SELECT h.email_address, list_append(h.items, t.topic), h.chance * t.chance
    FROM holders h JOIN ticks t ON t.email_address = h.email_address AND t.topic > h.items[-1]
    QUALIFY 50 * count(*) OVER (PARTITION BY h.items, t.topic) >= (SELECT count(*) FROM people)
)
SELECT array_to_string(items, ', ') AS bundle, len(items)::INT AS n_topics, count(*) AS n_people,
       count(*) / (SELECT count(*) FROM people) AS support,
       count(*) / (SELECT count(*) FROM people) / min(chance) AS lift
FROM holders WHERE len(items) > 1
GROUP BY items
"""

COMPANY_TOPIC_PROFILE = f"""
WITH profiled AS (
    SELECT lower(company) AS company, interests, count(*) OVER (PARTITION BY lower(company)) AS n_profiled
    FROM ({SUBSCRIBERS}) JOIN ({CURRENT_RESPONSES}) USING (email_address) WHERE company != ''
)
SELECT company, (row_number() OVER (PARTITION BY company ORDER BY count(*) DESC, topic))::INT AS rank_no,
       topic, count(*) AS n_interested, n_profiled, 100 * count(*) / n_profiled AS pct
FROM (SELECT company, n_profiled, unnest(interests) AS topic FROM profiled WHERE n_profiled >= 5)
GROUP BY company, topic, n_profiled
QUALIFY rank_no <= 3
"""
