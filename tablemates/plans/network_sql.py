"""DuckDB SQL equivalents of the network jobs, using a brute-force self-join of attendees on event and room."""

MEETINGS = """
SELECT lower(a.email_address) AS email_a, lower(b.email_address) AS email_b, count(DISTINCT event_id) AS n_events,
       count(DISTINCT event_id) FILTER (a.company = nullif(b.company, '')) AS n_as_colleagues
FROM attendees a JOIN attendees b USING (event_id, room_id)
WHERE email_a != email_b AND email_a != '' AND email_b != ''
GROUP BY 1, 2
"""

REPEAT_ENCOUNTERS = (
    f"SELECT * FROM ({MEETINGS}) WHERE email_a < email_b AND n_events >= 2"
)

CONNECTOR_RANK = f"""
WITH RECURSIVE links AS (
    SELECT email_a, email_b, n_events / sum(n_events) OVER (PARTITION BY email_a) AS part FROM ({MEETINGS})
),
people AS (
    SELECT email_a AS email_address, count(*) AS n_contacts, 1 / count(*) OVER () AS even_share
    FROM links GROUP BY email_a
),
scores AS (
    SELECT 0 AS step, email_address, even_share, even_share AS score FROM people
    UNION ALL
    SELECT step + 1, email_b, even_share, 0.15 * even_share + 0.85 * sum(score * part)
    FROM scores JOIN links ON email_a = email_address WHERE step < 10
    GROUP BY step, email_b, even_share
)
SELECT email_address, n_contacts, score FROM scores JOIN people USING (email_address) WHERE step = 10
"""
