"""DuckDB reference queries for the group jobs. For randomized jobs, only the deterministic output is covered."""

from tablemates.sources.schemas import BADGE_TOPICS

_TOPICS = [f"topic_{topic}" for topic in BADGE_TOPICS if topic != "online_risk"]
_FLAGS = [f"coalesce({topic} = 1, false)::INT" for topic in _TOPICS]

ATTENDEE_VECTORS = f"SELECT *, [{', '.join(_FLAGS)}] AS interests FROM attendees"

TOPIC_FEATURE_SELECT = (
    f"SELECT attendee_id, event_id, {', '.join(_TOPICS)} FROM attendees"
)

COMPANY_COUNT = """
SELECT event_id, count(*) AS n_attendees, count(DISTINCT [company]) AS n_companies,
       max(company_size) AS largest_company_size
FROM (SELECT *, count(*) OVER (PARTITION BY event_id, company) AS company_size FROM attendees)
GROUP BY event_id
"""

COMPANY_SPREAD_FEATURE = f"""
SELECT attendee_id, event_id, company,
       0.1::DOUBLE * ((row_number() OVER (PARTITION BY event_id, company ORDER BY attendee_id) - 1) % n_companies)
           AS company_dissimilarity
FROM attendees JOIN ({COMPANY_COUNT}) USING (event_id)
"""

FEATURE_MATRIX = f"""
SELECT attendee_id, event_id, {", ".join(f"{flag} AS {topic}" for flag, topic in zip(_FLAGS, _TOPICS))},
       company_dissimilarity
FROM attendees JOIN ({COMPANY_SPREAD_FEATURE}) USING (attendee_id, event_id)
"""

COMPANY_ONE_HOT = """
SELECT attendee_id, event_id, company, (count(DISTINCT company) OVER (PARTITION BY event_id))::INT AS vector_size,
       CASE WHEN company IS NOT NULL
            THEN (dense_rank() OVER (PARTITION BY event_id ORDER BY company NULLS LAST) - 1)::INT END AS hot_index
FROM attendees
"""

COMPANY_DISTANCE = """
SELECT event_id, room_id, a.attendee_id AS id_a, b.attendee_id AS id_b,
       (a.company IS DISTINCT FROM b.company)::INT AS distance
FROM attendees a JOIN attendees b USING (event_id, room_id)
WHERE a.attendee_id < b.attendee_id
"""

GROUP_SIZES = """
SELECT event_id, host_group, count(*) AS n_attendees,
       count(*) / sum(count(*)) OVER (PARTITION BY event_id) AS share
FROM attendees WHERE host_group IS NOT NULL
GROUP BY event_id, host_group
"""

TOPIC_POPULARITY = f"""
SELECT event_id, host_group, topic, count(tick) AS n_answers, 100 * sum(tick) / count(tick) AS pct,
       coalesce(pct = max(pct) OVER (PARTITION BY event_id, host_group), false) AS is_group_peak,
       coalesce(pct = max(pct) OVER (PARTITION BY event_id, topic), false) AS is_topic_peak
FROM attendees UNPIVOT INCLUDE NULLS (tick FOR topic IN ({", ".join(_TOPICS)}))
WHERE host_group IS NOT NULL
GROUP BY event_id, host_group, topic
"""

POPULARITY_PEAKS = f"SELECT event_id, host_group, topic, pct FROM ({TOPIC_POPULARITY}) WHERE is_group_peak"

GROUP_MIXING_REPORT = """
WITH seats AS (
    SELECT event_id, count(*) OVER (PARTITION BY event_id, host_group) AS in_group,
           count(nullif(company, '')) OVER (PARTITION BY event_id, company) AS in_company,
           count(nullif(company, '')) OVER (PARTITION BY event_id, host_group, company) AS in_both
    FROM attendees WHERE host_group IS NOT NULL
)
SELECT event_id, (sum(greatest(in_company - 1, 0)) // 2)::BIGINT AS colleague_pairs,
       (sum(greatest(in_both - 1, 0)) // 2)::BIGINT AS pairs_together,
       colleague_pairs * sum(in_group - 1) / greatest(count(*) * (count(*) - 1), 1) AS expected_together,
       max(in_both) AS max_colleagues
FROM seats GROUP BY event_id
"""

SEAT_LATE_ATTENDEES = f"""
WITH ticks AS (
    SELECT *, unnest(interests) AS tick, generate_subscripts(interests, 1) AS topic FROM ({ATTENDEE_VECTORS})
),
centres AS (
    SELECT event_id, host_group AS suggested_group, topic, avg(tick) AS mean
    FROM ticks WHERE host_group IS NOT NULL GROUP BY ALL
),
tied AS (
    SELECT attendee_id, event_id, company, suggested_group, sum((tick - mean) ** 2) AS squared_distance
    FROM ticks JOIN centres USING (event_id, topic) WHERE host_group IS NULL
    GROUP BY attendee_id, event_id, company, suggested_group
    QUALIFY squared_distance <= min(squared_distance) OVER (PARTITION BY attendee_id) + 1e-9
)
SELECT attendee_id, event_id, suggested_group, squared_distance,
       (SELECT count(*) FROM attendees a
        WHERE a.event_id = t.event_id AND a.host_group = suggested_group AND a.company = nullif(t.company, ''))
           AS n_colleagues
FROM tied t
QUALIFY suggested_group = min(suggested_group) OVER (PARTITION BY attendee_id)
"""

# The deterministic part of a split: group numbers and counts, but not which attendees are reassigned.
SPLIT_GROUP_COUNTS = """
SELECT attendee_id, event_id, host_group,
       (host_group + coalesce(list_unique([g FOR g IN groups_to_split IF g < host_group]), 0))::INT AS base_group,
       if(list_contains(groups_to_split, host_group),
          round_even(count(*) OVER (PARTITION BY event_id, host_group) / 2, 0), 0)::BIGINT AS n_moved
FROM attendees LEFT JOIN event_calendar USING (event_id)
WHERE host_group IS NOT NULL
"""

# Brute-force Jaccard similarity for every candidate pair of attendees.
ATTENDEE_SIMILARITIES = f"""
WITH people AS ({ATTENDEE_VECTORS})
SELECT a.attendee_id, b.attendee_id AS match_id, event_id,
       list_dot_product(a.interests::DOUBLE[], b.interests::DOUBLE[]) AS shared,
       shared / (list_sum(a.interests) + list_sum(b.interests) - shared) AS similarity
FROM people a JOIN people b USING (event_id)
WHERE a.attendee_id != b.attendee_id AND shared > 0 AND NOT coalesce(a.company = nullif(b.company, ''), false)
"""
