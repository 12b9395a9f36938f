"""DuckDB reference queries for the identity resolution jobs."""

from tablemates.plans.members_sql import SUBSCRIBERS
from tablemates.plans.orders_sql import DISTINCT_ORDERS

# Matches external records to subscribers. The enclosing query must define the ``outsiders`` CTE.
MATCHED_EXTERNAL_RECORDS = f"""
SELECT *, coalesce(id_email, id_email2, id_name) AS member_id,
       CASE WHEN n_email = 1 THEN 'email' WHEN n_email2 = 1 THEN 'email2' WHEN n_name = 1 THEN 'name'
            WHEN greatest(n_email, n_email2, n_name) > 1 THEN 'ambiguous' ELSE 'none' END AS match_tier
FROM outsiders o,
LATERAL (SELECT count(*) AS n_email, if(count(*) = 1, min(member_id), NULL) AS id_email
         FROM ({SUBSCRIBERS}) s WHERE s.email_address = nullif(lower(o.email_address), '')),
LATERAL (SELECT count(*) AS n_email2, if(count(*) = 1, min(member_id), NULL) AS id_email2
         FROM ({SUBSCRIBERS}) s WHERE lower(s.email_address_2) = nullif(lower(o.email_address), '')),
LATERAL (SELECT count(*) AS n_name, if(count(*) = 1, min(member_id), NULL) AS id_name
         FROM ({SUBSCRIBERS}) s WHERE lower(s.first_name) = nullif(lower(o.first_name), '')
                                  AND lower(s.last_name) = nullif(lower(o.last_name), ''))
"""

MATCHED_GUESTS = f"WITH outsiders AS (FROM guest_rows) {MATCHED_EXTERNAL_RECORDS}"

MATCHED_RESPONSES = (
    f"WITH outsiders AS (FROM survey_responses) {MATCHED_EXTERNAL_RECORDS}"
)

MATCHED_BUYERS = f"""
WITH outsiders AS (SELECT * EXCLUDE (lines), '' AS first_name, '' AS last_name FROM ({DISTINCT_ORDERS}))
{MATCHED_EXTERNAL_RECORDS}
"""

RESOLVE_MEMBER_IDS = f"""
SELECT member_id, guest_id, event_id, email_address, first_name, last_name, match_tier FROM ({MATCHED_GUESTS})
"""

RESOLVE_BUYER_IDS = (
    f"SELECT order_id, email_address, member_id, match_tier FROM ({MATCHED_BUYERS})"
)

GUEST_MATCH_TIERS = f"""
SELECT guest_id, n_email, n_email2, n_name, id_email, id_email2, id_name,
       list_unique([id_email, id_email2, id_name]) > 1 AS has_conflict
FROM ({MATCHED_GUESTS})
"""

MATCH_PRIMARY_EMAIL = f"SELECT guest_id, n_email AS n_matches, id_email AS member_id FROM ({MATCHED_GUESTS})"

MATCH_SECONDARY_EMAIL = f"""
SELECT guest_id, n_email2 AS n_matches, id_email2 AS member_id FROM ({MATCHED_GUESTS})
"""

MATCH_NAME = f"SELECT guest_id, n_name AS n_matches, id_name AS member_id FROM ({MATCHED_GUESTS})"

MATCH_PRIORITY = f"SELECT guest_id, member_id, match_tier FROM ({MATCHED_GUESTS})"

NORMALIZE_KEYS = """
SELECT guest_id, nullif(lower(email_address), '') AS email_address,
       nullif(lower(first_name), '') AS first_name, nullif(lower(last_name), '') AS last_name
FROM guest_rows
"""

DUPLICATE_KEY_AUDIT = f"""
WITH master AS (SELECT lower(coalesce(COLUMNS(*), '')) AS "\\0" FROM ({SUBSCRIBERS}))
SELECT *, count(*) AS n_members
FROM (
    SELECT 'email' AS key_name, email_address AS key_1, '' AS key_2 FROM master
    UNION ALL SELECT 'email2', email_address_2, '' FROM master WHERE email_address_2 != ''
    UNION ALL SELECT 'email_pair', email_address, email_address_2 FROM master
    UNION ALL SELECT 'name', first_name, last_name FROM master
)
GROUP BY ALL HAVING count(*) > 1
"""

JOIN_FANOUT_REPORT = f"""
SELECT *, greatest(n_email, n_email2, n_name) > n_other AS exploded
FROM (
    SELECT event_id, list_kind, count(*) AS n_other,
           sum(greatest(n_email, 1))::BIGINT AS n_email, sum(greatest(n_email2, 1))::BIGINT AS n_email2,
           CASE WHEN count(first_name) > 0 AND count(last_name) > 0
                THEN sum(greatest(n_name, 1))::BIGINT END AS n_name
    FROM ({MATCHED_GUESTS}) GROUP BY event_id, list_kind
)
"""

SURVEY_FLAG_SYNC = f"""
SELECT member_id, survey_flag AS old_flag, if(count(response_id) > 0, 'yes', 'no') AS new_flag,
       count(response_id) AS n_responses
FROM ({SUBSCRIBERS}) LEFT JOIN ({MATCHED_RESPONSES}) USING (member_id)
GROUP BY member_id, survey_flag
HAVING (n_responses > 0) = (survey_flag IS DISTINCT FROM 'yes')
"""

MEMBER_IDENTITY_CLUSTERS = """
WITH RECURSIVE addresses AS (
    SELECT * FROM (
        SELECT id, lower(unnest([email_address, merge_fields['EMAIL2']])) AS address FROM list_members
    ) WHERE contains(address, '@')
),
hubs AS (SELECT id, min(id) OVER (PARTITION BY address) AS hub FROM addresses),
links AS (SELECT id AS a, hub AS b FROM hubs UNION SELECT hub, id FROM hubs),
reached AS (
    SELECT id AS origin, id FROM list_members
    UNION SELECT origin, b FROM reached JOIN links ON a = id WHERE origin < b
)
SELECT id AS member_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size,
       first(id) OVER (PARTITION BY cluster_id ORDER BY status != 'subscribed', last_changed DESC, id) AS keep_id
FROM list_members JOIN (SELECT id, min(origin) AS cluster_id FROM reached GROUP BY id) USING (id)
"""

MASTER_LIST_TIDY_RUN = f"""
WITH records AS (
    SELECT *, row_number() OVER best_first AS rank, first(id) OVER best_first AS kept_id
    FROM (
        SELECT m.*, cluster_id, lower(merge_fields['FNAME']) AS first_name, lower(merge_fields['LNAME']) AS last_name,
               if(first_name != '' AND last_name != '', NULL, id) AS alone
        FROM list_members m JOIN ({MEMBER_IDENTITY_CLUSTERS}) ON member_id = id
    )
    WINDOW best_first AS (
        PARTITION BY cluster_id, first_name, last_name, alone ORDER BY status != 'subscribed', last_changed DESC, id
    )
), fields AS (
    SELECT kept_id, tag, CASE WHEN tag = 'TOPICSSURV' AND bool_or(value = 'yes') THEN 'yes'
        ELSE coalesce(first(value ORDER BY rank) FILTER (value != ''), first(value ORDER BY rank)) END AS merged
    FROM (SELECT *, unnest(map_keys(merge_fields)) AS tag, unnest(map_values(merge_fields)) AS value FROM records)
    GROUP BY kept_id, tag
), texts AS (
    SELECT kept_id, string_agg(tag || coalesce('=' || merged, ''), '|' ORDER BY tag) AS text FROM fields GROUP BY ALL
)
SELECT kept_id AS member_id, first(email_address ORDER BY rank) AS email_address, first(status ORDER BY rank) AS status,
       coalesce(text, '') AS all_fields, min(joined_at) AS joined_at, count(*) AS n_records,
       string_agg(id, '|' ORDER BY id) AS merged_ids,
       coalesce(array_to_string(list_sort(list_distinct([
           lower(address) FOR address IN flatten(list([email_address, merge_fields['EMAIL2']])) IF '@' IN address
       ])), '|'), '') AS addresses,
       count(DISTINCT status) > 1 OR count(*) OVER (PARTITION BY cluster_id) > 1 AS needs_review
FROM records LEFT JOIN texts USING (kept_id) GROUP BY kept_id, cluster_id, text
"""
