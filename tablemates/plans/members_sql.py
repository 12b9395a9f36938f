"""DuckDB SQL equivalents of the mailing list jobs."""

SUBSCRIBERS = """
SELECT id AS member_id, lower(email_address) AS email_address, status,
       merge_fields['FNAME'] AS first_name, merge_fields['LNAME'] AS last_name,
       merge_fields['EMAIL2'] AS email_address_2, merge_fields['COMPANY'] AS company,
       merge_fields['TITLE'] AS title, merge_fields['TOPICSSURV'] AS survey_flag
FROM list_members WHERE status = 'subscribed'
"""

MEMBER_FIELDS = """
SELECT id, unnest(map_keys(merge_fields)) AS tag, unnest(map_values(merge_fields)) AS field_value
FROM list_members
"""

ACTIVE_MEMBERS = """
WITH tags AS (SELECT name, max(tag) AS tag FROM field_catalog GROUP BY name)
SELECT id AS member_id, lower(email_address) AS email_address, status,
       merge_fields[(SELECT tag FROM tags WHERE name = 'First Name')] AS first_name,
       merge_fields[(SELECT tag FROM tags WHERE name = 'Last Name')] AS last_name,
       merge_fields[(SELECT tag FROM tags WHERE name = 'Email Address 2')] AS email_address_2,
       merge_fields[(SELECT tag FROM tags WHERE name = 'Company')] AS company,
       merge_fields[(SELECT tag FROM tags WHERE name = 'Title')] AS title,
       merge_fields[(SELECT tag FROM tags WHERE name = 'Topics of interest survey?')] AS survey_flag
FROM list_members WHERE status = 'subscribed'
"""

MEMBERS_WITHOUT_SURVEY = f"""
SELECT member_id, email_address, first_name, last_name, company, title, survey_flag
FROM ({SUBSCRIBERS}) WHERE survey_flag IS DISTINCT FROM 'yes'
"""

LATEST_UPDATES = """
SELECT *, count(*) OVER (PARTITION BY member_id) AS n_updates
FROM (SELECT DISTINCT * FROM status_updates)
WHERE status IN ('yes', 'no') AND member_id IN (SELECT id FROM list_members)
QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY requested_at DESC, update_id DESC) = 1
"""

MEMBER_STATUS_UPDATE = f"""
WITH winners AS ({LATEST_UPDATES}),
fields AS (
    SELECT * FROM ({MEMBER_FIELDS}) WHERE tag != 'TOPICSSURV' OR id NOT IN (SELECT member_id FROM winners)
    UNION ALL SELECT member_id, 'TOPICSSURV', status FROM winners
)
SELECT m.id AS member_id, m.email_address, m.status,
       max(field_value) FILTER (tag = 'TOPICSSURV') AS survey_flag, w.update_id AS applied_update_id,
       coalesce(string_agg(tag || coalesce('=' || field_value, ''), '|' ORDER BY tag), '') AS all_fields
FROM list_members m LEFT JOIN winners w ON w.member_id = m.id LEFT JOIN fields f ON f.id = m.id
GROUP BY ALL
"""

MEMBER_FIELDS_LOOKUP = f"""
SELECT id AS member_id, tag, name AS field_name, field_value
FROM ({MEMBER_FIELDS}) LEFT JOIN field_catalog USING (tag)
WHERE id IN (SELECT member_id FROM status_updates)
"""

FIELD_CATALOG_AUDIT = f"""
WITH catalog AS (SELECT *, count(*) OVER (PARTITION BY name) > 1 AS is_shared FROM field_catalog)
SELECT tag, name AS field_name, coalesce(is_shared, false) AS name_shared, count(id) AS n_members,
       count(nullif(field_value, '')) AS n_filled, count(DISTINCT nullif(field_value, '')) AS n_values
FROM ({MEMBER_FIELDS}) FULL JOIN catalog USING (tag)
GROUP BY ALL
"""

MEMBER_SCAN = f"""
SELECT id, email_address, status, joined_at, last_changed,
       coalesce(string_agg(tag || coalesce('=' || field_value, ''), '|' ORDER BY tag), '') AS all_fields
FROM list_members LEFT JOIN ({MEMBER_FIELDS}) USING (id)
GROUP BY ALL
"""

SUBSCRIBED_FILTER = f"SELECT * FROM ({MEMBER_SCAN}) WHERE status = 'subscribed'"

CONFORM_FIELD_NAMES = """
SELECT id AS "Member ID", email_address AS "Email Address", status, joined_at, last_changed FROM list_members
"""

SURVEY_PENDING_FILTER = """
SELECT id AS member_id, lower(email_address) AS email_address, status,
       merge_fields['TOPICSSURV'] AS survey_flag
FROM list_members WHERE survey_flag IS DISTINCT FROM 'yes'
"""
