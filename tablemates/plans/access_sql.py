"""DuckDB reference queries for the file access jobs."""

SHAREABLE_FILES = """
SELECT * FROM shared_files WHERE access_role IS NULL OR access_role IN ('writer', 'commenter', 'reader')
"""

ACCESS_GRANTS = f"""
SELECT DISTINCT file_id, lower(email_address) AS email_address, 'user' AS grant_type,
       coalesce(access_role, 'commenter') AS access_role
FROM ({SHAREABLE_FILES}) f JOIN attendees a USING (event_id)
WHERE email_address != '' AND (f.host_group IS NULL OR f.host_group = a.host_group)
"""

GRANT_RECONCILIATION = f"""
WITH held AS (
    SELECT file_id, lower(p.email_address) AS email_address, arg_min(p.access_role, strength) AS held_role
    FROM (SELECT file_id, unnest(permissions) AS p FROM ({SHAREABLE_FILES}))
    JOIN (VALUES ('owner', 1), ('writer', 2), ('commenter', 3), ('reader', 4)) roles(name, strength)
      ON name = p.access_role
    WHERE p.email_address != ''
    GROUP BY 1, 2
)
SELECT file_id, email_address, access_role AS wanted_role, held_role,
       CASE WHEN held_role IN ('owner', access_role) THEN 'keep' WHEN held_role IS NULL THEN 'create'
            WHEN access_role IS NULL THEN 'extra' ELSE 'change' END AS action
FROM ({ACCESS_GRANTS}) FULL JOIN held USING (file_id, email_address)
"""
