"""DuckDB SQL equivalents of the API page ingestion, upsert and input validation jobs."""

from tablemates.plans.events_sql import EVENT_ROSTER
from tablemates.plans.identity_sql import MATCHED_EXTERNAL_RECORDS
from tablemates.plans.members_sql import MEMBER_FIELDS
from tablemates.plans.orders_sql import (
    DATED_LINES,
    DISTINCT_ORDERS,
    LABELLED_EVENTS,
    LINE_SUMMARY,
    ORDER_LINES,
    ORDER_SCAN,
)
from tablemates.plans.responses_sql import RESPONSES


def _json_string_sql(value: str) -> str:
    return f"if(json_type({value}) = 'VARCHAR', ({value}) ->> '$', NULL)"


def _json_integer_sql(value: str, kind: str) -> str:
    return f"if(json_type({value}) IN ('BIGINT', 'UBIGINT'), try_cast(({value}) ->> '$' AS {kind}), NULL)"


def _json_utc_timestamp_sql(value: str) -> str:
    pattern = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)"
    timestamp_sql = (
        f"make_timestamp(epoch_us(try_cast({_json_string_sql(value)} AS TIMESTAMPTZ)))"
    )
    return f"if(regexp_full_match({_json_string_sql(value)}, '{pattern}'), {timestamp_sql}, NULL)"


PAGE_ELEMENTS = """
SELECT page_id, resource, fetched_at, unnest(elements) AS element, generate_subscripts(elements, 1)::INT AS record_no
FROM (
    SELECT *, json_extract(json_extract(page, resource), '$[*]') AS elements
    FROM (SELECT *, if(json_valid(body), body, NULL) AS page FROM api_pages)
)
"""

MEMBER_PAGES_INGEST = f"""
SELECT page_id, record_no, fetched_at, {_json_string_sql("element -> 'id'")} AS member_id,
       {_json_string_sql("element -> 'email_address'")} AS email_address, {_json_string_sql("element -> 'status'")} AS status,
       {_json_string_sql("element -> '$.merge_fields.COMPANY'")} AS company,
       {_json_string_sql("element -> '$.merge_fields.TOPICSSURV'")} AS survey_flag,
       coalesce(len(json_keys(element, '$.merge_fields')), 0)::INT AS n_fields,
       {_json_utc_timestamp_sql("element -> 'last_changed'")} AS last_changed
FROM ({PAGE_ELEMENTS}) WHERE resource = 'members' AND member_id != ''
"""

FETCHED_MEMBERS = f"""
SELECT page_id, record_no, fetched_at, member_id AS id, email_address, status, last_changed,
       try_cast(element -> 'merge_fields' AS MAP(VARCHAR, VARCHAR)) AS merge_fields
FROM ({MEMBER_PAGES_INGEST}) JOIN ({PAGE_ELEMENTS}) USING (page_id, record_no, fetched_at)
"""

FETCHED_ORDERS = f"""
SELECT page_id, record_no, fetched_at, {_json_integer_sql("element -> 'id'", "BIGINT")} AS order_id,
       {_json_string_sql("element -> '$.customer.email_address'")} AS email_address,
       {_json_utc_timestamp_sql("element -> 'processed_at'")} AS processed_at,
       [struct_pack(product_title := {_json_string_sql("json_extract(line, 'product_title')")},
                    quantity := {_json_integer_sql("json_extract(line, 'quantity')", "INT")})
        FOR line IN json_extract(element, '$.lines[*]')] AS lines
FROM ({PAGE_ELEMENTS}) WHERE resource = 'orders' AND order_id IS NOT NULL
"""

ORDER_PAGES_INGEST = f"SELECT * EXCLUDE (lines), {LINE_SUMMARY} FROM ({FETCHED_ORDERS})"

ROSTER_REFRESH_RUN = f"""
WITH merged_members AS MATERIALIZED (
    FROM (FROM list_members UNION ALL BY NAME ({FETCHED_MEMBERS}))
    QUALIFY 1 = row_number() OVER (
        PARTITION BY id ORDER BY last_changed DESC, fetched_at DESC, page_id DESC, record_no DESC
    )
), merged_orders AS MATERIALIZED (
    SELECT *, struct_pack(email_address) AS customer FROM (({DISTINCT_ORDERS}) UNION ALL BY NAME ({FETCHED_ORDERS}))
    QUALIFY 1 = row_number() OVER (PARTITION BY order_id ORDER BY fetched_at DESC, page_id DESC, record_no DESC)
), earlier AS ({EVENT_ROSTER}), later AS (
    WITH list_members AS (FROM merged_members), ticket_orders AS (FROM merged_orders) FROM ({EVENT_ROSTER})
)
SELECT event_id, member_id,
       CASE WHEN earlier.n_orders IS NULL THEN 'added' WHEN later.n_orders IS NULL THEN 'removed'
            ELSE 'changed' END AS change_kind,
       coalesce(earlier.n_orders, 0) AS n_orders_before, coalesce(later.n_orders, 0) AS n_orders_after,
       shown.first_name, shown.last_name, shown.company, shown.response_id, shown.topics
FROM ((FROM later EXCEPT FROM earlier) UNION ALL (FROM earlier ANTI JOIN later USING (event_id, member_id))) shown
LEFT JOIN earlier USING (event_id, member_id) LEFT JOIN later USING (event_id, member_id)
"""

MEMBER_SNAPSHOT_UPSERT = f"""
SELECT member_id, email_address, status, company, survey_flag, last_changed,
       CASE WHEN page_id IS NULL THEN 'kept'
            WHEN member_id IN (SELECT id FROM list_members) THEN 'updated' ELSE 'inserted' END AS outcome,
       page_id
FROM (
    SELECT id AS member_id, email_address, status, merge_fields['COMPANY'] AS company,
           merge_fields['TOPICSSURV'] AS survey_flag, last_changed
    FROM list_members
    UNION ALL BY NAME ({MEMBER_PAGES_INGEST})
)
QUALIFY 1 = row_number() OVER (
    PARTITION BY member_id
    ORDER BY last_changed DESC NULLS LAST, fetched_at DESC NULLS LAST, page_id DESC, record_no DESC)
"""

ORDER_TABLE_UPSERT = f"""
SELECT order_id, email_address, processed_at, n_lines, titles, total_quantity,
       CASE WHEN page_id IS NULL THEN 'kept'
            WHEN order_id IN (SELECT order_id FROM ticket_orders) THEN 'updated' ELSE 'inserted' END AS outcome
FROM (({ORDER_SCAN}) UNION ALL BY NAME ({ORDER_PAGES_INGEST}))
QUALIFY 1 = row_number() OVER (
    PARTITION BY order_id ORDER BY fetched_at DESC NULLS LAST, page_id DESC, record_no DESC)
"""

INPUT_VALIDATION_REPORT = f"""
WITH updates AS (SELECT DISTINCT * FROM status_updates)
SELECT 'event_date' AS check_name, count(*) AS n_checked, count(*) - count(event_day) AS n_failed
FROM ({LABELLED_EVENTS})
UNION ALL SELECT 'product_title', count(*), count(*) FILTER (NOT is_valid) FROM ({ORDER_LINES})
UNION ALL SELECT 'buyer_email', count(*), count(*) - count(nullif(email_address, '')) FROM ({DISTINCT_ORDERS})
UNION ALL SELECT 'response_time', count(*), count(*) - count(survey_timestamp) FROM ({RESPONSES})
UNION ALL SELECT 'response_email', count(*), count(*) - count(nullif(email_address, '')) FROM survey_responses
UNION ALL SELECT 'update_status', count(*), count(*) - count(*) FILTER (status IN ('yes', 'no')) FROM updates
UNION ALL SELECT 'update_member', count(*), count(*) - count(id)
          FROM updates LEFT JOIN list_members ON id = member_id
UNION ALL SELECT 'file_role', count(*), count(*) FILTER (access_role NOT IN ('writer', 'commenter', 'reader'))
          FROM shared_files
UNION ALL SELECT 'member_tags', (SELECT count(*) FROM list_members), count(DISTINCT id)
          FROM ({MEMBER_FIELDS}) ANTI JOIN field_catalog USING (tag)
"""

SHEET_GUESTS = r"""
WITH records AS (
    SELECT sheet_id, event_id, unnest(found) AS record, generate_subscripts(found, 1) AS record_no
    FROM (
        SELECT *, regexp_replace(csv_text, '^\x{FEFF}', '') || chr(10) AS text,
               regexp_extract_all(text, '((?:"[^"]*"|[^"\n])*?)\r?\n', 1) AS found
        FROM sheet_files
    )
    WHERE regexp_full_match(text, '(?:(?:(?:"[^"]*")+|[^",\n]*)(?:,|\r?\n))*')
), split AS (
    SELECT *, [
        if(cell[1] = '"', replace(cell[2:-2], '""', '"'), cell)
        FOR cell IN regexp_extract_all(record || ',', '((?:"[^"]*"|[^",])*),', 1)
    ] AS cells, first(cells) OVER (PARTITION BY sheet_id ORDER BY record_no) AS header
    FROM records
)
SELECT event_id, cells[list_position(header, 'Email Address')] AS email_address,
       cells[list_position(header, 'First Name')] AS first_name, cells[list_position(header, 'Last Name')] AS last_name
FROM split
WHERE record_no > 1 AND 'Email Address' IN header AND len(cells) <= len(header) AND array_to_string(cells, '') != ''
"""

MATCHED_ENTRIES = f"""
WITH outsiders AS (
    SELECT 'ticket' AS kind, event_id, buyer AS email_address, '' AS first_name, '' AS last_name, order_id
    FROM ({DATED_LINES})
    UNION ALL SELECT if(list_kind = 'door', 'signin', 'listing'), event_id, email_address, first_name, last_name, NULL
    FROM guest_rows
    UNION ALL SELECT 'listing', *, NULL FROM ({SHEET_GUESTS})
    UNION ALL SELECT 'seat', event_id, email_address, first_name, last_name, NULL FROM attendees
)
SELECT *, coalesce('member:' || member_id, if('@' IN email_address, 'email:' || lower(email_address), NULL)) person_key
FROM ({MATCHED_EXTERNAL_RECORDS})
"""

ATTENDANCE_LEDGER_RUN = f"""
WITH tallies AS (
    SELECT event_id, person_key, member_id, count(DISTINCT order_id) AS n_orders,
           count(*) FILTER (kind = 'listing') AS n_listings, count(*) FILTER (kind = 'signin') AS n_signins,
           count(*) FILTER (kind = 'seat') AS n_seats, n_signins + n_seats > 0 AS came
    FROM ({MATCHED_ENTRIES}) WHERE person_key IS NOT NULL GROUP BY event_id, person_key, member_id
)
SELECT tallies.* EXCLUDE (came),
       if(came, if(n_orders + n_listings > 0, 'attended', 'walk_in'), if(n_orders > 0, 'no_show', 'listed')) AS outcome,
       if(came AND event_day IS NOT NULL,
          row_number() OVER (PARTITION BY person_key, came ORDER BY event_day NULLS LAST, event_id), NULL)::INT visit_no
FROM tallies LEFT JOIN ({LABELLED_EVENTS}) USING (event_id)
"""
