"""DuckDB SQL equivalents of the order and calendar jobs."""

DISTINCT_ORDERS = """
SELECT DISTINCT order_id, processed_at, customer.email_address AS email_address, lines FROM ticket_orders
"""

JOINED_TITLES = (
    "coalesce(list_aggregate([l.product_title FOR l IN lines], 'string_agg', ', '), '')"
)

LINE_SUMMARY = f"""
coalesce(len(lines), 0)::INT AS n_lines, {JOINED_TITLES} AS titles,
coalesce(list_sum([l.quantity FOR l IN lines]), 0)::BIGINT AS total_quantity
"""

ORDER_SCAN = f"SELECT order_id, email_address, processed_at, {LINE_SUMMARY} FROM ({DISTINCT_ORDERS})"

ORDER_TITLES = f"SELECT order_id, email_address, titles AS order_line_product_titles FROM ({ORDER_SCAN})"

LABELLED_EVENTS = """
SELECT *, upper(strftime(event_day, '%a, %b ')) || day(event_day) || CASE
           WHEN day(event_day) BETWEEN 11 AND 13 THEN 'TH'
           ELSE coalesce(['ST', 'ND', 'RD'][day(event_day) % 10], 'TH') END AS date_label
FROM (
    SELECT *, CASE WHEN regexp_full_match(event_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                    AND event_date NOT LIKE '0000%'
                   THEN try_strptime(event_date, '%Y-%m-%d')::DATE END AS event_day
    FROM event_calendar
)
"""

EVENT_DATE_LABELS = f"""
SELECT event_id, event_name, event_day, date_label,
       CASE WHEN date_label IS NOT NULL AND event_name IS NOT NULL
            THEN count(*) OVER (PARTITION BY date_label, event_name) END AS n_same_key
FROM ({LABELLED_EVENTS})
"""

ORDER_LINES = rf"""
SELECT order_id, line_no::INT AS line_no, email_address, line.product_title,
       coalesce(regexp_full_match(line.product_title, '[^-\n]* - .* - .*'), false) AS is_valid,
       if(is_valid, regexp_extract(line.product_title, '^([^-]*) - (.*) - (.*)$', 1), NULL) AS date_label,
       if(is_valid, regexp_extract(line.product_title, '^([^-]*) - (.*) - (.*)$', 2), NULL) AS event_name,
       if(is_valid, regexp_extract(line.product_title, '^([^-]*) - (.*) - (.*)$', 3), NULL) AS ticket_name,
       line.quantity, line.price_cents, processed_at
FROM (SELECT *, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM ({DISTINCT_ORDERS}))
"""

ORDER_LINES_PARSED = f"SELECT * EXCLUDE (processed_at) FROM ({ORDER_LINES})"

DEFAULT_EVENT_ORDER_IDS = f"""
SELECT order_id FROM ({ORDER_LINES}) WHERE date_label = 'SUN, DEC 17TH' AND event_name = 'Winter Summit'
"""

EVENT_ORDERS = (
    f"SELECT * FROM ({ORDER_TITLES}) WHERE order_id IN ({DEFAULT_EVENT_ORDER_IDS})"
)

EVENT_ORDER_FILTER = (
    f"SELECT * FROM ({ORDER_SCAN}) WHERE order_id IN ({DEFAULT_EVENT_ORDER_IDS})"
)

CALENDAR_EVENT_ORDERS = f"""
SELECT event_id, order_id, t.email_address, count(*)::INT AS n_matching_lines, order_line_product_titles
FROM ({ORDER_LINES}) JOIN ({LABELLED_EVENTS}) USING (date_label, event_name)
JOIN ({ORDER_TITLES}) t USING (order_id)
GROUP BY ALL
"""

DATED_LINES = f"""
SELECT order_id, line_no, event_id, event_day, nullif(lower(email_address), '') AS buyer, ticket_name,
       (event_day - processed_at::DATE)::INT AS lead_days,
       (count(*) OVER (PARTITION BY order_id, line_no))::INT AS n_candidates,
       chapter, event_name, quantity, price_cents, processed_at
FROM ({ORDER_LINES}) JOIN ({LABELLED_EVENTS}) USING (date_label, event_name)
QUALIFY row_number() OVER (PARTITION BY order_id, line_no ORDER BY abs(lead_days), event_id) = 1
"""

ORDER_LINES_DATED = f"""
SELECT order_id, line_no, event_id, event_day, buyer, ticket_name, lead_days, n_candidates
FROM ({DATED_LINES})
"""

UNMATCHED_ORDER_LINES = f"""
SELECT coalesce(product_title, '') AS product_title,
       CASE WHEN NOT is_valid THEN 'malformed'
            WHEN l.event_name IN (SELECT event_name FROM event_calendar) THEN 'wrong_date'
            ELSE 'unknown_event' END AS reason,
       count(*) AS n_lines, count(DISTINCT order_id) AS n_orders, max(processed_at) AS last_ordered_at
FROM ({ORDER_LINES}) l ANTI JOIN ({LABELLED_EVENTS}) USING (date_label, event_name)
GROUP BY 1, 2
"""

TICKET_TOTALS = f"""
WITH lines AS ({DATED_LINES})
SELECT level_name, chapter, event_id, ticket_name,
       count(DISTINCT order_id) AS n_orders, count(DISTINCT buyer) AS n_buyers,
       sum(coalesce(quantity, 1))::BIGINT AS n_tickets,
       sum(coalesce(quantity, 1) * coalesce(price_cents, 0))::BIGINT AS revenue_cents
FROM (
    SELECT 'ticket' AS level_name, * FROM lines
    UNION ALL BY NAME SELECT 'event' AS level_name, * EXCLUDE (ticket_name) FROM lines
    UNION ALL BY NAME SELECT 'chapter' AS level_name, * EXCLUDE (ticket_name, event_id) FROM lines
    UNION ALL BY NAME SELECT 'total' AS level_name, * EXCLUDE (ticket_name, event_id, chapter) FROM lines
)
GROUP BY ALL
"""

BUYER_COHORT_RETENTION = """
WITH purchases AS (
    SELECT lower(customer.email_address) AS buyer, date_trunc('quarter', processed_at)::DATE AS period,
           min(period) OVER (PARTITION BY buyer) AS cohort_start
    FROM ticket_orders WHERE customer.email_address != '' AND processed_at IS NOT NULL
),
cohorts AS (SELECT cohort_start, count(DISTINCT buyer) AS cohort_size FROM purchases GROUP BY ALL)
SELECT cohort_start, (date_diff('month', cohort_start, period) // 3)::INT AS quarters_since,
       count(DISTINCT buyer) AS n_active, cohort_size, n_active / cohort_size AS retention
FROM purchases JOIN cohorts USING (cohort_start)
GROUP BY cohort_start, quarters_since, cohort_size
"""
