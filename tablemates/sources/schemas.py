"""Declared schemas for all input tables. Timestamps are timezone-naive and represent UTC."""

# The topics on the attendee badge, each stored as a 0/1 column named ``topic_<name>``.
BADGE_TOPICS = (
    "takeover",
    "chargebacks",
    "payouts",
    "identity",
    "content",
    "policy",
    "models",
    "rules",
    "teams",
    "privacy",
    "spam",
    "online_risk",
)

SCHEMAS = {
    "field_catalog": "tag STRING, name STRING",
    "list_members": """
        id STRING, email_address STRING, status STRING, merge_fields MAP<STRING, STRING>,
        joined_at TIMESTAMP_NTZ, last_changed TIMESTAMP_NTZ""",
    "event_calendar": """
        event_id BIGINT, event_date STRING, event_name STRING, chapter STRING,
        groups_to_split ARRAY<INT>""",
    "ticket_orders": """
        order_id BIGINT, processed_at TIMESTAMP_NTZ, customer STRUCT<email_address: STRING>,
        lines ARRAY<STRUCT<product_title: STRING, quantity: INT, price_cents: BIGINT>>""",
    "survey_responses": """
        response_id BIGINT, submitted STRING, email_address STRING, first_name STRING,
        last_name STRING, topics STRING, imported STRING, remarks STRING""",
    "guest_rows": """
        guest_id BIGINT, event_id BIGINT, list_kind STRING, email_address STRING, first_name STRING,
        last_name STRING, company STRING, signed_at TIMESTAMP_NTZ, note STRING""",
    "attendees": f"""
        attendee_id BIGINT, event_id BIGINT, room_id BIGINT, email_address STRING, first_name STRING,
        last_name STRING, company STRING, host_group INT,
        {", ".join(f"topic_{topic} INT" for topic in BADGE_TOPICS)}""",
    "status_updates": "update_id BIGINT, member_id STRING, status STRING, requested_at TIMESTAMP_NTZ",
    "shared_files": """
        file_id STRING, event_id BIGINT, host_group INT, access_role STRING,
        permissions ARRAY<STRUCT<email_address: STRING, access_role: STRING>>""",
    "api_pages": "page_id BIGINT, resource STRING, fetched_at TIMESTAMP_NTZ, body STRING",
    "sheet_files": "sheet_id BIGINT, event_id BIGINT, csv_text STRING",
    "match_reviews": """
        review_id BIGINT, guest_id BIGINT, member_id STRING, same_person INT,
        reviewed_at TIMESTAMP_NTZ""",
}
