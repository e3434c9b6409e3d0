"""Explicit schemas for the records the library reads and writes. Schemas are never inferred."""

# The nine event fields, in source column order.
EVENT_FIELDS = (
    "event_id",
    "company_name",
    "category",
    "severity",
    "confidence",
    "published_at",
    "country",
    "source",
    "description",
)

# Raw fields are kept as strings so that rejected records preserve their original values.
RAW_EVENT = ", ".join(f"{field} string" for field in EVENT_FIELDS)

CLEAN_EVENT = (
    "event_id string, company_name string, category string, severity int, confidence double, "
    "published_at timestamp, country string, source string, description string"
)

REJECTED_EVENT = f"{RAW_EVENT}, rejection_reason string"

SCORED_EVENT = f"{CLEAN_EVENT}, recency_weight double, event_risk_score double"

PROFILE_FIELDS = (
    "company_name",
    "risk_score",
    "risk_level",
    "event_count",
    "top_categories",
)

PROFILE = (
    "company_name string, risk_score double, risk_level string, event_count bigint, "
    "top_categories array<string>"
)

# Ingestion metadata for a landed record. A lower record_id means it was received earlier.
ARRIVAL = "record_id bigint, channel string, received_at timestamp"

# Input table schemas. The first column of each table is its primary key.
TABLES = {
    "raw_events": f"{ARRIVAL}, {RAW_EVENT}",
    "stored_events": f"stored_id bigint, {CLEAN_EVENT}",
    "feed_responses": (
        "response_id bigint, pull_id bigint, page int, requested_at timestamp, "
        "http_status int, retry_after int, body string"
    ),
    "feed_snapshots": "pull_id bigint, saved_at timestamp, body string",
    "csv_files": "file_id bigint, file_name string, delivered_at timestamp, body string",
    "company_lookups": "lookup_id bigint, requested_at timestamp, company_name string",
    "event_searches": (
        "search_id bigint, company string, category string, min_score double, "
        "country string, start_date string, end_date string"
    ),
    "company_searches": (
        "search_id bigint, risk_level string, country string, minimum_score double, row_limit int"
    ),
    "pair_labels": "pair_id bigint, left_id bigint, right_id bigint, same_incident boolean",
}
