"""Business rules: vocabularies, accepted formats, weights and thresholds."""

from datetime import date

# The six risk categories and their aliases. Order matters: the first partial match is used.
CATEGORY_ALIASES = {
    "cybersecurity": ("cybersecurity", "cyber security", "cyber"),
    "supply_chain": ("supply chain",),
    "financial": ("financial", "financial distress", "finance"),
    "leadership": ("leadership", "leadership change", "management"),
    "fraud_reputation": ("fraud", "reputation", "fraud/reputation"),
    "legal_regulatory": ("regulatory", "legal", "legal/regulatory"),
}
CATEGORIES = tuple(CATEGORY_ALIASES)

# Canonical country names and their accepted abbreviations.
COUNTRY_ABBREVIATIONS = {
    "United States": ("usa", "u.s.a."),
    "United Kingdom": ("uk",),
    "United Arab Emirates": ("uae",),
    "India": (),
    "Australia": ("aus",),
    "Singapore": (),
    "Germany": (),
    "Japan": (),
}

# Legal suffixes to strip from a company name, wherever they appear in it.
LEGAL_SUFFIX_PATTERN = r"\b(pvt\.?\s*ltd\.?|ltd\.?|inc\.?|corp\.?|corporation|co\.?|plc\.?|private\s+limited|limited)\b"
# Upper-case words up to this length are treated as acronyms and keep their case.
ACRONYM_LENGTH = 4

# Accepted publication timestamp formats, as Spark datetime patterns. X matches Z or a UTC offset.
TIME_FORMATS = (
    "yyyy-M-d'T'H:m:sX",
    "yyyy-M-d H:m:s",
    "yyyy/M/d H:m",
    "d-M-yyyy",
    "MMMM d, yyyy",
    "d MMM yyyy",
    "MMM d, yyyy",
    "yyyy-M-d",
)

# Rejection reasons, keyed by the failed validation check. %s is replaced with the raw value.
MISSING_VALUE_REASONS = {
    "company": "Company name is required and cannot be blank",
    "category": "Category is missing or invalid type",
    "severity": "Severity is missing",
    "confidence": "Confidence is missing",
    "date": "Missing or invalid date type",
}
BAD_VALUE_REASONS = {
    "category": "Unknown category variant: '%s'",
    "severity": "Invalid severity value: '%s'",
    "confidence": "Invalid confidence value: '%s'",
    "date": "Unsupported date format: '%s'",
}

MIN_SEVERITY = 1
MAX_SEVERITY = 5
SEVERE_THRESHOLD = 4
LOW_CONFIDENCE_THRESHOLD = 0.25

# Event score = severity * POINTS_PER_SEVERITY * confidence * recency weight, capped at MAX_SCORE.
POINTS_PER_SEVERITY = 20
MAX_SCORE = 100

# Recency weights for events up to FRESH_DAYS old, up to RECENT_DAYS old, and older.
FRESH_DAYS = 7
RECENT_DAYS = 30
RECENCY_WEIGHTS = (1.0, 0.8, 0.6)

# A company's score is the mean of its TOP_EVENTS highest event scores.
TOP_EVENTS = 10
TOP_CATEGORIES = 3
MEDIUM_RISK_THRESHOLD = 40
HIGH_RISK_THRESHOLD = 70

# The as-of date used when the caller does not provide one.
DEFAULT_AS_OF = date(2026, 7, 24)

# Ingestion channels.
FEED_CHANNEL = "API"
CSV_CHANNEL = "CSV"

# Feed pagination and retry settings. Waits and timeouts are in seconds.
HEALTH_CHECK_PAGE = 0
PAGE_SIZE = 50
ATTEMPTS_PER_PAGE = 3
BUSY_WAIT_SECONDS = 1
RETRY_WAIT_SECONDS = 0.5
HEALTH_TIMEOUT_SECONDS = 2
PAGE_TIMEOUT_SECONDS = 5

MIN_EVENT_FILTERS = 2
DEFAULT_COMPANY_LIMIT = 100
