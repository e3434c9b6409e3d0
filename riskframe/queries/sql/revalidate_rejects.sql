-- The newly accepted spellings are rewritten to ones that the old rules accept.
WITH tidied AS (
    SELECT *, trim(regexp_replace(lower(category), '(${space}|[_-])+', ' ', 'g'), ' ') AS text
    FROM (${parts/landed_checked})
),
records AS (
    SELECT * EXCLUDE (clean, failed_check, text) REPLACE (
        CASE WHEN clean.category IS NOT NULL OR category = '' THEN category
            WHEN contains(text, 'supplychain') OR contains('supplychain', text) THEN 'supply_chain'
            WHEN contains(text, 'sécurité') OR contains('sécurité', text) THEN 'cybersecurity'
            ELSE category END AS category,
        regexp_replace(
            regexp_replace(published_at, '(?i)(T\d+:\d+:\d+)${space}*$', '\1Z'),
            '^${space}*(\d\d?)/(\d\d?)/(\d{4})${space}*$', '\3-\1-\2') AS published_at)
    FROM tidied
),
rejects AS (${quarantine_rejects}),
reports AS (
    SELECT *, arg_min(record_id, place) OVER same_event AS kept_id,
        bool_or(record_id NOT IN (SELECT record_id FROM rejects)) OVER same_event AS was_held
    FROM (${parts/reports})
    WINDOW same_event AS (PARTITION BY event_key)
)
SELECT record_id, rejection_reason AS old_reason, ${parts/rejection_reason} AS new_reason,
    CASE WHEN place IS NULL THEN 'rejected' WHEN place > 1 THEN 'duplicate'
        WHEN was_held THEN 'updated' ELSE 'inserted' END AS outcome,
    kept_id, new_category AS category, new_time AS published_at
FROM rejects
JOIN (SELECT record_id, failed_check FROM (${parts/checked})) USING (record_id)
LEFT JOIN (
    SELECT record_id, place, was_held, kept_id, category AS new_category, published_at AS new_time
    FROM reports
) USING (record_id)
