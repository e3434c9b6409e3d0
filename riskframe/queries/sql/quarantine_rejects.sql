SELECT * EXCLUDE (channel, received_at, clean, failed_check),
    ${parts/rejection_reason} AS rejection_reason
FROM (${parts/landed_checked})
WHERE failed_check IS NOT NULL
