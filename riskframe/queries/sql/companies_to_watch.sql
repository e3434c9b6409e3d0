SELECT * FROM (${rescore_as_of})
WHERE risk_score >= 40 AND company_name IN (
    SELECT company_name FROM stored_events WHERE lower(country) = 'united states'
)
