CASE failed_check
    WHEN 'company' THEN 'Company name is required and cannot be blank'
    WHEN 'category' THEN coalesce(
        'Unknown category variant: ''' || nullif(category, '') || '''',
        'Category is missing or invalid type')
    WHEN 'severity' THEN coalesce(
        'Invalid severity value: ''' || severity || '''',
        'Severity is missing')
    WHEN 'confidence' THEN coalesce(
        'Invalid confidence value: ''' || confidence || '''',
        'Confidence is missing')
    WHEN 'date' THEN coalesce(
        'Unsupported date format: ''' || nullif(published_at, '') || '''',
        'Missing or invalid date type')
END
