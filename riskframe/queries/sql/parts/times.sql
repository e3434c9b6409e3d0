-- Timestamps for sent_times(raw_time).
WITH zoneless AS (
    SELECT DISTINCT raw_time, regexp_replace(
        upper(trim(regexp_replace(raw_time, '${space}+', ' ', 'g'), ' ')),
        '^(\d+-\d+-\d+)T(\d+:\d+:\d+)(Z|[+-]([01]\d|2[0-3]):?[0-5]\d)$', '\1 \2') AS text
    FROM sent_times
)
SELECT raw_time, CASE
    WHEN regexp_full_match(text, '\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?')
        THEN try_strptime(text, '%Y-%m-%d %H:%M:%S')
    WHEN regexp_full_match(text, '\d{4}/\d\d?/\d\d? \d\d?:\d\d?')
        THEN try_strptime(text, '%Y/%m/%d %H:%M')
    WHEN regexp_full_match(text, '\d\d?-\d\d?-\d{4}') THEN try_strptime(text, '%d-%m-%Y')
    WHEN regexp_full_match(text, '[A-Z]+ \d\d?, \d{4}')
        THEN try_strptime(text, ['%B %d, %Y', '%b %d, %Y'])
    WHEN regexp_full_match(text, '\d\d? [A-Z]{3} \d{4}') THEN try_strptime(text, '%d %b %Y')
    WHEN regexp_full_match(text, '\d{4}-\d\d?-\d\d?') THEN try_strptime(text, '%Y-%m-%d')
END AS published_ts
FROM zoneless
