-- Canonical categories for sent_categories(raw_category).
WITH spellings(place, category, spelled) AS (VALUES
    (1, 'cybersecurity', ['cybersecurity', 'cyber security', 'cyber']),
    (2, 'supply_chain', ['supply chain']),
    (3, 'financial', ['financial', 'financial distress', 'finance']),
    (4, 'leadership', ['leadership', 'leadership change', 'management']),
    (5, 'fraud_reputation', ['fraud', 'reputation', 'fraud/reputation']),
    (6, 'legal_regulatory', ['regulatory', 'legal', 'legal/regulatory'])
),
aliases AS (SELECT place, category, unnest(spelled) AS alias FROM spellings),
tidied AS (
    SELECT DISTINCT raw_category,
        trim(regexp_replace(lower(raw_category), '(${space}|[_-])+', ' ', 'g'), ' ') AS text
    FROM sent_categories
    WHERE raw_category IS NOT NULL
)
SELECT raw_category, category,
    CASE WHEN alias = text THEN 'alias' WHEN alias IS NULL THEN 'none'
        ELSE 'partial' END AS matched_by
FROM tidied
LEFT JOIN aliases ON raw_category <> '' AND (contains(alias, text) OR contains(text, alias))
QUALIFY row_number() OVER (PARTITION BY raw_category ORDER BY alias <> text, place) = 1
