SELECT * REPLACE ('[''' || array_to_string(top_categories, ''', ''') || ''']' AS top_categories)
FROM (${rescore_as_of})
