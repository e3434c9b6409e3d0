SELECT record_id, unnest(clean) FROM (${parts/landed_checked}) WHERE failed_check IS NULL
