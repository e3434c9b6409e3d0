WITH records AS (${parts/landed}) SELECT * FROM (${parts/checked})
