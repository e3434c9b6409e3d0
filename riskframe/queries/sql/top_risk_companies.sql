SELECT row_number() OVER (ORDER BY risk_score DESC, company_name)::INTEGER AS risk_rank,
    company_name, risk_score, risk_level
FROM (${rescore_as_of})
QUALIFY risk_rank <= 10
