${landed_to_company_profiles}
