"""Reports on data quality and on company ratings."""
