"""Readers that turn feeds, backups, CSV deliveries and tables into event records."""
