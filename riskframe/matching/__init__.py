"""Fuzzy matching of names and reports."""
