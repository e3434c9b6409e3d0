"""Outputs on shared storage: files, incrementally updated tables and scratch space."""
