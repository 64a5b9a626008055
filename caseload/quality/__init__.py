"""Warehouse data quality: per-load checks, audits and reconciliation."""
