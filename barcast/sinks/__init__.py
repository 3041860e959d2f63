"""Idempotent writers for tables, reports and snapshots."""
