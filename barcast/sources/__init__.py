"""Readers and decoders for stored tables, CSV exports and logged API responses."""
