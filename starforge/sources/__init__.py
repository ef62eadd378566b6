"""Readers for extracts, landed order files and exchange-rate responses."""
