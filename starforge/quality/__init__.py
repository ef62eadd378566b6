"""Constraint checks, profiles, audits and repairs."""
