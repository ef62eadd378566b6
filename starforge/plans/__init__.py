"""Logical plans for the seven dimension tables and three fact tables."""
