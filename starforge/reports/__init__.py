"""Business reports built from the star schema or directly from the raw extracts."""
