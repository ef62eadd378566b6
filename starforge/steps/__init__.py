"""Individual build steps as standalone jobs, for inspecting intermediate results on full extracts."""
