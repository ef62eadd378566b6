"""Jobs that build and store the full warehouse, individual tables and data marts."""
