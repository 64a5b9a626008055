"""Jobs that write to the warehouse, from a single load to the full daily refresh."""
