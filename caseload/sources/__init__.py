"""Request data sources: the change feed, captured API responses, and saved samples."""
