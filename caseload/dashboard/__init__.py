"""Small dashboard datasets derived from the marts and exported as JSON."""
