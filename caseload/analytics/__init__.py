"""Status history, backlog flow, survival analysis, incident clustering and approximate metrics."""
