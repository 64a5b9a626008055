"""Storage layer: the warehouse, its landing zone and run log, and scratch space."""
