"""Models trained on warehouse data to predict slow resolution, missing boroughs and daily volume."""
