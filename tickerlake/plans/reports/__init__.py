"""Reports built directly from the raw tables: coverage, pivots, unions, ratios and other reshaped views."""
