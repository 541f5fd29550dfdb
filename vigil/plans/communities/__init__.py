"""Communities domain jobs."""
