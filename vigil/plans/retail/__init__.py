"""Retail domain jobs."""
