"""Census domain jobs."""
