"""Domain jobs: aviation, retail, communities and census."""
