"""Slow, obvious versions of the jobs in plain Python, to compare the real ones with."""
