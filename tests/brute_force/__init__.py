"""Brute-force reference implementations of the jobs in plain Python, sharing no library code."""
