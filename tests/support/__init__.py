"""Test helpers: sample data, row-by-row reference implementations of the jobs, and comparison utilities."""
