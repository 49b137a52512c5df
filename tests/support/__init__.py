"""Test helpers: synthetic tables, single-machine reference implementations of the jobs, and result comparisons."""
