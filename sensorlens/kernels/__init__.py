"""Numerical kernels that run on executors inside Spark tasks."""
