"""Spark jobs for fault analytics on solar panel fleets."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need NumPy and PyArrow installed, not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
