"""Retail sales auditing, diagnostics and forecasting on Apache Spark."""

import sys

from pyspark import cloudpickle

# Serialize the few functions that run inside tasks by value, so executors need only NumPy,
# pandas and PyArrow, not an installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
