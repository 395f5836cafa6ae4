"""Decision analytics on Spark: discount budgets, uplift, multi-criteria ranking and causality."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the few NumPy helpers that run inside tasks are serialised with them, and
# executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
