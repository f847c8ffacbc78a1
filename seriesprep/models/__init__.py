"""Models fitted with Spark: the generative imputer, rain forecasts and station clusters."""

import sys

from pyspark import cloudpickle

# Pickle this code by value so executors only need NumPy and Arrow installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
