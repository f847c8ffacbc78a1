"""Operators that turn a text corpus into training data for language models."""

import sys

from pyspark import cloudpickle

# Pickle worker code by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
