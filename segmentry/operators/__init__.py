"""Transformations from DataFrames to DataFrames or small fitted models, independent of input and output paths."""

import sys

from pyspark import cloudpickle

# Pickle by value so the few NumPy helpers used in tasks ship with them and executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
