"""Stargauge extracts features from review text and predicts star ratings on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Serialise the NumPy kernels with their tasks so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
