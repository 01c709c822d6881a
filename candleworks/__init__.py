"""Market candles, trades and live prices on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle this package by value so its numeric kernels are serialized with each task. Executors
# need numpy, pandas and pyarrow, but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
