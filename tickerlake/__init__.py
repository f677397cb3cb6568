"""An equity-market data lake, warehouse and research toolkit built on PySpark."""

import sys

from pyspark import cloudpickle

# Pickle by value so the NumPy kernels are serialised with their tasks and executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
