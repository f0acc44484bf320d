"""Project-to-project recommendations from page-view logs, on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value to serialize the few NumPy helpers with the tasks that use them, so that
# executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
