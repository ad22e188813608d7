"""Two-stage article recommendation on Spark: retrieve candidates, then rank them."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the NumPy helpers that run on executors are serialized with their tasks.
# Executors then need NumPy and PyArrow, but don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
