"""Training-data preparation: language, duplicates, leaks, private data, mixing, pages and vectors."""

import sys

from pyspark import cloudpickle

# Ship this package's functions to Python workers by value, so they need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
