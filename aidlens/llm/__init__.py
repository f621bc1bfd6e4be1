"""Corpus preparation for language model training: filtering, deduplication, mixing, packing and search.

Nothing else in the library depends on this package. `jobs` applies each operator to the tables in a data directory.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
