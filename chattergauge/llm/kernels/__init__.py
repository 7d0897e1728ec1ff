"""Array and string kernels that the corpus operators run on executors."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Target number of bytes of text that a task processes at a time.
BLOCK_BYTES = 6 * 2**20
