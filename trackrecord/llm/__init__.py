"""Operators that prepare a text corpus for training a language model.

Spark handles partitioning and shuffling, while NumPy and Arrow process bounded batches within each task. Nothing
else in ``trackrecord`` depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors don't need it installed. This does not apply to broadcast variables,
# which must not contain any of its classes.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
