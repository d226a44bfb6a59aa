"""Operators that prepare text corpora for training language models.

Functions of this package run inside Spark's Python workers, so they are sent
there by value and need no installation on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
