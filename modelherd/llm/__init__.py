"""Operators that prepare text corpora for training language models."""

import sys

from pyspark import cloudpickle

# Python workers get this package's code with each task, so they need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
