"""Operators that prepare text corpora for training language models."""

import sys

from pyspark import cloudpickle

# Executors get these functions with the job, so they need not have the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
