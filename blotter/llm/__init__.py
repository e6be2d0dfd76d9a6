"""Operators that prepare text corpora for training language models."""

import sys

from pyspark import cloudpickle

# Functions of these modules travel to the workers with the job that calls them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
