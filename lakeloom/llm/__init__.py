"""Preparing text corpora for language-model training: cleaning, deduplication, scoring, encoding and packing."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors whole, so nothing needs to be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
