"""Operators that prepare text corpora for training language models. See README.md in this folder for a list."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and needn't be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
