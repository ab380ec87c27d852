"""LLM training data preparation: filtering, deduplication and tokenization.

Each operator takes DataFrames and returns a DataFrame, and ``jobs`` applies the operators to stored
tables. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
