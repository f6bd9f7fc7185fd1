"""Operators that prepare a text corpus for language model training.

Unless documented otherwise, each operator takes a DataFrame with an integer ``doc_id`` column and
a ``text`` column. Texts are never truncated, and nulls are treated as empty strings. All other
columns are ignored, so they can't collide with internal column names. Empty input produces
empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
