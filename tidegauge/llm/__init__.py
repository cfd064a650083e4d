"""Operators that turn a text corpus into training data for language models.

Each takes a DataFrame with an integer id column and a text (or vector) column, both with
configurable names. Extra columns never cause name conflicts. Intermediate tables are written under
``spark.checkpoint.dir``, so losing an executor only requires rerunning its unfinished tasks.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
