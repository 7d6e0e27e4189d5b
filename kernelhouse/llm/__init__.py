"""Operators that prepare text corpora for language-model training.

Each module holds one operator over DataFrames; ``jobs`` binds them to stored tables.  Code that runs inside
Python tasks is shipped to executors by value, so they need NumPy, PyArrow and the hashing and tokenizing
libraries, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
