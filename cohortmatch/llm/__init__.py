"""Operators that prepare text corpora for language-model training.

Functions that run inside Spark's Python workers are sent to them by value, so
executors need the third-party libraries but no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
