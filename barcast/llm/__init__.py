"""Operators that prepare a text corpus for training language models.

Nothing else in the library imports this package, so it can be left out of an installation.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value in task closures so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
