"""Forecasting models: small per-group fits run in parallel, and market-wide distributed fits."""

import sys

from pyspark import cloudpickle

# Pickle this package by value into task closures, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
