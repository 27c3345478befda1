"""Lastro: a finance warehouse and credit-risk engine on PySpark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
