"""Spark analysis of road accident, weather and calendar data."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the library by value so that executors need only its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
