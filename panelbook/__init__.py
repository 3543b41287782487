"""Spark jobs for indicator panels: tables with one value per country, indicator and year."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so that the few helpers used in Python tasks are serialized with those tasks and
# executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
