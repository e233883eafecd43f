"""lotflow: equity-market flow analytics as Spark DataFrame jobs.

Broker trade reports, daily price bars and margin-trading reports go in;
broker net flows, rolling buyer concentration, technical indicators, margin
cost and maintenance ratios, pattern screens, event studies and change-based
alerts come out, for all symbols at once.

Every operator is a function from DataFrames to a DataFrame, so it composes
with ``DataFrame.transform`` and lets Catalyst plan the whole job.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python functions of this package that run on executors (the grouped margin
# fold, file importers) travel with the task by value, so executors need not
# have the package installed or on their path.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
