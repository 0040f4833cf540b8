"""Ride-price ingestion, analysis and forecasting on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Serialize the few numeric helpers with the task closure, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
