"""Spark jobs to ingest, clean, model, validate, score and alert on animal migration GPS data."""

import sys

from pyspark import cloudpickle

# Pickle helper functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
