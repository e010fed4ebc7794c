"""Newswire ingest, word statistics and headline sentiment on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need the third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
