"""launchbay: load, publish, report on and look up dated launch records with Spark.

The package turns launch records fetched from a public launch API into a
published CSV and a typed launch table, reports on that table, and answers
year and month lookups, both in bulk and as a per-chat dialog over a bot's
message stream.  Everything runs as DataFrame, SQL and Structured Streaming
jobs; Python code inside tasks is limited to small vectorised helpers.

The package registers itself for pickling by value, so the few functions
that run in Python workers ship with each task and executors need no copy
of the package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["config"]
