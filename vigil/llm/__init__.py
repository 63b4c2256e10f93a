"""Operators that prepare text for training language models.

Their Python parts run in Spark's workers and travel with the queries, so
executors need not have this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
